"""Command line for the scheduled batch jobs.

    python -m clickflow batch --archive PATH --serving PATH [--copy PATH] [--as-of TIME]
    python -m clickflow compact --table PATH --to PATH --key product,timestamp_hour

``batch`` recomputes the views (six hours before ``--as-of`` floored to the
hour, or the whole archive with ``--full``) and publishes them to the keyed
tables under ``--serving`` and the partitioned copy.  ``compact`` writes a
keyed table's current rows to a new location.  Run them with spark-submit on
a cluster, where the session's settings come from the submission.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickflow import schemas
from clickflow.plans import batch_layer
from clickflow.sinks import keyed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickflow")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("batch", help="recompute and publish the batch views")
    b.add_argument("--archive", required=True)
    b.add_argument("--serving", required=True)
    b.add_argument("--copy")
    b.add_argument("--as-of", dest="as_of")
    b.add_argument("--full", action="store_true", help="no lookback: the whole archive")
    c = sub.add_parser("compact", help="write a keyed table's current rows to a new location")
    c.add_argument("--table", required=True)
    c.add_argument("--to", required=True)
    c.add_argument("--key", default=",".join(schemas.SERVING_KEY))
    c.add_argument("--visitors", action="store_true", help="the table holds unique visitors")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"clickflow-{args.command}").getOrCreate()
    if args.command == "batch":
        if not args.full and not args.as_of:
            raise SystemExit("give --as-of, or --full for a full recompute")
        outputs = batch_layer.BatchOutputs(args.serving, args.copy)
        rows, run_id = batch_layer.run_from_archive(spark, args.archive, outputs, None if args.full else args.as_of)
        print(f"published run {run_id}: {rows.count()} product hours")
    else:
        schema = keyed.VISITORS_TABLE_SCHEMA if args.visitors else keyed.ACTIVITY_TABLE_SCHEMA
        table = keyed.KeyedTable(spark, args.table, args.key.split(","), schema)
        compacted = table.compact_to(args.to)
        print(f"compacted {compacted.current().count()} keys to {args.to}")
    return 0
