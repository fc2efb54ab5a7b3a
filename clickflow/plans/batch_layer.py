"""The batch layer: recompute the views from the archive or from log files
and publish them to the keyed serving tables and a partitioned copy.

Each run writes the keyed tables as version (run_id, 0), where run_id is the
time the run started in epoch milliseconds, so versions follow the order in
which runs were written and the last run wins for every key it covers.  A
rerun over the same input writes the same values under a newer version: the
current rows, and the partitioned copy it replaces, stay unchanged.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.functions import timefuncs
from clickflow.operators import activity, filters
from clickflow.sinks import archive as archive_sink
from clickflow.sinks import catalog, keyed
from clickflow.sources import archive as archive_source
from clickflow.streaming import speed_layer

DEFAULT_AS_OF = "2026-03-05T18:30:00+00:00"


def new_run_id() -> int:
    """A run id for a batch run: its start time in epoch milliseconds."""
    return time.time_ns() // 1_000_000

BATCH_COLUMNS = ["product", "timestamp_hour", *schemas.ACTIVITY_COUNTERS, "unique_visitors"]


@dataclass
class BatchOutputs:
    """Where a batch run publishes: the keyed tables' root and the copy.

    With a ``namespace`` the keyed tables are those declared there in the catalog."""

    serving_root: str | None
    view_copy: str | None = None
    namespace: str | None = None

    def table(self, spark: SparkSession, name: str, schema) -> keyed.KeyedTable:
        if self.namespace:
            return catalog.keyed_table(spark, self.namespace, name)
        return keyed.serving_table(spark, self.serving_root, name, schema)


def publish(spark: SparkSession, view: DataFrame, outputs: BatchOutputs, run_id: int, daily: bool = False) -> None:
    """Write the counts and the unique visitors to their keyed tables (one
    version per run) and, if asked, the partitioned copy."""
    view = view.persist()
    try:
        act_schema = keyed.DAILY_ACTIVITY_TABLE_SCHEMA if daily else keyed.ACTIVITY_TABLE_SCHEMA
        vis_schema = keyed.DAILY_VISITORS_TABLE_SCHEMA if daily else keyed.VISITORS_TABLE_SCHEMA
        outputs.table(spark, schemas.BATCH_ACTIVITY, act_schema).upsert(
            view.select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS), run_id=run_id, batch_id=0)
        outputs.table(spark, schemas.BATCH_VISITORS, vis_schema).upsert(
            view.select(*schemas.SERVING_KEY, "unique_visitors"), run_id=run_id, batch_id=0)
        if outputs.view_copy:
            archive_sink.write_partitioned_view(view, outputs.view_copy)
    finally:
        view.unpersist()


def read_published(spark: SparkSession, outputs: BatchOutputs, run_id: int, daily: bool = False) -> DataFrame:
    """The rows one run wrote to the two keyed tables, joined on the key."""
    act_schema = keyed.DAILY_ACTIVITY_TABLE_SCHEMA if daily else keyed.ACTIVITY_TABLE_SCHEMA
    vis_schema = keyed.DAILY_VISITORS_TABLE_SCHEMA if daily else keyed.VISITORS_TABLE_SCHEMA
    act = outputs.table(spark, schemas.BATCH_ACTIVITY, act_schema).history()
    vis = outputs.table(spark, schemas.BATCH_VISITORS, vis_schema).history()
    mine = (F.col("run_id") == F.lit(run_id)) & (F.col("batch_id") == 0)
    joined = act.where(mine).drop("run_id", "batch_id").join(
        vis.where(mine).drop("run_id", "batch_id"), on=schemas.SERVING_KEY, how="full_outer")
    return joined.select(*BATCH_COLUMNS)


def batch_views(events: DataFrame) -> DataFrame:
    """Counts and exact unique visitors per product and bucket, one pass."""
    return activity.activity_and_visitors(events).select(*BATCH_COLUMNS)


def run_from_archive(spark: SparkSession, archive_path: str, outputs: BatchOutputs, as_of=None,
                     lookback_ms: int = timefuncs.LOOKBACK_MS, run_id: int | None = None) -> tuple[DataFrame, int]:
    """One batch run over the archive.  With ``as_of`` it covers buckets from
    six hours before ``as_of`` floored to the hour (later buckets included);
    without it, the whole archive.  Returns the published rows and run id."""
    archive = archive_source.read_archive(spark, archive_path)
    if as_of is not None:
        archive = filters.lookback(archive, filters.floor_to_hour(timefuncs.as_of_ms(as_of)), lookback_ms)
    run_id = new_run_id() if run_id is None else run_id
    publish(spark, batch_views(archive), outputs, run_id)
    return read_published(spark, outputs, run_id), run_id


def batch_layer(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six-hour batch run at ``as_of``, published to keyed tables and a copy."""
    root = workspace.new_folder(spark, "batch-layer")
    outputs = BatchOutputs(f"{root}/serving", f"{root}/view")
    rows, _ = run_from_archive(spark, tables.table_path(tables_dir, "weblog_archive"), outputs, as_of)
    return rows


def batch_full_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch views over the entire archive, replacing every key they cover."""
    root = workspace.new_folder(spark, "batch-full")
    outputs = BatchOutputs(f"{root}/serving", f"{root}/view")
    rows, _ = run_from_archive(spark, tables.table_path(tables_dir, "weblog_archive"), outputs, None)
    return rows


def erase_visitors(spark: SparkSession, archive_path: str, visitors: list[str], cleaned_path: str, outputs: BatchOutputs) -> None:
    """Write the archive without the events of ``visitors`` to ``cleaned_path`` and correct the published hours they were in.

    Only product hours with an erased event are counted again; those without any other event are deleted.
    The old archive stays for its owner to delete once readers have moved to the new one."""
    archive = archive_source.read_archive(spark, archive_path)
    erased = F.coalesce(F.col("visitor").isin(*visitors), F.lit(False))
    archive_sink.write_archive_copy(archive.where(~erased), cleaned_path)
    touched = archive.where(erased).select(*schemas.SERVING_KEY).distinct()
    remaining = archive_source.read_archive(spark, cleaned_path).join(touched, schemas.SERVING_KEY, "left_semi")
    run_id = new_run_id()
    publish(spark, batch_views(remaining), outputs, run_id)
    emptied = touched.join(remaining, schemas.SERVING_KEY, "left_anti")
    for name, schema in ((schemas.BATCH_ACTIVITY, keyed.ACTIVITY_TABLE_SCHEMA), (schemas.BATCH_VISITORS, keyed.VISITORS_TABLE_SCHEMA)):
        outputs.table(spark, name, schema).delete(emptied, run_id, batch_id=1)


def visitor_erasure(spark: SparkSession, tables_dir: str, visitors: tuple[str, ...] = ("v-1", "v-2", "v-3", "v-4", "v-5")) -> DataFrame:
    """The published batch views after some visitors were erased from the archive."""
    root = workspace.new_folder(spark, "visitor-erasure")
    outputs = BatchOutputs(f"{root}/serving")
    archive_path = tables.table_path(tables_dir, "weblog_archive")
    run_from_archive(spark, archive_path, outputs)
    erase_visitors(spark, archive_path, list(visitors), f"{root}/archive", outputs)
    counts = outputs.table(spark, schemas.BATCH_ACTIVITY, keyed.ACTIVITY_TABLE_SCHEMA).present().drop("run_id", "batch_id")
    unique = outputs.table(spark, schemas.BATCH_VISITORS, keyed.VISITORS_TABLE_SCHEMA).present().drop("run_id", "batch_id")
    return counts.join(unique, schemas.SERVING_KEY, "full_outer").select(*BATCH_COLUMNS)


def batch_layer_month_shift(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The literal daily form: rows of the six hours before ``as_of`` (not
    floored), buckets replaced by the UTC date one month later."""
    root = workspace.new_folder(spark, "batch-month-shift")
    outputs = BatchOutputs(f"{root}/serving")
    archive = archive_source.read_archive(spark, tables.table_path(tables_dir, "weblog_archive"))
    shifted = filters.month_shifted(filters.lookback(archive, timefuncs.as_of_ms(as_of)))
    run_id = new_run_id()
    publish(spark, batch_views(shifted), outputs, run_id, daily=True)
    return read_published(spark, outputs, run_id, daily=True)


def parsed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines of the log files as typed events."""
    lines = tables.load(spark, tables_dir, "log_lines")
    return speed_layer.parse_log_lines(lines, keep=["line_id", "file_name", "line_number"])


def batch_layer_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch views computed from log files instead of the archive."""
    root = workspace.new_folder(spark, "batch-files")
    outputs = BatchOutputs(f"{root}/serving")
    run_id = new_run_id()
    publish(spark, batch_views(parsed_log_lines(spark, tables_dir)), outputs, run_id)
    return read_published(spark, outputs, run_id)




# Reference SQL (DuckDB, input tables registered as views by name).

def _views_sql(source: str, bucket: str = "timestamp_hour") -> str:
    return f"""
SELECT product, {bucket} AS timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count,
       count(DISTINCT visitor)::BIGINT AS unique_visitors
FROM {source} GROUP BY product, {bucket}
"""


BATCH_LAYER_SQL = _views_sql(
    "(SELECT * FROM weblog_archive WHERE timestamp_hour >= epoch_ms(TIMESTAMPTZ '2026-03-05 18:00:00+00') - 21600000)"
)

BATCH_FULL_RECOMPUTE_SQL = _views_sql("weblog_archive")

BATCH_LAYER_MONTH_SHIFT_SQL = _views_sql(
    "(SELECT *, CAST(CAST(make_timestamp(timestamp_hour * 1000) AS DATE) + INTERVAL 1 MONTH AS DATE) AS shifted"
    " FROM weblog_archive WHERE timestamp_hour >= epoch_ms(TIMESTAMPTZ '2026-03-05 18:30:00+00') - 21600000)",
    "shifted",
)

BATCH_LAYER_FROM_FILES_SQL = _views_sql(
    r"""(SELECT f[3] AS action, f[5] AS visitor, f[7] AS product,
        TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour
     FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM log_lines)
     WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)"""
)

VISITOR_ERASURE_SQL = """
SELECT product, timestamp_hour, count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count,
       count(DISTINCT visitor)::BIGINT AS unique_visitors
FROM weblog_archive WHERE visitor NOT IN ('v-1', 'v-2', 'v-3', 'v-4', 'v-5') GROUP BY ALL
"""
