"""Undo what replayed micro-batches left twice in an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import weblog

MICRO_BATCH = ["topic", "partition", "FromOffset", "UntilOffset"]


def without_replayed_copies(archive: DataFrame) -> DataFrame:
    """The archive without the extra copies of micro-batches that were written several times.

    A micro-batch cannot hold more events than the offsets it read.  If it does, it was written at least as many
    times as its offsets fit into its events, and of equal events that share stays, rounded up.  All other
    micro-batches stay as they are, with events that were really sent twice."""
    columns = archive.columns
    read = F.try_subtract(weblog.to_long(F.col("UntilOffset")), weblog.to_long(F.col("FromOffset")))
    sizes = archive.groupBy(*MICRO_BATCH).agg(F.count(F.lit(1)).alias("_events")).withColumn("_read", read)
    replayed = sizes.where("_read > 0 AND _events > _read").select(*MICRO_BATCH, F.expr("(_events - 1) div _read + 1").alias("_writes"))
    copies = archive.join(replayed, MICRO_BATCH).groupBy(*columns, "_writes").agg(F.count(F.lit(1)).alias("_copies"))
    kept = copies.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), F.expr("(_copies - 1) div _writes + 1")))).select(*columns)
    return archive.join(replayed, MICRO_BATCH, "left_anti").select(*columns).unionByName(kept)
