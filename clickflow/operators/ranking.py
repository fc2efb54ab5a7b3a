"""Orderings of the views: score ranking, top-k and per-product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow import workspace


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Rank every product hour by score, highest first, ties by product (code
    point order) then hour.  ``rank`` is the 1-based position.

    A global order needs a total sort: Spark range-partitions on the sort key
    (sampling the bounds), sorts each range, and the row number is computed as
    a per-partition offset plus a local position, so no single task holds all
    rows."""
    ordered = scored.select("product", "timestamp_hour", "score")
    with_pos = ordered.withColumn(
        "_sort_key", F.struct(-F.col("score"), F.col("product"), F.col("timestamp_hour"))
    )
    return _global_position(with_pos, "_sort_key", "rank").drop("_sort_key")


def _global_position(df: DataFrame, sort_col: str, name: str) -> DataFrame:
    """Attach a 1-based position in ``sort_col`` order without moving all
    rows into one task.

    Rows are range-partitioned and sorted within partitions; the generated id
    then carries the partition number in its upper bits and the row's place
    in the sorted partition in its lower 33 bits.  Per-partition row counts
    (one row per partition) give each partition's starting offset.

    The tagged rows are checkpointed to the session's checkpoint folder
    before they are counted: range bounds come from sampling, so computing
    the rows twice could partition them differently, and a reliable
    checkpoint also survives the loss of an executor."""
    workspace.ensure_context_checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(sort_col)
        .sortWithinPartitions(sort_col)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    ids = tagged.checkpoint(eager=True)
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per Spark partition: bounded by the partition count, so it is
    # always small enough to broadcast.
    return (
        ids.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("bigint"))
        .drop("_id", "_part", "_local", "_start")
    )


def top_by_score(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best product hours by score without ranking everything:
    Spark plans this as a TakeOrderedAndProject, a per-task top-k then a merge."""
    ordered = scored.select("product", "timestamp_hour", "score").orderBy(
        F.desc("score"), F.asc("product"), F.asc("timestamp_hour")
    ).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc("product"), F.asc("timestamp_hour"))
    return ordered.withColumn("rank", F.row_number().over(w).cast("bigint"))


def newest_first(rows: DataFrame) -> DataFrame:
    """Each product's rows ordered by hour, newest first, with ``position``
    1 for the newest.  The window is partitioned by product, so each task
    sorts only its own products' hours."""
    w = Window.partitionBy("product").orderBy(F.desc("timestamp_hour"))
    return rows.withColumn("position", F.row_number().over(w))
