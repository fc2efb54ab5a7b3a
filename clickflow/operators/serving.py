"""Keyed serving-table semantics over a write history, and the joins of the
speed and batch views.

A keyed table is kept as the history of its writes, each row tagged with the
version (run id, micro-batch id) that wrote it.  The current row of a key is
the one from the greatest version: ``max_by`` over a struct, which Spark
aggregates partially before the shuffle, so resolving the table costs one
exchange of at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.schemas import ACTIVITY_COUNTERS, BATCH_ACTIVITY, SERVING_KEY, STREAM_ACTIVITY

VERSION = ["run_id", "batch_id"]


def current_rows(history: DataFrame, key: list[str], values: list[str],
                 version: list[str] = VERSION) -> DataFrame:
    """One row per key with the values written by the greatest version.

    Exact repeats of a write count once; nulls are returned as written.  Two
    different rows for one key and version should not exist; if they do, the
    values break the tie (field by field, a null below any number), so the
    result never depends on how the history is partitioned."""
    ordering = F.struct(*[F.col(c) for c in version + values])
    latest = F.max_by(F.struct(*[F.col(c) for c in values + version]), ordering)
    return history.groupBy(*key).agg(latest.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in values + version])


def current_table(history: DataFrame, target: str, values: list[str] | None = None) -> DataFrame:
    """Current rows of one serving table named in the ``target`` column."""
    values = ACTIVITY_COUNTERS if values is None else values
    return current_rows(history.where(F.col("target") == F.lit(target)), SERVING_KEY, values)


def current_all(history: DataFrame) -> DataFrame:
    """Current rows of every serving table in the history, keyed by target."""
    values = ACTIVITY_COUNTERS + ["unique_visitors"]
    return current_rows(history, ["target"] + SERVING_KEY, values)


def join_full_key(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Pair each (product, hour) current in both views; measures prefixed."""
    s = speed.alias("s")
    b = batch.alias("b")
    joined = s.join(b, on=[F.col("s.product") == F.col("b.product"), F.col("s.timestamp_hour") == F.col("b.timestamp_hour")])
    return joined.select(
        F.col("s.product").alias("product"), F.col("s.timestamp_hour").alias("timestamp_hour"),
        *[F.col(f"s.{c}").alias(f"speed_{c}") for c in ACTIVITY_COUNTERS],
        *[F.col(f"b.{c}").alias(f"batch_{c}") for c in ACTIVITY_COUNTERS],
    )


def join_on_product(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Every speed row paired with every batch row of the same product, whatever
    their hours: the serving check's join on the partition key alone.

    The output is the product of the two sides per product, so a hot product
    dominates it; both sides are shuffled on product and adaptive execution
    splits skewed partitions of the sort-merge join."""
    s = speed.alias("s")
    b = batch.alias("b")
    joined = s.join(b, on=F.col("s.product") == F.col("b.product"))
    cols = ["timestamp_hour"] + ACTIVITY_COUNTERS
    return joined.select(
        F.col("s.product").alias("product"),
        *[F.col(f"s.{c}").alias(f"speed_{c}") for c in cols],
        *[F.col(f"b.{c}").alias(f"batch_{c}") for c in cols],
    )


def merge_views(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per key current in either view, the batch row winning.

    A full outer join on the key; nulls are never filled from the other side."""
    s = speed.select(*SERVING_KEY, *[F.col(c).alias(f"s_{c}") for c in ACTIVITY_COUNTERS]).withColumn("_s", F.lit(True))
    b = batch.select(*SERVING_KEY, *[F.col(c).alias(f"b_{c}") for c in ACTIVITY_COUNTERS]).withColumn("_b", F.lit(True))
    joined = s.join(b, on=SERVING_KEY, how="full_outer")
    has_batch = F.col("_b").isNotNull()
    return joined.select(
        *SERVING_KEY,
        *[F.when(has_batch, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in ACTIVITY_COUNTERS],
        F.when(has_batch, F.lit("batch")).otherwise(F.lit("speed")).alias("source"),
    )


def disagreements(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys current in both views where any counter differs; a null differs
    from any number and equals a null."""
    joined = join_full_key(speed, batch)
    differs = None
    for c in ACTIVITY_COUNTERS:
        d = ~F.col(f"speed_{c}").eqNullSafe(F.col(f"batch_{c}"))
        differs = d if differs is None else differs | d
    return joined.where(differs)


def speed_and_batch(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current speed and batch activity tables from one write history."""
    return current_table(history, STREAM_ACTIVITY), current_table(history, BATCH_ACTIVITY)


def to_key_value(rows: DataFrame, key: list[str] = SERVING_KEY, values: list[str] | None = None) -> DataFrame:
    """Flat rows as (key struct, value struct) pairs, the shape of a keyed write."""
    values = ACTIVITY_COUNTERS if values is None else values
    return rows.select(F.struct(*key).alias("key"), F.struct(*values).alias("value"))


def from_key_value(pairs: DataFrame) -> DataFrame:
    """(key struct, value struct) pairs back to flat rows."""
    return pairs.select("key.*", "value.*")
