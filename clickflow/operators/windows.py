"""Event-time windows: sliding latest values and idle-gap generations.

Both operators pre-aggregate into small time buckets first, so the work that
follows runs on summaries whose count per key is bounded by the time span,
not by the number of events: a hot product or hour never lands as one huge
group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import scores

WINDOW_MS = 28_000
SLIDE_MS = 4_000
IDLE_GAP_MS = 120 * 60 * 1000


def _latest_struct(df: DataFrame) -> F.Column:
    # Struct order is field order: event time, then message time, topic,
    # partition and offset break ties; the action rides along last.
    return F.struct(
        F.col("ts_ms"), F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset"), F.col("action")
    )


def sliding_latest(events: DataFrame, window_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                   pre_aggregate: bool = True) -> DataFrame:
    """Latest action and event count per product in every sliding window.

    Windows are ``window_ms`` long and start at every multiple of
    ``slide_ms`` since the epoch (starts may be negative), so an event lies in
    ``window_ms / slide_ms`` windows.  The latest event has the greatest
    ``ts_ms``, then message timestamp, topic, partition and offset.

    With ``pre_aggregate`` the events are first reduced to one row per
    (slide bucket, product), and only those rows are fanned out to their
    windows; a streaming query, which allows one aggregation, uses the direct
    form."""
    if window_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    fan_out = window_ms // slide_ms
    bucket = F.try_subtract(F.col("ts_ms"), F.pmod(F.col("ts_ms"), F.lit(slide_ms)))
    based = events.select("product", bucket.alias("_bucket"), _latest_struct(events).alias("_latest"))
    if pre_aggregate:
        based = based.groupBy("_bucket", "product").agg(
            F.max("_latest").alias("_latest"), F.count(F.lit(1)).alias("_n")
        )
    else:
        based = based.withColumn("_n", F.lit(1).cast("bigint"))
    starts = based.select(
        "product", "_latest", "_n",
        F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("_i"), "_bucket",
    ).select(
        "product", "_latest", "_n",
        F.try_subtract(F.col("_bucket"), F.col("_i") * F.lit(slide_ms)).alias("window_start"),
    )
    agg = starts.where(F.col("window_start").isNotNull()).groupBy("window_start", "product").agg(
        F.max("_latest").alias("_latest"), F.sum("_n").alias("events")
    )
    return agg.select(
        "window_start",
        F.try_add(F.col("window_start"), F.lit(window_ms)).alias("window_end"),
        "product",
        F.col("_latest.action").alias("latest_action"),
        F.col("events").cast("bigint").alias("events"),
    )


def gap_bucket_summaries(events: DataFrame, gap_ms: int = IDLE_GAP_MS, clock: str = "timestamp") -> DataFrame:
    """Per (product, hour) and ``gap_ms``-wide bucket of the ``clock``
    timestamp: first and last clock value, event count and exact-action
    counts.  Summaries of parts of the events add up by ``merge_summaries``."""
    gap_us = gap_ms * 1000
    micros = F.unix_micros(F.col(clock))
    bucket = F.call_function("div", micros - F.pmod(micros, F.lit(gap_us)), F.lit(gap_us))
    return events.groupBy("product", "timestamp_hour", bucket.alias("gap_bucket")).agg(
        F.min(clock).alias("first_seen"), F.max(clock).alias("last_seen"), F.count(F.lit(1)).alias("events"),
        *scores.action_counts(),
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """One summary per (product, hour) and bucket from those of several parts."""
    counters = ["events", "purchase_count", "add_to_cart_count", "page_view_count"]
    return parts.groupBy("product", "timestamp_hour", "gap_bucket").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.sum(c).alias(c) for c in counters])


def generations_from_summaries(summaries: DataFrame, gap_ms: int = IDLE_GAP_MS) -> DataFrame:
    """Generations of each (product, hour) from its bucket summaries.

    No two consecutive events inside one ``gap_ms``-wide bucket can be more
    than ``gap_ms`` apart, so a generation can only end between buckets: a
    bucket starts a new generation when its first event is more than
    ``gap_ms`` after the previous bucket's last.  The ordered window runs
    over at most one row per bucket and key.  ``expired`` is true when a
    generation's last event plus the gap lies before the newest event of all.
    """
    gap_us = gap_ms * 1000
    ordered = Window.partitionBy("product", "timestamp_hour").orderBy("gap_bucket")
    prev_last = F.lag("last_seen").over(ordered)
    starts_new = prev_last.isNull() | ((F.unix_micros(F.col("first_seen")) - F.unix_micros(prev_last)) > F.lit(gap_us))
    numbered = summaries.withColumn("_new", starts_new.cast("int")).withColumn(
        "generation", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    gens = numbered.groupBy("product", "timestamp_hour", "generation").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchase_count").cast("bigint").alias("purchase_count"),
        F.sum("add_to_cart_count").cast("bigint").alias("add_to_cart_count"),
        F.sum("page_view_count").cast("bigint").alias("page_view_count"),
    )
    newest = summaries.select(F.max("last_seen")).scalar()
    expired = (F.unix_micros(F.col("last_seen")) + F.lit(gap_us)) < F.unix_micros(newest)
    return gens.withColumn("expired", F.coalesce(expired, F.lit(False)))


def idle_generations(events: DataFrame, gap_ms: int = IDLE_GAP_MS, clock: str = "timestamp") -> DataFrame:
    """Split each (product, hour)'s events into generations separated by idle
    gaps of more than ``gap_ms`` on the ``clock`` timestamp column; a gap of
    exactly ``gap_ms`` stays in the same generation.  Events are summarised
    per gap-wide bucket first, so a hot key never becomes one large group."""
    summaries = gap_bucket_summaries(events, gap_ms, clock)
    return generations_from_summaries(summaries, gap_ms)
