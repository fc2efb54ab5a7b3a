"""Aggregations of activity events per product and hour bucket.

Every aggregate here is declarative, so Spark plans a partial aggregation
before the shuffle: a hot product contributes one row per task and key to the
exchange, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import scores, timefuncs, weblog

KEY = ["product", "timestamp_hour"]

# Size of the visitor sketches: 2^12 buckets, about 1.6 % standard error
# once a group is large.  Smaller groups are kept as exact hash lists, so
# their estimates are exact, and their sketches stay small in memory and in
# streaming state.
SKETCH_LG_K = 12


def activity_by_product(events: DataFrame) -> DataFrame:
    """Purchases, add-to-carts and page views per product and hour; works on
    batch and streaming DataFrames (as running totals on a stream)."""
    return events.groupBy(*KEY).agg(*scores.action_counts())


def visitors_by_product(events: DataFrame) -> DataFrame:
    """Exact distinct visitors per product and hour.

    Spark first de-duplicates (product, hour, visitor), shuffling on all
    three, so one hot product spreads over many tasks."""
    return events.groupBy(*KEY).agg(F.count_distinct("visitor").alias("unique_visitors"))


def activity_and_visitors(events: DataFrame) -> DataFrame:
    """Counts and exact unique visitors in one aggregate.

    Visitors are de-duplicated per (product, hour, visitor) first with the
    action counts summed alongside, so both results come from one pass and
    the distinct count needs no Expand of the input."""
    per_visitor = events.groupBy(*KEY, "visitor").agg(*scores.action_counts())
    return per_visitor.groupBy(*KEY).agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("add_to_cart_count").alias("add_to_cart_count"),
        F.sum("page_view_count").alias("page_view_count"),
        F.count("visitor").alias("unique_visitors"),
    )


def approx_visitors_by_product(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct visitors per product and hour (HyperLogLog sketch).

    The sketch merges map-side and serves as streaming state where exact
    visitor sets cannot be kept.  Sketches skip empty strings, so each
    visitor is prefixed first: the empty visitor still counts as a value."""
    visitor = F.concat(F.lit("v:"), F.col("visitor"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(visitor, lg_k))
    return events.groupBy(*KEY).agg(
        F.greatest(estimate, F.lit(1)).cast("bigint").alias("approx_unique_visitors")
    )


def hits_per_visitor(events: DataFrame) -> DataFrame:
    """Events per visitor within each product and hour."""
    return events.groupBy(*KEY, "visitor").agg(F.count(F.lit(1)).alias("hits"))


def distinct_visits(events: DataFrame) -> DataFrame:
    """The distinct (product, hour, visitor) triples."""
    return events.select(*KEY, "visitor").distinct()


def cart_scores(events: DataFrame) -> DataFrame:
    """Add-to-carts, page views and their integer ratio per product and hour."""
    counts = activity_by_product(events)
    return counts.select(
        *KEY, "add_to_cart_count", "page_view_count",
        scores.cart_score(F.col("add_to_cart_count"), F.col("page_view_count")).alias("score"),
    )


def under_exposed(totals: DataFrame) -> DataFrame:
    """Page views per purchase over running totals, 0 without purchases."""
    return totals.select(
        *KEY, "purchase_count", "page_view_count",
        scores.under_exposed(F.col("page_view_count"), F.col("purchase_count")).alias("under_exposed"),
    )


def resume_offsets(archive: DataFrame, offset_col: str = "UntilOffset") -> DataFrame:
    """Next offset to read per topic and partition: the largest exclusive end
    offset in the archive, compared as a number.

    Offsets stored as text are read as decimal integers; rows whose offset is
    not one are ignored, and a partition with only such rows gets no row."""
    offset = archive[offset_col]
    numeric = weblog.to_long(offset) if dict(archive.dtypes)[offset_col] == "string" else offset
    return (
        archive.select("topic", "partition", numeric.alias("_until"))
        .where(F.col("_until").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max("_until").alias("next_offset"))
    )


def conversion_by_day(hourly: DataFrame) -> DataFrame:
    """Purchases per page view for each product and UTC day, from hourly
    counts; 0 without page views."""
    day = timefuncs.epoch_ms_to_utc_date(F.col("timestamp_hour"))
    known = day.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))
    daily = hourly.groupBy("product", F.when(known, day).alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("purchase_count", "page_view_count")])
    ratio = F.when(F.col("page_view_count") == 0, F.lit(0.0)).otherwise(F.col("purchase_count") / F.col("page_view_count"))
    return daily.withColumn("conversion", ratio)


def start_positions(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """Where a fresh stream starts in every topic partition that has messages.

    ``start_offset`` is where archiving stopped, kept between the earliest
    offset and the latest (one past the last message).  ``backlog`` counts the messages from there on, ``lost`` the
    offsets that the topic dropped before they were archived."""
    archived = resume_offsets(archive).withColumnRenamed("next_offset", "archived_until")
    # Every message at or after the start is one at or after the archive's end, so one pass finds both.
    waiting = F.col("archived_until").isNull() | (F.col("offset") >= F.col("archived_until"))
    found = (
        messages.select("topic", "partition", "offset").join(F.broadcast(archived), ["topic", "partition"], "left")
        .groupBy("topic", "partition", "archived_until")
        .agg(F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("latest_offset"), F.count_if(waiting).alias("backlog"))
    )
    start = F.coalesce(F.greatest(F.least("archived_until", "latest_offset"), "earliest_offset"), "earliest_offset")
    lost = F.greatest(F.coalesce(F.try_subtract(F.col("earliest_offset"), F.col("archived_until")), F.lit(0)), F.lit(0))
    return found.select("topic", "partition", "earliest_offset", "latest_offset", "archived_until",
                        F.when(F.col("archived_until").isNull(), F.col("earliest_offset")).otherwise(start).alias("start_offset"),
                        "backlog", lost.cast("bigint").alias("lost"))


def batch_lag(log: DataFrame, messages: DataFrame, block: int = 64) -> DataFrame:
    """Per micro-batch of a speed layer's ``log``, its number of messages and
    the time from the newest one to the trigger.

    Offset ranges are matched by blocks of ``block`` offsets, an ordinary equi-join that
    spreads a busy partition over all tasks; a wide range has a row per block it covers."""
    log = log.distinct()
    number = F.call_function("div", F.col("offset"), F.lit(block))
    ranges = log.where("from_offset < until_offset").select(
        "batch_id", "topic", "partition", "from_offset", "until_offset",
        F.explode(F.sequence(F.call_function("div", F.col("from_offset"), F.lit(block)), F.call_function("div", F.col("until_offset") - 1, F.lit(block)))).alias("_block"))
    read = messages.select("topic", "partition", "offset", "timestamp", number.alias("_block")).join(ranges, ["topic", "partition", "_block"]).where(
        "offset >= from_offset AND offset < until_offset")
    newest = read.groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("newest_message"))
    micros = F.unix_micros("triggered_at") - F.unix_micros("newest_message")
    return log.groupBy("batch_id").agg(F.min("triggered_at").alias("triggered_at")).join(newest, "batch_id", "left").select(
        "batch_id", "triggered_at", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "newest_message",
        F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000)).alias("lag_ms"))


def late_arrivals_by_hour(events: DataFrame) -> DataFrame:
    """Per hour bucket: events, events that reached the topic after their hour
    had ended, and the largest delay from event time to message time."""
    msg_ms = F.unix_millis(F.col("timestamp"))
    hour_end = F.try_add(F.col("timestamp_hour"), F.lit(weblog.HOUR_MS))
    return events.groupBy("timestamp_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(msg_ms >= hour_end).alias("late_events"),
        F.max(F.try_subtract(msg_ms, F.col("ts_ms"))).alias("max_delay_ms"),
    )
