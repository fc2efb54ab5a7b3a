"""What visitors did in order: sessions, and the referrer that brought a buyer.

Both need a visitor's events in order of time.  To keep one very busy visitor
out of a single task, events are first handled within short spans of time,
each on its own; only one small row per visitor and span is put in order over
the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import scores, weblog

SESSION_GAP_MS = 30 * 60 * 1000
# Referrers that name no outside source.
OWN_REFERRERS = ("Internal", "Direct")
_ORDER = ("ts_ms", "topic", "partition", "offset")


def _span(ts_ms: Column, width_ms: int) -> Column:
    """The number of the ``width_ms`` long span that holds a time, also before
    the epoch and at the ends of the 64-bit range."""
    whole = F.call_function("div", ts_ms, F.lit(width_ms))
    return F.when(ts_ms % width_ms < 0, whole - 1).otherwise(whole)


def sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per visitor and session; more than ``gap_ms`` without an event
    ends a session.

    Two events in a row within one span of ``gap_ms`` always share a session, so each
    (visitor, span) is summed up first, with partial sums before the shuffle,
    and sessions are merged from these parts."""
    first = F.min(F.struct(*_ORDER, "referrer", "page"))
    last = F.max(F.struct(*_ORDER, "page"))
    parts = events.groupBy("visitor", _span(F.col("ts_ms"), gap_ms).alias("_span")).agg(
        first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("events"), *scores.action_counts())
    ordered = Window.partitionBy("visitor").orderBy("_span")
    # The subtraction is null only for times too far apart for 64 bits.
    idle = F.try_subtract(F.col("_first.ts_ms"), F.lag("_last.ts_ms").over(ordered))
    numbered = parts.withColumn("_new", F.coalesce(idle > gap_ms, F.lit(True)).cast("long")).withColumn(
        "_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("visitor", "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.sum(c).alias(c) for c in ("events", "purchase_count", "add_to_cart_count", "page_view_count")])
    return merged.select(
        "visitor", F.col("_first.ts_ms").alias("session_start"), F.col("_last.ts_ms").alias("session_end"),
        "events", "purchase_count", "add_to_cart_count", "page_view_count",
        F.col("_first.referrer").alias("referrer"), F.col("_first.page").alias("entry_page"), F.col("_last.page").alias("exit_page"))


def purchase_attribution(events: DataFrame, referrers: DataFrame) -> DataFrame:
    """Every purchase with the referrer and time of its visitor's last visit
    from outside, up to and including the purchase itself.

    ``referrers`` lists the known sources in ``line``; those that name the
    site itself never count.  Within one hour the last visit is carried forward event by
    event, from earlier hours as one row per visitor and hour."""
    outside = referrers.where(~F.col("line").isin(*OWN_REFERRERS)).select(F.col("line").alias("referrer"), F.lit(True).alias("_outside")).distinct()
    visit = F.when(F.col("_outside"), F.struct(*_ORDER, "referrer"))
    marked = (events.join(outside, "referrer", "left").withColumn("_visit", visit)
              .where((F.col("action") == scores.PURCHASE) | F.col("_outside"))
              .select(*_ORDER, "action", "visitor", "product", "_visit", _span(F.col("ts_ms"), weblog.HOUR_MS).alias("_span")))
    hours = marked.groupBy("visitor", "_span").agg(F.max("_visit").alias("_hour_last"))
    earlier = Window.partitionBy("visitor").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("visitor", "_span", F.last("_hour_last", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("visitor", "_span").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    carried = marked.withColumn("_within", F.last("_visit", ignorenulls=True).over(so_far)).where(F.col("action") == scores.PURCHASE)
    credited = F.coalesce("_within", "_before")
    return carried.join(before, ["visitor", "_span"]).select(
        "topic", "partition", "offset", "ts_ms", "visitor", "product",
        credited["referrer"].alias("credited_referrer"), credited["ts_ms"].alias("credited_ts_ms"))
