"""Expected demand per product and hour of the coming day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import scores, weblog

DAY_MS = 24 * weblog.HOUR_MS


def demand_forecast(events: DataFrame, cut_ms: int, days: int = 7) -> DataFrame:
    """Page views and purchases of every known product in each of the 24 hours from ``cut_ms`` on.

    A single product has too few events an hour for a pattern of its own.  So its mean of the last ``days`` days
    is spread over the day as the events of all products were.  Events from ``cut_ms`` on are not used; products
    without a recent event get zeros."""
    hour = F.when(F.col("ts_ms") >= cut_ms - days * DAY_MS, F.call_function("div", F.pmod(F.col("ts_ms") - cut_ms % DAY_MS, F.lit(DAY_MS)), F.lit(weblog.HOUR_MS)))
    hourly = events.where(F.col("ts_ms") < cut_ms).groupBy("product", hour.alias("hour")).agg(*scores.action_counts())
    recent = F.col("hour").isNotNull()

    def total(counter: str) -> Column:
        return F.coalesce(F.sum(F.when(recent, F.col(counter))), F.lit(0))

    counters = {"views": "page_view_count", "purchases": "purchase_count"}
    means = hourly.groupBy("product").agg(*((total(c) / days).alias(n) for n, c in counters.items()))
    # Not filtered, so that both sums share one pass over the events; older events have no hour and meet no row below.
    sums = hourly.groupBy("hour").agg(*(F.sum(c).alias(f"{n}_then") for n, c in counters.items()))
    # 25 rows at most, whatever the number of events.
    day = Window.partitionBy(recent)
    share = sums.select("*", *(F.sum(f"{n}_then").over(day).alias(f"{n}_all") for n in counters))
    hours = means.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))))
    expected = {n: F.coalesce(F.col(n) * F.try_divide(f"{n}_then", f"{n}_all"), F.lit(0.0)) for n in counters}
    return hours.join(F.broadcast(share), "hour", "left").select(
        "product", (F.col("hour") * weblog.HOUR_MS + cut_ms).alias("timestamp_hour"),
        expected["views"].alias("expected_page_views"), expected["purchases"].alias("expected_purchases"))
