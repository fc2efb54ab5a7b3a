"""How far visitors get on the way to a purchase, and whether they come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import scores, timefuncs

_ORDER = ("ts_ms", "topic", "partition", "offset")
# The first and last millisecond of the years 1 to 9999.
_DATES_MS = (-62135596800000, 253402300799999)


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per product, the visitors who viewed it, those of them who then put it
    in the cart, and those of these who then bought it.

    A visitor's first view and first and last other steps settle nearly every case, and
    they are found with partial sums, however often one visitor returns.  Only where
    the cart was filled both before the first view and after the last purchase are
    the single events looked up."""
    at = F.struct(*_ORDER)

    def step(action: str) -> Column:
        return F.when(F.col("action") == action, at)

    pairs = events.groupBy("visitor", "product").agg(
        F.min(step(scores.PAGE_VIEW)).alias("view"), F.min(step(scores.ADD_TO_CART)).alias("first_add"),
        F.max(step(scores.ADD_TO_CART)).alias("last_add"), F.max(step(scores.PURCHASE)).alias("buy"))
    known_add = F.when(F.col("first_add") > F.col("view"), F.col("first_add")).otherwise(F.col("last_add"))
    carted = F.col("last_add") > F.col("view")
    totals = pairs.groupBy("product").agg(
        F.count("view").alias("viewed"), F.count_if(carted).alias("carted"), F.count_if(carted & (F.col("buy") > known_add)).alias("bought"))

    unsettled = pairs.where("first_add < view AND view < buy AND buy < last_add").select("visitor", "product", "view", "buy")
    adds = events.where(F.col("action") == scores.ADD_TO_CART).select("visitor", "product", at.alias("add"))
    between = (adds.join(unsettled, ["visitor", "product"]).where("add > view AND add < buy").select("visitor", "product").distinct()
               .groupBy("product").agg(F.count(F.lit(1)).alias("more")))
    return totals.join(between, "product", "left").select(
        "product", "viewed", "carted", (F.col("bought") + F.coalesce("more", F.lit(0))).alias("purchased"))


def visitor_retention(*events: DataFrame) -> DataFrame:
    """For the visitors who first came on one day, how many were active again so many days later.

    Takes any number of tables with ``visitor`` and ``timestamp_hour``.  Each visitor and day counts once, so what is
    put in order per visitor is never longer than the calendar."""
    visits = None
    for table in events:
        dated = table.where(F.col("timestamp_hour").between(*_DATES_MS)).select(
            "visitor", timefuncs.epoch_ms_to_utc_date(F.col("timestamp_hour")).alias("day"))
        visits = dated if visits is None else visits.unionByName(dated)
    cohorts = visits.distinct().withColumn("cohort_day", F.min("day").over(Window.partitionBy("visitor")))
    counts = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))
