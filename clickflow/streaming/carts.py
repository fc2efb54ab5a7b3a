"""What lies in each visitor's cart, kept up to date by a stream.

For each visitor and product the state holds the last purchase and all additions.  Events are compared by their own
order and not by arrival: a late purchase still takes out what was added before it, and a late addition
from before a purchase is not put in.  It is a plain aggregate, so Spark updates all carts of a
micro-batch without a call for each; the state grows with the additions of the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions import scores

_ORDER = ["ts_ms", "topic", "partition", "offset"]
CART_SCHEMA = T.StructType([
    T.StructField("visitor", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("additions", T.LongType()), T.StructField("last_added_ms", T.LongType())])


def open_carts(events: DataFrame) -> DataFrame:
    """After each micro-batch, the new cart row of every visitor and product it concerned: ``additions`` since the last purchase
    and the time of the newest, both null if the product is no longer in the cart."""
    place = F.struct(*_ORDER)
    carts = events.where(F.col("action").isin(scores.ADD_TO_CART, scores.PURCHASE)).groupBy("visitor", "product").agg(
        F.max(F.when(F.col("action") == scores.PURCHASE, place)).alias("bought"),
        F.collect_list(F.when(F.col("action") == scores.ADD_TO_CART, place)).alias("added"))
    left = F.filter("added", lambda a: F.col("bought").isNull() | (a > F.col("bought")))
    return carts.select("visitor", "product", left.alias("left")).select(
        "visitor", "product", F.nullif(F.size("left"), F.lit(0)).cast("bigint").alias("additions"), F.array_max("left.ts_ms").alias("last_added_ms"))
