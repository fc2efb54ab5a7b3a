"""Action flags and the two integer ratios of the clickstream views."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The three counted actions, matched exactly (case and spaces matter).
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"


def action_counts(action: Column | None = None) -> list[Column]:
    """The three exact-action counters as aggregate expressions (bigint).

    Rows with any other action, or a null one, count nowhere but still make
    their group exist, so a group of only other actions gives three zeros."""
    action = F.col("action") if action is None else action
    return [
        F.count_if(action == F.lit(PURCHASE)).alias("purchase_count"),
        F.count_if(action == F.lit(ADD_TO_CART)).alias("add_to_cart_count"),
        F.count_if(action == F.lit(PAGE_VIEW)).alias("page_view_count"),
    ]


def guarded_div(numerator: Column, denominator: Column) -> Column:
    """Integer division rounding toward zero, 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("div", numerator.cast("bigint"), denominator.cast("bigint"))
    )


def cart_score(add_to_cart: Column, page_views: Column) -> Column:
    """Add-to-carts per page view in integer arithmetic, 0 without views."""
    return guarded_div(add_to_cart, page_views)


def under_exposed(page_views: Column, purchases: Column) -> Column:
    """Page views per purchase in integer arithmetic, 0 without purchases."""
    return guarded_div(page_views, purchases)


def register_sql_functions(spark: SparkSession) -> None:
    """Make the two scores callable from SQL as temporary SQL functions.

    SQL functions are inlined by the analyzer, so unlike a Python UDF they
    stay inside generated code."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION cart_score(add_to_cart BIGINT, page_views BIGINT) "
        "RETURNS BIGINT RETURN CASE WHEN page_views = 0 THEN 0 ELSE add_to_cart DIV page_views END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION under_exposed(page_views BIGINT, purchases BIGINT) "
        "RETURNS BIGINT RETURN CASE WHEN purchases = 0 THEN 0 ELSE page_views DIV purchases END"
    )
