"""The batch views in SQL over named temporary views.

These are the same aggregates as in ``activity``, written as SQL text over a
temp view, for callers who work in SQL.  The scores are SQL functions (see
``functions.scores.register_sql_functions``), so the plans stay native.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.functions import scores

ACTIVITY_SQL = """
SELECT product, timestamp_hour,
       count_if(action = 'purchase') AS purchase_count,
       count_if(action = 'add_to_cart') AS add_to_cart_count,
       count_if(action = 'page_view') AS page_view_count
FROM {view} GROUP BY product, timestamp_hour
"""

VISITORS_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM {view} GROUP BY product, timestamp_hour
"""

SCORE_SQL = """
SELECT product, timestamp_hour, cart_score(add_to_cart_count, page_view_count) AS score
FROM {view} ORDER BY score DESC, product, timestamp_hour
"""


def run_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name ``df`` as a temp view and run ``sql`` (with ``{view}``) over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql.format(view=view))


def activity_sql(spark: SparkSession, events: DataFrame, view: str = "activity") -> DataFrame:
    return run_over_view(spark, events, view, ACTIVITY_SQL)


def visitors_sql(spark: SparkSession, events: DataFrame, view: str = "activity") -> DataFrame:
    return run_over_view(spark, events, view, VISITORS_SQL)


def scores_sql(spark: SparkSession, counts: DataFrame, view: str = "act") -> DataFrame:
    scores.register_sql_functions(spark)
    return run_over_view(spark, counts, view, SCORE_SQL)
