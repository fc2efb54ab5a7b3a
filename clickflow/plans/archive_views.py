"""Batch views over the event archive.

Each job reads ``weblog_archive`` from ``tables_dir`` and recomputes a view
over all stored rows; repeated rows count again unless a view de-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import tables
from clickflow.functions import scores, timefuncs
from clickflow.operators import activity, filters, ranking
from clickflow.sources import archive as archive_source

# The time the lookback checks use when none is given.
DEFAULT_AS_OF = "2026-03-05T18:30:00+00:00"


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.read_archive(spark, tables.table_path(tables_dir, "weblog_archive"))


def activity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-action counts per product and hour over the whole archive."""
    return activity.activity_by_product(_archive(spark, tables_dir))


def visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors per product and hour over the whole archive."""
    return activity.visitors_by_product(_archive(spark, tables_dir))


def approx_visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per product and hour (exact for small
    groups, about 1.6 % standard error for large ones)."""
    return activity.approx_visitors_by_product(_archive(spark, tables_dir))


def hits_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per visitor within each product and hour."""
    return activity.hits_per_visitor(_archive(spark, tables_dir))


def distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product, hour, visitor) triples of the archive."""
    return activity.distinct_visits(_archive(spark, tables_dir))


def cart_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-carts per page view, integer division, per product and hour."""
    return activity.cart_scores(_archive(spark, tables_dir))


def rank_by_cart_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product hour ranked by cart score, ties by product then hour."""
    return ranking.rank_by_score(activity.cart_scores(_archive(spark, tables_dir)))


def top_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best product hours by cart score."""
    return ranking.top_by_score(activity.cart_scores(_archive(spark, tables_dir)), k)


def threshold_filter(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Product hours with more than ``threshold`` page views."""
    return filters.above_threshold(activity.activity_by_product(_archive(spark, tables_dir)), "page_view_count", threshold)


def lookback_filter(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archive rows whose bucket started at most six hours before ``as_of``."""
    return filters.lookback(_archive(spark, tables_dir), timefuncs.as_of_ms(as_of))


def resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per topic and partition, from the archive."""
    return activity.resume_offsets(_archive(spark, tables_dir))


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with its declared schema and numeric offsets."""
    return archive_source.numeric_offsets(_archive(spark, tables_dir))


def preview_sink(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A preview of at most ``n`` stored archive rows, columns unchanged.

    ``limit`` stops scanning once enough rows are found, so the preview costs
    one small task, not a full scan."""
    return _archive(spark, tables_dir).limit(n)


def conversion_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per page view for each product and UTC day."""
    return activity.conversion_by_day(activity.activity_by_product(_archive(spark, tables_dir)))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive events whose product is not exactly a line of the product
    master list, counted per product and hour: master-data drift.

    An anti join on the master list; the planner broadcasts the list when its
    statistics show it is small and falls back to a shuffle join otherwise."""
    products = tables.load(spark, tables_dir, "product_list").select(F.col("line").alias("product")).distinct()
    orphans = _archive(spark, tables_dir).join(products, on="product", how="left_anti")
    return orphans.groupBy("product", "timestamp_hour").agg(F.count(F.lit(1)).alias("events"))


def referrer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-action counts per referrer and hour, with ``known`` telling
    whether the referrer is a line of the referrer master list."""
    referrers = tables.load(spark, tables_dir, "referrer_list").select(
        F.col("line").alias("referrer"), F.lit(True).alias("known")).distinct()
    counts = _archive(spark, tables_dir).groupBy("referrer", "timestamp_hour").agg(*scores.action_counts())
    joined = counts.join(referrers, on="referrer", how="left")
    return joined.select("referrer", "timestamp_hour", *[c for c in counts.columns if c.endswith("_count")],
                         F.coalesce(F.col("known"), F.lit(False)).alias("known"))


# Reference SQL (DuckDB, over the input tables registered as views by name)
# stating what each view returns; the tests compare the jobs with it.

ACTIVITY_BY_PRODUCT_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
FROM weblog_archive GROUP BY product, timestamp_hour
"""

VISITORS_BY_PRODUCT_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor)::BIGINT AS unique_visitors
FROM weblog_archive GROUP BY product, timestamp_hour
"""

HITS_PER_VISITOR_SQL = """
SELECT product, timestamp_hour, visitor, count(*)::BIGINT AS hits
FROM weblog_archive GROUP BY product, timestamp_hour, visitor
"""

DISTINCT_VISITS_SQL = """
SELECT DISTINCT product, timestamp_hour, visitor FROM weblog_archive
"""

CART_SCORE_SQL = """
SELECT product, timestamp_hour, add_to_cart_count, page_view_count,
       CASE WHEN page_view_count = 0 THEN 0 ELSE add_to_cart_count // page_view_count END::BIGINT AS score
FROM (""" + ACTIVITY_BY_PRODUCT_SQL + """)
"""

RANK_BY_CART_SCORE_SQL = """
SELECT product, timestamp_hour, score,
       row_number() OVER (ORDER BY score DESC, product ASC, timestamp_hour ASC)::BIGINT AS rank
FROM (""" + CART_SCORE_SQL + """)
"""

TOP_PRODUCTS_SQL = "SELECT * FROM (" + RANK_BY_CART_SCORE_SQL + ") WHERE rank <= 5"

THRESHOLD_FILTER_SQL = "SELECT * FROM (" + ACTIVITY_BY_PRODUCT_SQL + ") WHERE page_view_count > 2"

LOOKBACK_FILTER_SQL = """
SELECT * FROM weblog_archive
WHERE timestamp_hour >= epoch_ms(TIMESTAMPTZ '2026-03-05 18:30:00+00') - 21600000
"""

RESUME_OFFSETS_SQL = """
SELECT topic, "partition", max(TRY_CAST(UntilOffset AS BIGINT)) AS next_offset
FROM weblog_archive
WHERE regexp_full_match(UntilOffset, '[+-]?[0-9]+') AND TRY_CAST(UntilOffset AS BIGINT) IS NOT NULL
GROUP BY topic, "partition"
"""

ARCHIVE_SCAN_SQL = """
SELECT timestamp_hour, referrer, action, prevPage, page, visitor, product, topic, "partition",
       CASE WHEN regexp_full_match(FromOffset, '[+-]?[0-9]+') THEN TRY_CAST(FromOffset AS BIGINT) END AS FromOffset,
       CASE WHEN regexp_full_match(UntilOffset, '[+-]?[0-9]+') THEN TRY_CAST(UntilOffset AS BIGINT) END AS UntilOffset
FROM weblog_archive
"""

CONVERSION_BY_PRODUCT_SQL = """
SELECT product, day, purchase_count, page_view_count,
       CASE WHEN page_view_count = 0 THEN 0 ELSE purchase_count / page_view_count END::DOUBLE AS conversion
FROM (
    SELECT product, CASE WHEN timestamp_hour BETWEEN -62135596800000 AND 253402300799999
                         THEN CAST(make_timestamp(timestamp_hour * 1000) AS DATE) END AS day,
           count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
           count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
    FROM weblog_archive GROUP BY ALL
)
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product, timestamp_hour, count(*)::BIGINT AS events
FROM weblog_archive a
WHERE NOT EXISTS (SELECT 1 FROM product_list p WHERE p.line = a.product)
GROUP BY product, timestamp_hour
"""

REFERRER_ACTIVITY_SQL = """
SELECT referrer, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count,
       referrer IN (SELECT line FROM referrer_list) AS known
FROM weblog_archive GROUP BY referrer, timestamp_hour
"""
