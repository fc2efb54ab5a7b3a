"""Views of what visitors did: sessions, credited purchases, related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow import tables
from clickflow.functions import timefuncs
from clickflow.operators import forecast, journeys, parse, related, visits
from clickflow.plans.stream_views import PARSED_SQL


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_messages(tables.load(spark, tables_dir, "weblog_messages"))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's sessions, ended by 30 idle minutes."""
    return visits.sessions(_events(spark, tables_dir))


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase and the outside referrer that last brought its visitor."""
    return visits.purchase_attribution(_events(spark, tables_dir), tables.load(spark, tables_dir, "referrer_list"))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products whose visitors overlap most with each product's own."""
    return related.related_products(tables.load(spark, tables_dir, "weblog_archive"))


def visitor_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that each visitor has not seen yet and that best match those seen."""
    return related.recommendations(tables.load(spark, tables_dir, "weblog_archive"))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the visitors who viewed it, then put it in the cart, then bought it."""
    return journeys.purchase_funnel(_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors of each first day come back on each later day, by the archive and the topic."""
    return journeys.visitor_retention(tables.load(spark, tables_dir, "weblog_archive"), _events(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, cut="2026-03-15T00:00:00+00:00") -> DataFrame:
    """Expected page views and purchases of every product in each of the 24 hours from ``cut`` on."""
    return forecast.demand_forecast(_events(spark, tables_dir), timefuncs.as_of_ms(cut))


# Reference SQL (DuckDB, input tables registered as views by name).

VISITOR_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, CASE WHEN ts_ms::HUGEINT - lag(ts_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
    FROM """ + PARSED_SQL + """ WINDOW w AS (PARTITION BY visitor ORDER BY ts_ms, topic, "partition", "offset")
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY visitor ORDER BY ts_ms, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT visitor, min(ts_ms) AS session_start, max(ts_ms) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count,
       first(referrer ORDER BY ts_ms, topic, "partition", "offset") AS referrer,
       first(page ORDER BY ts_ms, topic, "partition", "offset") AS entry_page,
       last(page ORDER BY ts_ms, topic, "partition", "offset") AS exit_page
FROM numbered GROUP BY visitor, session
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (
    SELECT *, CASE WHEN referrer NOT IN ('Internal', 'Direct') AND referrer IN (SELECT line FROM referrer_list)
                   THEN {'referrer': referrer, 'ts_ms': ts_ms} END AS visit
    FROM """ + PARSED_SQL + """
), carried AS (
    SELECT *, last_value(visit IGNORE NULLS) OVER (PARTITION BY visitor ORDER BY ts_ms, topic, "partition", "offset"
                                                   ROWS UNBOUNDED PRECEDING) AS credit
    FROM e
)
SELECT topic, "partition", "offset", ts_ms, visitor, product, credit.referrer AS credited_referrer, credit.ts_ms AS credited_ts_ms
FROM carried WHERE action = 'purchase'
"""

RELATED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT product, visitor FROM weblog_archive),
n AS (SELECT product, count(*) AS visitors FROM v GROUP BY product),
pairs AS (
    SELECT a.product, b.product AS related_product, count(*) AS shared_visitors
    FROM v a JOIN v b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL
), scored AS (
    SELECT p.*, shared_visitors / (a.visitors + b.visitors - shared_visitors) AS similarity
    FROM pairs p JOIN n a ON a.product = p.product JOIN n b ON b.product = p.related_product
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, related_product)::INTEGER AS rank,
       related_product, shared_visitors, similarity
FROM scored QUALIFY rank <= 10
"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT *, {'ts': ts_ms, 'topic': topic, 'p': "partition", 'o': "offset"} AS place FROM """ + PARSED_SQL + """),
viewed AS (SELECT visitor, product, min(place) AS place FROM e WHERE action = 'page_view' GROUP BY ALL),
carted AS (
    SELECT e.visitor, e.product, min(e.place) AS place FROM e JOIN viewed v USING (visitor, product)
    WHERE action = 'add_to_cart' AND e.place > v.place GROUP BY ALL
), bought AS (
    SELECT DISTINCT e.visitor, e.product FROM e JOIN carted c USING (visitor, product) WHERE action = 'purchase' AND e.place > c.place
)
SELECT product, (SELECT count(*) FROM viewed v WHERE v.product = p.product)::BIGINT AS viewed,
       (SELECT count(*) FROM carted c WHERE c.product = p.product)::BIGINT AS carted,
       (SELECT count(*) FROM bought b WHERE b.product = p.product)::BIGINT AS purchased
FROM (SELECT DISTINCT product FROM e) p
"""

VISITOR_RETENTION_SQL = """
WITH days AS (
    SELECT DISTINCT visitor, CAST(make_timestamp(timestamp_hour * 1000) AS DATE) AS day
    FROM (SELECT visitor, timestamp_hour FROM weblog_archive UNION ALL SELECT visitor, timestamp_hour FROM """ + PARSED_SQL + """)
    WHERE timestamp_hour BETWEEN -62135596800000 AND 253402300799999
), firsts AS (SELECT visitor, min(day) AS cohort_day FROM days GROUP BY visitor),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM firsts GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_after, count(*)::BIGINT AS visitors, cohort_size::BIGINT AS cohort_size,
       count(*) / cohort_size AS retention
FROM days JOIN firsts USING (visitor) JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

VISITOR_RECOMMENDATIONS_SQL = """
WITH v AS (SELECT DISTINCT product, visitor FROM weblog_archive),
n AS (SELECT product, count(*) AS visitors FROM v GROUP BY product),
shared AS (
    SELECT a.product AS seen, b.product, count(*) AS visitors FROM v a JOIN v b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL
), matches AS (
    SELECT seen, s.product, 1000000 * s.visitors // (a.visitors + b.visitors - s.visitors) AS match
    FROM shared s JOIN n a ON a.product = seen JOIN n b ON b.product = s.product
), scores AS (SELECT visitor, m.product, sum(match)::BIGINT AS score FROM v JOIN matches m ON m.seen = v.product GROUP BY ALL)
SELECT visitor, row_number() OVER (PARTITION BY visitor ORDER BY score DESC, product)::INTEGER AS rank, product, score
FROM scores ANTI JOIN v USING (visitor, product) WHERE score > 0 QUALIFY rank <= 10
"""
