"""Batch views over the raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow import tables
from clickflow.functions import weblog
from clickflow.operators import activity, parse, windows


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "weblog_messages")


def parse_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events from every well-formed message; the rest dropped silently."""
    return parse.parse_messages(_messages(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that parsing drops, for auditing."""
    return parse.malformed_messages(_messages(spark, tables_dir))


def visitors_by_product_legacy_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of wire field 5 per product and hour: the legacy
    unique-visitor count, which reads page and visitor swapped."""
    events = parse.parse_messages(_messages(spark, tables_dir), order=weblog.LEGACY_ORDER)
    return activity.visitors_by_product(events)


def late_arrivals_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour bucket, how many events reached the topic after the hour ended."""
    events = parse.parse_messages(_messages(spark, tables_dir), keep=["topic", "partition", "offset", "timestamp"])
    return activity.late_arrivals_by_hour(events)


def sliding_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest action per product over 28 s event-time windows sliding by 4 s."""
    events = parse.parse_messages(_messages(spark, tables_dir), keep=["topic", "partition", "offset", "timestamp"])
    return windows.sliding_latest(events)


# Reference SQL (DuckDB, input tables registered as views by name).

PARSED_MESSAGES_SQL = r"""
WITH decoded AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS line
    FROM weblog_messages WHERE value IS NOT NULL
), fields AS (
    SELECT *, string_split(regexp_replace(regexp_replace(line, '(\r\n|\n|\r)$', ''), '\t+$', ''), chr(9)) AS f
    FROM decoded WHERE line IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", TRY_CAST(f[1] AS BIGINT) AS ts_ms,
       TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS prevPage, f[5] AS field4, f[6] AS field5, f[7] AS product
FROM fields
WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

PARSE_ACTIVITY_SQL = """
SELECT topic, "partition", "offset", ts_ms, timestamp_hour, referrer, action, prevPage,
       field5 AS page, field4 AS visitor, product
FROM (""" + PARSED_MESSAGES_SQL + ")"

MALFORMED_LINES_SQL = """
SELECT m.topic, m."partition", m."offset", try(decode(m.value)) AS line
FROM weblog_messages m ANTI JOIN (""" + PARSED_MESSAGES_SQL + """) p
  ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" = p."offset"
"""

VISITORS_BY_PRODUCT_LEGACY_ORDER_SQL = """
SELECT product, timestamp_hour, count(DISTINCT field5)::BIGINT AS unique_visitors
FROM (""" + PARSED_MESSAGES_SQL + ") GROUP BY product, timestamp_hour"

LATE_ARRIVALS_BY_HOUR_SQL = """
SELECT timestamp_hour, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_ms("timestamp") >= timestamp_hour + 3600000)::BIGINT AS late_events,
       max(epoch_ms("timestamp") - ts_ms)::BIGINT AS max_delay_ms
FROM (""" + PARSED_MESSAGES_SQL + ") GROUP BY timestamp_hour"

SLIDING_LATEST_SQL = """
SELECT window_start, window_start + 28000 AS window_end, product,
       arg_max(action, (ts_ms, "timestamp", topic, "partition", "offset")) AS latest_action,
       count(*)::BIGINT AS events
FROM (
    SELECT *, (ts_ms - ((ts_ms % 4000) + 4000) % 4000) - i * 4000 AS window_start
    FROM (""" + PARSED_MESSAGES_SQL + """), range(7) AS r(i)
) GROUP BY window_start, product
"""
