"""Jobs on files: log-file scans, text and topic sinks, view copies, SQL on
Parquet folders, and the master lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import activity
from clickflow.plans import batch_layer
from clickflow.sinks import archive as archive_sink
from clickflow.sinks import backfill, repair
from clickflow.sinks import topic as topic_sink_mod
from clickflow.sources import archive as archive_source
from clickflow.sources import master


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_source.read_archive(spark, tables.table_path(tables_dir, "weblog_archive"))


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events from the well-formed lines of the log files."""
    return batch_layer.parsed_log_lines(spark, tables_dir).select(
        "line_id", "file_name", "line_number", "ts_ms", "timestamp_hour",
        "referrer", "action", "prevPage", "page", "visitor", "product",
    )


def log_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past log files loaded into an archive, each content once, and read back."""
    root = workspace.new_folder(spark, "log-backfill")
    backfill.load_files(spark, tables.load(spark, tables_dir, "log_lines"), root)
    return backfill.loaded_events(spark, root).drop("load")


def archive_replay_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive written anew without the extra copies that replayed micro-batches left."""
    path = workspace.new_folder(spark, "replay-repair")
    archive_sink.write_archive_copy(repair.without_replayed_copies(_archive(spark, tables_dir)), path)
    return archive_source.read_archive(spark, path)


def master_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and referrer lists as dimension rows, one per stored line."""
    return master.master_rows(tables.load(spark, tables_dir, "product_list"),
                              tables.load(spark, tables_dir, "referrer_list"))


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived events written as web-log text files and read back as lines."""
    folder = workspace.new_folder(spark, "text-sink")
    topic_sink_mod.write_text_files(topic_sink_mod.encode_events(_archive(spark, tables_dir)), folder)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def topic_sink(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Archived events published as messages to ``weblogs-text`` and read
    back (from the topic mirror when no broker is given)."""
    lines = topic_sink_mod.encode_events(_archive(spark, tables_dir))
    if bootstrap_servers:
        topic_sink_mod.publish(lines, "weblogs-text", bootstrap_servers=bootstrap_servers)
        published = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                     .option("subscribe", "weblogs-text").load())
    else:
        mirror = workspace.new_folder(spark, "topic-mirror")
        topic_sink_mod.publish(lines, "weblogs-text", mirror_path=mirror)
        published = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(mirror)
    return published.select("topic", F.expr("make_valid_utf8(cast(value AS string))").alias("line"))


def view_sink_partitioned(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """The hourly counts written partitioned by hour, ``runs`` times; each
    rerun replaces the partitions it writes, so one copy remains."""
    folder = workspace.new_folder(spark, "view-partitioned")
    view = activity.activity_by_product(_archive(spark, tables_dir))
    for _ in range(runs):
        archive_sink.write_partitioned_view(view, folder)
    return spark.read.schema(view.schema).parquet(folder).select(*view.columns)


def view_sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly counts appended once, unpartitioned, to an empty folder."""
    folder = workspace.new_folder(spark, "view-append")
    view = activity.activity_by_product(_archive(spark, tables_dir))
    archive_sink.append_view(view, folder)
    return spark.read.schema(view.schema).parquet(folder)


def sql_on_files(spark: SparkSession, tables_dir: str, threshold: int = 2) -> DataFrame:
    """Busy product hours selected by SQL that names a Parquet folder by path."""
    folder = workspace.new_folder(spark, "hourly-counts")
    activity.activity_by_product(_archive(spark, tables_dir)).write.parquet(folder)
    return archive_source.sql_on_path(spark, folder, f"page_view_count > {int(threshold)}")




# Reference SQL (DuckDB, input tables registered as views by name).

_LOG_FIELDS_SQL = r"""
(SELECT line_id, file_name, line_number, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
 FROM log_lines)
"""

TEXT_SCAN_SQL = """
SELECT line_id, file_name, line_number, TRY_CAST(f[1] AS BIGINT) AS ts_ms,
       TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS prevPage, f[6] AS page, f[5] AS visitor, f[7] AS product
FROM """ + _LOG_FIELDS_SQL + """
WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

MASTER_DATA_SCAN_SQL = """
SELECT 'products' AS list, line_no, line FROM product_list
UNION ALL SELECT 'referrers' AS list, line_no, line FROM referrer_list
"""

_ENCODED_SQL = """
concat_ws(chr(9), coalesce(CAST(timestamp_hour AS VARCHAR), ''), coalesce(referrer, ''), coalesce(action, ''),
          coalesce(prevPage, ''), coalesce(visitor, ''), coalesce(page, ''), coalesce(product, ''))
"""

TEXT_SINK_SQL = "SELECT " + _ENCODED_SQL + " AS line FROM weblog_archive"

TOPIC_SINK_SQL = "SELECT 'weblogs-text' AS topic, " + _ENCODED_SQL + " || chr(10) AS line FROM weblog_archive"

_ACTIVITY_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
FROM weblog_archive GROUP BY product, timestamp_hour
"""

VIEW_SINK_PARTITIONED_SQL = _ACTIVITY_SQL
VIEW_SINK_APPEND_SQL = _ACTIVITY_SQL
SQL_ON_FILES_SQL = "SELECT * FROM (" + _ACTIVITY_SQL + ") WHERE page_view_count > 2"

TEXT_STREAM_SOURCE_SQL = "SELECT file_name, modified_at, line_number, line FROM log_lines"

FILE_SPEED_LAYER_SQL = r"""
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
FROM (SELECT f[3] AS action, f[7] AS product,
             TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour
      FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM log_lines)
      WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
GROUP BY product, timestamp_hour
"""

LOG_BACKFILL_SQL = """
WITH files AS (
    SELECT file_name, min(modified_at) AS modified_at, list((line_number, line) ORDER BY line_number, line) AS content
    FROM log_lines GROUP BY file_name
), taken AS (SELECT file_name FROM files QUALIFY row_number() OVER (PARTITION BY content ORDER BY modified_at, file_name) = 1)
SELECT * FROM (""" + TEXT_SCAN_SQL + """) WHERE file_name IN (SELECT file_name FROM taken)
"""

ARCHIVE_REPLAY_REPAIR_SQL = """
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY topic, "partition", FromOffset, UntilOffset) AS events,
           CASE WHEN regexp_full_match(FromOffset, '[+-]?[0-9]+') AND regexp_full_match(UntilOffset, '[+-]?[0-9]+')
                THEN TRY_CAST(UntilOffset AS HUGEINT) - TRY_CAST(FromOffset AS HUGEINT) END AS span
    FROM weblog_archive
), numbered AS (
    SELECT *, row_number() OVER same AS copy, count(*) OVER same AS copies
    FROM sized WINDOW same AS (PARTITION BY timestamp_hour, referrer, action, prevPage, page, visitor, product, topic, "partition", FromOffset, UntilOffset)
)
SELECT timestamp_hour, referrer, action, prevPage, page, visitor, product, topic, "partition", FromOffset, UntilOffset
FROM numbered
WHERE span IS NULL OR span <= 0 OR events <= span OR copy <= ceil(copies / ceil(events / span))
"""
