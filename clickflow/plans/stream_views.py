"""Streaming jobs over the message topic, run to completion.

Each job streams ``weblog_messages`` (a Parquet mirror of the topic, read
with the file source, or a broker in production) from its earliest offsets,
runs the streaming query over all available input with its own checkpoint,
and returns what its sink holds.  Sinks and checkpoints live in fresh folders
under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import activity, parse, windows
from clickflow.sinks import archive as archive_sink
from clickflow.sinks import keyed
from clickflow.sources import archive as archive_source
from clickflow.sources import topic
from clickflow.streaming import carts, runner, speed_layer, totals


def _messages_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "weblog_messages")


def message_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The topic as a stream from its earliest offsets."""
    return topic.read_topic(spark, mirror_path=_messages_path(tables_dir), **options)


def _to_parquet(spark: SparkSession, stream: DataFrame, label: str) -> DataFrame:
    """Run ``stream`` into a checkpointed Parquet file sink and read it back."""
    root = workspace.new_folder(spark, label)
    writer = stream.writeStream.format("parquet").option("path", f"{root}/out")
    runner.run(writer, f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/out")


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of both topics with its value decoded to text."""
    stream = topic.decoded(message_stream(spark, tables_dir),
                           ["key", "topic", "partition", "offset", "timestamp", "timestampType"])
    return _to_parquet(spark, stream, "topic-source")


def resume_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offsets per topic partition from what the archive holds,
    computed once when the stream starts."""
    archive = archive_source.read_archive(spark, tables.table_path(tables_dir, "weblog_archive"))
    return topic.freeze_starts(spark, activity.resume_offsets(archive))


def topic_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The start position of every topic partition, and what is left to read."""
    archive = archive_source.read_archive(spark, tables.table_path(tables_dir, "weblog_archive"))
    return activity.start_positions(tables.load(spark, tables_dir, "weblog_messages"), archive)


def speed_layer_live_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each micro-batch of the speed layer ran behind its newest message."""
    return activity.batch_lag(tables.load(spark, tables_dir, "speed_batches"), tables.load(spark, tables_dir, "weblog_messages"))


def topic_source_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read from where archiving stopped; partitions the archive
    never saw are read from the earliest offset."""
    stream = topic.with_start_offsets(message_stream(spark, tables_dir), resume_starts(spark, tables_dir))
    return _to_parquet(spark, topic.decoded(stream, ["topic", "partition", "offset", "timestamp"]), "topic-resume")


def topic_source_parallel(spark: SparkSession, tables_dir: str, readers: int = 3) -> DataFrame:
    """The topic read by several concurrent readers and merged."""
    counts = topic.partition_counts(tables.load(spark, tables_dir, "weblog_messages"))
    stream = topic.parallel_readers(spark, readers, counts, mirror_path=_messages_path(tables_dir))
    return _to_parquet(spark, topic.decoded(stream, ["topic", "partition", "offset"]), "topic-parallel")


def union_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics, each its own stream, merged into one stream of lines."""
    streams = [message_stream(spark, tables_dir, topics=[t]) for t in topic.TOPICS]
    merged = topic.union_topics(streams)
    return _to_parquet(spark, topic.decoded(merged, []), "union-streams")


def _events(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return parse.parse_messages(message_stream(spark, tables_dir), keep=keep)


def _run_into_table(spark: SparkSession, aggregate: DataFrame, label: str, output_mode: str = "update",
                    key: list[str] | None = None) -> keyed.KeyedTable:
    root = workspace.new_folder(spark, label)
    key = key or schemas.SERVING_KEY
    table = keyed.KeyedTable(spark, f"{root}/table", key, aggregate.schema)
    runner.finish(totals.start_totals(aggregate, table, f"{root}/checkpoint", 0, output_mode))
    return table


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running totals per product and hour over the whole stream."""
    table = _run_into_table(spark, totals.totals(_events(spark, tables_dir)), "running-totals")
    return table.current().select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS)


def running_totals_unbounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals emitted in full (complete mode) after every micro-batch."""
    table = _run_into_table(spark, totals.totals(_events(spark, tables_dir)), "running-totals-all", "complete")
    return table.current().select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS)


_COUNTS_SCHEMA = "product string, timestamp_hour long, purchase_count long, add_to_cart_count long, page_view_count long, batch_id long"
_EVENTS_SCHEMA = ("topic string, partition int, offset long, FromOffset long, UntilOffset long, timestamp_hour long, referrer string, "
                  "action string, prevPage string, page string, visitor string, product string, batch_id long")


_SUMMARIES_SCHEMA = ("product string, timestamp_hour long, gap_bucket long, first_seen timestamp, last_seen timestamp, events long, "
                     "purchase_count long, add_to_cart_count long, page_view_count long, batch_id long")


def _written_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches of a finished stream wrote; no rows if there was no message."""
    if not workspace.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last of the per-batch snapshots of every key's totals."""
    root = workspace.new_folder(spark, "state-snapshot")
    writer = totals.totals(_events(spark, tables_dir)).writeStream.outputMode("complete").foreachBatch(
        totals.write_latest_snapshot(f"{root}/snapshots")
    )
    runner.run(writer, f"{root}/checkpoint")
    snapshots = _written_batches(spark, f"{root}/snapshots", _COUNTS_SCHEMA)
    last = snapshots.select(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).select(*schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS)


def running_totals_watermarked(spark: SparkSession, tables_dir: str, delay: str = "2 hours") -> DataFrame:
    """Running totals with an event-time watermark bounding their state."""
    aggregate = totals.watermarked_totals(_events(spark, tables_dir, keep=["timestamp"]), delay)
    table = _run_into_table(spark, aggregate, "running-totals-watermarked", key=[*schemas.SERVING_KEY, "window_start"])
    return totals.add_windows(table.current())


def microbatch_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch's own counts per product and hour (the deltas)."""
    root = workspace.new_folder(spark, "microbatch-activity")
    write = totals.write_batches_by_id(f"{root}/deltas")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write(totals.microbatch_deltas(parse.parse_messages(batch)), batch_id)

    runner.run(message_stream(spark, tables_dir).writeStream.foreachBatch(per_batch), f"{root}/checkpoint")
    deltas = _written_batches(spark, f"{root}/deltas", _COUNTS_SCHEMA)
    return deltas.select(F.col("batch_id").cast("bigint"), *schemas.SERVING_KEY, *schemas.ACTIVITY_COUNTERS)


def under_exposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per purchase over the final running totals."""
    return activity.under_exposed(running_totals(spark, tables_dir))


def attach_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events tagged with the offset range of the micro-batch that read them."""
    root = workspace.new_folder(spark, "provenance")
    write = totals.write_batches_by_id(f"{root}/events")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(archive_sink.events_with_ranges(batch), batch_id)
        finally:
            batch.unpersist()

    runner.run(message_stream(spark, tables_dir).writeStream.foreachBatch(per_batch), f"{root}/checkpoint")
    out = _written_batches(spark, f"{root}/events", _EVENTS_SCHEMA)
    return out.select(
        "topic", "partition", "offset", F.col("FromOffset").alias("from_offset"),
        F.col("UntilOffset").alias("until_offset"),
        "timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product",
    )


def read_new_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive written by the speed layer, columns in archive order."""
    archive = archive_source.read_archive(spark, path, schemas.ARCHIVE_SCHEMA)
    return archive.select(*[f.name for f in schemas.ARCHIVE_SCHEMA.fields])


def archive_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every parsed event of the stream once and read the archive back."""
    root = workspace.new_folder(spark, "archive-sink")
    writer = message_stream(spark, tables_dir).writeStream.foreachBatch(
        lambda batch, _id: archive_sink.write_archive_batch(batch, f"{root}/archive")
    )
    runner.run(writer, f"{root}/checkpoint")
    return read_new_archive(spark, f"{root}/archive")


def stream_approx_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per product and hour over the stream.

    The visitor sketch is the aggregation buffer, so the state per key is
    bounded however many visitors it sees, and a visitor seen in several
    batches counts once."""
    aggregate = activity.approx_visitors_by_product(_events(spark, tables_dir))
    table = _run_into_table(spark, aggregate, "stream-approx-visitors")
    return table.current().select(*schemas.SERVING_KEY, "approx_unique_visitors")


def idle_state_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per key and generation, a key's count restarting after
    120 idle minutes of message time."""
    return windows.generations_from_summaries(idle_summaries(spark, message_stream(spark, tables_dir)))


def idle_summaries(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Per (product, hour) and two-hour bucket of message time, the first and
    last message time and the counters, over a whole stream.

    Every micro-batch writes the summaries of its own messages, a replayed one in place of its
    earlier ones, and they are merged when read.  So the stream keeps no state, and
    the result is exact in whatever order messages arrive."""
    root = workspace.new_folder(spark, "idle-expiry")
    write = totals.write_batches_by_id(f"{root}/summaries")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write(windows.gap_bucket_summaries(parse.parse_messages(batch, keep=["timestamp"])), batch_id)

    runner.run(messages.writeStream.foreachBatch(per_batch), f"{root}/checkpoint")
    return windows.merge_summaries(_written_batches(spark, f"{root}/summaries", _SUMMARIES_SCHEMA))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each visitor has put in the cart and not bought since, from a table updated with every micro-batch."""
    table = _run_into_table(spark, carts.open_carts(_events(spark, tables_dir)), "open-carts", key=["visitor", "product"])
    return table.present().select(*carts.CART_SCHEMA.fieldNames())


def speed_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed layer continuing the archive: final ``stream_activity_by_product``."""
    root = workspace.new_folder(spark, "speed-layer")
    paths = speed_layer.SpeedLayerPaths(f"{root}/archive", f"{root}/serving", f"{root}/checkpoints")
    messages = topic.with_start_offsets(message_stream(spark, tables_dir), resume_starts(spark, tables_dir))
    speed_layer.run_speed_layer(spark, messages, paths)
    return speed_layer.stream_table(spark, paths)




# Reference SQL (DuckDB, input tables registered as views by name).  Stream
# results do not depend on how the input is split into micro-batches.

PARSED_SQL = r"""
(WITH decoded AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS line
    FROM weblog_messages WHERE value IS NOT NULL
), fields AS (
    SELECT *, string_split(regexp_replace(regexp_replace(line, '(\r\n|\n|\r)$', ''), '\t+$', ''), chr(9)) AS f
    FROM decoded WHERE line IS NOT NULL
)
SELECT topic, "partition", "offset", "timestamp", TRY_CAST(f[1] AS BIGINT) AS ts_ms,
       TRY_CAST(f[1] AS BIGINT) - TRY_CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS prevPage, f[6] AS page, f[5] AS visitor, f[7] AS product
FROM fields
WHERE len(f) = 7 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
"""

OPEN_CARTS_SQL = """
WITH e AS (SELECT *, {'ts': ts_ms, 'topic': topic, 'p': "partition", 'o': "offset"} AS place FROM """ + PARSED_SQL + """),
bought AS (SELECT visitor, product, max(place) AS last FROM e WHERE action = 'purchase' GROUP BY ALL)
SELECT visitor, product, count(*)::BIGINT AS additions, max(ts_ms) AS last_added_ms
FROM e LEFT JOIN bought USING (visitor, product) WHERE action = 'add_to_cart' AND (last IS NULL OR place > last) GROUP BY ALL
"""

TOPIC_SOURCE_SQL = """
SELECT "key", topic, "partition", "offset", "timestamp", timestampType, try(decode(value)) AS line
FROM weblog_messages
"""

_STARTS_SQL = """
(SELECT topic, "partition", max(TRY_CAST(UntilOffset AS BIGINT)) AS next_offset FROM weblog_archive
 WHERE regexp_full_match(UntilOffset, '[+-]?[0-9]+') GROUP BY topic, "partition")
"""

TOPIC_SOURCE_RESUME_SQL = """
SELECT m.topic, m."partition", m."offset", m."timestamp", try(decode(m.value)) AS line
FROM weblog_messages m LEFT JOIN """ + _STARTS_SQL + """ s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE s.next_offset IS NULL OR m."offset" >= s.next_offset
"""

TOPIC_START_OFFSETS_SQL = """
SELECT topic, "partition", earliest_offset, latest_offset, archived_until, start_offset,
       (SELECT count(*) FROM weblog_messages m WHERE m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= start_offset) AS backlog,
       greatest(coalesce(earliest_offset - archived_until, 0), 0) AS lost
FROM (
    SELECT m.*, s.next_offset AS archived_until,
           CASE WHEN s.next_offset IS NULL THEN earliest_offset
                ELSE greatest(least(s.next_offset, latest_offset), earliest_offset) END AS start_offset
    FROM (SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset FROM weblog_messages GROUP BY ALL) m
    LEFT JOIN """ + _STARTS_SQL + """ s ON m.topic = s.topic AND m."partition" = s."partition"
) p
"""

SPEED_LAYER_LIVE_LAG_SQL = """
WITH log AS (SELECT DISTINCT * FROM speed_batches)
SELECT batch_id, any_value(triggered_at) AS triggered_at, count(m."offset") AS messages, max(m."timestamp") AS newest_message,
       floor((epoch_us(any_value(triggered_at)) - epoch_us(max(m."timestamp"))) / 1000)::BIGINT AS lag_ms
FROM log l LEFT JOIN weblog_messages m
  ON m.topic = l.topic AND m."partition" = l."partition" AND m."offset" >= l.from_offset AND m."offset" < l.until_offset
GROUP BY batch_id
"""

TOPIC_SOURCE_PARALLEL_SQL = """
SELECT topic, "partition", "offset", try(decode(value)) AS line FROM weblog_messages
"""

UNION_STREAMS_SQL = "SELECT try(decode(value)) AS line FROM weblog_messages"

RUNNING_TOTALS_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
FROM """ + PARSED_SQL + " GROUP BY product, timestamp_hour"

RUNNING_TOTALS_UNBOUNDED_SQL = RUNNING_TOTALS_SQL
STATE_SNAPSHOT_SQL = RUNNING_TOTALS_SQL

UNDER_EXPOSED_SQL = """
SELECT product, timestamp_hour, purchase_count, page_view_count,
       CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END::BIGINT AS under_exposed
FROM (""" + RUNNING_TOTALS_SQL + ")"

SPEED_LAYER_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count
FROM """ + PARSED_SQL + """ e LEFT JOIN """ + _STARTS_SQL + """ s ON e.topic = s.topic AND e."partition" = s."partition"
WHERE s.next_offset IS NULL OR e."offset" >= s.next_offset
GROUP BY product, timestamp_hour
"""

IDLE_STATE_EXPIRY_SQL = """
WITH e AS (SELECT * FROM """ + PARSED_SQL + """),
marked AS (
    SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                     OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 7200000000 THEN 1 ELSE 0 END AS new_gen
    FROM e WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY "timestamp", topic, "partition", "offset")
), numbered AS (
    SELECT *, sum(new_gen) OVER (PARTITION BY product, timestamp_hour ORDER BY "timestamp", topic, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS generation
    FROM marked
)
SELECT product, timestamp_hour, generation, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE action = 'purchase')::BIGINT AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view')::BIGINT AS page_view_count,
       epoch_us(max("timestamp")) + 7200000000 < (SELECT epoch_us(max("timestamp")) FROM e) AS expired
FROM numbered GROUP BY product, timestamp_hour, generation
"""
