"""Positions in a topic: starts, the batch log, repeated publishing, and streams of many files."""

import datetime as dt

from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import activity, parse, windows
from clickflow.plans import stream_views
from clickflow.sinks import topic as topic_sink
from clickflow.sources import topic
from clickflow.streaming import runner

from .helpers import rows


def _lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def _read(spark, mirror, root, **options):
    stream = topic.read_topic(spark, mirror_path=mirror, topics=["t"], **options).select(F.col("value").cast("string").alias("v"))
    runner.run(stream.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    return sorted(r.v.strip() for r in spark.read.schema("v string").parquet(f"{root}/out").collect())


def test_publishing_again_continues_the_offsets(spark):
    mirror = workspace.new_folder(spark, "published")
    for part in range(3):
        topic_sink.publish(_lines(spark, *(f"line {i}" for i in range(50))), "t", mirror_path=mirror, mirror_partitions=2)
        messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(mirror)
        assert messages.select("topic", "partition", "offset").distinct().count() == messages.count() == 50 * (part + 1)
    ends = {r.partition: r.next_offset for r in topic.end_offsets(spark, mirror).collect()}
    topic_sink.publish(_lines(spark, "last"), "t", mirror_path=mirror, mirror_partitions=2)
    last = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(mirror).where("value = encode('last\n', 'UTF-8')").first()
    assert last.offset >= ends[last.partition]


def test_latest_reads_only_later_messages_also_after_a_restart(spark):
    mirror, root = workspace.new_folder(spark, "mirror"), workspace.new_folder(spark, "latest")
    options = {"starting_offsets": "latest", "start_record": f"{root}/starts"}
    topic_sink.publish(_lines(spark, "old 1", "old 2"), "t", mirror_path=mirror)
    assert _read(spark, mirror, root, **options) == []
    topic_sink.publish(_lines(spark, "new 1"), "t", mirror_path=mirror)
    assert _read(spark, mirror, root, **options) == ["new 1"]
    topic_sink.publish(_lines(spark, "new 2"), "t", mirror_path=mirror)
    assert _read(spark, mirror, root, **options) == ["new 1", "new 2"]


def test_start_positions_stay_inside_the_topic(spark):
    # Made-up messages and archive rows for the test: archived before, within and beyond what the topic holds, or never.
    messages = spark.createDataFrame([(None, None, "t", p, o, None, 0) for p in range(4) for o in (98, 99, 100, 101)], schemas.MESSAGE_SCHEMA)
    archive = spark.createDataFrame([(0, "", "", "", "", "", "", "t", p, "0", until) for p, until in
                                     [(0, "90"), (1, "99"), (1, "100"), (2, "500"), (3, "x"), (9, "7")]], schemas.LEGACY_ARCHIVE_SCHEMA)
    got = [tuple(r)[1:] for r in activity.start_positions(messages, archive).orderBy("partition").collect()]
    assert got == [(0, 98, 102, 90, 98, 4, 8), (1, 98, 102, 100, 100, 2, 0), (2, 98, 102, 500, 102, 0, 0), (3, 98, 102, None, 98, 4, 0)]
    assert [r.start_offset for r in activity.start_positions(messages, archive.limit(0)).collect()] == [98] * 4


def _by_partition(spark, tables_dir):
    """The topic mirror as one file per partition, so that each micro-batch goes back in time."""
    folder = workspace.new_folder(spark, "by-partition")
    messages = tables.load(spark, tables_dir, "weblog_messages")
    for i, (name, p) in enumerate(sorted(map(tuple, messages.select("topic", "partition").distinct().collect()))):
        messages.where((F.col("topic") == name) & (F.col("partition") == p)).coalesce(1).write.parquet(f"{folder}/part={i}")
    return topic.read_topic(spark, mirror_path=f"{folder}/*", max_files_per_trigger=1)


def test_idle_expiry_keeps_events_of_every_partition(spark, small_tables):
    events = parse.parse_messages(tables.load(spark, small_tables, "weblog_messages"), keep=["timestamp"])
    streamed = stream_views.idle_summaries(spark, _by_partition(spark, small_tables))
    assert rows(windows.generations_from_summaries(streamed)) == rows(windows.idle_generations(events))


def test_batch_lag_of_odd_ranges(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up batches for the test: one over many blocks, one without messages, one whose message is newer by a microsecond.
    log = spark.createDataFrame([(1, at, "t", 0, 0, 1000), (2, at, "t", 0, 1000, 1001), (3, at, "t", 0, 1001, 1002)], schemas.BATCH_LOG_SCHEMA)
    messages = spark.createDataFrame([(None, None, "t", 0, o, at - dt.timedelta(seconds=o - 990), 0) for o in (0, 63, 64, 990, 999)]
                                     + [(None, None, "t", 0, 1001, at + dt.timedelta(microseconds=1), 0)], schemas.MESSAGE_SCHEMA)
    got = [(r.batch_id, r.messages, r.lag_ms) for r in activity.batch_lag(log, messages).orderBy("batch_id").collect()]
    assert got == [(1, 5, -990_000), (2, 0, None), (3, 1, -1)]
