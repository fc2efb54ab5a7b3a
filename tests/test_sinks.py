"""Sinks and sources: start offsets, round trips, idempotent reruns."""

import json

from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import activity, parse
from clickflow.plans import batch_layer
from clickflow.sinks import topic as topic_sink
from clickflow.sources import archive as archive_source
from clickflow.sources import topic

from .helpers import rows


def test_start_offsets_filter_and_json(spark):
    # Made-up messages and archive rows for the test, including an offset that is not a number.
    msgs = spark.createDataFrame(
        [(None, None, "weblogs-text", 0, o, None, 0) for o in (98, 99, 100, 101)]
        + [(None, None, "weblogs-mobile", 1, o, None, 1) for o in (5, 6)],
        schemas.MESSAGE_SCHEMA)
    archive = spark.createDataFrame(
        [(0, "r", "a", "", "p", "v", "x", "weblogs-text", 0, "90", "99"),
         (0, "r", "a", "", "p", "v", "x", "weblogs-text", 0, "99", "100"),
         (0, "r", "a", "", "p", "v", "x", "weblogs-text", 0, "junk", "junk")],
        schemas.LEGACY_ARCHIVE_SCHEMA)
    starts = topic.freeze_starts(spark, activity.resume_offsets(archive))
    kept = sorted((r.topic, r.offset) for r in topic.with_start_offsets(msgs, starts).collect())
    assert kept == [("weblogs-mobile", 5), ("weblogs-mobile", 6), ("weblogs-text", 100), ("weblogs-text", 101)]
    spec = json.loads(topic.starting_offsets_json(starts, known_partitions={"weblogs-mobile": [1]}))
    assert topic.starting_offsets_json(starts.limit(0)) == "earliest"
    assert spec == {"weblogs-text": {"0": 100}, "weblogs-mobile": {"1": -2}}


def test_published_lines_parse_back_to_archive_rows(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    mirror = workspace.new_folder(spark, "mirror")
    topic_sink.publish(topic_sink.encode_events(archive), "weblogs-text", mirror_path=mirror)
    published = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(mirror)
    fields = ["timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product"]
    back = parse.parse_messages(published, keep=[]).select(*fields)
    assert rows(back) == rows(archive.select(*fields))


def test_text_files_read_back_line_for_line(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    folder = workspace.new_folder(spark, "text")
    lines = topic_sink.encode_events(archive)
    topic_sink.write_text_files(lines, folder)
    back = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))
    assert rows(back) == rows(lines)
