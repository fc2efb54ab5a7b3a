"""Streaming behaviour: many micro-batches equal one batch, restarts lose and
double count nothing, and no input is skipped."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickflow import schemas, tables, workspace
from clickflow.operators import parse, windows
from clickflow.plans import stream_views
from clickflow.sources import topic
from clickflow.streaming import carts, runner

from .helpers import rows


def _split_topic(spark, tables_dir, parts):
    """Write the topic mirror as ``parts`` files, split by offset modulo so
    every micro-batch mixes hours and keys (late data for the state)."""
    folder = workspace.new_folder(spark, "split-topic")
    messages = tables.load(spark, tables_dir, "weblog_messages")
    for i in range(parts):
        messages.where(F.pmod("offset", F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    return folder


def _stream(spark, folder):
    return topic.read_topic(spark, mirror_path=f"{folder}/*", max_files_per_trigger=1)


def _events_at(spark, minutes):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up events for the test: one key, message times at the given minutes.
    data = [("A", 0, "page_view", "weblogs-text", 0, i, base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    return spark.createDataFrame(
        data, "product string, timestamp_hour bigint, action string, topic string, partition int, offset bigint, "
              "timestamp timestamp")


def test_idle_generations_split_only_after_more_than_the_gap(spark):
    gens = windows.idle_generations(_events_at(spark, [0, 120, 240, 361, 362, 600])).orderBy("generation").collect()
    assert [(g.generation, g.events) for g in gens] == [(1, 3), (2, 2), (3, 1)]
    assert [g.expired for g in gens] == [True, True, False]


def _in_time_order(spark, tables_dir, parts):
    """The topic mirror as ``parts`` files, each with the messages of a later stretch of time."""
    folder = workspace.new_folder(spark, "ordered-topic")
    messages = tables.load(spark, tables_dir, "weblog_messages")
    first, last = messages.select(F.min(F.unix_millis("timestamp")), F.max(F.unix_millis("timestamp"))).first()
    part = F.floor((F.unix_millis("timestamp") - first) * parts / (last - first + 1))
    for i in range(parts):
        messages.where(part == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    return folder


def test_idle_expiry_keeps_no_state(spark, small_tables):
    got = stream_views.idle_summaries(spark, _stream(spark, _in_time_order(spark, small_tables, 5)))
    root = got.inputFiles()[0].split("/summaries/")[0]
    assert workspace.path_exists(spark, f"{root}/checkpoint/commits/4") and not workspace.path_exists(spark, f"{root}/checkpoint/state")
    batch = parse.parse_messages(tables.load(spark, small_tables, "weblog_messages"), keep=["timestamp"])
    assert rows(got) == rows(windows.gap_bucket_summaries(batch))


def test_readers_share_existing_partitions_only():
    shares = topic.assignments({"a": 3, "b": 1}, 3)
    assert shares == [{"a": [0], "b": [0]}, {"a": [1]}, {"a": [2]}]
    assert topic.assignments({"a": 1}, 3) == [{"a": [0]}] and topic.assignments({}, 3) == []


def test_checkpoint_run_id_is_kept_across_restarts_and_grows_with_new_checkpoints(spark):
    first = workspace.new_folder(spark, "ck-a")
    a = runner.checkpoint_run_id(spark, first)
    assert runner.checkpoint_run_id(spark, first) == a
    b = runner.checkpoint_run_id(spark, workspace.new_folder(spark, "ck-b"))
    assert b >= a


def test_empty_topic_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], schemas.MESSAGE_SCHEMA).write.parquet(str(tmp_path / "weblog_messages.parquet"))
    for view in (stream_views.state_snapshot, stream_views.microbatch_activity, stream_views.attach_provenance):
        assert view(spark, str(tmp_path)).collect() == []


def test_carts_are_a_plain_aggregate_of_events(spark):
    # Made-up events: a purchase takes out the addition before it, whatever their order.
    events = spark.createDataFrame(
        [("v", "A", "add_to_cart", 3, "t", 0, 3), ("v", "A", "purchase", 2, "t", 0, 2), ("v", "A", "add_to_cart", 1, "t", 0, 1),
         ("v", "B", "add_to_cart", 1, "t", 0, 4), ("v", "B", "purchase", 5, "t", 0, 5), ("w", "B", "page_view", 6, "t", 0, 6)],
        "visitor string, product string, action string, ts_ms long, topic string, partition int, offset long")
    assert sorted(tuple(r) for r in carts.open_carts(events).collect()) == [("v", "A", 1, 3), ("v", "B", None, None)]


def test_local_checkpoints_are_written_without_shell_commands(spark):
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    with runner._quick_local_checkpoints(spark, workspace.new_folder(spark, "ck")):
        assert spark.conf.get(setting).endswith("FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(setting, None) is None
