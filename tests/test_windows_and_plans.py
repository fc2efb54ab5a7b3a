"""Sliding windows, visitor estimates and the shape of the batch plans."""

from pyspark.sql import functions as F

from clickflow import tables, workspace
from clickflow.functions import timefuncs
from clickflow.operators import activity, filters, parse, windows
from clickflow.sources import archive as archive_source

from .helpers import rows


def _events(spark, small_tables):
    return parse.parse_messages(tables.load(spark, small_tables, "weblog_messages"),
                                keep=["topic", "partition", "offset", "timestamp"])


def test_single_event_lies_in_seven_windows(spark):
    # A made-up event for the test, at a negative time to cover starts before the epoch.
    ev = spark.createDataFrame([("A", -1, "page_view", None, "t", 0, 0)],
                               "product string, ts_ms bigint, action string, timestamp timestamp, topic string, "
                               "partition int, offset bigint")
    got = sorted(r.window_start for r in windows.sliding_latest(ev).collect())
    assert got == [-4000 - 4000 * i for i in range(6, -1, -1)]


def test_pre_aggregated_windows_equal_direct_form(spark, small_tables):
    ev = _events(spark, small_tables)
    assert rows(windows.sliding_latest(ev)) == rows(windows.sliding_latest(ev, pre_aggregate=False))


def test_visitor_estimates_within_stated_error(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    exact = activity.visitors_by_product(archive)
    approx = activity.approx_visitors_by_product(archive)
    joined = exact.join(approx, ["product", "timestamp_hour"])
    err = F.abs(F.col("approx_unique_visitors") - F.col("unique_visitors")) / F.col("unique_visitors")
    stats = joined.agg(F.count("*").alias("n"), F.count_if(err <= 0.05).alias("close"),
                       F.max(err).alias("worst"), F.min("approx_unique_visitors").alias("low")).first()
    assert stats.n == exact.count()
    assert stats.close >= 0.95 * stats.n and stats.worst <= 0.20 and stats.low >= 1


def test_lookback_prunes_archive_partitions(spark, small_tables):
    path = workspace.new_folder(spark, "partitioned-archive")
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    archive.write.partitionBy("topic", "partition", "timestamp_hour").parquet(path)
    pruned = filters.lookback(archive_source.read_archive(spark, path), timefuncs.as_of_ms("2026-03-05T18:00:00Z"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timestamp_hour" in plan


def test_batch_plans_stay_in_the_jvm(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    for df in (activity.activity_and_visitors(archive), parse.parse_messages(tables.load(spark, small_tables, "weblog_messages"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    archive = archive_source.read_archive(spark, tables.table_path(small_tables, "weblog_archive"))
    plan = activity.activity_by_product(archive)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp_hour:bigint,action:string,product:string>" in plan


def test_month_shift_merges_month_end_days(spark):
    df = spark.createDataFrame([(1769731200000,), (1769817600000,)], "timestamp_hour bigint")
    got = {r[0].isoformat() for r in filters.month_shifted(df).collect()}
    assert got == {"2026-02-28"}




def test_global_rank_is_exact_across_many_partitions(spark):
    from pyspark.sql import Window

    from clickflow.operators import ranking

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Made-up scores for the test, with many ties so the tie-break matters.
        scored = spark.range(5000).select(
            F.concat(F.lit("p"), (F.col("id") % 37).cast("string")).alias("product"),
            (F.col("id") * 3600000).alias("timestamp_hour"),
            (F.col("id") % 7).alias("score"))
        got = ranking.rank_by_score(scored)
        w = Window.orderBy(F.desc("score"), "product", "timestamp_hour")
        expected = scored.withColumn("rank", F.row_number().over(w).cast("bigint"))
        assert rows(got) == rows(expected.select(*got.columns))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_visitor_estimates_on_large_groups(spark):
    # Made-up visitors for the test: three groups of about 300,000 distinct values each,
    # every visitor repeated twice, plus an empty visitor in a group of its own.
    events = spark.range(1_800_000).select(
        F.lit("A").alias("product"), (F.col("id") % 3).alias("timestamp_hour"),
        (F.col("id") % 900_000).cast("string").alias("visitor"))
    events = events.unionByName(spark.createDataFrame([("B", 0, "")], "product string, timestamp_hour bigint, visitor string"))
    got = {(r.product, r.timestamp_hour): r.approx_unique_visitors
           for r in activity.approx_visitors_by_product(events).collect()}
    exact = {(r.product, r.timestamp_hour): r.unique_visitors for r in activity.visitors_by_product(events).collect()}
    assert got[("B", 0)] == 1
    for k, n in exact.items():
        assert abs(got[k] - n) / n <= 0.05
