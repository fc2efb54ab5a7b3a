"""Laws for the streaming jobs whose exact rows are open (batch boundaries,
estimates, which rows a preview shows)."""

from pyspark.sql import functions as F

from clickflow import tables
from clickflow.operators import activity, parse
from clickflow.plans import archive_views, stream_views

from .helpers import rows


def _parsed(spark, small_tables):
    return parse.parse_messages(tables.load(spark, small_tables, "weblog_messages"))


def test_microbatch_deltas_sum_to_running_totals(spark, small_tables):
    deltas = stream_views.microbatch_activity(spark, small_tables)
    assert dict(deltas.dtypes)["batch_id"] == "bigint"
    summed = deltas.groupBy("product", "timestamp_hour").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["purchase_count", "add_to_cart_count", "page_view_count"]])
    assert rows(summed) == rows(activity.activity_by_product(_parsed(spark, small_tables)))


def test_provenance_ranges_bracket_each_offset(spark, small_tables):
    tagged = stream_views.attach_provenance(spark, small_tables)
    assert tagged.count() == _parsed(spark, small_tables).count()
    assert tagged.where(~((F.col("from_offset") <= F.col("offset")) & (F.col("offset") < F.col("until_offset")))).count() == 0
    per_range = tagged.groupBy("topic", "partition", "from_offset").agg(F.countDistinct("until_offset").alias("n"))
    assert per_range.where(F.col("n") != 1).count() == 0


def test_archive_sink_holds_each_message_once(spark, small_tables):
    archived = stream_views.archive_sink_job(spark, small_tables)
    parsed = _parsed(spark, small_tables)
    assert archived.count() == parsed.count()
    assert archived.select("topic", "partition", "offset").distinct().count() == parsed.count()
    fields = ["topic", "partition", "offset", "timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product"]
    assert rows(archived.select(*fields)) == rows(parsed.select(*fields))


def test_stream_visitor_estimates_within_error(spark, small_tables):
    approx = stream_views.stream_approx_visitors(spark, small_tables)
    exact = activity.visitors_by_product(_parsed(spark, small_tables))
    joined = exact.join(approx, ["product", "timestamp_hour"], "full_outer")
    err = F.abs(F.col("approx_unique_visitors") - F.col("unique_visitors")) / F.col("unique_visitors")
    s = joined.agg(F.count("*").alias("n"), F.count_if(err <= 0.05).alias("close"), F.max(err).alias("worst"),
                   F.min("approx_unique_visitors").alias("low")).first()
    assert s.n == exact.count() and s.close >= 0.95 * s.n and s.worst <= 0.2 and s.low >= 1


def test_watermarked_totals_of_one_batch_are_exact(spark, small_tables):
    bounded = stream_views.running_totals_watermarked(spark, small_tables)
    assert rows(bounded) == rows(activity.activity_by_product(_parsed(spark, small_tables)))


def test_preview_shows_stored_rows_at_most_once_each(spark, small_tables):
    shown = [tuple(r) for r in archive_views.preview_sink(spark, small_tables).collect()]
    stored = {}
    for r in tables.load(spark, small_tables, "weblog_archive").collect():
        stored[tuple(r)] = stored.get(tuple(r), 0) + 1
    assert len(shown) == 20
    for r in set(shown):
        assert shown.count(r) <= stored[r]
