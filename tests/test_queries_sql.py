"""Every job with a reference SQL statement returns exactly what it states."""

import pytest

from clickflow.plans import archive_views, batch_layer, file_views, message_views, serving_views, stream_views, visitor_views

from .helpers import duck, rows

CASES = [
    (archive_views.activity_by_product, archive_views.ACTIVITY_BY_PRODUCT_SQL),
    (archive_views.visitors_by_product, archive_views.VISITORS_BY_PRODUCT_SQL),
    (archive_views.hits_per_visitor, archive_views.HITS_PER_VISITOR_SQL),
    (archive_views.distinct_visits, archive_views.DISTINCT_VISITS_SQL),
    (archive_views.cart_score, archive_views.CART_SCORE_SQL),
    (archive_views.rank_by_cart_score, archive_views.RANK_BY_CART_SCORE_SQL),
    (archive_views.top_products, archive_views.TOP_PRODUCTS_SQL),
    (archive_views.threshold_filter, archive_views.THRESHOLD_FILTER_SQL),
    (archive_views.lookback_filter, archive_views.LOOKBACK_FILTER_SQL),
    (archive_views.resume_offsets, archive_views.RESUME_OFFSETS_SQL),
    (archive_views.archive_scan, archive_views.ARCHIVE_SCAN_SQL),
    (message_views.parse_activity, message_views.PARSE_ACTIVITY_SQL),
    (message_views.malformed_lines, message_views.MALFORMED_LINES_SQL),
    (message_views.visitors_by_product_legacy_order, message_views.VISITORS_BY_PRODUCT_LEGACY_ORDER_SQL),
    (message_views.late_arrivals_by_hour, message_views.LATE_ARRIVALS_BY_HOUR_SQL),
    (message_views.sliding_latest, message_views.SLIDING_LATEST_SQL),
    (serving_views.serving_scan, serving_views.SERVING_SCAN_SQL),
    (serving_views.serving_lookup, serving_views.SERVING_LOOKUP_SQL),
    (serving_views.product_history, serving_views.PRODUCT_HISTORY_SQL),
    (serving_views.speed_batch_join_full_key, serving_views.SPEED_BATCH_JOIN_FULL_KEY_SQL),
    (serving_views.serving_read, serving_views.SERVING_READ_SQL),
    (serving_views.merged_serving_view, serving_views.MERGED_SERVING_VIEW_SQL),
    (serving_views.speed_batch_reconcile, serving_views.SPEED_BATCH_RECONCILE_SQL),
    (serving_views.stream_upsert_sink, serving_views.STREAM_UPSERT_SINK_SQL),
    (serving_views.batch_upsert_sink, serving_views.BATCH_UPSERT_SINK_SQL),
    (serving_views.serving_compaction, serving_views.SERVING_COMPACTION_SQL),
    (serving_views.serving_live_compaction, serving_views.SERVING_LIVE_COMPACTION_SQL),
    (serving_views.serving_rebuild, serving_views.SERVING_REBUILD_SQL),
    (file_views.text_scan, file_views.TEXT_SCAN_SQL),
    (file_views.master_data_scan, file_views.MASTER_DATA_SCAN_SQL),
    (file_views.text_sink, file_views.TEXT_SINK_SQL),
    (file_views.topic_sink, file_views.TOPIC_SINK_SQL),
    (file_views.view_sink_partitioned, file_views.VIEW_SINK_PARTITIONED_SQL),
    (file_views.view_sink_append, file_views.VIEW_SINK_APPEND_SQL),
    (file_views.sql_on_files, file_views.SQL_ON_FILES_SQL),
    (batch_layer.batch_layer, batch_layer.BATCH_LAYER_SQL),
    (batch_layer.batch_full_recompute, batch_layer.BATCH_FULL_RECOMPUTE_SQL),
    (batch_layer.batch_layer_month_shift, batch_layer.BATCH_LAYER_MONTH_SHIFT_SQL),
    (batch_layer.batch_layer_from_files, batch_layer.BATCH_LAYER_FROM_FILES_SQL),
    (archive_views.conversion_by_product, archive_views.CONVERSION_BY_PRODUCT_SQL),
    (visitor_views.visitor_sessions, visitor_views.VISITOR_SESSIONS_SQL),
    (visitor_views.purchase_attribution, visitor_views.PURCHASE_ATTRIBUTION_SQL),
    (visitor_views.related_products, visitor_views.RELATED_PRODUCTS_SQL),
    (visitor_views.visitor_recommendations, visitor_views.VISITOR_RECOMMENDATIONS_SQL),
    (visitor_views.purchase_funnel, visitor_views.PURCHASE_FUNNEL_SQL),
    (visitor_views.visitor_retention, visitor_views.VISITOR_RETENTION_SQL),
    (file_views.log_backfill, file_views.LOG_BACKFILL_SQL),
    (file_views.archive_replay_repair, file_views.ARCHIVE_REPLAY_REPAIR_SQL),
    (batch_layer.visitor_erasure, batch_layer.VISITOR_ERASURE_SQL),
    (stream_views.topic_start_offsets, stream_views.TOPIC_START_OFFSETS_SQL),
    (stream_views.speed_layer_live_lag, stream_views.SPEED_LAYER_LIVE_LAG_SQL),
    (stream_views.topic_source, stream_views.TOPIC_SOURCE_SQL),
    (stream_views.topic_source_resume, stream_views.TOPIC_SOURCE_RESUME_SQL),
    (stream_views.topic_source_parallel, stream_views.TOPIC_SOURCE_PARALLEL_SQL),
    (stream_views.union_streams, stream_views.UNION_STREAMS_SQL),
    (stream_views.running_totals, stream_views.RUNNING_TOTALS_SQL),
    (stream_views.running_totals_unbounded, stream_views.RUNNING_TOTALS_UNBOUNDED_SQL),
    (stream_views.state_snapshot, stream_views.STATE_SNAPSHOT_SQL),
    (stream_views.under_exposed, stream_views.UNDER_EXPOSED_SQL),
    (stream_views.open_carts, stream_views.OPEN_CARTS_SQL),
    (stream_views.idle_state_expiry, stream_views.IDLE_STATE_EXPIRY_SQL),
    (stream_views.speed_layer_job, stream_views.SPEED_LAYER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small_tables, job, sql):
    df = job(spark, small_tables)
    columns, expected = duck(small_tables, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert rows(df) == expected
