"""Keyed serving tables: upserts, replays, last write wins and compaction."""

from clickflow import workspace
from clickflow.operators import serving

H0 = 1704067200000


def _current(table):
    return {(r.product, r.timestamp_hour): (r.purchase_count, r.run_id, r.batch_id) for r in table.current().collect()}


def test_conflicting_rows_of_one_version_resolve_the_same_way_everywhere(spark):
    # Made-up conflicting writes for the test: one version wrote a key twice, once with a null.
    history = spark.createDataFrame(
        [("A", H0, None, 0, 5, 0, 1), ("A", H0, 2, 0, 5, 0, 1), ("A", H0, 9, 9, 9, 0, 0)],
        "product string, timestamp_hour bigint, purchase_count bigint, add_to_cart_count bigint, "
        "page_view_count bigint, run_id bigint, batch_id bigint")
    values = ["purchase_count", "add_to_cart_count", "page_view_count"]
    for parts in (1, 3):
        got = serving.current_rows(history.repartition(parts), ["product", "timestamp_hour"], values).collect()
        assert [tuple(r) for r in got] == [("A", H0, 2, 0, 5, 0, 1)]
