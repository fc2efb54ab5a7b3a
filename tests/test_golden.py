"""A small hand-checked stream of events and its expected views."""

import pytest
from pyspark.sql import functions as F

from clickflow import schemas
from clickflow.functions import weblog
from clickflow.operators import activity, parse, serving

H0 = 1704067200000
H1 = H0 + 3600000

# (batch, ts, action, visitor, page, product): made-up events for the test.
EVENTS = [
    (0, H0 + 1000, "page_view", "Visitor-1", "Page-1", "A"),
    (0, H0 + 2000, "page_view", "Visitor-2", "Page-1", "A"),
    (0, H0 + 3000, "add_to_cart", "Visitor-1", "Page-1", "A"),
    (0, H0 + 3599999, "page_view", "Visitor-3", "Page-1", "A"),
    (0, H1 + 0, "purchase", "Visitor-1", "Page-2", "A"),
    (1, H0 + 5000, "purchase", "Visitor-2", "Page-1", "A"),
    (1, H0 + 6000, "add_to_cart", "Visitor-4", "Page-3", "B"),
    (1, H0 + 7000, "add_to_cart", "Visitor-4", "Page-3", "B"),
    (1, H0 + 8000, "page_view", "Visitor-4", "Page-4", "B"),
    (1, H1 + 1, "signup", "Visitor-5", "Page-1", "B"),
]

# product, hour: purchases, carts, views, visitors, visitors if swapped, cart score, under_exposed
EXPECTED = {
    ("A", H0): (1, 1, 3, 3, 1, 0, 3),
    ("A", H1): (1, 0, 0, 1, 1, 0, 0),
    ("B", H0): (0, 2, 1, 1, 2, 2, 0),
    ("B", H1): (0, 0, 0, 1, 1, 0, 0),
}


@pytest.fixture
def messages(spark):
    rows = []
    for i, (b, ts, action, visitor, page, product) in enumerate(EVENTS):
        line = "\t".join([str(ts), "Direct", action, "", visitor, page, product]) + "\n"
        rows.append((None, bytearray(line.encode()), "weblogs-text", b, i, None, 0))
    return spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)


def test_views_match_hand_computed_result(messages):
    events = parse.parse_messages(messages)
    counts = {(r.product, r.timestamp_hour): r for r in activity.activity_by_product(events).collect()}
    visitors = {(r.product, r.timestamp_hour): r.unique_visitors for r in activity.visitors_by_product(events).collect()}
    legacy = activity.visitors_by_product(parse.parse_messages(messages, order=weblog.LEGACY_ORDER))
    swapped = {(r.product, r.timestamp_hour): r.unique_visitors for r in legacy.collect()}
    scored = {(r.product, r.timestamp_hour): r.score for r in activity.cart_scores(events).collect()}
    exposed = {(r.product, r.timestamp_hour): r.under_exposed
               for r in activity.under_exposed(activity.activity_by_product(events)).collect()}
    assert set(counts) == set(EXPECTED)
    for k, (p, c, v, u, s, score, ue) in EXPECTED.items():
        r = counts[k]
        assert (r.purchase_count, r.add_to_cart_count, r.page_view_count) == (p, c, v)
        assert visitors[k] == u and swapped[k] == s and scored[k] == score and exposed[k] == ue


def test_combined_pass_equals_separate_aggregates(messages):
    events = parse.parse_messages(messages)
    both = {(r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count, r.unique_visitors)
            for r in activity.activity_and_visitors(events).collect()}
    assert both == {k: v[:4] for k, v in EXPECTED.items()}


def test_self_join_on_product_and_full_key(messages):
    counts = activity.activity_by_product(parse.parse_messages(messages))
    assert serving.join_on_product(counts, counts).count() == 8
    assert serving.join_full_key(counts, counts).count() == 4


def test_batch_one_deltas_touch_three_keys(messages):
    batch1 = parse.parse_messages(messages.where(F.col("partition") == 1))
    assert activity.activity_by_product(batch1).count() == 3
