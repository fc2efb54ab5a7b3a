"""The funnel, returning visitors and the forecast.  All events are made up for the tests."""

import random

from pyspark.sql import functions as F

from clickflow.operators import forecast, journeys

SCHEMA = "ts_ms long, topic string, partition int, offset long, visitor string, action string, product string"
HOUR = 3_600_000
DAY = 24 * HOUR


def _events(spark, rows):
    return spark.createDataFrame([(ts, "t", 0, i, *rest) for i, (ts, *rest) in enumerate(rows)], SCHEMA).repartition(4)


def test_funnel_equals_a_walk_through_each_visit(spark):
    rng, steps = random.Random(5), ["page_view", "add_to_cart", "purchase", "Purchase"]
    rows = [(rng.randrange(9), f"v{rng.randrange(40)}", rng.choice(steps), f"p{rng.randrange(3)}") for _ in range(700)] + [(1, "", "purchase", "bought only")]
    stage = {}
    for _, _, visitor, action, product in sorted((ts, i, *rest) for i, (ts, *rest) in enumerate(rows)):
        done = stage.setdefault((visitor, product), 0)
        if done < 3 and action == steps[done]:
            stage[visitor, product] = done + 1
    expected = {p: tuple(sum(s >= n for (_, q), s in stage.items() if q == p) for n in (1, 2, 3)) for p in {p for _, p in stage}}
    got = {r.product: (r.viewed, r.carted, r.purchased) for r in journeys.purchase_funnel(_events(spark, rows)).collect()}
    assert got == expected and got["bought only"] == (0, 0, 0)


def test_a_cart_event_between_view_and_purchase_counts_among_others(spark):
    order = ["add_to_cart", "page_view", "add_to_cart", "purchase", "add_to_cart"]
    got = journeys.purchase_funnel(_events(spark, [(i, "v", a, "p") for i, a in enumerate(order)] + [
        (i, "w", a, "p") for i, a in enumerate(["add_to_cart", "page_view", "purchase", "add_to_cart"])]))
    assert [tuple(r) for r in got.collect()] == [("p", 2, 2, 1)]


def test_retention_counts_each_visitor_once_a_day(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "visitor string, timestamp_hour long")

    got = journeys.visitor_retention(table(("a", 5 * HOUR), ("a", 5 * HOUR), ("a", 2 * DAY), ("b", 3 * DAY), ("b", 2**62)), table(("b", DAY - HOUR), ("c", -HOUR)))
    assert sorted((str(r.cohort_day), r.days_after, r.visitors, r.cohort_size, r.retention) for r in got.collect()) == [
        ("1969-12-31", 0, 1, 1, 1.0), ("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 2, 1, 2, 0.5), ("1970-01-01", 3, 1, 2, 0.5)]


def test_forecast_follows_the_day_and_ignores_what_comes_later(spark):
    cut = 100 * DAY + 6 * HOUR
    past = [(cut - d * DAY + 2 * HOUR, f"v{d}", "page_view", p) for d in range(1, 8) for p in ("x", "x", "y")] + [
        (cut - DAY + 3 * HOUR, "v", "page_view", "x")] * 7 + [(cut - 50 * DAY, "v", "purchase", "old")]
    later = [(cut + i, "v", "purchase", "new") for i in range(50)]
    rows = forecast.demand_forecast(_events(spark, past + later), cut).collect()
    assert {r.product for r in rows} == {"x", "y", "old"} and len(rows) == 72
    assert {r.timestamp_hour for r in rows} == {cut + h * HOUR for h in range(24)}
    views = {(r["product"], (r.timestamp_hour - cut) // HOUR): round(r.expected_page_views, 9) for r in rows if r.expected_page_views}
    assert views == {("x", 2): 2.25, ("x", 3): 0.75, ("y", 2): 0.75, ("y", 3): 0.25}
    assert {r.expected_purchases for r in rows} == {0.0}
    assert forecast.demand_forecast(_events(spark, past).where(F.lit(False)), cut).count() == 0
