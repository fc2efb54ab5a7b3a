"""Sessions, credited purchases and related products, with one very busy visitor.

All events are made up for the tests."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from clickflow.operators import related, visits

MINUTE = 60_000
SCHEMA = "ts_ms long, topic string, partition int, offset long, visitor string, action string, referrer string, page string, product string"


def _events(spark, rows):
    return spark.createDataFrame([(ts, "t", 0, i, *rest) for i, (ts, *rest) in enumerate(rows)], SCHEMA).repartition(4)


def test_only_a_longer_gap_splits_a_session(spark):
    # Before and after the epoch, at the ends of the 64-bit range, and with two events at one time.
    times = [-61 * MINUTE, -31 * MINUTE, -1 * MINUTE, 29 * MINUTE, 59 * MINUTE + 1, 59 * MINUTE + 1, -2**63, 2**63 - 1]
    rows = [(t, "v", "purchase" if i == 2 else "x", f"r{i}", f"p{i}", "") for i, t in enumerate(times)]
    got = [tuple(r)[1:] for r in visits.sessions(_events(spark, rows)).orderBy("session_start").collect()]
    assert got == [(-2**63, -2**63, 1, 0, 0, 0, "r6", "p6", "p6"), (-61 * MINUTE, 29 * MINUTE, 4, 1, 0, 0, "r0", "p0", "p3"),
                   (59 * MINUTE + 1, 59 * MINUTE + 1, 2, 0, 0, 0, "r4", "p4", "p5"), (2**63 - 1, 2**63 - 1, 1, 0, 0, 0, "r7", "p7", "p7")]


def test_a_busy_visitor_spreads_over_spans(spark):
    hours = 400
    busy = spark.range(40_000).select(
        (F.col("id") * (hours * 60 * MINUTE // 40_000)).alias("ts_ms"), F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("busy").alias("visitor"), F.when(F.col("id") % 7 == 6, "purchase").otherwise("page_view").alias("action"),
        F.when(F.col("id") == 5, "Mail").when(F.col("id") == 20_000, "News").otherwise("Internal").alias("referrer"), F.lit("p").alias("page"), F.lit("x").alias("product"))
    assert [(r.events, r.session_start) for r in visits.sessions(busy).collect()] == [(40_000, 0)]
    referrers = spark.createDataFrame([("Mail",), ("Mail",), ("News",), ("Internal",)], "line string")
    credited = visits.purchase_attribution(busy, referrers)
    counts = {r.credited_referrer: r["count"] for r in credited.groupBy("credited_referrer").count().collect()}
    expected = defaultdict(int)
    for i in range(6, 40_000, 7):
        expected["Mail" if i < 20_000 else "News"] += 1
    assert counts == expected


def test_credit_goes_to_the_last_visit_up_to_the_purchase(spark):
    rows = [(5, "a", "purchase", "Direct", "", "x"), (6, "a", "x", "Mail", "", "x"), (7, "a", "purchase", "mail", "", "x"), (7, "a", "purchase", "News", "", "x"),
            (8, "a", "x", "Internal", "", "x"), (90 * MINUTE, "a", "purchase", "Internal", "", "y"), (9, "b", "purchase", "Internal", "", "x")]
    referrers = spark.createDataFrame([(n,) for n in ("Mail", "News", "Direct", "Internal", "News", None)], "line string")
    got = {r.offset: (r.credited_referrer, r.credited_ts_ms) for r in visits.purchase_attribution(_events(spark, rows), referrers).collect()}
    assert got == {0: (None, None), 2: ("Mail", 6), 3: ("News", 7), 5: ("News", 7), 6: (None, None)}


def _seen():
    rng = random.Random(3)
    return {("busy", f"p{i}") for i in range(30)} | {(f"v{rng.randrange(60)}", f"p{rng.randrange(30)}") for _ in range(400)} | {("", "alone"), ("v1", "")}


def test_shared_visitors_add_up_over_small_blocks(monkeypatch):
    monkeypatch.setattr(related, "BLOCK_VISITS", 50)
    monkeypatch.setattr(related, "_CELLS", 64)
    monkeypatch.setattr(related, "_PRODUCTS", 7)
    seen = sorted(_seen())
    visits_table = pa.table({"visitor": [v for v, _ in seen], "product": [p for _, p in seen]})
    got = defaultdict(int)
    for batch in related._count_blocks(iter(visits_table.to_batches(max_chunksize=13))):
        for row in batch.to_pylist():
            got[row["product"], row["related_product"]] += row["shared"]
    expected = defaultdict(int)
    for visitor, a in seen:
        for other, b in seen:
            expected[a, b] += visitor == other and a != b
    assert got == {k: n for k, n in expected.items() if n}


def test_related_products_match_all_pairs(spark):
    seen = _seen()
    frame = spark.createDataFrame([*seen, *list(seen)[:99]], "visitor string, product string").repartition(3)
    of = defaultdict(set)
    for visitor, product in seen:
        of[product].add(visitor)
    expected = set()
    for a in of:
        best = sorted((-len(of[a] & of[b]) / len(of[a] | of[b]), b) for b in of if a != b and of[a] & of[b])[:10]
        expected |= {(a, i + 1, b, len(of[a] & of[b]), -s) for i, (s, b) in enumerate(best)}
    assert {tuple(r) for r in related.related_products(frame).collect()} == expected
    assert related.related_products(frame.limit(0)).collect() == []


def test_recommendations_match_all_sums(spark):
    seen = _seen()
    frame = spark.createDataFrame([*seen, *list(seen)[:99]], "visitor string, product string").repartition(3)
    of, by = defaultdict(set), defaultdict(set)
    for visitor, product in seen:
        of[product].add(visitor)
        by[visitor].add(product)
    expected = set()
    for visitor, known in by.items():
        scores = {p: sum(1_000_000 * len(of[p] & of[q]) // len(of[p] | of[q]) for q in known) for p in of if p not in known}
        best = sorted((-s, p) for p, s in scores.items() if s)[:10]
        expected |= {(visitor, i + 1, p, -s) for i, (s, p) in enumerate(best)}
    for pairs in (10**6, 0):
        assert {tuple(r) for r in related.recommendations(frame, broadcast_pairs=pairs).collect()} == expected
    assert related.recommendations(frame.limit(0)).collect() == []


def test_recommendations_add_up_matches_without_a_row_for_each(spark, monkeypatch):
    frame = spark.createDataFrame([*_seen()], "visitor string, product string").repartition(3)
    by_table = related.recommendations(frame)
    assert "Join" not in by_table._jdf.queryExecution().toString()
    monkeypatch.setattr(related, "_SCORES", 1)  # one visitor at a time
    assert sorted(related.recommendations(frame).collect()) == sorted(by_table.collect())
    monkeypatch.setattr(related, "_PRODUCTS", 1)  # too many products for a table
    joined = related.recommendations(frame)
    assert "Join" in joined._jdf.queryExecution().toString()
    assert sorted(joined.collect()) == sorted(by_table.collect())
