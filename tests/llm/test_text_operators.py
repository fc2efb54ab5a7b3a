"""Operators on texts against plain recounts.  All texts are made up for the tests."""

import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import (components, decontamination, line_quality, near_duplicates, quality_rules, queries,
                           recurrent, text_arrays, toxicity, url_rules)

SCHEMA = "doc_id long, text string, url string, matches int"  # clashing and extra columns
WORDS = [f"w{i}" for i in range(300)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Copies with growing numbers of edits, exact copies, and odd rows."""
    rng, out = np.random.default_rng(4), [None, "", " \n\t ", "one", "ONE", "a b c d", "é " * 70, "x" * 5000]
    for _ in range(12):
        base = list(rng.choice(WORDS, 120))
        for edits in (0, 0, 1, 1, 2, 3, 6, 20):
            copy = base.copy()
            for i in rng.integers(0, 120, edits):
                copy[i] = f"n{rng.integers(10**6)}"
            out.append(" ".join(copy).upper() if edits == 2 else " ".join(copy))
    return out


def brute_components(texts, percent):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "u", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert got == brute_components(texts, 85)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).collect() == []


def test_near_duplicates_go_by_row(spark):
    a, b, c = (" ".join(WORDS[i:i + 40]) for i in (0, 50, 100))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, b), (5, None), (6, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert left.columns == documents.columns
    assert sorted(map(tuple, left.collect()), key=lambda r: r[0]) == [(1, a), (2, b), (3, c), (5, None), (6, "")]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in components.connected(links).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def test_statistics_match_a_plain_count(texts):
    texts = [*texts, "a b c a b c\n x\n x\nx# $", "a\nb\n\n\na\nb"]
    for row, data, offsets in text_arrays.chunks(pa.array(texts, pa.string()), 2000):
        found = quality_rules.statistics(data, offsets)
        for i in range(len(offsets) - 1):
            text = texts[row + i] or ""
            w, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
            triples = Counter(zip(w, w[1:], w[2:], strict=False))
            again = {k for j, t in enumerate(zip(w, w[1:], w[2:], strict=False)) if triples[t] > 1 for k in (j, j + 1, j + 2)}
            expected = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]
            assert [int(found[k][i]) for k in quality_rules.STATISTICS] == expected


def test_rule_order_does_not_change_verdicts(spark, texts):
    documents = frame(spark, [*texts, " ".join(f"{a}{b}ly" for a in "abcdefgh" for b in "aeiouxyz")])
    verdicts = [sorted(map(tuple, quality_rules.judge(documents, rules).collect())) for rules in (None, quality_rules.RULES, quality_rules.RULES[::-1])]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert {r[-1] for r in verdicts[0]} == {True, False}


def test_edit_distance_matches_dynamic_programming():
    rng = np.random.default_rng(1)
    for _ in range(100):
        p, t = (bytes(rng.integers(97, 100, rng.integers(1, n)).astype(np.uint8)) for n in (70, 90))
        row = [0] * (len(t) + 1)
        for i, c in enumerate(p):
            new = [i + 1]
            for j, d in enumerate(t):
                new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (c != d)))
            row = new
        assert decontamination.edit_distance_within(p, t) == min(row)


@pytest.mark.parametrize("block_items", [50_000, 1])
def test_benchmark_items_are_found_despite_edits(spark, block_items):
    items = ["The quick brown fox jumps over the lazy dog and runs away from it.", "Sixty zippers were quickly picked from the woven jute bag today.", "short", None]
    changed = items[0].replace("quick", "quack").replace("lazy", "lozy").upper().replace(" ", "\n ")
    texts = [f"Before. {items[0]} After.", changed, items[1][:40], None, "", items[0] + items[1], "short", items[0].replace("o", "0").replace("a", "4")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    documents = frame(spark, texts).drop("matches")
    got = {r.doc_id: sorted((m.item_id, m.edits) for m in r.matches) for r in decontamination.with_matches(documents, benchmark, block_items).collect()}
    assert got == {0: [(0, 0)], 1: [(0, 2)], 2: [], 3: [], 4: [], 5: [(0, 0), (1, 0)], 6: [], 7: []}


@pytest.mark.parametrize("size", [20, 25, 31, 40, 47, 60, 63, 64, 80, 99])
def test_items_of_any_size_are_found_with_all_their_edits(size):
    item = "".join(np.random.default_rng(size).choice(list("abcdefghij"), size))
    index = decontamination.ItemIndex([(7, item)])
    edits = size // 20
    for n in (edits, edits + 1):
        text = list(item)
        for k in range(n):
            text[(k + 1) * size // (n + 1)] = "#"
        found = index.search(*text_arrays.buffers(pa.array(["", "before " + "".join(text) + " after"])))
        assert found == ([(1, 7, edits)] if n == edits else [])


def test_url_rules(spark):
    rules = tuple(url_rules.site_rule(v, s) for v, s in (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/a")))
    urls = {None: ("", "", None, "allow"), "no url": ("", "", None, "allow"), "http://A.COM": ("a.com", "", None, "allow"),
            "x://m.Example.com/en/1?q": ("m.example.com", "/en/1", "example.com/en/", "block"), "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"), "x://net/abc#d": ("net", "/abc", "net/a", "block"),
            "x://casino.org/": ("casino.org", "/", None, "block"), "x://notnet?/a": ("notnet", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in url_rules.judge(pages, rules).orderBy("page_id").collect()] == list(urls.values())


def test_line_field_marginals_match_enumeration():
    rng, model = np.random.default_rng(2), line_quality.LineField(3)
    model.p = {"label": rng.normal(size=(3, 2)), "pair": rng.normal(size=(2, 2))}
    features, rows = rng.normal(size=(6, 3)), np.array([0, 0, 0, 1, 2, 2])
    chance = model.marginals(features, rows)[0]
    own = features @ model.p["label"]
    expected = np.zeros((3, 2))
    for code in range(8):
        y = [code >> i & 1 for i in range(3)]
        expected[range(3), y] += np.exp(sum(own[i, y[i]] for i in range(3)) + model.p["pair"][y[0], y[1]] + model.p["pair"][y[1], y[2]])
    assert np.allclose(chance[:3], expected / expected.sum(axis=1, keepdims=True))


def test_quality_is_learned(spark, texts):
    good, bad = [t for t in texts if t and len(words_of(t)) > 99], ["BUY NOW!! $$$ " * n for n in range(5, 45)]
    model = line_quality.train(pa.array(good + bad), np.array([1] * len(good) + [0] * len(bad)))
    scores = {r.doc_id: r.quality for r in line_quality.score(frame(spark, [good[0], "SELL IT!! $$$ " * 30, None, ""]), model).collect()}
    assert scores[0] > 0.9 > 0.1 > scores[1] and scores[2] == scores[3] == 0


def test_gradients_and_learning(spark):
    rng = np.random.default_rng(0)
    # "grumble" and its compounds play the part of toxic words.
    clean = [" ".join(rng.choice(WORDS, 90)) for _ in range(120)]
    toxic = [" ".join([*rng.choice(WORDS, 70), "grumblenow", *rng.choice(WORDS, 20)]) for _ in range(60)]
    column = pa.array(clean + toxic)
    model = toxicity.train(column, np.array([0] * 120 + [1] * 60))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(frame(spark, [clean[0], "w1 Grumblenow. w2", None, ""]), model).collect()}
    assert scores[1] > 0.5 > scores[0] and scores[2] == scores[3] == 0

    data, offsets = text_arrays.buffers(column[:3])
    hashes, triples, owner, words, rows = recurrent.word_table(data, offsets)
    first, length, doc = recurrent.cut_windows(rows, 3)
    small = recurrent.WindowClassifier(hashes)
    small.p = {k: v.astype(np.float64) for k, v in small.p.items()}
    args = (hashes, triples, owner, words, first, length, doc % 2, np.ones(len(first)))
    gradients = small.gradients(*args)[1]
    for name, g in gradients.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        small.p[name][at] += 1e-3
        above = small.gradients(*args)[0]
        small.p[name][at] -= 2e-3
        assert (above - small.gradients(*args)[0]) / 2e-3 == pytest.approx(g[at], rel=1e-2)
        small.p[name][at] += 1e-3


def test_models_train_in_a_task(spark):
    documents = frame(spark, ["all is well here " * 20, "BUY NOW!! $$$ " * 20] * 10 + [None, ""])
    labels = spark.createDataFrame([(i, 1 - i % 2 if i < 20 else None) for i in range(22)], "doc_id long, quality int").withColumn("toxic", F.col("quality"))
    scores = {r.doc_id: r.quality for r in line_quality.score(documents, line_quality.train_on(documents, labels)).collect()}
    assert scores[0] > 0.5 > scores[1] and scores[20] == scores[21] == 0
    for none in (labels.limit(0), labels.where("quality IS NULL")):
        assert line_quality.score(documents, line_quality.train_on(documents, none)).where("quality > 0.01").count() == 0
        assert toxicity.score(documents, toxicity.train_on(documents, none)).where("toxicity > 0.01").count() == 0


def test_stages_keep_extra_columns_whatever_their_names(spark, tmp_path):
    names = ["n_chars", "row", "removed", "removed_lines", "toxicity", "matches", "place", "component_id", "a.b"]
    rows = [(i, " ".join(WORDS[20 * i:20 * i + 15]) + ("\nthis is the very same last line" if i < 3 else ""), i, *(f"{c}{i}" for c in names[1:])) for i in range(6)]
    rows += [(6, None, None, *(None for _ in names[1:])), (7, "", 0, *("" for _ in names[1:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, " + ", ".join(f"`{c}` string" for c in names[1:]))
    spark.createDataFrame([(0, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, " ".join(WORDS[100:112]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, str(tmp_path))
        assert left.schema.simpleString() == docs.schema.simpleString()
        got = {r.doc_id: r for r in left.collect()}
        assert set(got) == set(range(8)) - ({5} if name == "decontamination" else set())
        assert all(tuple(r)[3:] == rows[i][3:] for i, r in got.items())
        assert (got[1].text == rows[1][1]) == (name != "line dedup")


def test_rules_are_ordered_by_what_reaches_them(spark):
    def marked(*marks):
        def rejects(data, offsets):
            until = time.thread_time() + 0.01  # all rules take equally long, so that only what they find orders them
            found = np.array([any(m in data[a:b].tobytes() for m in marks) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            while time.thread_time() < until:
                pass
            return found

        return quality_rules.Rule(str(marks), rejects)

    # The second rule finds more than the third, but nothing that the first leaves; the last one finds only texts that fail the base.
    rules = (marked(b"#a", b"#b"), marked(b"#a"), marked(b"#c"), marked(b"#d"))
    marks = ["#a"] * 30 + ["#b"] * 30 + ["#c"] * 10 + [""] * 20
    documents = frame(spark, [" ".join([*WORDS[:60], m]) for m in marks] + ["short #d"] * 200 + [None])
    assert quality_rules.order_rules(documents, rules) == [rules[i] for i in (0, 2, 1, 3)]
    assert quality_rules.order_rules(documents.limit(0), rules) == list(rules)


def test_many_url_rules_equal_every_rule_on_every_url(spark):
    rng = np.random.default_rng(8)
    parts = ["a", "b", "shop", "news", "x1", "casino"]

    def some(n):
        return list(rng.choice(parts, n))

    rules = [url_rules.site_rule(str(rng.choice(["allow", "block"])), ".".join([*some(rng.integers(0, 3)), "com"]) + "/" + "/".join(some(rng.integers(0, 3)))) for _ in range(80)]
    rules = list({r.name: r for r in [*rules, url_rules.word_rule("block", "casino"), url_rules.word_rule("allow", "shop news")]}.values())
    urls = [None, "", "no url", *(f"http://{'.'.join([*some(rng.integers(0, 4)), 'com'])}/{'/'.join(some(rng.integers(0, 4)))}?q" for _ in range(300))]
    pages = spark.createDataFrame([*enumerate(urls), (3, urls[3])], "page_id long, url string")
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens)) for r in rules] + [("none", "block", None, ["com"]), ("bare", "block", ".", [])],
                                  "name string, verdict string, pattern string, tokens array<string>")
    got = url_rules.judge_by_table(pages, table).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        fitting = [rule for rule in rules if re.search(rule.pattern.replace(r"\A", "^"), r.host + r.path)]
        best = max(fitting, key=lambda rule: (len(rule.name), rule.name), default=None)
        assert (r.rule, r.verdict) == ((best.name, best.verdict) if best else (None, "allow"))
    few = {r.page_id: r for r in url_rules.judge(pages, tuple(rules), ()).collect()}
    assert all((few[r.page_id].rule, few[r.page_id].verdict) == (r.rule, r.verdict) for r in got)
