"""Token counts, whitening and spelling variants against plain recounts.  All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import encoding, queries, spelling, token_counts, whitening


@pytest.mark.parametrize("chunk,overlap", [(16, 4), (64, 8), (500, 20)])
def test_spliced_counts_equal_whole_texts(chunk, overlap):
    counter = token_counts.TokenCounter(encoding.tokenizer_file(queries.PIECE_TOKENIZER), chunk, overlap)
    rng = np.random.default_rng(chunk)
    texts = [None, "", " ", "a" * 999, "ab" * 700, "日本語" * 300, "👍🏽" * 99, " " * 700, "\n" * 300, "▁x " * 200, "<s>hello</s><unk>" * 60, "the" * 500,
             *("".join(rng.choice(list("aab e\n\x00▁é日👍"), 600)) for _ in range(20)), *(" ".join(rng.choice(["in", "ter", "nation", "al", "12"], 300)) for _ in range(5))]
    for text in texts:
        assert counter.count(text) == len(counter.processor.encode(text or ""))
    assert counter._spliced("the cat sat on the mat " * 200) is not None


def test_token_counts_keep_rows_and_replace_their_column(spark):
    documents = spark.createDataFrame([(1, "two words", "x"), (1, "two words", "x"), (None, None, None), (2, "", "y")], "doc_id long, text string, n_tokens string")
    counted = token_counts.with_token_counts(documents, encoding.tokenizer_file(queries.PIECE_TOKENIZER))
    assert sorted((r.doc_id or 0, r.n_tokens) for r in counted.collect()) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert token_counts.with_token_counts(documents.limit(0), encoding.tokenizer_file(queries.PIECE_TOKENIZER)).count() == 0


@pytest.mark.parametrize("values", [[9, 7, 5, 3, 1], [4, 4, 4, 1, 1], [1e9, 1, 1e-3, 0, 0], [2] * 5, [0] * 5, [5, 5 - 1e-9, 3, 3, -1e-12]])
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(5, 5)))[0]
    v = basis * values @ basis.T
    found, vectors = whitening.components(v, 5)
    size = max(np.abs(values))
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * size)
    assert np.allclose(v @ vectors, vectors * found, rtol=0, atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.3]).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *[vectors[0]] * 100])]
    odd = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, []), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").withColumn("deviation", F.lit("x")).repartition(5)
    model = whitening.fit(frame, "v", 4)
    got = {r.vec_id: r for r in whitening.apply(frame, model, "v").collect()}
    assert set(got) == set(range(400))
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    values, columns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(300)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert got[350].whitened == got[0].whitened
    assert model.n == len(distinct) and model.identity_error < 1e-12
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    assert got[7].deviation == sum((model.n * int(a) - int(s)) ** 2 for a, s in zip(x[7], distinct.sum(axis=0), strict=True))


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.whitened, r.deviation) for r in whitening.apply(same, whitening.fit(same)).collect()] == [([], 0)] * 2
    assert whitening.fit(same.limit(0)) is None
    assert whitening.apply(same, None).collect() == []


def edits(word, letters):
    parts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in letters} | {a + c + b[1:] for a, b in parts if b for c in letters}) - {word}


def test_variants_match_all_edits(spark, monkeypatch):
    # Small cells and leaves, so that words are searched in many boxes.
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abcéèß"), rng.integers(1, 7))) for _ in range(900)} | {"z" * 40, "z" * 41, "日本"}
    counts = {w: int(10 ** rng.integers(0, 5)) * int(rng.integers(1, 4)) for w in sorted(words)}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string").repartition(4)
    got = {r.word: r for r in spelling.variants(frame).collect()}
    assert set(got) == words

    def form(word):
        near = edits(word, "abcéèßz") & words
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        return len(near), best if best and counts[best] >= 10 * counts[word] else None

    for word in words:
        n_near, own = form(word)
        assert (got[word].n_near, got[word].form, got[word].form_n) == (n_near, own, counts.get(own))
        last = word
        while form(last)[1]:
            last = form(last)[1]
        assert got[word].root == last
    assert any(got[w].root != (got[w].form or w) for w in words)


def test_words_are_counted_in_whole_texts(spark):
    documents = spark.createDataFrame([(1, "Élan-ÉLAN  straßes STRAßES"), (2, "straßes, a×b " * 3), (3, None), (4, "")], "doc_id long, text string")
    words = spelling.words_of(documents)
    assert sorted({r.word for r in words.collect()}) == ["a×b", "straßes", "Élan"]
    assert {r.word: r.n for r in spelling.frequent(words, 4, 2).collect()} == {"Élan": 2, "straßes": 5}
    assert spelling.variants(spelling.frequent(words.limit(0))).collect() == []
