"""Document quality from a linear-chain conditional random field over the document's lines.

Each line is good or bad.  Its evidence is its own shape and that of the lines before and
after it; learned transitions make neighbours agree.  A document's quality is the mean
probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import recurrent, text_arrays, training_rows

TRAINING_ROWS = 4000
STEPS = 150
SHAPE = 14


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, byte lengths and rows of all lines that have a word."""
    starts, ends, rows = text_arrays.line_spans(data, offsets)
    word_start, word_end, word_row = text_arrays.word_spans(data, offsets)
    begin, end = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    full = end > begin
    starts, ends, rows, begin, end = starts[full], ends[full], rows[full], begin[full], end[full]
    if not len(starts):
        return np.zeros((0, 3 * SHAPE + 1)), np.zeros(0), rows

    def share(chosen: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(chosen)] = True
        before = text_arrays.counts_before(table[data])
        return before[ends] - before[starts]

    hashes = text_arrays.span_hashes(data, word_start, word_end)
    n_words, length = end - begin, ends - starts
    upper, lower = share(bytes(range(65, 91))), share(bytes(range(97, 123)))

    def repeated(width: int) -> np.ndarray:
        """Per line, the share of its words that equal the word ``width`` places before."""
        same = np.zeros(len(hashes), bool)
        same[width:] = (hashes[width:] == hashes[:-width]) & (word_row[width:] == word_row[:-width])
        before = text_arrays.counts_before(same)
        return (before[end] - before[begin]) / n_words

    key = text_arrays.mix(hashes + text_arrays.mix(word_row.astype(np.uint64)))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    seen = np.zeros(len(hashes), bool)
    seen[order[1:]] |= equal
    old = text_arrays.counts_before(seen)
    lines = text_arrays.mix(text_arrays.span_hashes(data, starts, ends) + text_arrays.mix(rows.astype(np.uint64)))
    _, group, copies = np.unique(lines, return_inverse=True, return_counts=True)
    words = n_words.astype(float)
    shape = np.stack([
        np.log1p(words) / 4, np.log1p(length / words) / 2, np.minimum(share(b"#*$%&<>") / words, 2), np.minimum(share(b"|") / words, 2),
        np.minimum(share(b"!") / words, 2), np.minimum(share(b",.;:?") / words, 2), upper / np.maximum(upper + lower, 1),
        share(b"0123456789") / length, np.minimum(share(b"@/\\=_{}[]~^+") / words, 2), repeated(1), repeated(2),
        (old[end] - old[begin]) / words, np.minimum(copies[group] - 1, 3) / 3, np.isin(data[ends - 1], list(b".!?:")).astype(float)], axis=1)
    near = np.zeros((len(shape), 2 * SHAPE))
    same = rows[1:] == rows[:-1]
    near[1:, :SHAPE][same] = shape[:-1][same]
    near[:-1, SHAPE:][same] = shape[1:][same]
    return np.concatenate([shape, near, np.ones((len(shape), 1))], axis=1), length.astype(float), rows


class LineField:
    """Weights of both labels, and the strength of each pair of neighbouring labels."""

    def __init__(self, features: int = 3 * SHAPE + 1):
        self.p = {"label": np.zeros((features, 2)), "pair": np.zeros((2, 2))}
        self.scale, self.shift = 1.0, 0.0

    def marginals(self, features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Each line's label probabilities, the expected label pairs, and the summed log normaliser."""
        own, pair = features @ self.p["label"], self.p["pair"]
        _, first, length = np.unique(rows, return_index=True, return_counts=True)
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        forward, backward = own.copy(), np.zeros_like(own)
        longest = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(longest + 1), "left")  # documents with more than t lines
        for t in range(1, longest):
            at = first[:active[t]] + t
            forward[at] += np.logaddexp(forward[at - 1, :1] + pair[0], forward[at - 1, 1:] + pair[1])
        for t in range(longest - 2, -1, -1):
            at = first[:active[t + 1]] + t
            ahead = own[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(ahead[:, :1] + pair[:, 0], ahead[:, 1:] + pair[:, 1])
        total = forward + backward
        norm = np.logaddexp(total[:, 0], total[:, 1])
        joined = np.flatnonzero(rows[1:] == rows[:-1])
        both = np.exp(forward[joined][:, :, None] + pair + (own + backward)[joined + 1][:, None, :] - norm[joined][:, None, None])
        return np.exp(total - norm[:, None]), both.sum(axis=0), float(norm[first].sum())

    def document_scores(self, features: np.ndarray, length: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Length-weighted share of good lines as log odds; not a number for rows without words."""
        good = self.marginals(features, rows)[0][:, 1]
        weight = np.bincount(rows, length, n)
        mean = np.clip(np.bincount(rows, good * length, n) / np.where(weight > 0, weight, np.nan), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def quality(self, logits: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(logits), recurrent._sigmoid(self.scale * np.nan_to_num(logits) + self.shift), 0.0)


def train(texts: pa.Array, labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Fit the field to documents labelled 1 (good) or 0; lines take their document's label."""
    parts = []
    for row, data, offsets in text_arrays.chunks(texts):
        features, length, rows = line_features(data, offsets)
        parts.append((features, length, rows + row))
    model = LineField()
    if not parts or len(np.unique(labels)) < 2:
        model.shift = 20.0 if len(labels) and labels.all() else -20.0
        return model
    features, length, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
    target = labels[rows].astype(int)
    balance = np.where(target == 1, 0.5 / max((target == 1).mean(), 1e-9), 0.5 / max((target == 0).mean(), 1e-9))
    joined = rows[1:] == rows[:-1]
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (target[:-1][joined], target[1:][joined]), 1)
    optimiser = recurrent.Adam(model.p, 0.1)
    for _ in range(steps):
        chance, pairs, _ = model.marginals(features, rows)
        chance[np.arange(len(target)), target] -= 1
        optimiser.step({"label": features.T @ (chance * balance[:, None]) / len(rows) + 1e-4 * model.p["label"],
                        "pair": (pairs - seen_pairs) / len(rows) + 1e-2 * model.p["pair"]})
    logits = model.document_scores(features, length, rows, len(labels))
    full = np.isfinite(logits)
    model.scale, model.shift = recurrent.fit_logistic(logits[full], labels[full])
    return model


def score(documents: DataFrame, model: LineField) -> DataFrame:
    """``doc_id, quality`` (0 to 1, higher is better) for every row; a text without words scores 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                value = model.quality(model.document_scores(*line_features(data, offsets), len(offsets) - 1))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(value)), pa.array(value)], ["doc_id", "quality"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, quality double")


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineField:
    """Train on at most ``rows`` documents of ``labels(doc_id, quality)``."""
    return training_rows.fit(training_rows.labelled(documents, labels, "quality", rows), train)
