"""Toxicity scores: a small recurrent network reads every window of every document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.llm import recurrent, text_arrays, training_rows

TRAINING_ROWS = 3000
THRESHOLD = 0.3
EPOCHS = 5
MIN_DOCUMENTS = 4  # rarer words are read by their characters alone
STEPS = 60
BATCH = 64


def train(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 3) -> recurrent.WindowClassifier:
    """Fit the network to documents labelled 1 (toxic) or 0.

    A document's label says that some window of it is toxic, or none.  So a clean document
    teaches with any of its windows, a toxic one with the window that now scores highest.
    """
    rng = np.random.default_rng(seed)
    data, offsets = text_arrays.buffers(texts)
    hashes, triples, owner, words, rows = recurrent.word_table(data, offsets)
    pairs = np.unique(words * len(labels) + rows)
    toxic = labels[pairs % len(labels)] == 1
    found = np.bincount(pairs // len(labels), minlength=len(hashes))
    found_toxic = np.bincount(pairs[toxic] // len(labels), minlength=len(hashes))
    frequent = found >= MIN_DOCUMENTS
    model = recurrent.WindowClassifier(hashes[frequent])
    # A word's vector starts from how much more common it is in toxic documents.
    odds = (np.log((found_toxic + 0.5) / (labels.sum() + 1)) - np.log((found - found_toxic + 0.5) / ((1 - labels).sum() + 1)))
    model.p["word"][:-1, 0] = np.clip(odds[frequent], -1, 4)
    first, length, doc = recurrent.cut_windows(rows, len(labels))
    if not len(first) or len(np.unique(labels[doc])) < 2:
        model.shift = -20.0 if not labels.any() else 20.0
        return model
    bad = labels[doc] == 1
    optimiser = recurrent.Adam(model.p, 0.01)
    for epoch in range(epochs):
        if epoch:
            score = model.window_logits(model.inputs(hashes, triples, owner)[0], words, first[bad], length[bad])
            order = np.lexsort((-score, doc[bad]))
            best = order[np.unique(doc[bad][order], return_index=True)[1]]
            positive = np.flatnonzero(bad)[best]
        else:
            positive = np.flatnonzero(bad)
        negative = np.flatnonzero(~bad)
        for _ in range(STEPS):
            pick = np.concatenate([rng.choice(positive, BATCH // 2), rng.choice(negative, BATCH)])
            weight = np.full(len(pick), 1 / len(pick))
            optimiser.step(model.gradients(hashes, triples, owner, words, first[pick], length[pick], labels[doc[pick]], weight)[1])
    top = np.concatenate([document_logits(model, *part) for _, *part in text_arrays.chunks(texts, 1 << 20)])
    full = np.isfinite(top)
    model.scale, model.shift = recurrent.fit_logistic(top[full], labels[full])
    return model


def document_logits(model: recurrent.WindowClassifier, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's highest window logit; minus infinity for a text without words."""
    hashes, triples, owner, words, rows = recurrent.word_table(data, offsets)
    first, length, doc = recurrent.cut_windows(rows, len(offsets) - 1)
    out = np.full(len(offsets) - 1, -np.inf)
    if len(first):
        np.maximum.at(out, doc, model.window_logits(model.inputs(hashes, triples, owner)[0], words, first, length))
    return out


def score(documents: DataFrame, model: recurrent.WindowClassifier, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``toxicity`` (0 to 1), which replaces one of that name, for every row; a null or empty text scores 0."""
    keep = tuple(k for k in keep if k != "toxicity")
    schema = documents.select(*keep).schema.add("toxicity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                top = document_logits(model, data, offsets)
                value = np.where(np.isfinite(top), recurrent._sigmoid(model.scale * np.where(np.isfinite(top), top, 0) + model.shift), 0.0)
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(row, len(top)) for k in keep), pa.array(value)],
                                                 [*keep, "toxicity"])

    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> recurrent.WindowClassifier:
    """Train on at most ``rows`` documents of ``labels(doc_id, toxic)``."""
    return training_rows.fit(training_rows.labelled(documents, labels, "toxic", rows), train)
