"""Bounded, repeatable samples of labelled documents for the models trained here."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")


def labelled(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, label, text)`` of at most ``rows`` labelled documents, chosen by a hash of the id.

    Labels other than 0 and 1 are ignored.  The chosen labels are few by construction,
    so they are broadcast and the documents are not shuffled.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def fit(sample: DataFrame, train: Callable[[pa.Array, np.ndarray], Model]) -> Model:
    """``train(texts, labels)`` on the rows of a bounded ``sample(doc_id, label, text)``.

    It runs in one task, so the driver gets the finished model only.  The rows are sorted, so a repeated
    task gives the same model.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column("text").cast(pa.large_string()), b.column("label").to_numpy(zero_copy_only=False)) for b in batches]
        texts = pa.concat_arrays([pa.array([], pa.large_string()), *(t for t, _ in columns)])
        labels = np.concatenate([np.zeros(0, np.int32), *(n for _, n in columns)])
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(train(texts, labels))], pa.binary())})

    rows = sample.repartition(1).sortWithinPartitions("doc_id", "label", F.xxhash64("text")).select("label", "text")
    found = rows.mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else train(pa.array([], pa.large_string()), np.zeros(0, np.int32))
