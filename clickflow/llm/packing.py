"""Pack tokenised documents into fixed-length training sequences with little padding.

Only lengths matter for packing, and there are at most as many as a sequence has
tokens.  So the driver packs the *counts* of the lengths: it fills a bin, best fit first;
then it tries to replace the bin's smallest piece by two unpacked pieces that leave a
smaller gap; and it repeats that bin as often as the counts allow.  The plan stays small
whatever the corpus, and the tasks then look up each piece's place by its length and rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow import workspace
from clickflow.llm import encoding

SEQUENCE_TOKENS = 2048
END_ID = 0


def plan_bins(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, one row per run of equal bins and piece:
    length, rank of its first piece among that length, sequence of that piece, offset, and number of bins.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    given = np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    while True:
        here = np.flatnonzero(left)
        if not len(here):
            return np.array(rows, np.int64).reshape(-1, 5)
        inside, gap, free = [], size, left.copy()
        while len(fits := here[:np.searchsorted(here, gap, "right")]):
            fits = fits[free[fits] > 0]
            if not len(fits):
                break
            inside.append(int(fits[-1]))
            free[fits[-1]] -= 1
            gap -= inside[-1]
        if gap:
            two = _tighter_pair(free, inside[-1], inside[-1] + gap)
            if two:
                inside[-1:] = two
        use = Counter(inside)
        bins = min(int(left[length]) // n for length, n in use.items())
        offset = 0
        for length in inside:
            rows.append((length, given[length], sequence, offset, bins))
            given[length] += bins
            left[length] -= bins
            offset += length
        sequence += bins


def _tighter_pair(free: np.ndarray, smallest: int, room: int) -> list[int] | None:
    """Two unpacked lengths that together exceed ``smallest`` and fill ``room`` best, or None."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return None
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    other = np.where(partner >= 0, lengths[partner], 0)
    alone = (other == lengths) & (free[lengths] < 2)
    other[alone] = np.where(partner[alone] > 0, lengths[partner[alone] - 1], 0)
    total = np.where(other > 0, lengths + other, 0)
    best = int(total.argmax())
    return sorted((int(lengths[best]), int(other[best])), reverse=True) if total[best] > smallest else None


def _pieces(path: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, ids, bounds in encoding.encoder(path).encode(batch.column("text"), END_ID):
                tokens = np.diff(bounds)
                pieces = -(-tokens // size)
                owner = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = tokens - (pieces - 1) * size  # only the first piece may be shorter
                start = np.where(piece > 0, first[owner] + (piece - 1) * size, 0)
                length = np.where(piece > 0, size, first[owner])
                at = bounds[owner] + start
                raw = ids.astype("<u4").tobytes()
                rank = []
                for n in length.tolist():
                    rank.append(seen[n])
                    seen[n] += 1
                columns = {
                    "doc_id": doc_ids.take(pa.array(owner + row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                    "length": pa.array(length), "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist(), strict=True)], pa.int64()),
                    "task": pa.array(np.full(len(piece), task), pa.int32()), "rank": pa.array(rank, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _place(plan: np.ndarray):
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    length, first, sequence, offset, _ = plan[order].T
    stride = int(first.max(initial=0)) + 2**40  # ranks stay below it, so length and rank make one sortable key

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(length * stride + first, batch.column("length").to_numpy() * stride + rank, "right") - 1
            columns = {k: batch.column(k) for k in batch.schema.names if k != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(sequence[at] + rank - first[at]), "offset": pa.array(offset[at])})
    return run


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document, with its sequence and its offset there.

    Columns: ``doc_id, piece, start, length, ids_crc32``, then ``ids`` if wanted, ``sequence_id, offset``.
    Each document is encoded whole and closed with id 0.  Only documents over ``size`` tokens are cut; all
    their pieces but the first are full.  A null or empty text is the end id alone.  Repeated
    rows and null ids are packed like any other row.
    """
    workspace.ensure_context_checkpoint_dir(documents.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    extra = ", ids array<int>" if with_ids else ""
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer, size, with_ids), f"{schema}, task int, rank long{extra}").checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    plan = plan_bins({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    before = counts.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select(
        *[k for k in pieces.columns if k not in ("task", "rank")], (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(_place(plan), f"{schema}{extra}, sequence_id long, offset long")
