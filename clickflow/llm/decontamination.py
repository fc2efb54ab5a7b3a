"""Find benchmark items inside documents, with up to one edit in twenty characters.

An item of ``n`` bytes may have ``n // 20`` edits.  It is split into one piece more than that, so
each occurrence holds at least one piece unchanged.  Exact piece hits are found at every
place of every text by comparing 16 bytes at a time, or 10 for items with shorter pieces; each hit is then verified by
Myers' bit-parallel edit distance around the place where the item would lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import text_arrays

BYTES_PER_EDIT = 20
KEY_BYTES = (16, 10)  # pieces have 10 bytes at least, those of items from 80 bytes on 16
BLOCK_ITEMS = 50_000
_FILTER_BITS = 20


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold A-Z to a-z and white-space runs to one space, dropping them at a text's start."""
    blank = text_arrays._is_blank[data]
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    keep[first] = ~blank[first]
    out = np.where(blank, 32, np.where((data >= 65) & (data <= 90), data + 32, data)).astype(np.uint8)[keep]
    return out, text_arrays.counts_before(keep)[offsets]


def edit_distance_within(pattern: bytes, text: bytes) -> int:
    """The least edit distance between ``pattern`` and any substring of ``text``."""
    places: dict[int, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus, score = full, 0, len(pattern)
    best = score
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus), plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down, equal = up << 1, down << 1, equal | minus
        plus, minus = (down | ~(equal | up)) & full, up & equal & full
    return best


def _keys(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes, 8 to 16, from each place on."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((n + width - 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
    keys = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    keys += eight[width - 8:]
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys


class PieceTable:
    """Pieces of items, by the hash of their first ``width`` bytes."""

    def __init__(self, width: int, pieces: list[tuple[int, int, int]]):
        keys, owners, starts = zip(*pieces, strict=True)
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.width, self.keys = width, np.array(keys, np.uint64)[order]
        self.owners, self.starts = np.array(owners, np.int64)[order], np.array(starts, np.int64)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``data`` where pieces begin, and the range of those pieces in the table."""
        keys = _keys(data, self.width)
        at = np.flatnonzero(self.filter[keys >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        return at[high > low], low[high > low], high[high > low]


class ItemIndex:
    """A block of items and the tables of their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        data, offsets = normalise(*text_arrays.buffers(pa.array([t for _, t in items], pa.string())))
        self.items, tables = [], {width: [] for width in KEY_BYTES}
        for i, (item_id, _) in enumerate(items):
            text = data[offsets[i]:offsets[i + 1]].tobytes().rstrip()
            if len(text) < BYTES_PER_EDIT:
                continue
            edits = len(text) // BYTES_PER_EDIT
            pieces = edits + 1
            width = next(w for w in KEY_BYTES if w <= len(text) // pieces)
            hashes = _keys(np.frombuffer(text, np.uint8), width)
            tables[width] += [(hashes[a], len(self.items), a) for a in (len(text) * k // pieces for k in range(pieces))]
            self.items.append((item_id, text, edits))
        self.tables = [PieceTable(width, pieces) for width, pieces in tables.items() if pieces]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """``(row, item_id, edits)`` for each item that a row contains, from its first occurrence."""
        data, offsets = normalise(data, offsets)
        found: dict[tuple[int, int], int] = {}
        tried: dict[tuple[int, bytes], int] = {}
        for table in self.tables:
            at, low, high = table.hits(data)
            rows = np.searchsorted(offsets, at, "right") - 1
            for place, row, a, b in zip(at.tolist(), rows.tolist(), low.tolist(), high.tolist(), strict=True):
                for k in range(a, b):
                    owner = int(table.owners[k])
                    if (row, owner) in found:
                        continue
                    _, text, edits = self.items[owner]
                    begin = place - int(table.starts[k])
                    around = data[max(begin - edits, offsets[row]):min(begin + len(text) + edits, offsets[row + 1])].tobytes()
                    if (owner, around) not in tried:
                        tried[owner, around] = 0 if text in around else edit_distance_within(text, around)
                    if tried[owner, around] <= edits:
                        found[row, owner] = tried[owner, around]
        return [(row, self.items[owner][0], edits) for (row, owner), edits in sorted(found.items())]


def with_matches(documents: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``documents`` and a column ``matches``, which replaces one of that name: the items (``item_id``, ``edits``) that the text contains.

    Case and the kind and length of white space do not count; edits count UTF-8 bytes.  Items
    under 20 bytes are too short to tell a copy from chance and are left out, as are null ones.  Every row
    comes back once; a null or empty text matches nothing.  The benchmark is sent to the
    tasks in blocks of about ``block_items`` items, each of which reads all texts.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-items.count() // block_items))
    out = documents.withColumn("matches", F.array().cast("array<struct<item_id:long,edits:int>>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        out = out.mapInArrow(_search([(r.item_id, r.text) for r in rows]), out.schema)
    return out


def _search(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            matches = batch.column("matches").to_pylist()
            for first, data, offsets in text_arrays.chunks(batch.column("text")):
                for row, item_id, edits in index.search(data, offsets):
                    matches[first + row] = matches[first + row] + [{"item_id": item_id, "edits": edits}]
            at = batch.schema.get_field_index("matches")
            yield batch.set_column(at, "matches", pa.array(matches, batch.schema.field(at).type))
    return run
