"""Word, shingle and line arithmetic on whole Arrow text columns with numpy.

A text column is handled as one UTF-8 byte buffer with row offsets.  Words are
runs of anything but ASCII white space.  They become 64-bit hashes in a few
passes over the bytes, so later steps compare integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 4 << 20
_PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)

_is_blank = np.zeros(256, bool)
_is_blank[list(BLANKS)] = True
_rng = np.random.default_rng(20)
_byte_value = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_folded_value = _byte_value.copy()
_folded_value[ord("A"):ord("Z") + 1] = _byte_value[ord("a"):ord("z") + 1]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grow_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        ones = np.ones(n, np.uint64)
        ones[1:] = _BASE
        _powers = np.multiply.accumulate(ones)
        ones[1:] = inverse
        _inverses = np.multiply.accumulate(ones)
    return _powers, _inverses


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and row offsets of a string column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``size`` bytes, as (first row, bytes, offsets)."""
    data, offsets = buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans, which are in order and do not overlap."""
    values = _folded_value if fold_case else _byte_value
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # bounded working memory whatever the length of the text
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE_BYTES, "right")))
        lo, hi = int(starts[i]), int(ends[j - 1])
        power, inverse = _grow_powers(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * power[:hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and rows of all words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_is_blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts, byte ends and rows of all ``\\n``-separated lines; each text has at least one."""
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([offsets[1:], breaks])
    # Within a row both sorted starts and sorted ends walk the lines in order.
    order = np.lexsort((starts, rows))
    return starts[order], ends[np.lexsort((ends, rows))], rows[order]


def counts_before(mask: np.ndarray) -> np.ndarray:
    """Running counts, so that ``c[end] - c[start]`` counts the true bytes of a span."""
    out = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=out[1:])
    return out


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows inside one row, and their first words' positions."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= _BASE
        out += hashes[i:i + n]
    at = np.flatnonzero(rows[:n] == rows[width - 1:])
    return mix(out[at]), at
