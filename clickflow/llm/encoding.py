"""Whole text columns to token ids, encoding each distinct word once.

The supported tokenizers split a text so that no token spans the start of white space after a word.
Nor does one span a plain letter and a comma, full stop or the like after it.  A text can thus
be cut in these places and its parts encoded alone; the ids are the same as for the whole text.  Corpora repeat their words, so most parts come from a cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickflow.llm import text_arrays

CACHED_PARTS = 2_000_000  # about 30 bytes each
# White space of several bytes: U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_BLANKS = ["\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　"]
_letter, _closes = np.zeros(256, bool), np.zeros(256, bool)
_letter[[*range(65, 91), *range(97, 123)]] = True
_closes[list(b",.;:!?")] = True
_wide = {int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in WIDE_BLANKS}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        self.tokenizer = Tokenizer.from_file(path)
        # Strings of special tokens may span the places where a text is cut, so texts with the start of one are encoded whole.
        self.marks = {t.content[:2].encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self._clear()

    def _clear(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes and their entries
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)  # the entries' ids, one after another

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The cache entry of every part; new parts are encoded."""
        hashes, first, place = np.unique(text_arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_PARTS:
            self._clear()
        at = np.searchsorted(self.known, hashes)
        found = np.append(self.known, np.uint64(0))[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        entry = np.where(found, np.append(self.entry, -1)[at], -1)
        new = np.flatnonzero(~found)
        if len(new):
            coded = self._encode([data[s:e].tobytes().decode() for s, e in zip(starts[first[new]], ends[first[new]], strict=True)])
            entry[new] = np.arange(len(new)) + len(self.starts) - 1
            self.known, self.entry = np.insert(self.known, at[new], hashes[new]), np.insert(self.entry, at[new], entry[new])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(c) for c in coded])])
            self.ids = np.concatenate([self.ids, np.fromiter((i for c in coded for i in c), np.uint32)])
        return entry[place.ravel()]

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of rows as (first row, ids, row offsets in ids); each row ends with ``end_id``, null is empty."""
        for row, data, offsets in text_arrays.chunks(texts):
            n = len(offsets) - 1
            blank = text_arrays._is_blank[data]
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = (blank[1:] & ~blank[:-1]) | (_closes[data[1:]] & _letter[data[:-1]])
            cut[offsets[:-1]] = True
            whole = np.union1d(self._rows_with_wide_blanks(data, offsets), self._rows_with_marks(data, offsets))
            starts = np.flatnonzero(cut[:-1])
            rows = np.searchsorted(offsets, starts, "right") - 1
            plain = ~np.isin(rows, whole)
            ends = np.append(starts[1:], len(data))[plain]
            starts, rows = starts[plain], rows[plain]
            entry = self._places(data, starts, ends)
            length = self.starts[entry + 1] - self.starts[entry]
            ids = self.ids[_ranges(self.starts[entry], length)]
            counts = np.bincount(rows, length, n).astype(np.int64)
            if len(whole):
                coded = dict(zip(whole.tolist(), self._encode([data[offsets[i]:offsets[i + 1]].tobytes().decode() for i in whole]), strict=True))
                bounds = np.append(0, np.cumsum(counts))
                ids = np.concatenate([np.asarray(coded[i], np.uint32) if i in coded else ids[bounds[i]:bounds[i + 1]] for i in range(n)])
                counts[whole] = [len(coded[i]) for i in whole.tolist()]
            bounds = np.append(0, np.cumsum(counts + 1))
            out = np.full(bounds[-1], end_id, np.uint32)
            inner = np.ones(len(out), bool)
            inner[bounds[1:] - 1] = False
            out[inner] = ids
            yield row, out, bounds

    def _rows_with_marks(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = data.tobytes()
        at = [m.start() for mark in self.marks for m in re.finditer(re.escape(mark), text)]
        return np.unique(np.searchsorted(offsets, np.array(at, np.int64), "right") - 1)

    @staticmethod
    def _rows_with_wide_blanks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        at = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
        padded = np.append(data, np.zeros(2, np.uint8)).astype(np.int64)
        last = np.where(padded[at] == 0xC2, 0, padded[at + 2])
        found = np.isin(padded[at] << 16 | padded[at + 1] << 8 | last, list(_wide))
        return np.unique(np.searchsorted(offsets, at[found], "right") - 1)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)
