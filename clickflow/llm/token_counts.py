"""Token counts of texts of any length, equal to those of one call of the tokenizer per text.

Huge texts are encoded in overlapping chunks, so that memory and time grow with the chunk and not with the square
or the whole of the text.  Two chunks may cut their common part into different tokens near the chunks' ends.  They are joined in front of
a token that both have in the same place.  This is safe for byte-pair encoding: a row of tokens is the text's own encoding exactly if
every two neighbours would stay as they are when encoded alone, and each two neighbours of the joined row are
neighbours in one of the chunks.  If the chunks have no token in common, the overlap is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 1 << 7
# Put before a chunk, it takes the blank that the tokenizer adds to every text and joins with no letter.
_LEAD = "\n"


class TokenCounter:
    """Counts tokens as a byte-pair model of the sentencepiece library gives them."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor, self.chunk, self.overlap = SentencePieceProcessor(model_file=path), chunk, overlap
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        # Characters that a token covers.  One without a piece of its own is spelled in bytes, and the first of them covers it.
        self.sizes = np.array([int(not 0x80 <= int(p[3:5], 16) < 0xC0) if self.processor.is_byte(i) else len(p) for i, p in enumerate(pieces)])

    def _tokens(self, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and first characters of the tokens of ``text[begin:end]``; None if they do not add up to the text."""
        lead = _LEAD if begin else ""
        ids = np.array(self.processor.encode(lead + text[begin:end]), np.int64)
        ends = np.cumsum(self.sizes[ids]) + begin - len(lead) - 1
        return (ids, ends - self.sizes[ids]) if ends[-1] == end else None

    def count(self, text: str | None) -> int:
        text = text or ""
        if len(text) <= self.chunk:
            return len(self.processor.encode(text))
        spliced = self._spliced(text)
        return len(self.processor.encode(text)) if spliced is None else spliced

    def _spliced(self, text: str) -> int | None:
        """The count from chunks, or None if some neighbours have no token in common."""
        total, first, end = 0, 0, self.chunk  # ``first``: the present chunk's first token that counts
        tokens = self._tokens(text, 0, end)
        while tokens is not None and end < len(text):
            ids, starts = tokens
            overlap, reach = self.overlap, min(end + self.chunk, len(text))
            while True:
                # A chunk that begins with a token of the one before it soon falls into step, even within a run of one letter.
                at = max(int(np.searchsorted(starts, end - overlap)), first)
                following = self._tokens(text, int(max(starts[min(at, len(starts) - 1)], 0)), reach)
                if following is None:
                    return None
                place = self._common(ids, starts, first, *following)
                if place:
                    break
                if at == first:
                    return None
                overlap *= 2
            total += place[0] - first
            tokens, first, end = following, place[1], reach
        return None if tokens is None else total + len(tokens[0]) - first

    def _common(self, ids: np.ndarray, starts: np.ndarray, first: int, next_ids: np.ndarray, next_starts: np.ndarray) -> tuple[int, int] | None:
        """Where both chunks have the same token, from ``first`` on; later bytes of a character have no place of their own."""
        own = first + np.flatnonzero(self.sizes[ids[first:]])
        other = np.flatnonzero(self.sizes[next_ids])
        _, a, b = np.intersect1d(starts[own] * len(self.sizes) + ids[own], next_starts[other] * len(self.sizes) + next_ids[other], return_indices=True)
        return (int(own[a[0]]), int(other[b[0]])) if len(a) else None


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per model file and Python worker."""
    return TokenCounter(path)


def with_token_counts(documents: DataFrame, model: str, name: str = "n_tokens") -> DataFrame:
    """``documents`` with the number of tokens of ``text`` as ``name``, in place of a column of that name.

    ``model`` is the path of a sentencepiece byte-pair model with byte fallback, present on every executor.  No begin or end tokens are counted.
    Null and empty texts have none; strings that look like special tokens are ordinary text.
    """
    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([counter(model).count(t.as_py()) for t in texts], pa.int64())

    return documents.withColumn(name, tokens("text"))
