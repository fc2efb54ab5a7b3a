"""Fast similarity sketches of word-shingle sets, cut into bands.

A sketch has ``bins`` coordinates.  In each round every shingle is thrown into
one hashed bin with a hashed value; the round number leads the value, and only
the smallest value of a bin stays.  Throwing stops once all bins are filled, so
one or two rounds do for usual texts.  From round ``bins`` on, round ``bins + i``
throws every shingle into bin ``i``, which fills every bin of the smallest set
too.  Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the number of agreements concentrates as for independent hashes.
"""

from __future__ import annotations

import numpy as np

from clickflow.llm import text_arrays

SHINGLE_WORDS = 5
BANDS = 25
BAND_ROWS = 5
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each row's sorted distinct shingle hashes, letters A-Z folded.

    A text with fewer words than ``width`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    words = text_arrays.span_hashes(data, starts, ends, fold_case=True)
    shingles, at = text_arrays.windows(words, rows, width)
    n = len(offsets) - 1
    first = np.searchsorted(rows[at], np.arange(n + 1))
    word_at = np.searchsorted(rows, np.arange(n + 1))
    out = []
    for i in range(n):
        if first[i] < first[i + 1]:
            out.append(np.unique(shingles[first[i]:first[i + 1]]))
        else:
            whole = words[word_at[i]:word_at[i + 1]]
            out.append(text_arrays.windows(whole, np.zeros(len(whole), np.int64), len(whole))[0] if len(whole)
                       else np.zeros(0, np.uint64))
    return out


def sketches(sets: list[np.ndarray], bins: int = BANDS * BAND_ROWS) -> np.ndarray:
    """One row of ``bins`` coordinates per set; rows of empty sets stay at the largest value."""
    out = np.full(len(sets) * bins, _EMPTY, np.uint64)
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for step in range(2 * bins):
        if not len(shingles):
            break
        thrown = text_arrays.mix(shingles + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        into = thrown % np.uint64(bins) if step < bins else np.uint64(step - bins)
        value = (text_arrays.mix(thrown) >> np.uint64(10)) | np.uint64(step << 54)
        np.minimum.at(out, rows * bins + np.asarray(into, np.int64), value)
        open_rows = (out.reshape(len(sets), bins) == _EMPTY).any(axis=1)
        left = open_rows[rows]
        shingles, rows = shingles[left], rows[left]
    return out.reshape(len(sets), bins)


def band_keys(sketch: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band and set; equal keys mean an equal band."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None, :], len(sketch), axis=0)
    for i in range(parts.shape[2]):
        keys = text_arrays.mix(keys ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)
