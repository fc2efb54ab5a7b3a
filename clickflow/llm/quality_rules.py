"""Quality rules as a short-circuit cascade, ordered by what they reject per second.

The base statistics come from one pass over each text.  The further rules run one
after another, each only on the documents that all rules before it kept.  Their
order is estimated on a sample: the rule with the most rejections per second of
work comes first.  The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import text_arrays

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS = 2000
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"


def _per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    before = text_arrays.counts_before(mask)
    return before[offsets[1:]] - before[offsets[:-1]]


def _bytes_in(data: np.ndarray, offsets: np.ndarray, chosen: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return _per_row(table[data], offsets)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it found twice or more in its row, and is it not the first such."""
    joined = text_arrays.mix(keys + text_arrays.mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(joined, kind="stable")
    same = joined[order][1:] == joined[order][:-1]
    any_copy, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_copy[order[:-1]] = same
    return any_copy | later, later


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The base statistics of every row, by name."""
    n = len(offsets) - 1
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    words = text_arrays.span_hashes(data, starts, ends)
    triples, at = text_arrays.windows(words, rows, 3)
    repeated = np.zeros(len(words), bool)
    copied = at[_repeats(triples, rows[at])[0]]
    for k in range(3):
        repeated[copied + k] = True
    inside = np.ones(256, bool)
    inside[list(text_arrays.BLANKS)] = False
    inside[0x80:0xC0] = False  # continuation bytes belong to the code point before
    line_start, line_end, line_row = text_arrays.line_spans(data, offsets)
    letters = text_arrays.counts_before(inside[data])
    full = letters[line_end] > letters[line_start]
    line_row = line_row[full]
    later = _repeats(text_arrays.span_hashes(data, line_start[full], line_end[full]), line_row)[1]
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": letters[offsets[1:]] - letters[offsets[:-1]],
        "n_symbols": _bytes_in(data, offsets, SYMBOLS),
        "n_dup_lines": np.bincount(line_row[later], minlength=n),
        "n_repeat_words": np.bincount(rows[repeated], minlength=n),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the UTF-8 bytes and row offsets of texts and marks the bad rows."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _n_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(text_arrays.word_spans(data, offsets)[2], minlength=len(offsets) - 1)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _bytes_in(data, offsets, SYMBOLS) * 5 > _n_words(data, offsets)


def _exclamations(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _bytes_in(data, offsets, b"!") * 5 > _n_words(data, offsets)


def _capitals(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upper = _bytes_in(data, offsets, bytes(range(65, 91)))
    return upper * 2 > upper + _bytes_in(data, offsets, bytes(range(97, 123)))


def _digits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _bytes_in(data, offsets, b"0123456789") * 2 > np.diff(offsets)


def _stutter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    words = text_arrays.span_hashes(data, starts, ends)
    same = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    n = len(offsets) - 1
    return np.bincount(rows[1:][same], minlength=n) * 5 > np.bincount(rows, minlength=n)


RULES = (
    Rule("more than one symbol in five words", _symbols),
    Rule("more than one exclamation mark in five words", _exclamations),
    Rule("mostly capital letters", _capitals),
    Rule("mostly digits", _digits),
    Rule("more than a fifth of the words repeat the word before", _stutter),
)


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])


def order_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
                total_rows: int | None = None) -> list[Rule]:
    """Rules by estimated rejections per second, highest first, from about ``sample_rows`` random rows.

    Each rule is judged by the documents that would reach it: those that pass the base, less what the rules before it reject."""
    total = total_rows or documents.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, patterns = np.zeros(len(rules)), []
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in text_arrays.chunks(texts):
                reach = np.flatnonzero(~base_failed(statistics(data, offsets)))
                if len(reach):
                    part, pattern = text_arrays.buffers(texts.take(pa.array(reach + row))), np.zeros(len(reach), np.int64)
                    for i, rule in enumerate(rules):
                        taken = []
                        for _ in range(3):  # the shortest time is free of what only a first call costs
                            began = time.thread_time()
                            rejected = rule.rejects(*part)
                            taken.append(time.thread_time() - began)
                        pattern |= rejected.astype(np.int64) << i
                        spent[i] += min(taken)
                    patterns.append(pattern)
        found, counts = np.unique(np.concatenate(patterns or [np.zeros(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(rules)), *[None] * len(found)], pa.int32()), pa.array([*[None] * len(rules), *found], pa.int64()),
                                          pa.array([*spent, *counts], pa.float64())], ["rule", "rejected_by", "amount"])

    sample = documents.select("text").sample(min(1.0, sample_rows / max(total, 1)), seed=1)
    measured = (sample.mapInArrow(measure, "rule int, rejected_by long, amount double").groupBy("rule", "rejected_by")
                .agg(F.sum("amount").alias("amount")).collect())
    seconds = {r.rule: max(r.amount, 1e-9) for r in measured if r.rule is not None}
    reaching = {r.rejected_by: r.amount for r in measured if r.rule is None}
    order: list[int] = []
    while len(order) < len(rules):
        worth = {i: sum(n for p, n in reaching.items() if p >> i & 1) / seconds.get(i, 1.0) for i in range(len(rules)) if i not in order}
        order.append(min(worth, key=lambda i: (-worth[i], i)))
        reaching = {p: n for p, n in reaching.items() if not p >> order[-1] & 1}
    return [rules[i] for i in order]


def judge(documents: DataFrame, rules: list[Rule] | tuple[Rule, ...] | None = None) -> DataFrame:
    """``doc_id``, the base statistics, ``base_failed`` and ``kept`` for every row of ``documents(doc_id, text)``.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts the code points in
    words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal
    an earlier line of the text, and ``n_repeat_words`` the words inside three-word windows
    that the text has twice or more.  ``base_failed``: fewer than 50 words, or more than half of
    them repeated.  ``kept``: passed the base and every rule.  A null text counts as empty
    and fails; repeated rows and null ids each get their own result.
    """
    rules = order_rules(documents) if rules is None else rules

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, data, offsets in text_arrays.chunks(texts):
                found = statistics(data, offsets)
                failed = base_failed(found)
                alive = np.flatnonzero(~failed)
                for rule in rules:
                    if not len(alive):
                        break
                    alive = alive[~rule.rejects(*text_arrays.buffers(texts.take(pa.array(alive + row))))]
                kept = np.zeros(len(failed), bool)
                kept[alive] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(failed)), *(pa.array(found[k], pa.int64()) for k in STATISTICS),
                     pa.array(failed), pa.array(kept)], ["doc_id", *STATISTICS, "base_failed", "kept"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{k} long" for k in STATISTICS) + ", base_failed boolean, kept boolean")
