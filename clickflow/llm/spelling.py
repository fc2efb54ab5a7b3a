"""Group spelling variants: words that differ by one letter, under a far more frequent one.

A word is a point that counts its letters.  One inserted or deleted letter moves the point by one, a replaced one by two at most.  K-d trees hold the points of all
words of one length, and every word searches the trees of its own length and of the next one, leaving out the boxes that are too far away.  The
words found have nearly the same letters; their order is verified.

The upper part of each tree deals the words out to cells, which tasks search on their own.  It comes from a sample of
about ``SAMPLED_WORDS`` words, and these decide only how even the cells are: every word is in a cell, and asks all cells in its reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import workspace

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
CELL_WORDS = 50_000
LEAF_WORDS = 128
SAMPLED_WORDS = 100_000
LETTERS = 32  # a to z, and all other letters in six classes; letters of one class count as the same
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORDS_AT_ONCE = 50_000
_PAIRS_AT_ONCE = 1 << 22


def _codes(words: list[str], length: int) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """A point for each row of code points."""
    out, rows = np.zeros((len(codes), LETTERS), np.int32), np.arange(len(codes))
    for column in np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6).T:
        out[rows, column] += 1
    return out


def grow(points: np.ndarray, leaf: int) -> list | tuple:
    """A k-d tree of nodes ``[letter, bound, points with fewer, the others]`` and leaves ``(number, places of its points)``."""
    numbers = iter(range(len(points) + 1))

    def node(places: np.ndarray) -> list | tuple:
        if len(places) > leaf:
            own = points[places]
            above = np.stack([(own >= bound).sum(axis=0) for bound in range(1, 9)])
            smaller = np.minimum(above, len(own) - above)
            if smaller.any():
                bound, letter = np.unravel_index(smaller.argmax(), smaller.shape)
                high = own[:, letter] > bound
                return [letter, bound + 1, node(places[~high]), node(places[high])]
        return next(numbers), places

    return node(np.arange(len(points)))


def leaves_near(tree: list | tuple, points: np.ndarray, reach: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Every leaf whose box is within ``reach`` of some of the points, and their places."""
    def visit(node: list | tuple, places: np.ndarray, apart: np.ndarray, box: dict[int, tuple[int, int]]):
        if isinstance(node, tuple):
            yield node, places
            return
        letter, bound, fewer, others = node
        counts, (low, high) = points[places, letter], box.get(letter, (0, 1 << 30))
        rest = apart - np.maximum(np.maximum(low - counts, counts - high), 0)
        for side, (low_end, high_end) in ((fewer, (low, bound - 1)), (others, (bound, high))):
            distance = rest + np.maximum(np.maximum(low_end - counts, counts - high_end), 0)
            near = distance <= reach
            if near.any():
                yield from visit(side, places[near], distance[near], {**box, letter: (low_end, high_end)})

    if len(points):
        yield from visit(tree, np.arange(len(points)), np.zeros(len(points), np.int32), {})


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` turn into those of ``b`` by one replaced letter, or by one inserted letter if ``b`` is longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1

    def same(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differs = np.hstack([x != y, np.ones((len(x), 1), bool)])
        return differs.argmax(axis=1)

    return same(a, b[:, :length]) + same(a[:, ::-1], b[:, :0:-1]) >= length


def _dealt(trees: dict[int, list | tuple]):
    """A function for mapInArrow that sends every word to its cell, and as a question to all cells in reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            lengths = np.array([len(w) for w in words], int)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                points = letter_counts(_codes(words[at].tolist(), length))
                for size, reach, asks in ((length, 0, False), (length, 2, True), (length + 1, 1, True)):
                    for (cell, _), places in leaves_near(trees.get(size, (0, None)), points, reach):
                        rows = batch.take(pa.array(at[places]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(places), size, np.int32)), pa.array(np.full(len(places), cell, np.int32)), *rows.columns,
                             pa.array(np.full(len(places), asks))], ["size", "cell", "word", "n", "asks"])
    return run


def _search(cell: pa.Table) -> pa.Table:
    """All words of a cell that are near one that asks: ``word, near, near_n``, for a longer near word in both directions."""
    asks = cell.column("asks").to_numpy()
    homes, size = cell.filter(pa.array(~asks)), cell.column("size")[0].as_py()
    out = {"word": [], "near": [], "near_n": []}
    if len(homes):
        words, counts = np.array(homes.column("word").to_pylist(), object), homes.column("n").to_numpy()
        codes = _codes(words.tolist(), size)
        points = letter_counts(codes)
        tree, floats, norms = grow(points, LEAF_WORDS), points.astype(np.float32), np.square(points).sum(axis=1)
        questions = cell.filter(pa.array(asks)).select(["word", "n"])
        for start in range(0, len(questions), _WORDS_AT_ONCE):
            part = questions.slice(start, _WORDS_AT_ONCE)
            all_words, all_counts = np.array(part.column("word").to_pylist(), object), part.column("n").to_numpy()
            lengths = np.array([len(w) for w in all_words])
            for length, reach in ((size, 2), (size - 1, 1)):
                mine = lengths == length
                if not mine.any():
                    continue
                own_words, own_counts = all_words[mine], all_counts[mine]
                own_codes = _codes(own_words.tolist(), length)
                own_points = letter_counts(own_codes)
                own_floats, own_norms = own_points.astype(np.float32), np.square(own_points).sum(axis=1)
                for (_, leaf), places in leaves_near(tree, own_points, reach):
                    step = max(_PAIRS_AT_ONCE // len(leaf), 1)
                    for some in (places[i:i + step] for i in range(0, len(places), step)):
                        # Counts differ by one at most in so near points, so that squares add up to the distance.
                        distance = own_norms[some, None] + norms[leaf] - 2 * (own_floats[some] @ floats[leaf].T)
                        a, b = np.nonzero(distance <= reach)
                        a, b = some[a], leaf[b]
                        near = one_edit_apart(own_codes[a], codes[b])
                        a, b = a[near], b[near]
                        out["word"] += [own_words[a], *([words[b]] if reach == 1 else [])]
                        out["near"] += [words[b], *([own_words[a]] if reach == 1 else [])]
                        out["near_n"] += [counts[b], *([own_counts[a]] if reach == 1 else [])]
    joined = {k: np.concatenate(v) if v else [] for k, v in out.items()}
    return pa.table({"word": pa.array(joined["word"], pa.string()), "near": pa.array(joined["near"], pa.string()), "near_n": pa.array(joined["near_n"], pa.int64())})


def near_words(counted: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of words of ``counted(word, n)`` that are one edit apart, in both directions."""
    share = min(SAMPLED_WORDS / max(counted.count(), 1), 1)
    sampled: dict[int, list[str]] = {}
    for row in counted.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) <= int(share * (1 << 30))).select("word").collect():
        sampled.setdefault(len(row["word"]), []).append(row["word"])
    trees = {size: grow(letter_counts(_codes(words, size)), max(int(CELL_WORDS * share), 1)) for size, words in sampled.items() if size}
    trees = {size: _without_places(tree) for size, tree in trees.items() if isinstance(tree, list)}
    dealt = counted.where("word <> ''").select("word", F.col("n").cast("long").alias("n")).mapInArrow(
        _dealt(trees), "size int, cell int, word string, n long, asks boolean")
    return dealt.groupBy("size", "cell").applyInArrow(_search, "word string, near string, near_n long")


def _without_places(node: list | tuple) -> list | tuple:
    return (node[0], None) if isinstance(node, tuple) else [*node[:2], *map(_without_places, node[2:])]


def words_of(documents: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``text``, with A to Z in lower case; null texts have none."""
    text = F.translate("text", _UPPER, _LOWER)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("word"))


def frequent(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for all words of enough letters and occurrences."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def variants(counted: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The form of which each word of ``counted(word, n)`` is a variant, if any.

    Adds ``n_near`` (words one edit away), ``form`` and ``form_n``: the most frequent of these, the first in code point order of several such, if it is
    at least ``ratio`` (2 or more) times as frequent as the word; and ``root``, the last one when following forms from the word on.
    """
    workspace.ensure_context_checkpoint_dir(counted.sparkSession)
    counted = counted.select("word", "n").checkpoint()
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = (counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")).checkpoint())

    # Each round doubles the steps that a root is ahead; forms grow at least by the ratio, so there are few.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
