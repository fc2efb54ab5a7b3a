"""Products that share visitors, by exact set overlap.

Counting pairs visitor by visitor would emit the square of a busy visitor's
products.  Instead each task takes its visitors as the rows of a table with a
column per product and multiplies the table with itself, which counts the
common visitors of all products at once.  A task emits each pair of products
at most once per block of visitors, however busy they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow import workspace

BLOCK_VISITS = 1 << 20
_CELLS = 1 << 24  # size of the tables that are multiplied at once
_PRODUCTS = 2048
_SCORES = 1 << 22  # matches that are added up at once
BROADCAST_PAIRS = 1_000_000
TASK_MATCHES = 2_000_000


def _shared(visits: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of products with the number of visitors in ``visits`` that have both."""
    names = pc.unique(visits.column("product"))
    product = pc.index_in(visits.column("product"), names).to_numpy()
    visitor = pc.index_in(visits.column("visitor"), pc.unique(visits.column("visitor"))).to_numpy()  # rising, as visits are sorted
    step = max(_CELLS // len(names), 1)
    for first in range(0, len(names), _PRODUCTS):
        some = slice(first, first + _PRODUCTS)
        total = np.zeros((len(names[some]), len(names)), np.int64)
        for start in range(0, visitor[-1] + 1, step):
            lo, hi = np.searchsorted(visitor, [start, start + step])
            table = np.zeros((min(step, visitor[-1] + 1 - start), len(names)), np.float32)
            table[visitor[lo:hi] - start, product[lo:hi]] = 1
            total += (table[:, some].T @ table).astype(np.int64)
        a, b = np.nonzero(total)
        a, b, n = a[a + first != b], b[a + first != b], total[a, b][a + first != b]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(a + first)), names.take(pa.array(b)), pa.array(n)], ["product", "related_product", "shared"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted visits into blocks of whole visitors."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < BLOCK_VISITS:
            continue
        block = pa.Table.from_batches(held)
        visitor = block.column("visitor")
        last = pc.index(visitor, visitor[-1]).as_py()
        if last:
            yield block.slice(0, last)
        held = block.slice(last).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        yield from _shared(block)


def _best_unseen(pairs: pa.Table, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from sorted visits to each visitor's best products not seen, by the matches in ``pairs``."""
    names = pc.unique(pairs.column("product"))
    names = names.take(pc.sort_indices(names))
    n, places = len(names), [pc.index_in(pairs.column(c), names).to_numpy() for c in ("product", "related_product")]
    match = pairs.column("match").to_numpy()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = np.zeros((n, n), np.int64)
        matches[tuple(places)] = match
        by_name = np.arange(n)[::-1]  # of equal scores the first name is best
        for block in _blocks(batches):
            block = block.filter(pc.is_in(block.column("product"), names))
            product = pc.index_in(block.column("product"), names).to_numpy()
            visitors = pc.unique(block.column("visitor"))
            visitor = pc.index_in(block.column("visitor"), visitors).to_numpy()
            first = np.searchsorted(visitor, np.arange(len(visitors) + 1))
            start = 0
            while start < len(visitors):
                stop = max(np.searchsorted(first, first[start] + _SCORES // n, "right") - 1, start + 1)
                some = slice(first[start], first[stop])
                scores = np.add.reduceat(matches[product[some]], first[start:stop] - first[start], axis=0)
                scores[visitor[some] - start, product[some]] = 0
                keys = np.partition(scores * n + by_name, max(n - top, 0), axis=1)[:, max(n - top, 0):]
                keys = np.sort(keys, axis=1)[:, ::-1]
                row, rank = np.nonzero(keys >= n)
                score, place = np.divmod(keys[row, rank], n)
                yield pa.RecordBatch.from_arrays(
                    [visitors.take(pa.array(row + start)), pa.array((rank + 1).astype(np.int32)), names.take(pa.array(n - 1 - place)), pa.array(score)],
                    ["visitor", "rank", "product", "score"])
                start = stop

    return best


def _visits(events: DataFrame) -> DataFrame:
    return events.select("visitor", "product").where("visitor IS NOT NULL AND product IS NOT NULL").distinct()


def _overlaps(visits: DataFrame) -> DataFrame:
    """All pairs of products with common visitors, both ways round, with ``shared_visitors`` and the visitors of ``either``.

    Made for catalogues of up to some ten thousand products: work grows with visits
    times products, not with the square of a visitor's products."""
    sizes = visits.groupBy("product").agg(F.count(F.lit(1)).alias("visitors"))
    by_visitor = visits.repartition("visitor").sortWithinPartitions("visitor")
    shared = (by_visitor.mapInArrow(_count_blocks, "product string, related_product string, shared long")
              .groupBy("product", "related_product").agg(F.sum("shared").alias("shared_visitors")))
    others = sizes.select(F.col("product").alias("related_product"), F.col("visitors").alias("related_visitors"))
    return shared.join(sizes, "product").join(others, "related_product").select(
        "product", "related_product", "shared_visitors", (F.col("visitors") + F.col("related_visitors") - F.col("shared_visitors")).alias("either"))


def related_products(events: DataFrame, top: int = 10) -> DataFrame:
    """For every product, the ``top`` others whose visitors overlap most with
    its own, by shared visitors over visitors of either; ties by name."""
    scored = _overlaps(_visits(events)).withColumn("similarity", F.col("shared_visitors") / F.col("either"))
    best_first = Window.partitionBy("product").orderBy(F.desc("similarity"), "related_product")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("product", "rank", "related_product", "shared_visitors", "similarity"))


def recommendations(events: DataFrame, top: int = 10, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """For every visitor, the ``top`` products not seen yet that match those seen best, ties by name.

    Two products match by the millionths of their visitors that they share, and a product's score adds up its matches with
    all products that the visitor has seen.  Up to ``broadcast_pairs`` pairs of products go to all
    tasks, so that each visitor's scores are added up where the visits are: as rows of a table of all matches
    for up to some thousand products, else by a join.  Beyond that they are joined by a shuffle."""
    visits = workspace.stored(_visits(events), "visits")
    match = F.expr("1000000 * shared_visitors div either")
    pairs = workspace.stored(_overlaps(visits).select("product", "related_product", match.alias("match")).where("match > 0"), "product-pairs")
    n_pairs, products = pairs.count(), pairs.select("product").distinct().count()
    if 0 < n_pairs <= broadcast_pairs and products <= _PRODUCTS:
        return visits.repartition("visitor").sortWithinPartitions("visitor").mapInArrow(
            _best_unseen(pairs.toArrow(), top), "visitor string, rank int, product string, score long")
    # A product seen is marked by a pair with itself.
    seen = visits.select("product").distinct().select("product", F.col("product").alias("related_product"), F.lit(None).cast("long").alias("match"))
    matches = pairs.unionByName(seen)
    if n_pairs <= broadcast_pairs:
        matches = F.broadcast(matches)
    # Every visit meets all matches of its product, so small visits make large tasks unless their number is set.
    tasks = visits.count() * n_pairs // max(seen.count(), 1) // TASK_MATCHES + 1
    scored = (visits.repartition(tasks, "visitor").join(matches, "product").groupBy("visitor", F.col("related_product").alias("product"))
              .agg(F.sum("match").alias("score"), F.count_if(F.col("match").isNull()).alias("seen")).where("seen = 0"))
    best_first = Window.partitionBy("visitor").orderBy(F.desc("score"), "product")
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top).select("visitor", "rank", "product", "score")
