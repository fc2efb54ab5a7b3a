"""Embedding whitening: project vectors on their principal components and scale each to variance one.

Entries are first rounded down to 64ths, so that sums over any number of vectors are exact.  The mean and covariance come from
every distinct vector once; tasks centre and multiply their own vectors, and their small results are merged.
The components are found by divide and conquer on the spectrum: the orthogonal polar factor of the covariance minus a shift, by
dynamically weighted Halley iterations with QR steps, tells the eigenvalues above the shift from those below.  It gives a projector on
either side's subspace, and both are split further until every subspace is a single component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
LARGEST = float(1 << 40)  # larger entries count as this, so that sums fit into 64 bits
_MERGED = 32  # tasks that merge the partial sums before the last one
_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix; of a symmetric one, its eigenvectors with the eigenvalues' signs."""
    n, x = len(a), a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # below the smallest singular value, as needed
    except np.linalg.LinAlgError:
        low = _EPS
    low = min(max(low, _EPS), 1.0)
    for _ in range(20):
        # The weights that lift singular values in [low, 1] nearest to 1.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = math.sqrt(1 + d) + math.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d)), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([math.sqrt(r) * x, np.eye(n)]))[0]
        before, x = x, q / r * x + (p - q / r) / math.sqrt(r) * both[:n] @ both[n:].T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if np.linalg.norm(x - before) < np.cbrt(_EPS) and 1 - low < 10 * _EPS:
            break
    return x


def _split(v: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces with eigenvalues above and below a shift; None if all eigenvalues are equal."""
    n = len(v)
    mean = np.trace(v) / n
    spread = np.linalg.norm(v - mean * np.eye(n)) / math.sqrt(n)
    if spread <= 4 * _EPS * abs(mean):
        return None
    # The mean has eigenvalues on both sides.  Near an eigenvalue the projector is not clean, and another shift is tried.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.61, -0.61, 0.83, -0.83):
        sign = polar_factor(v - (mean + step * spread) * np.eye(n))
        above = (sign + sign.T) / 4 + np.eye(n) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-11 * n:
            mixed = rng.normal(size=(n, n))
            basis = np.linalg.qr(np.hstack([above @ mixed[:, :rank], mixed[:, rank:]]))[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def components(v: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng, done, open_bases = np.random.default_rng(7), [], [np.eye(len(v))]
    while open_bases and len(done) < count:
        basis = open_bases.pop()  # the subspace with the largest eigenvalues that are left
        parts = _split(basis.T @ v @ basis, rng) if basis.shape[1] > 1 else None
        if parts is None:
            done.extend(basis.T)
        else:
            open_bases += [basis @ parts[1], basis @ parts[0]]
    vectors = np.array(done[:count]).T
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, v @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def rounded(vector: str) -> Column:
    """Entries as ``floor(64 * entry) + 1000000``; null for a vector that is null or empty or has a null or non-finite entry."""
    def whole(entry: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(entry.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST)))
        return scaled + F.lit(OFFSET).cast("long")

    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, whole))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as one matrix, less the offset, which keeps products small."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) - OFFSET


def _merge(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray] | None:
    """One count, sum vector and matrix of centred products for all parts."""
    total = None
    for n, sums, products in parts:
        if total is None:
            total = n, sums, products
        else:
            apart = sums / n - total[1] / total[0]
            total = n + total[0], sums + total[1], products + total[2] + np.outer(apart, apart) * (n * total[0] / (n + total[0]))
    return total


def _merged(read):
    """A function for mapInArrow that merges what ``read`` finds in the batches of one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = _merge(part for batch in batches if batch.num_rows for part in read(batch))
        if total:
            yield pa.RecordBatch.from_pydict({"n": [total[0]], "sums": pa.array([total[1]], pa.list_(pa.int64())),
                                              "products": pa.array([total[2].ravel()], pa.list_(pa.float64()))})
    return run


def _of_vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    x = _matrix(batch.column("x"))
    sums = x.sum(axis=0)
    centred = x - sums / len(x)
    yield len(x), sums, centred.T @ centred


def _of_parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for n, sums, products in zip(*batch.columns, strict=True):
        sums = sums.values.to_numpy()
        yield n.as_py(), sums, products.values.to_numpy().reshape(len(sums), -1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` distinct vectors with exact ``sums``, and one column of ``projection`` per component."""

    n: int
    sums: np.ndarray  # of the entries less the offset
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(embeddings: DataFrame, vector: str = "embedding", count: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening from the distinct vectors of all rows; None without any usable vector.

    The vectors' length is that of most rows, the longest of several such; ``apply`` leaves others out.  Components without variance are left out,
    so there are fewer than ``count`` if the vectors lie in fewer dimensions.
    """
    usable = embeddings.select(rounded(vector).alias("x")).where("x IS NOT NULL")
    lengths = usable.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    if lengths is None:
        return None
    parts = usable.where(F.size("x") == lengths["size"]).distinct().mapInArrow(_merged(_of_vectors), "n long, sums array<long>, products array<double>")
    for tasks in (_MERGED, 1):
        parts = parts.repartition(tasks).mapInArrow(_merged(_of_parts), parts.schema)
    row = parts.first()
    n, sums = row["n"], np.array(row["sums"], np.int64)
    covariance = np.array(row["products"]).reshape(len(sums), -1) / n
    values, vectors = components(covariance, count)
    varied = values > len(sums) * _EPS * max(values[0], 0)
    projection = vectors[:, varied] / np.sqrt(values[varied])
    error = np.abs(projection.T @ covariance @ projection - np.eye(projection.shape[1])).max(initial=0)
    return Whitening(n, sums, projection, values[varied] / np.trace(covariance), float(error))


def apply(embeddings: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (a value per component) and ``deviation``.

    ``deviation`` is the exact squared distance from the mean in rounded entries times ``n`` squared, null beyond 64 bits.  Columns
    of these names are replaced.  The model is a few numbers per dimension and component, so it travels with the tasks.
    """
    if model is None:
        model = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    @F.arrow_udf("struct<whitened: array<double>, deviation: long>")
    def project(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        apart = x.astype(np.float64) * model.n - model.sums
        exact = x * model.n - model.sums
        fits = np.square(apart).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        values = (x - model.sums / model.n) @ model.projection
        offsets = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel())),
                                           pa.array(np.square(exact).sum(axis=1), mask=~fits)], ["whitened", "deviation"])

    kept = embeddings.drop("whitened", "deviation").withColumn("_x", rounded(vector)).where(F.size("_x") == len(model.sums))
    return kept.withColumn("_out", project("_x")).select(*(c for c in kept.columns if c != "_x"), "_out.whitened", "_out.deviation")
