"""Whitening of embeddings: principal components with unit variance and no correlation.

The covariance of all vectors is summed up by Spark and is as small as the square of their dimension.
Its eigenvectors come from spectral divide and conquer. The polar factor of the covariance less a shift
has the eigenvalue 1 for every component above the shift and -1 for every one below. It so gives the
projector on either group, and each half is split further in its own, smaller space. The polar factor
is found by dynamically weighted Halley iterations, which need only QR factorisations and at most a
handful of steps. The components are then broadcast and each task whitens its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.runtime import ship_by_value
from statloom.sources.tables import read_table

#: Most components returned, and the least share of all variance that a component is scaled by.
COMPONENTS, LEAST_SHARE = 32, 1e-12
#: Entries of this size or more do not fit a whole number exactly and count as not finite.
LARGEST = float(1 << 45)

_EPSILON = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric ``matrix``: its eigenvectors with eigenvalues 1 and -1."""
    size = len(matrix)
    x = matrix / max(np.linalg.norm(matrix), np.finfo(np.float64).tiny)
    least = _EPSILON / size
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        following = (b / c) * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        change = np.linalg.norm(following - x)
        x = (following + following.T) / 2
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if change < 1e-10 and 1 - least < 1e-10:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all eigenvalues are equal.

    The mean eigenvalue lies strictly between the least and the greatest. If it is one itself, the shift moves.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size))
    if spread <= 4 * _EPSILON * scale:
        return None
    best, least = None, np.inf
    for nudge in (0, 0.011, -0.017, 0.037, -0.053, 0.11, -0.13):
        projector = (polar_factor(matrix - (mean + nudge * spread / size) * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, rank))
        for _ in range(3):
            start, _ = np.linalg.qr(projector @ start)
        basis, _ = np.linalg.qr(start, mode="complete")
        above, below = basis[:, :rank], basis[:, rank:]
        coupling = np.linalg.norm(below.T @ matrix @ above)
        if coupling < least:
            best, least = (above, below), coupling
        if coupling <= 32 * size * _EPSILON * scale:
            break
    return best


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, greatest first, and the unit eigenvectors as columns."""
    covariance = (covariance + covariance.T) / 2
    values, vectors, open_ = [], [], [np.eye(len(covariance))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        halves = _split(inner) if len(inner) > 1 else None
        if halves:
            open_ += [basis @ half for half in halves]
        else:
            values.extend(np.diag(inner))
            vectors.append(basis)
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The ``vector`` column as rows of whole numbers; missing places hold the number for 0."""
    column = batch.column("vector")
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.full((len(lengths), width), OFFSET, np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


OFFSET = 1_000_000


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vectors`` with ``vector``: floor(``scale`` * c) + ``OFFSET`` for each entry c of ``embedding``.

    Rows whose embedding is null, or holds a null or non-finite entry, are left out.
    """
    wide = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(wide, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    kept = vectors.where(F.col("embedding").isNotNull()).where(finite)
    return kept.withColumn("vector", F.transform(wide, lambda c: (F.floor(c * scale) + OFFSET).cast("long"))).drop("embedding")


def second_moments(vectors: DataFrame, width: int, n: int, prepared: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The mean of y yᵀ over all rows, where ``prepared`` makes each row's y, with ``size`` entries.

    Each task sums its own rows; the sums are added entry by entry in a grouping.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepared(_matrix(batch, width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    parts = vectors.select("vector").mapInArrow(summed, "total array<double>").select(F.posexplode("total").alias("place", "part"))
    out = np.zeros(size * size)
    for row in parts.groupBy("place").agg(F.sum("part").alias("sum")).collect():
        out[row["place"]] = row["sum"]
    return out.reshape(size, size) / n


def _deviations(difference: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; null where it does not fit a long."""
    if float(np.abs(difference).max(initial=0)) ** 2 * difference.shape[1] < 2**62:
        return (difference * difference).sum(axis=1).tolist()
    sums = (difference.astype(object) ** 2).sum(axis=1)
    return [int(s) if s < 1 << 63 else None for s in sums]


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whiten the ``vector`` column of whole numbers on up to ``most`` components, fitted on all rows.

    Adds n, the number of rows; ``deviation``, the exact sum over dimensions of (n * x - sum)²;
    ``whitened`` and ``explained``, arrays by component; and ``identity_error``, the greatest entry of
    the whitened covariance less the identity. A component that holds next to no variance, such as all
    of them where the rows are equal, has null in ``whitened`` and does not count in the error. Shorter
    vectors are filled up with the number for 0. ``vectors`` is read four times. Other columns are kept.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    sums = np.zeros(width, np.int64)
    entries = vectors.select(F.size("vector").alias("length"), "vector")
    for start in range(0, width, 64):
        part = range(start, min(start + 64, width))
        sums[start : part.stop] = entries.agg(*[F.sum(F.coalesce(F.get("vector", F.lit(i)), F.lit(OFFSET))).alias(f"s{i}") for i in part]).first()
    difference = lambda rows: rows * n - sums
    covariance = second_moments(vectors, width, n, lambda rows: difference(rows) / n, width) if width else np.zeros((0, 0))
    values, directions = components(covariance) if width else (np.zeros(0), covariance)
    total = float(np.trace(covariance))
    values, directions = values[:most], directions[:, :most]
    real = values > max(LEAST_SHARE * total, 0)
    scaled = directions / np.sqrt(np.where(real, values, np.nan))
    live = scaled[:, real]
    error = 0.0
    if real.any():
        found = second_moments(vectors, width, n, lambda rows: difference(rows) / n @ live, live.shape[1])
        error = float(np.abs(found - np.eye(len(found))).max())
    shared = vectors.sparkSession.sparkContext.broadcast(scaled)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = difference(_matrix(batch, width))
            scores = pa.array((rows / n @ shared.value).ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(rows) + 1) * len(real), pa.int32())
            columns = {name: batch.column(name) for name in batch.schema.names if name != "vector"}
            columns |= {"deviation": pa.array(_deviations(rows), pa.int64()), "whitened": pa.ListArray.from_arrays(ends, scores)}
            yield pa.RecordBatch.from_pydict(columns)

    kept = vectors.drop("deviation", "whitened")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields if f.name != "vector"]
    rows = kept.mapInArrow(whitened, ", ".join([*fields, "deviation long", "whitened array<double>"]))
    shares = F.array(*[F.lit(float(v / total) if total else 0.0) for v in values]).cast("array<double>")
    return rows.withColumns({"n": F.lit(n).cast("long"), "explained": shares, "identity_error": F.lit(error)})


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings: one row for each vector and component, of 32 at most."""
    vectors = whole_numbers(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    rows = whiten(vectors).select("*", F.posexplode("whitened").alias("place", "score"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", F.col("score").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )


ship_by_value(__name__)
