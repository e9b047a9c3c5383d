"""Whitening of embeddings: projections on the principal components, scaled to
a variance of one.

All arithmetic on components starts from whole numbers, so means and deviations
are exact. The table is read four times and never shuffled: each task sends its
column sums, then its part of the covariance matrix, which is as wide as a vector
whatever the number of rows.

The driver takes the eigenvectors of the covariance matrix in single precision
and corrects them with matrix products in extended precision. Each turn doubles
the number of right digits. Where eigenvalues lie so close together that a turn
can't tell them apart, the small matrix between their vectors is solved by itself,
shifted to their mean.

Odd input: vectors that are NULL or hold a NULL, NaN or infinite entry, or one of
2**40 or more, take no part. Shorter vectors count as padded with zeros. Rows that
repeat an id, or have none, count and get results like others. Directions without
any spread have ``whitened`` NULL; ``deviation`` is NULL where it doesn't fit 64
bits. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.hashing import collected, table_parts
from fundprep.llm.tables import corpus_table

SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0**40
PART = 1 << 12
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def usable(table: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)
    vector = F.col("embedding").cast("array<double>")
    return table.where(F.forall(vector, fits)).select("vec_id", vector.alias("vector"))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` whole numbers for each vector of an Arrow column."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return np.floor(SCALE * out).astype(np.int64) + SHIFT


def products(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], n_of: int) -> np.ndarray:
    """The sum of every row's outer product with itself, where ``of`` turns a
    batch of vectors into rows of ``n_of`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_of, n_of))
        for batch in batches:
            rows = of(whole_numbers(batch["vector"], width))
            total += rows.T @ rows
        yield parts(range(n_of), total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, row in zip(batch["place"].to_pylist(), batch["sums"]):
                totals[place] = totals.get(place, 0) + np.frombuffer(row.as_buffer())
        yield parts(totals, totals.values())

    def parts(places, rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(places), pa.int32()),
                                           pa.array([r.tobytes() for r in rows], pa.binary())], ["place", "sums"])

    schema = "place int, sums binary"
    summed = vectors.select("vector").mapInArrow(add, schema).repartition(F.col("place")).mapInArrow(merge, schema)
    out = np.zeros((n_of, n_of))
    for place, row in summed.collect():
        out[place] = np.frombuffer(row)
    return out


def size(matrix: np.ndarray) -> np.floating:
    return np.sqrt((matrix**2).sum())


def eigenvectors(matrix: np.ndarray, turns: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from high to low, and its eigenvectors
    as columns, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(matrix), dtype=np.longdouble)
    for _ in range(turns):
        skew = one - vectors.T @ vectors
        inner = vectors.T @ exact @ vectors
        inner = (inner + inner.T) / 2  # small gaps would magnify any difference between its halves
        values = np.diag(inner) / (1 - np.diag(skew))
        unclear = 2 * (size(inner - np.diag(values)) + size(exact) * size(skew))
        gaps = values - values[:, None]
        close = np.abs(gaps) <= unclear
        change = np.where(close, skew / 2, (inner + values * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        turned = 0.0
        for group in np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > unclear) + 1):
            if len(group) > 1:
                some = vectors[:, group]
                middle = values[group].mean()
                between = some.T @ (exact @ some - middle * some)
                between = (between + between.T) / 2
                turn = np.linalg.eigh((between / (np.abs(between).max() or 1)).astype(np.float64))[1][:, ::-1]
                vectors[:, group] = some @ turn
                turned = max(turned, float(np.abs(between - np.diag(np.diag(between))).max()))
        if max(float(np.abs(change).max()), turned) < 1e-12:
            break  # what is left now is about the square of that
    vectors = vectors / np.sqrt((vectors**2).sum(0))
    values = ((exact @ vectors) * vectors).sum(0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64)


def whiten(table: DataFrame, n_components: int = 8) -> DataFrame:
    """For every usable row of ``table`` (vec_id, embedding) and each of the
    first ``n_components`` principal components: the number of rows ``n``, the
    row's squared distance from the mean times n squared (``deviation``), its
    ``whitened`` projection, the component's share of all variance
    (``explained``), and the largest difference between the covariance of all
    whitened rows and the identity (``identity_error``)."""
    spark = table.sparkSession
    vectors = usable(table)
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return spark.createDataFrame([], RESULT)

    def column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += whole_numbers(batch["vector"], width).sum(0)
        yield table_parts(total, PART)

    sums = collected(vectors.select("vector").mapInArrow(column_sums, "part int, counts binary"), width, PART)
    # n * x - sum is n times the distance from the mean, without rounding.
    covariance = products(vectors, width, lambda x: (n * x - sums) / n, width) / n
    variances, axes = eigenvectors(covariance)
    k = min(n_components, width)
    spread = variances[:k] > np.finfo(float).eps * width * variances[0]
    axes = np.where(spread, axes[:, :k] / np.sqrt(np.where(spread, variances[:k], 1)), np.nan)
    trace = np.trace(covariance)
    explained = np.where(spread, variances[:k], 0) / trace if trace else np.full(k, np.nan)

    some = axes[:, spread]
    error = None
    if spread.any():
        white = products(vectors, width, lambda x: (n * x - sums) / n @ some, some.shape[1]) / n
        error = float(np.abs(white - np.eye(len(white))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * whole_numbers(batch["vector"], width) - sums
            rows = len(apart)
            no_number = lambda x: pa.array(x, mask=np.isnan(x))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].cast(pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(np.repeat((apart**2).sum(1), k),
                         mask=np.repeat((apart.astype(float)**2).sum(1) >= 2.0**63, k)),
                no_number((apart / n @ axes).ravel()),
                no_number(np.tile(explained, rows)),
                pa.array([error] * (rows * k), pa.float64()),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, RESULT)


def whitening_job(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings on their eight strongest components."""
    return whiten(corpus_table(spark, base, "embeddings"))
