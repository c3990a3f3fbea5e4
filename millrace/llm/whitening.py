"""Whitening of integer vectors by exact covariances from polarisation.

Squares are all that is summed over the rows: of every centred dimension and of
the sum of every two. The variance of a sum holds twice the covariance of its
parts, so differences of variances give the whole covariance matrix:

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

Values are centred by the integer nearest to their mean, so the sums of squares
are exact integers, and what the rounding of the mean adds is taken off exactly.
Each task sends one row per pair of dimensions; the driver sees a matrix whose
size depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.checkpoints import new_folder

#: Integers whose squares, and those of sums of two, fit 64 bits.
SMALL = 1 << 30
#: Scaled entries from here on can't be summed exactly as 64-bit integers.
LARGEST = float(1 << 40)
#: Share of the total variance below which a component counts as flat.
FLAT = 1e-13
#: Rows handled at once.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Whitening:
    """Components by falling eigenvalue, fitted on `count` distinct vectors.

    `centre` and `rest` give each dimension's exact total as
    `count * centre + rest`. `project` has one column per component and is null
    (NaN) for those without variance. `identity_error` is the largest absolute
    entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    centre: np.ndarray
    rest: np.ndarray
    project: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) - self.rest / max(1, self.count)) @ self.project


def integer_vector(vector: Column | str, scale: float, offset: int) -> Column:
    """`floor(scale * entry) + offset` for each entry; null if the vector or an entry is null, NaN, infinite or beyond 2**40 in size."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def fit_whitening(spark: SparkSession, frame: DataFrame, vector: str, components: int = 16) -> Whitening:
    """Fits on each distinct vector of a column of integer arrays once.

    Null vectors don't count, nor do those of another length than the commonest
    (of equally common lengths the longest). Without vectors the model has no
    components; dimensions without variance give components that whiten to null.
    """
    path = new_folder(spark, "vectors")
    frame.select(F.col(vector).alias("x")).where("x IS NOT NULL").distinct().write.parquet(path)
    vectors = spark.read.schema("x array<long>").parquet(path)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    if lengths is None or not lengths.length:
        none = np.zeros(0, np.int64)
        return Whitening(0 if lengths is None else lengths["count"], none, none, np.zeros((0, 0)), np.zeros(0))
    size, count = lengths
    vectors = vectors.where(F.size("x") == size)
    totals = _totals(vectors, partial(_plain_sums, size=size), "decimal(38,0)")
    total = [int(totals[i, i]) for i in range(size)]
    centre = np.array([(2 * t + count) // (2 * count) for t in total], np.int64)
    rest = np.array([t - count * int(c) for t, c in zip(total, centre, strict=True)], np.int64)
    squares = _totals(vectors, partial(_pair_squares, centre=centre), "decimal(38,0)")
    values, axes = np.linalg.eigh(covariance(squares, [int(r) for r in rest], count))
    order = np.argsort(-values)[:components]
    spread, whole = values[order], values.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        project = axes[:, order] / np.where(spread > FLAT * whole, np.sqrt(spread), np.nan)
        explained = np.maximum(spread, 0) / whole if whole > 0 else np.full(len(order), np.nan)
    model = Whitening(count, centre, rest, project, explained)
    return Whitening(count, centre, rest, project, explained, _identity_error(vectors, model))


def covariance(squares: dict[tuple[int, int], int], rest: list[int], count: int) -> np.ndarray:
    """The covariance matrix from sums of squares: (i, i) of dimension i, (i, j) of the sum of dimensions i and j."""
    size = len(rest)
    # count ** 2 times the variance, an exact integer
    variance = {(i, j): count * int(q) - (rest[i] + (rest[j] if i != j else 0)) ** 2 for (i, j), q in squares.items()}
    matrix = np.zeros((size, size))
    for i in range(size):
        matrix[i, i] = variance[i, i] / count**2
        for j in range(i + 1, size):
            matrix[i, j] = matrix[j, i] = (variance[i, j] - variance[i, i] - variance[j, j]) / (2 * count**2)
    return matrix


def _totals(vectors: DataFrame, sums, kind: str) -> dict[tuple[int, int], int | float]:
    """What each task summed for each pair of dimensions, added up."""
    parts = vectors.mapInArrow(sums, f"i int, j int, total {kind}")
    return {(r.i, r.j): r.total for r in parts.groupBy("i", "j").agg(F.sum("total").cast(kind).alias("total")).collect()}


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            column = batch.column(0)[begin:begin + BLOCK_ROWS]
            yield column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_sum(values: np.ndarray) -> np.ndarray:
    """Column sums of 64-bit integers as Python integers."""
    return (values >> 32).sum(axis=0).astype(object) * (1 << 32) + (values & 0xFFFFFFFF).sum(axis=0).astype(object)


def _rows(totals: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    exact = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([*(pa.array(p.astype(np.int32)) for p in pairs), exact], ["i", "j", "total"])


def _plain_sums(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, object)
    for x in _matrices(batches):
        total += _exact_sum(x)
    yield _rows(total, (np.arange(size), np.arange(size)))


def _pair_squares(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = len(centre)
    pairs = np.triu_indices(size)
    total = np.zeros(len(pairs[0]), object)
    for x in _matrices(batches):
        d = x - centre
        largest = int(np.abs(d).max(initial=0))
        if largest >= SMALL:
            d = d.astype(object)
        found = []
        for i in range(size):
            sums = d[:, i:] + d[:, i:i + 1]
            sums[:, 0] = d[:, i]
            if 4 * largest**2 * len(d) < 1 << 62:
                found.append(np.einsum("ij,ij->j", sums, sums).astype(object))
            else:
                found.append((sums * sums).sum(axis=0) if largest >= SMALL else _exact_sum(sums * sums))
        total += np.concatenate(found)
    yield _rows(total, pairs)


def _identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Measured over the vectors themselves, without the components that have no variance."""
    used = np.flatnonzero(~np.isnan(model.project[0]))
    if not len(used):
        return None
    products = _totals(vectors, partial(_products, model=model, used=used), "double")
    size = len(used)
    mean = np.array([products[i, size] for i in range(size)]) / model.count
    return max(abs(products[i, j] / model.count - mean[i] * mean[j] - (i == j)) for i in range(size) for j in range(i, size))


def _products(batches: Iterator[pa.RecordBatch], model: Whitening, used: np.ndarray) -> Iterator[pa.RecordBatch]:
    pairs = np.triu_indices(len(used) + 1)
    total = np.zeros((len(used) + 1, len(used) + 1))
    for x in _matrices(batches):
        # The column of ones gives the sums.
        white = np.column_stack([model.whiten(x)[:, used], np.ones(len(x))])
        total += white.T @ white
    yield pa.RecordBatch.from_arrays([*(pa.array(p.astype(np.int32)) for p in pairs), pa.array(total[pairs])], ["i", "j", "total"])


def whitened(model: Whitening, vector: Column | str) -> Column:
    """A struct of `deviation` and `whitened` for a column of integer arrays.

    `deviation` is the exact sum over all dimensions of (count * x - total) ** 2,
    `whitened` has one number per component, null for those without variance.
    Both are null for null vectors and those of another length than the model's.
    """
    size = len(model.centre)

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def whiten(vectors: pa.Array) -> pa.Array:
        deviations, components = [], []
        fits = [v is not None and v == size > 0 for v in pa.compute.list_value_length(vectors).to_pylist()]
        chosen = vectors.filter(pa.array(fits, pa.bool_()))
        x = chosen.flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), -1) if len(chosen) else np.zeros((0, size), np.int64)
        d = x - model.centre
        if size * (model.count * int(np.abs(d).max(initial=0)) + int(np.abs(model.rest).max(initial=0))) ** 2 >= 1 << 63:
            d = d.astype(object)
        far = model.count * d - model.rest
        exact, white = iter((far * far).sum(axis=1).tolist()), iter(model.whiten(x).tolist())
        for fit in fits:
            deviations.append(Decimal(next(exact)) if fit else None)
            components.append([None if c != c else c for c in next(white)] if fit else None)
        fields = [pa.array(deviations, pa.decimal128(38, 0)), pa.array(components, pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(fields, ["deviation", "whitened"])

    return whiten(vector)
