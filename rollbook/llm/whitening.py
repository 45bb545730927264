"""Whitening of embeddings: uncorrelated components of equal variance.

Embeddings usually vary much in a few directions and little in the rest, which
distorts distances between them.  Whitening centres the vectors, turns them to
the directions in which they vary most, and divides by the spread there.

The means and then the covariance are gathered from all rows.  Every task sums
its own rows and passes on one small matrix, and the rows of these matrices are
added up in parallel.  Only the finished covariance, whose size depends on the
vectors' length alone, reaches the Spark driver, which finds its leading
directions and sends them to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.eigen import EPS, leading_eigenpairs
from rollbook.llm.tables import embeddings

COMPONENTS = 32
# Larger whole numbers could not be added up in 64 bits.
LARGEST = 2.0**40


@dataclass
class Whitening:
    """The directions learned from ``count`` vectors of one length."""

    count: int
    sums: np.ndarray
    directions: np.ndarray | None = None  # one column for each component, divided by the spread there
    explained: np.ndarray | None = None   # share of the whole variance

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.count


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(batch, row numbers, matrix) for the vectors of each length in each batch; the last column holds the vectors."""
    for batch in batches:
        vectors = batch.column(batch.num_columns - 1)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        values, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield batch, rows, values[starts[rows][:, None] + np.arange(length)]


def _added(parts: DataFrame, kind: str) -> DataFrame:
    """Sum of the arrays ``values`` and of ``count`` for each length and matrix row, one array in memory at a time."""
    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            count += sum(batch.column("count").to_pylist())
            values = batch.column("values").flatten().to_numpy()
            total = total + values.reshape(batch.num_rows, -1).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"length": key[:1], "row": key[1:], "count": [count], "values": [total]})

    return parts.groupBy("length", "row").applyInArrow(added, f"length int, row int, count long, values array<{kind}>")


def vector_sums(rows: DataFrame, kind: str) -> dict[int, Whitening]:
    """Number and sums of the vectors of each length.  Whole numbers are added exactly."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = {}, {}
        for _, numbers, matrix in _matrices(batches):
            length = matrix.shape[1]
            counts[length] = counts.get(length, 0) + len(numbers)
            totals[length] = totals.get(length, 0) + matrix.sum(axis=0)
        for length in counts:
            yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "row": pa.array([0], pa.int32()),
                                              "count": [counts[length]], "values": [totals[length]]})

    parts = rows.select("vector").mapInArrow(summed, f"length int, row int, count long, values array<{kind}>")
    return {r["length"]: Whitening(r["count"], np.array(r["values"])) for r in _added(parts, kind).collect()}


def covariances(rows: DataFrame, means: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance of the vectors of each length around their given means."""
    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = {}, {}
        for _, numbers, matrix in _matrices(batches):
            length = matrix.shape[1]
            centred = matrix - means[length]
            counts[length] = counts.get(length, 0) + len(numbers)
            totals[length] = totals.get(length, 0) + centred.T @ centred
        for length, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": pa.array([length] * length, pa.int32()), "row": pa.array(range(length), pa.int32()),
                "count": [counts[length]] * length, "values": list(total)})

    parts = rows.select("vector").mapInArrow(multiplied, "length int, row int, count long, values array<double>")
    out: dict[int, np.ndarray] = {}
    for r in _added(parts, "double").toLocalIterator():
        out.setdefault(r["length"], np.zeros((r["length"], r["length"])))[r["row"]] = np.array(r["values"]) / r["count"]
    return out


def fit(rows: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Learn the leading ``components`` directions from all vectors, for each vector length apart.

    ``rows`` has a column ``vector`` of numbers, as ``finite_vectors`` returns it.  Directions in which the vectors do not
    vary are left out, so there may be fewer than ``components``.
    """
    fitted = vector_sums(rows, rows.schema["vector"].dataType.elementType.simpleString())
    for length, matrix in covariances(rows, {length: w.mean for length, w in fitted.items()}).items():
        values, directions = leading_eigenpairs(matrix, components)
        varied = values > np.trace(matrix) * length * EPS
        fitted[length].directions = directions[:, varied] / np.sqrt(values[varied])
        fitted[length].explained = values[varied] / (np.trace(matrix) or 1.0)
    return fitted


def whiten(rows: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """id, count, deviation, whitened and explained of each vector.

    deviation is the squared distance between ``count`` times the vector and the sum of all vectors: exact for whole
    numbers, NULL where it takes more than 64 bits.  whitened and explained have one entry a component.
    """
    model = rows.sparkSession.sparkContext.broadcast(fitted)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, numbers, matrix in _matrices(batches):
            own = model.value[matrix.shape[1]]
            away = matrix * own.count - own.sums
            fits = np.square(away.astype(np.float64)).sum(axis=1) < 2.0**63
            squares = np.square(np.where(fits[:, None], away, 0)).sum(axis=1).astype(np.int64)
            out = (matrix - own.mean) @ own.directions
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(numbers)), "count": np.full(len(numbers), own.count),
                "deviation": pa.array(squares, mask=~fits), "whitened": list(out), "explained": [own.explained] * len(numbers)})

    return rows.select("id", "vector").mapInArrow(
        projected, "id long, count long, deviation long, whitened array<double>, explained array<double>")


def finite_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null or empty and has only finite components."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where((F.size(vector) > 0) & finite).select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def whitened_components(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64,
                        offset: int = 1_000_000, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component of the vectors floor(``scale`` * x) + ``offset``.

    The columns are the key, component (from 1, the widest first), n, deviation, whitened, explained and identity_error,
    the largest difference between the covariance of all whitened vectors and the identity.

    Rows whose vector is null or empty, or holds null, infinite or NaN components, are left out, and so are components too
    large to be added up in 64 bits (over 2**40 after scaling).  Vectors of different lengths lie in different spaces: each
    length is whitened by itself.  Repeated rows count as often as they occur.  Where all vectors are equal, and for a single vector,
    there is nothing to whiten and no row.  An empty table gives an empty one.  Other columns are ignored.
    """
    numbers = finite_vectors(rows, key, vector).where(F.forall("vector", lambda x: F.abs(x * scale) < LARGEST))\
        .select("id", F.transform("vector", lambda x: F.floor(x * scale).cast("long") + offset).alias("vector"))
    fitted = fit(numbers, components)
    found = whiten(numbers, fitted)
    lengths = {len(w.explained) for w in fitted.values()} - {0}
    spread = covariances(found.select(F.col("whitened").alias("vector")).where(F.size("vector") > 0),
                         {length: np.zeros(length) for length in lengths})
    error = max((float(np.abs(m - np.eye(len(m))).max()) for m in spread.values()), default=0.0)
    each = found.select(F.col("id").alias(key), F.col("count").alias("n"), "deviation",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "value"))
    return each.select(key, (F.col("component") + 1).alias("component"), "n", "deviation", "value.whitened",
                       "value.explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding."""
    return whitened_components(embeddings(spark, base_dir))
