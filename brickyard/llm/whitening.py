"""Embedding whitening from exact covariances, counted on bit planes.

Vectors are taken to fixed point: each entry becomes a whole number of 1/256.  The scatter matrix of these numbers is exact,
however many rows there are:

1. Each dimension is shifted to start at zero, and its numbers are sliced into bit planes.  A plane packs one bit of 64 rows
   into a word.
2. The sum of products of two dimensions is the sum over pairs of their planes of the number of rows with both bits set, weighted by
   the planes' powers of two.  Numbers of rows come from counting the bits of the words' conjunction.
3. Products and sums are added up as integers over all tasks, and centred as integers on Spark's driver, which holds one
   number per pair of dimensions.  Only then do they become floating point for the eigenvectors.

Every distinct vector counts once, so that copies do not pull the components towards them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import scratch_path
from brickyard.sources.tables import load_table

STEPS = 256
COMPONENTS = 4
PACKED_ROWS = 4096
LIMB = 64  # sums of products travel as two numbers: multiples of 2**64, and the rest


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, as Python integers: exact whatever their size."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = x.view(np.uint64) - low.view(np.uint64)
    planes = max(1, int(shifted.max()).bit_length())
    packed = np.zeros((dims, planes, -(-rows // 64) * 8), np.uint8)
    for plane in range(planes):
        bits = (shifted >> np.uint64(plane)).astype(np.uint8) & 1
        packed[:, plane, : -(-rows // 8)] = np.packbits(bits, axis=0).T
    words = packed.view(np.uint64)
    powers = np.array([1 << p for p in range(planes)], object)
    sums = np.bitwise_count(words).sum(axis=2, dtype=np.int64).astype(object) @ powers
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        for plane in range(planes):
            both = np.bitwise_count(words[i, plane] & words[i:]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (both.astype(object) @ powers) << plane
        products[i:, i] = products[i, i:]
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of dimensions.  A dimension of ones is added, whose products are the sums and the number of rows."""
    total = None
    for batch in batches:
        x = _matrix(batch.column(0))
        for begin in range(0, len(x), PACKED_ROWS):
            part = x[begin:begin + PACKED_ROWS]
            products = cross_products(np.column_stack([np.ones(len(part), np.int64), part]))
            total = products if total is None else total + products
    if total is not None:
        i, j = np.triu_indices(len(total))
        decimals = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(v >> LIMB) for v in total[i, j]], decimals),
             pa.array([Decimal(v & ((1 << LIMB) - 1)) for v in total[i, j]], decimals)], ["i", "j", "high", "low"])


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``directions`` holds one scaled eigenvector per column."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    explained: tuple[float, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each number from its dimension's mean, exactly."""
        furthest = self.n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if furthest**2 * max(len(self.sums), 1) < 2**63 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions


def _steps(vectors: DataFrame, vector_column: str) -> tuple[DataFrame, Column]:
    """The usable rows and their vectors in fixed point; vectors of another than the most frequent length are not usable."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    length = usable.agg(F.mode(F.size(vector), True)).first()[0]
    return usable.where(F.size(vector) == F.lit(length)), F.transform(vector, lambda c: F.floor(c * STEPS).cast("long"))


def fit(steps: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening transform of the distinct fixed-point vectors in the column ``x``; None without any.

    Directions in which the vectors do not vary have no whitened value and are left out.
    """
    pairs = steps.select("x").distinct().mapInArrow(_scatter, "i int, j int, high decimal(38,0), low decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not pairs:
        return None
    size = 1 + max(r.j for r in pairs)
    total = np.zeros((size, size), object)
    for r in pairs:
        total[r.i, r.j] = total[r.j, r.i] = (int(r.high) << LIMB) + int(r.low)
    n, sums = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > size * np.finfo(float).eps * trace]
    return Whitening(n, tuple(sums), vectors[:, order] / np.sqrt(values[order]), tuple(values[order] / trace))


def identity_error(steps: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured on the distinct vectors."""
    size = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            white = model.whitened(model.centred(_matrix(batch.column(0))))
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    cells = steps.select("x").distinct().mapInArrow(products, "cell int, total double").groupBy("cell").agg(F.sum("total")).collect()
    covariance = np.zeros(size * size)
    for cell, total in cells:
        covariance[cell] = total / model.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Per usable row its ``vec_id``, ``deviation``, ``whitened`` (one number per component) and the fit's figures.

    Null vectors and those with a null or non-finite entry are left out, as are vectors of another length than the most
    frequent one.  Repeated rows and rows without an id each get a result, but count once in the fit.  ``deviation``
    is the squared distance from the mean in units of 1 / (256 n), exactly.  Other columns are not read.  An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    usable, x = _steps(vectors, vector_column)
    path = scratch_path(spark, "fixed-point")
    usable.select(F.col(id_column).alias("vec_id"), x.alias("x")).write.parquet(path)
    steps = spark.read.parquet(path)
    model = fit(steps, components)
    schema = f"vec_id {steps.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        rows = spark.createDataFrame([], schema)
        return rows.select("*", F.lit(0).cast("long").alias("n"), F.array().cast("array<double>").alias("explained"),
                           F.lit(0.0).alias("identity_error"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred = model.centred(_matrix(batch.column(1)))
                white = model.whitened(centred)
                places = pa.array(np.arange(len(white) + 1, dtype=np.int32) * np.int32(white.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([Decimal(int(v)) for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(places, pa.array(white.ravel()))], ["vec_id", "deviation", "whitened"])

    return steps.mapInArrow(apply, schema).select(
        "*", F.lit(model.n).cast("long").alias("n"), F.array(*map(F.lit, model.explained)).cast("array<double>").alias("explained"),
        F.lit(identity_error(steps, model)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row each.

    ``deviation`` is null where it exceeds a long, which takes tables of tens of millions of vectors.
    """
    white = whiten(load_table(spark, tables_dir, "embeddings"))
    rows = white.select("*", F.posexplode(F.arrays_zip(F.col("whitened").alias("w"), F.col("explained").alias("e"))).alias("pos", "part"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                       F.col("part.w").alias("whitened"), F.col("part.e").alias("explained"), "identity_error")
