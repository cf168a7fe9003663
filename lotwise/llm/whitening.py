"""Whitening of embeddings: uncorrelated components of equal variance.

The centred vectors are laid out as a distributed matrix of blocks.  Its transpose times
itself is the scatter matrix, which is as small as the vectors are wide, so its
eigenvectors are found on one machine.  Multiplying the blocks by these, scaled, projects
all vectors.  The last block is filled up with zero rows, which add nothing to the scatter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch

#: Vectors of one block, and blocks that one task of a product gathers.
BLOCK_ROWS = 1024
TASK_BLOCKS = 16


@dataclass
class Whitening:
    """What was learned from the different vectors of one length."""

    n: int  #: different vectors
    sums: np.ndarray  #: of these, by dimension
    matrix: np.ndarray  #: columns that project centred vectors; zero where nothing varies
    explained: np.ndarray  #: each component's share of the variance
    identity_error: float | None  #: largest entry of the projections' covariance minus the identity

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def varies(self) -> np.ndarray:
        return self.matrix.any(axis=0)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its entries are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def _pack(vector: int, mean: np.ndarray):
    """Blocks of rows: their other columns as a list, and their centred vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = part.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1) - mean
                rest = [i for i in range(part.num_columns) if i != vector]
                rows = pa.StructArray.from_arrays([part.column(i) for i in rest], [part.schema.names[i] for i in rest])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows),
                     pa.array([x.tobytes()], pa.binary())], ["rows", "x"])
    return run


def _blocks(vectors: DataFrame, column: str, mean: np.ndarray, scratch: Scratch, name: str) -> RDD:
    """(block number, row) for each stored block of ``vectors``."""
    rest = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in vectors.schema if f.name != column)
    packed = vectors.mapInArrow(_pack(vectors.columns.index(column), mean), f"rows array<struct<{rest}>>, x binary")
    return scratch.write(packed, name).rdd.zipWithIndex().map(lambda item: (item[1], item[0]))


def _matrix(blocks: RDD, width: int) -> BlockMatrix:
    def block(item: tuple) -> tuple:
        x = np.zeros((BLOCK_ROWS, width))
        own = np.frombuffer(item[1].x, np.float64).reshape(-1, width)
        x[: len(own)] = own
        return (item[0], 0), Matrices.dense(*x.shape, x.ravel("F"))
    return BlockMatrix(blocks.map(block), BLOCK_ROWS, width)


def _times(a: BlockMatrix, b: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """The product, with its sums over the middle dimension split over as many tasks."""
    wrapper = a._java_matrix_wrapper
    return BlockMatrix(wrapper.call("multiply", b._java_matrix_wrapper._java_model, splits), a.rowsPerBlock, b.colsPerBlock)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    splits = matrix.numRowBlocks // TASK_BLOCKS + 1
    return _times(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()


def _local(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    block = ((0, 0), Matrices.dense(*matrix.shape, matrix.ravel("F")))
    return BlockMatrix(spark.sparkContext.parallelize([block], 1), *matrix.shape)


def fit(vectors: DataFrame, column: str = "vector", components: int = 16) -> dict[int, Whitening]:
    """A whitening by length of vector, from all usable vectors, each different one once.

    Components are unit eigenvectors of the covariance (with divisor n), in order of falling
    variance, divided by their standard deviation; there are ``components`` of them, or as
    many as dimensions.  Vectors of different lengths don't share a space, so each length has
    its own.  Entries are read as doubles; sums of whole numbers are exact up to 2^53.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening-fit")
    plain = vectors.select(F.col(column).cast("array<double>").alias("v"))
    different = scratch.write(plain.where(usable(F.col("v"))).distinct(), "different")
    found: dict[int, dict[int, tuple]] = {}
    sums = (different.select(F.size("v").alias("width"), F.posexplode("v").alias("at", "x"))
            .groupBy("width", "at").agg(F.count("*").alias("n"), F.sum("x").alias("s")))
    for row in sums.collect():  # one row for each dimension
        found.setdefault(row.width, {})[row.at] = (row.n, row.s)
    return {width: _fit(different.where(F.size("v") == width), found[width], components, scratch, str(width))
            for width in sorted(found)}


def _fit(different: DataFrame, sums: dict[int, tuple], components: int, scratch: Scratch, name: str) -> Whitening:
    width, n = len(sums), sums[0][0]
    total = np.array([sums[i][1] for i in range(width)])
    centred = _matrix(_blocks(different.withColumn("one", F.lit(1)), "v", total / n, scratch, name), width)
    covariance = _scatter(centred) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * width * np.finfo(float).eps
    matrix = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), 0)
    trace = float(np.trace(covariance))
    error = None
    if varies.any():
        projected = _times(centred, _local(different.sparkSession, matrix))
        left = (_scatter(projected) / n - np.eye(len(values)))[np.ix_(varies, varies)]
        error = float(np.abs(left).max())
    return Whitening(n, total, matrix, np.where(varies, values, 0) / (trace or 1), error)


def _unpack(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = model.matrix.shape[1]
        for batch in batches:
            for rows, data in zip(batch.column(0), batch.column(1)):
                own = rows.values
                white = np.frombuffer(data.as_py(), np.float64).reshape(-1, size)[: len(own)]
                which = pa.array(np.repeat(np.arange(len(own)), size))
                fields = own.take(which).flatten()
                component = np.tile(np.arange(size), len(own))
                yield pa.RecordBatch.from_arrays(
                    [*fields, pa.array(component + 1, pa.int32()),
                     pa.array(white.ravel(), mask=~model.varies[component]), pa.array(model.explained[component])],
                    [*(f.name for f in own.type), "component", "whitened", "explained"])
    return run


def apply(vectors: DataFrame, models: dict[int, Whitening], column: str = "vector") -> DataFrame:
    """One row for each usable vector and component (from 1): the other columns of ``vectors``,
    component, whitened and explained.

    A component along which nothing varies has a null ``whitened``.  Vectors of a length that
    no model knows give no rows, as do unusable ones.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    rest = [f for f in vectors.schema if f.name != column]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    kinds += ", component int, whitened double, explained double"
    known = vectors.withColumn(column, F.col(column).cast("array<double>")).where(usable(F.col(column)))
    parts = []
    for width, model in models.items():
        blocks = _blocks(known.where(F.size(column) == width), column, model.mean, scratch, f"{width}-blocks")
        if blocks.isEmpty():
            continue
        white = _times(_matrix(blocks, width), _local(spark, model.matrix)).blocks
        white = spark.createDataFrame(white.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes()))),
                                      "block long, white binary")
        inner = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in rest)
        rows = spark.createDataFrame(blocks.map(lambda b: (b[0], b[1].rows)), f"block long, rows array<struct<{inner}>>")
        parts.append(rows.join(white, "block").select("rows", "white").mapInArrow(_unpack(model), kinds))
    out = parts[0] if parts else spark.createDataFrame([], kinds)
    for part in parts[1:]:
        out = out.union(part)
    return out
