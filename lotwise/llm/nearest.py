"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by where it falls on a few Gaussian projections, each cut
into cells.  A query visits cells in the order of their estimated chance to hold a
near vector, which a Gaussian around its own projections gives, until those chances
add up to ``success``.  Candidates of all tables are ranked by exact inner product.
Queries that find too few there are compared with all vectors, block by block.

Inner products become distances by one more component that gives all candidates
the same length.  Crowded cells are split, so no task holds an unbounded one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch
from lotwise.llm.vectors import unpack, usable

TABLES, PROJECTIONS, WIDTH = 2, 4, 1.5
#: Estimated chance, per table, that the visited cells hold a neighbour at distance ``SPREAD``.
SUCCESS, SPREAD = 0.8, 1.1
#: Cells on either side of the middle that a projection tells apart, and vectors of one task.
REACH, CELL_ROWS = 4, 4096


class Hashing:
    """The random projections of all tables; equal seeds give equal tables."""

    def __init__(self, dims: int, longest: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.longest = longest
        self.axes = draw.normal(size=(TABLES, dims + 1, PROJECTIONS))
        self.shift = draw.uniform(0, WIDTH, size=(TABLES, 1, PROJECTIONS))

    def project(self, x: np.ndarray, table: int, query: bool) -> np.ndarray:
        if query:
            x, rest = x / np.linalg.norm(x, axis=1)[:, None], np.zeros(len(x))
        else:
            x = x / self.longest
            rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
        return np.column_stack((x, rest)) @ self.axes[table] + self.shift[table]

    def cells(self, x: np.ndarray, table: int) -> np.ndarray:
        at = np.clip(np.floor(self.project(x, table, False) / WIDTH), -REACH, REACH) + REACH
        return at @ (2 * REACH + 1.0) ** np.arange(PROJECTIONS)

    def probes(self, x: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each query, the cells to visit, most promising first."""
        edges = np.arange(-REACH, REACH + 2) * WIDTH
        edges[0], edges[-1] = -np.inf, np.inf
        below = np.vectorize(lambda z: 0.5 * (1 + math.erf(z / math.sqrt(2))))
        for at in self.project(x, table, True):
            chance = np.diff(below((edges[None, :] - at[:, None]) / SPREAD), axis=1)
            joint = chance[PROJECTIONS - 1]
            for k in range(PROJECTIONS - 2, -1, -1):
                joint = np.multiply.outer(joint, chance[k]).ravel()
            order = np.argsort(-joint, kind="stable")
            yield order[: int(np.searchsorted(np.cumsum(joint[order]), SUCCESS)) + 1]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("ids", pa.binary()), ("scores", pa.binary())])

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return schema.empty_table()
        x, ids = unpack(rows.column("data")), rows.column("vec_id").to_numpy()
        out = []
        names = queries.column("query_id").to_numpy()
        for at in range(0, len(names), 256):
            q = unpack(queries.column("data").slice(at, 256))
            rough = q @ x.T
            rough[names[at: at + 256, None] == ids[None, :]] = -np.inf
            k_th = (np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k
                    else np.full(len(q), -np.inf))
            for i, name in enumerate(names[at: at + 256].tolist()):
                near = np.flatnonzero((rough[i] >= k_th[i] - 1e-9 * (1 + abs(k_th[i])))
                                      & (ids != name)) if np.isfinite(k_th[i]) else np.flatnonzero(ids != name)
                exact = (x[near] * q[i]).sum(axis=1)
                top = best(ids[near], exact, k)
                out.append((name, ids[near[top]].tobytes(), exact[top].tobytes()))
        return pa.Table.from_arrays([pa.array([r[i] for r in out], schema.field(i).type)
                                     for i in range(3)], schema=schema)
    return run


def _merge(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()),
                        ("score", pa.float64())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(x.as_py() for x in table.column("ids")), np.int64)
        scores = np.frombuffer(b"".join(x.as_py() for x in table.column("scores")), np.float64)
        ids, first = np.unique(ids, return_index=True)
        scores = scores[first]
        top = best(ids, scores, k)
        return pa.Table.from_arrays(
            [pa.array(np.full(len(top), key[0].as_py())), pa.array(np.arange(1, len(top) + 1, dtype=np.int32)),
             pa.array(ids[top]), pa.array(scores[top])], schema=schema)
    return run


def _compare(asked: DataFrame, held: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of the ``held`` vectors for each query, over all ``keys`` where it asks for them."""
    found = (asked.select(*keys, "query_id", "data").groupBy(*keys)
             .cogroup(held.select(*keys, "vec_id", "data").groupBy(*keys))
             .applyInArrow(_search(k), "query_id long, ids binary, scores binary"))
    return found.groupBy("query_id").applyInArrow(
        _merge(k), "query_id long, rank int, vec_id long, score double")


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = usable(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(np.linalg.norm(found, axis=1)),
             pa.array([v.tobytes() for v in found], pa.binary())], ["vec_id", "length", "data"])


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row,
    or all other rows where there are fewer.

    ``is_query`` is a condition on ``vec_id``.  Nearest has the largest inner product;
    ties go to the smaller id, and a row is no neighbour of itself.  Vectors that are
    null, zero or hold null or non-finite components take no part.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest")
    rows = scratch.write(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
        .where("vec_id is not null").mapInArrow(_clean, "vec_id long, length double, data binary"), "rows")
    longest, size, total = rows.agg(F.max("length"), F.max(F.length("data")), F.count("*")).first()
    hashing = Hashing((size or 8) // 8, longest or 1.0)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = unpack(batch.column(1))
                for t in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), pa.array(np.full(len(x), t, np.int32)),
                         pa.array(hashing.cells(x, t).astype(np.int32))], ["vec_id", "data", "t", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = unpack(batch.column(1))
                for t in range(TABLES):
                    for i, cells in enumerate(hashing.probes(x, t)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(cells), batch.column(0)[i].as_py())),
                             pa.array(np.full(len(cells), t, np.int32)), pa.array(cells.astype(np.int32))],
                            ["query_id", "t", "cell"])

    cells = rows.select("vec_id", "data").mapInArrow(index, "vec_id long, data binary, t int, cell int")
    parts = scratch.write(cells.groupBy("t", "cell").agg(
        F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")), "cells")
    held = (cells.join(parts, ["t", "cell"])
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")))
    queries = rows.where(is_query).select("vec_id", "data")
    asked = (queries.mapInArrow(visit, "query_id long, t int, cell int").join(parts, ["t", "cell"])
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .join(queries.withColumnRenamed("vec_id", "query_id"), "query_id"))
    keys = ["t", "cell", "part"]
    found = scratch.write(_compare(asked, held, keys, k), "found")
    reached = found.groupBy("query_id").agg(F.max("rank").alias("reached"))
    short = scratch.write(
        queries.withColumnRenamed("vec_id", "query_id").join(reached, "query_id", "left")
        .where(F.coalesce("reached", F.lit(0)) < min(k, total - 1)).select("query_id", "data"), "short")
    if not (left := short.count()):
        return found
    keys = ["turn", "part"]
    turns, blocks = -(-left // CELL_ROWS), -(-total // CELL_ROWS)
    asked = (short.withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    held = (rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    return found.join(short, "query_id", "left_anti").union(_compare(asked, held, keys, k))
