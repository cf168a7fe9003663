"""Near-duplicate embeddings by quantised tile products.

Vectors of one label meet in tiles of bounded size.  A tile multiplies vectors that
were rounded to 8-bit integers.  From the length of what rounding took off each
vector follows how far such a product can lie from the true cosine; only pairs that
may reach the threshold are computed in double precision.

Exact copies fold into one vector first, and a tile returns one row per vector (its
links and the smallest vector it joins), never its pairs.  The work within a label
grows with the square of its different vectors, spread evenly over the tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.scratch import Scratch
from lotwise.llm.vectors import each_usable, unpack

#: Vectors on each side of a tile, about.
TILE = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the lengths of the rounding errors."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) with a cosine of x[i] and y[j] of at least ``threshold``."""
    nx, ny = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    (cx, sx, ex), (cy, sy, ey) = quantise(x / nx[:, None]), quantise(y / ny[:, None])
    # Sums of products of 8-bit codes are exact in single precision up to 1,040 dimensions.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    product = cx.astype(kind) @ cy.astype(kind).T
    # |x.y - x'.y'| <= |x'||y - y'| + |x - x'||y|, with |x'| <= 1 + |x - x'| and |y| = 1.
    bound = (1 + ex)[:, None] * ey[None, :] + ex[:, None] + 1e-5
    i, j = np.nonzero(product * sx[:, None] * sy[None, :] + bound >= threshold)
    hit = np.empty(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        p, q = i[at: at + (1 << 16)], j[at: at + (1 << 16)]
        hit[at: at + (1 << 16)] = (x[p] * y[q]).sum(axis=1) / (nx[p] * ny[q]) >= threshold
    return i[hit], j[hit]


def _least_joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each reaches over the links (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, data = [None] * len(batch), [None] * len(batch)
        for i, v in each_usable(batch.column(1)):
            data[i] = v.tobytes()
            keys[i] = hashlib.md5(data[i]).digest()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(keys, pa.binary()), pa.array(data, pa.binary())],
            ["vec_id", "label", "copy", "data"])


def _tile(threshold: float):
    schema = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, size = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        data = unpack(table.column("data"))
        left, right = (np.flatnonzero(block == k.as_py()) for k in key[-2:])
        if not len(left) or not len(right):
            return schema.empty_table()
        i, j = similar_pairs(data[left], data[right], threshold)
        i, j = left[i], right[j]
        apart = i < j if key[-2] == key[-1] else i != j
        i, j = i[apart], j[apart]
        links = np.bincount(i, size[j], len(ids)) + np.bincount(j, size[i], len(ids))
        low = _least_joined(len(ids), i, j)
        some = links > 0
        return pa.Table.from_arrays(
            [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[low[some]])],
            schema=schema)
    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows link when their labels are equal and their cosine reaches ``threshold``.
    Rows without a label, and vectors that are null, zero or hold null or non-finite
    components, link with nothing.  Vectors of different lengths never link.
    The smallest id of a component is kept.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-dedup")
    rows = scratch.write(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"),
                       F.col(label_col).cast("string").alias("label"))
        .mapInArrow(_digest, "vec_id long, label string, copy binary, data binary"), "rows")
    distinct = scratch.write(
        rows.where("copy is not null and label is not null").groupBy("label", "copy")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
             F.first("data").alias("data")).withColumn("bytes", F.length("data")), "distinct")
    blocks = distinct.groupBy("label", "bytes").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    placed = (distinct.join(blocks, ["label", "bytes"])
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "bytes", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"),
                      "block", "vec_id", "copies", "data"))
    found = scratch.write(placed.groupBy("label", "bytes", "p", "q").applyInArrow(
        _tile(threshold), "vec_id long, links long, low long"), "found")
    groups = connected_components(found.select("vec_id", "low"), scratch)
    linked = (found.groupBy("vec_id").agg(F.sum("links").alias("links"))
              .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left"))
    by_copy = (distinct.join(linked, "vec_id", "left")
               .select("label", "copy", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.join(by_copy, ["label", "copy"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
