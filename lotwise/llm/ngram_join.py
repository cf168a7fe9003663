"""N-gram Jaccard join: documents linked when their word shingles overlap enough.

The join filters by prefixes in rare-first order.  A document's shingles are
ordered by how many texts hold them; two similar documents must then share one
among the first few of each (the prefix), so only prefix shingles are joined.

1. Exact copies fold into one class, keyed by the hash of the shingle set.
2. Shingles are counted over all texts.  They travel as packed arrays, and only
   those that two texts share come back: the others are the rarest, lead the
   order and match nothing.  Texts whose whole prefix is such are done.
3. Every class is first compared with one partner, the most typical text among
   those that share its prefix shingles.  That joins a group of near copies
   without writing out its pairs.
4. Texts that share a prefix shingle but are still in different components are
   paired under the length and positional filters, each pair once, then
   verified behind a suffix filter.

The result holds components, so a link inside a component that is already
joined needs no comparison; every link between components is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.scratch import Scratch
from lotwise.llm.shingles import WordHashes, shingle_set

#: Shingles that one packed block of documents holds, and that one counting group expects.
BLOCK_SHINGLES = 1 << 19
GROUP_SHINGLES = 1 << 17
#: A shingle's sort key: the class of its count in the top bits, then its hash.
HASH_BITS = 58


def _set_key(s: np.ndarray) -> int:
    """Signed 64-bit hash of a shingle set."""
    return xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)


def _describe(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), n, memo)
                sizes.append(len(s))
                keys.append(_set_key(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "cls"])
    return run


def _pack(n: int, group_bits: int):
    """Blocks of texts, one row per (block, shingle group); copies in a task count once.

    A shingle is one 64-bit value: 48 bits of its hash (the group holds more)
    and the text's place in the block.  Group -1 lists the block's texts.
    """
    shift = np.uint64(64 - group_bits)

    def rows(block: int, sets: list, keys: list) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.int64)
        values = np.concatenate(sets)
        place = np.repeat(np.arange(len(sets), dtype=np.uint64), sizes)
        groups = (values >> shift).astype(np.uint32)
        packed = ((values << np.uint64(group_bits)) & ~np.uint64(0xFFFF)) | place
        order = np.argsort(groups, kind="stable")
        groups, packed = groups[order], packed[order]
        starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        ends = np.append(starts[1:], len(groups))
        data = [packed[a:b].tobytes() for a, b in zip(starts, ends)]
        texts = np.concatenate((np.array(keys, np.int64), sizes)).tobytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([-1, *groups[starts].tolist()], pa.int64()),
             pa.array([block] * (len(data) + 1), pa.int64()), pa.array([texts, *data], pa.binary())],
            ["grp", "block", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, seen = WordHashes(), set()
        block, sets, keys, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for text in batch.column(0):
                s = shingle_set(text.as_py(), n, memo)
                if not len(s) or (key := _set_key(s)) in seen:
                    continue
                seen.add(key)
                sets.append(s)
                keys.append(key)
                held += len(s)
                if held >= BLOCK_SHINGLES or len(sets) == 0xFFFF:
                    yield rows(block, sets, keys)
                    block, sets, keys, held = block + 1, [], [], 0
        if sets:
            yield rows(block, sets, keys)
    return run


def _count(group_bits: int):
    """Of one shingle group, the entries that several texts share, back by block."""
    empty = pa.schema([("block", pa.int64()), ("data", pa.binary()), ("place", pa.binary())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        grp = key[0].as_py()
        if grp < 0:
            return pa.Table.from_arrays([table.column("block"), table.column("data"),
                                         pa.array([None] * len(table), pa.binary())], schema=empty)
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("data")]
        owner = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
        packed = np.concatenate(parts)
        order = np.argsort(packed >> np.uint64(16), kind="stable")
        packed, owner = packed[order], owner[order]
        token = packed >> np.uint64(16)
        starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        counts = np.diff(np.append(starts, len(token)))
        count = np.repeat(counts, counts)
        keep = count > 1
        token, owner, place = token[keep], owner[keep], (packed[keep] & np.uint64(0xFFFF))
        level = np.floor(np.log2(count[keep])).astype(np.uint64)
        whole = (np.uint64(grp) << np.uint64(64 - group_bits)) | (token << np.uint64(16 - group_bits))
        sort_key = (level << np.uint64(HASH_BITS)) | (whole >> np.uint64(64 - HASH_BITS))
        by = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[by], np.arange(len(parts) + 1))
        blocks = table.column("block").to_pylist()
        out = [(blocks[i], sort_key[by[a:b]].tobytes(), place[by[a:b]].astype(np.uint16).tobytes())
               for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.Table.from_arrays([pa.array([r[i] for r in out], empty.field(i).type)
                                     for i in range(3)], schema=empty)
    return run


def _assemble(percent: int):
    """Texts of one block whose prefix reaches a shared shingle, with those in rare-first order."""
    schema = pa.schema([("cls", pa.int64()), ("n", pa.int64()), ("typical", pa.float64()),
                        ("shared", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        places, values, texts = [], [], None
        for data, place in zip(table.column("data"), table.column("place")):
            if place.as_py() is None:
                texts = np.frombuffer(data.as_py(), np.int64)
            else:
                values.append(np.frombuffer(data.as_py(), np.uint64))
                places.append(np.frombuffer(place.as_py(), np.uint16))
        if not values:
            return schema.empty_table()
        keys, sizes = texts[: len(texts) // 2], texts[len(texts) // 2:]
        value, place = np.concatenate(values), np.concatenate(places)
        order = np.lexsort((value, place))
        value, place = value[order], place[order]
        cuts = np.searchsorted(place, np.arange(len(keys) + 1))
        out = []
        for i, n in enumerate(sizes.tolist()):
            own = value[cuts[i]: cuts[i + 1]]
            if n - len(own) < prefix_length(n, percent):
                out.append((int(keys[i]), n, float((own >> np.uint64(HASH_BITS)).sum()) / n,
                            own.tobytes()))
        return pa.Table.from_arrays([pa.array([r[i] for r in out], schema.field(i).type)
                                     for i in range(4)], schema=schema)
    return run


def prefix_length(n: int, percent: int) -> int:
    """Leading shingles of which a similar set must share one."""
    return n - -(-percent * n // 100) + 1


def _prefixes(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cls, n, typical, shared = (batch.column(i).to_pylist() for i in range(4))
            for at in range(0, len(cls), 1000):
                tokens, places, lengths = [], [], []
                for size, data in zip(n[at: at + 1000], shared[at: at + 1000]):
                    own = np.frombuffer(data, np.uint64)
                    first = size - len(own)
                    own = own[: prefix_length(size, percent) - first]
                    tokens.append(own)
                    places.append(np.arange(first, first + len(own)))
                    lengths.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)),
                     pa.array(np.concatenate(places), pa.int32()),
                     *(pa.array(np.repeat(np.array(c[at: at + 1000], t), lengths))
                       for c, t in ((cls, np.int64), (n, np.int32), (typical, np.float64)))],
                    ["token", "place", "cls", "n", "typical"])
    return run


def similar(a: np.ndarray, b: np.ndarray, na: int, nb: int, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for shared shingles in rare-first order."""
    need = -(-percent * (na + nb) // (100 + percent))
    if min(len(a), len(b)) < need:
        return False
    # Suffix filter: on either side of a probe the overlap is at most the smaller part.
    half = len(a) // 2
    cut = int(np.searchsorted(b, a[half]))
    if min(half, cut) + min(len(a) - half, len(b) - cut) < need:
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum()) >= need


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, na, nb, x, y = batch.columns
            hit = [similar(np.frombuffer(p.as_py(), np.uint64), np.frombuffer(q.as_py(), np.uint64),
                           i, j, percent)
                   for p, q, i, j in zip(x, y, na.to_pylist(), nb.to_pylist())]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(hit, pa.bool_()))
    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar enough."""
    left = sets.select(F.col("cls").alias("a"), F.col("n").alias("na"), F.col("shared").alias("x"))
    right = sets.select(F.col("cls").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("y"))
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "na", "nb", "x", "y")
            .mapInArrow(_verify(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links between texts whose
    ``n``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.
    A null or blank text has no shingles and stands alone.  Repeated rows are copies.
    Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = scratch.write(
        docs.mapInArrow(_describe(n), "doc_id long, n_shingles long, cls long"), "rows")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(16, max(4, (total // GROUP_SHINGLES).bit_length()))
    packed = docs.select("text").mapInArrow(_pack(n, bits), "grp long, block long, data binary")
    # The block lists spread over as many groups as there are blocks.
    grp = F.when(F.col("grp") < 0, -1 - F.col("block")).otherwise(F.col("grp"))
    shared = (packed.withColumn("grp", grp).groupBy("grp")
              .applyInArrow(_count(bits), "block long, data binary, place binary"))
    sets = (shared.groupBy("block")
            .applyInArrow(_assemble(percent), "cls long, n long, typical double, shared binary"))
    once = scratch.write(sets, "sets").groupBy("cls").agg(
        *(F.first(c).alias(c) for c in ("n", "typical", "shared")))
    sets = scratch.write(once, "classes")
    scratch.drop("sets")
    posts = scratch.write(sets.mapInArrow(_prefixes(percent),
                                          "token long, place int, cls long, n int, typical double"),
                          "posts")
    links = _link_classes(posts, sets, percent, scratch)
    groups = connected_components(links, scratch, "classes-linked")
    scratch.drop("posts", "classes")
    return _label(rows, groups)


def _link_classes(posts: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links that join all classes which are similar, directly or over others."""
    centre = posts.groupBy("token").agg(
        F.max_by(F.struct("cls", "n"), F.struct("typical", "cls")).alias("c"),
        F.count("*").alias("held")).where("held > 1")
    tries = (posts.join(centre, "token")
             .where(F.col("cls") != F.col("c.cls"))
             .where(100 * F.least("n", "c.n") >= percent * F.greatest("n", "c.n"))
             .groupBy("cls", F.col("c.cls").alias("b")).agg(F.count("*").alias("common"))
             .groupBy("cls").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
             .select(F.col("cls").alias("a"), "b"))
    first = scratch.write(_linked(tries, sets, percent), "first-links")
    groups = connected_components(first, scratch, "first-groups").withColumnRenamed("node", "cls")
    placed = posts.join(groups, "cls", "left").withColumn("component", F.coalesce("component", "cls"))
    placed = scratch.write(placed.drop("typical"), "placed")
    open_tokens = placed.groupBy("token").agg(
        F.min("component").alias("p"), F.max("component").alias("q")).where("p <> q").select("token")
    rest = placed.join(open_tokens, "token")
    a, b = rest.alias("a"), rest.alias("b")
    least = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token"))
                    & (F.col("a.component") != F.col("b.component")) & (F.col("a.cls") < F.col("b.cls"))
                    & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                    & ((100 + percent) * least >= percent * (F.col("a.n") + F.col("b.n"))))
             .select(F.col("a.cls").alias("a"), F.col("b.cls").alias("b")).distinct())
    second = scratch.write(_linked(pairs, sets, percent), "second-links")
    return first.union(second)


def _label(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the smallest id of their component."""
    first = rows.where("cls is not null").groupBy("cls").agg(F.min("doc_id").alias("low"))
    placed = (first.join(groups.withColumnRenamed("node", "cls"), "cls", "left")
              .withColumn("component", F.coalesce("component", "cls")))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    of_class = placed.join(lowest, "component").select("cls", "component_id")
    return (rows.join(of_class, "cls", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
