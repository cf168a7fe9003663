"""Removal of passages that an earlier document already holds.

A window is a number of consecutive words.  Windows are compared in buckets by their
minimiser, the least hash among the short phrases inside them: equal windows have equal
minimisers, and neighbouring windows mostly share theirs.  So a run of neighbouring
windows with one minimiser travels to its bucket as one entry that says where it stands,
with 80 bits of hash for each window.  There, sorting finds each window's first document.

Texts are split and hashed as arrays of bytes, not word by word, and none are sent.

Three measures keep buckets even:

- Of equal windows in one task's block only that of the smallest document travels.  The
  others are repeats already, whatever the bucket finds.  So a passage found everywhere
  costs its bucket one entry a block.
- Buckets are weighed first.
- The windows of crowded ones, as around a very common line, travel one by one as 128-bit
  hashes, dealt by these hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch
from lotwise.llm.shingles import mix

#: Words of a phrase whose hash can be a window's minimiser.
PHRASE = 6
#: Windows that a bucket expects; one with ``CROWDED`` times as many is crowded.
BUCKET_WINDOWS = 1 << 19
CROWDED = 4
#: No more buckets than this are listed as crowded: each holds more than this share of all windows.
LISTED = 1 << 20
#: Bytes of text in one packed block of documents.
BLOCK_BYTES = 3 << 20
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Rows without an id count as later than all others.
NO_ID = (1 << 63) - 1
_PAIR = ((0xD6E8FEB86659FD93, 0x2545F4914F6CDD1D), (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F))
_FOUND = "doc long, row long, first long, last long"
#: A stretch of words, a window on its way in a run, and a window by itself.
_ENTRY = np.dtype([("doc", "<i8"), ("row", "<i8"), ("first", "<i4"), ("words", "<i4")])
_WINDOW = np.dtype([("x", "<u8"), ("y", "<u2")])
_SINGLE = np.dtype([("x", "<u8"), ("y", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("first", "<i4")])
#: The bytes of an eight-byte number that belong to a word with so many bytes left.
_LEFT = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text after text, and how many words each text has."""
    data = b" ".join([b"", *texts, b" " * 8])
    letters = np.frombuffer(data, np.uint8)
    space = (letters == 32) | (letters - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    with np.errstate(over="ignore"):
        # The length tells words apart that differ only in zero bytes at their end.
        size = lengths.astype(np.uint64)
        hashes = mix((eight[starts] & _LEFT[np.minimum(lengths, 8)]) + size * np.uint64(_PAIR[1][0]))
        rest = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
        done = 8
        while len(rest):
            part = eight[starts[rest] + done] & _LEFT[np.minimum(lengths[rest] - done, 8)]
            hashes[rest] = mix(hashes[rest] + part)
            done += 8
            rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]: starts[i] + lengths[i]])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends, side="right"), prepend=0)


def rolling(h: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values, put together from runs of doubling length."""
    total, done, part, length, power = None, 0, h, 1, np.uint64(factor)
    while True:
        if size & length:
            n = len(h) - done - length + 1
            total = part if total is None else total[:n] * power + part[done: done + n]
            done += length
        if 2 * length > size:
            return mix(total)
        part = part[:-length] * power + part[length:]
        power, length = power * power, 2 * length


def least(h: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        h = np.minimum(h[: len(h) - width], h[width:])
        width *= 2
    rest = size - width
    return np.minimum(h[: len(h) - rest], h[rest:]) if rest else h


def window_hashes(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each window of ``size`` word hashes."""
    with np.errstate(over="ignore"):
        return tuple(rolling(h * np.uint64(a) ^ (h >> np.uint64(29)), size, b) for a, b in _PAIR)


def repeats(x: np.ndarray, y: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows (hashed as x, y) also stand in a smaller document."""
    order = np.argsort(x)
    new_x, new_y = (np.diff(h[order]) != 0 for h in (x, y))
    if (new_y & ~new_x).any():  # two windows share only x
        order = np.lexsort((y, x))
        new_x, new_y = (np.diff(h[order]) != 0 for h in (x, y))
    starts = np.flatnonzero(np.concatenate(([True], new_x | new_y)))
    low = np.minimum.reduceat(doc[order], starts)
    out = np.empty(len(doc), bool)
    out[order] = np.repeat(low, np.diff(np.append(starts, len(doc)))) < doc[order]
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list]:
    """Documents that may have a window, in blocks of bounded size (or one long document)."""
    held, docs = 0, []
    for batch in batches:
        for doc, row, text in zip(batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())):
            text = text.as_py() or b""
            if len(text) < 2 * size - 1:
                continue
            docs.append((doc.as_py(), row.as_py(), text))
            held += len(text)
            if held >= BLOCK_BYTES:
                yield docs
                held, docs = 0, []
    if docs:
        yield docs


def _windows(docs: list[tuple[int, int, bytes]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a block of (id, row key, text), their minimisers, and which repeat a smaller document's."""
    hashes, lengths = hashed_words([d[2] for d in docs])
    starts, found = np.cumsum(lengths) - lengths, np.maximum(lengths - size + 1, 0)
    at = ranges(starts, found)
    single = np.empty(len(at), _SINGLE)
    if not len(at):
        return single, np.empty(0, np.uint64), np.empty(0, bool)
    phrase = min(PHRASE, size)
    with np.errstate(over="ignore"):
        lowest = least(rolling(hashes, phrase, _PAIR[0][0]), size - phrase + 1)[at]
    x, y = window_hashes(hashes, size)
    single["x"], single["y"] = x[at], y[at]
    single["doc"] = np.repeat(np.array([d[0] for d in docs], np.int64), found)
    single["row"] = np.repeat(np.array([d[1] for d in docs], np.int64), found)
    single["first"] = at - np.repeat(starts, found)
    return single, lowest, repeats(x[at], y[at], single["doc"])


def _bucket(lowest: np.ndarray, buckets: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(lowest) % np.uint64(buckets)).astype(np.int64)


def _weigh(size: int, buckets: int):
    """How many windows each bucket gets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _blocks(batches, size):
            _, lowest, again = _windows(docs, size)
            bucket, n = np.unique(_bucket(lowest[~again], buckets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n.astype(np.int64))], ["bucket", "n"])
    return run


def _grouped(grp: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group with the places of its members."""
    order = np.argsort(grp, kind="stable")
    cuts = np.flatnonzero(np.diff(grp[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(grp)]):
        yield int(grp[order[a]]), order[a:b]


def _pack(size: int, buckets: int, crowded, spread: int):
    """Rows for the buckets.  ``kind`` 0: runs with their windows, 1: single windows, 2: repeats found here."""
    schema = pa.schema([("grp", pa.int64()), ("kind", pa.int32()), ("data", pa.binary()), ("windows", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot = crowded.value
        turn = count(TaskContext.get().partitionId() * 1_000_003)
        for docs in _blocks(batches, size):
            single, lowest, again = _windows(docs, size)
            ready = _joined(single[again], size)
            single, lowest = single[~again], lowest[~again]
            bucket = _bucket(lowest, buckets)
            full = np.isin(bucket, hot)
            plain = np.flatnonzero(~full)
            runs, starts = _stretches(single[plain], size, lowest[plain])
            windows = np.empty(len(plain), _WINDOW)
            windows["x"], windows["y"] = single["x"][plain], single["y"][plain] >> np.uint64(48)
            out = [(grp, 0, runs[which].tobytes(),
                    windows[ranges(starts[which], runs["words"][which] - size + 1)].tobytes())
                   for grp, which in _grouped(bucket[plain[starts]])]
            single = single[full]
            with np.errstate(over="ignore"):
                dealt = buckets + (mix(single["x"]) % np.uint64(spread)).astype(np.int64)
            out += [(grp, 1, single[which].tobytes(), None) for grp, which in _grouped(dealt)]
            if len(ready):
                # Nothing is left to compare, so any bucket may pass these on.
                out.append((next(turn) % buckets, 2, ready.tobytes(), None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], schema.field(i).type) for i in range(4)], schema=schema)
    return run


def _stretches(single: np.ndarray, size: int, lowest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring windows (with one minimiser, if given) as stretches of words, and where each starts."""
    step = np.diff(single["first"])
    new = (np.diff(single["doc"]) != 0) | (np.diff(single["row"]) != 0) | (step > 1)
    if lowest is not None:
        new |= (np.diff(lowest) != 0) | (step != 1)
    starts = np.flatnonzero(np.concatenate(([True], new))) if len(single) else np.empty(0, np.int64)
    out = np.empty(len(starts), _ENTRY)
    for name in ("doc", "row", "first"):
        out[name] = single[name][starts]
    out["words"] = single["first"][np.append(starts[1:], len(single))[: len(starts)] - 1] - out["first"] + size
    return out, starts


def _joined(single: np.ndarray, size: int) -> np.ndarray:
    """Windows in any order as stretches of words."""
    return _stretches(single[np.lexsort((single["first"], single["row"], single["doc"]))], size)[0]


def _compare(size: int):
    """Stretches of words in one bucket that a smaller document holds."""
    def run(table: pa.Table) -> pa.Table:
        done, parts = [], []
        for kind, data, windows in zip(*(table.column(i) for i in (1, 2, 3))):
            if kind.as_py() == 1:
                parts.append(np.frombuffer(data.as_py(), _SINGLE))
                continue
            runs = np.frombuffer(data.as_py(), _ENTRY)
            if kind.as_py() == 2:
                done.append(runs)
                continue
            windows = np.frombuffer(windows.as_py(), _WINDOW)
            lengths = runs["words"] - size + 1
            single = np.empty(len(windows), _SINGLE)
            single["x"], single["y"] = windows["x"], windows["y"]
            single["doc"], single["row"] = np.repeat(runs["doc"], lengths), np.repeat(runs["row"], lengths)
            single["first"] = ranges(runs["first"], lengths)
            parts.append(single)
        if parts:
            single = np.concatenate(parts)
            done.append(_joined(single[repeats(single["x"], single["y"], single["doc"])], size))
        found = np.concatenate(done)
        first = found["first"].astype(np.int64)
        return pa.table({"doc": found["doc"], "row": found["row"], "first": first, "last": first + found["words"]})
    return run


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their stretches."""
    for batch in batches:
        totals, gone, kept = [], [], []
        for text, cuts in zip(batch.column(1), batch.column(2)):
            words = split(text.as_py())
            totals.append(len(words))
            if cuts.is_valid:
                removed = np.zeros(len(words) + 1, np.int64)
                ends = np.array([(c["first"], c["last"]) for c in cuts.as_py()])
                np.add.at(removed, ends[:, 0], 1)
                np.add.at(removed, ends[:, 1], -1)
                stay = np.cumsum(removed[:-1]) == 0
                words = [w for w, s in zip(words, stay.tolist()) if s]
            gone.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def _crowded(spark: SparkSession, loads: DataFrame) -> tuple[np.ndarray, int]:
    """The buckets with far more windows than others, and how many windows these hold together."""
    total = loads.agg(F.sum("n")).first()[0] or 0
    bound = max(CROWDED * BUCKET_WINDOWS, total // LISTED)
    found = loads.where(F.col("n") > bound).collect()
    return np.array([r.bucket for r in found], np.int64), sum(r.n for r in found)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs``.

    Words are runs of bytes other than ASCII white space.  Every word goes that lies in a
    window of ``size`` words which also stands in a document with a smaller id; windows are
    judged on the input.  ``kept`` holds the other words in UTF-8, joined by one space.

    A null text has no words.  A row without an id counts as later than all rows with one.
    Rows that share an id never remove words from each other, and repeats inside one
    document stay.  Other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-passages")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("row"), "text")
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = letters // (6 * BUCKET_WINDOWS) + 16
    loads = scratch.write(keyed.mapInArrow(_weigh(size, buckets), "bucket long, n long")
                          .groupBy("bucket").agg(F.sum("n").alias("n")), "loads")
    crowded, windows = _crowded(spark, loads)
    packed = keyed.mapInArrow(
        _pack(size, buckets, spark.sparkContext.broadcast(crowded), windows // BUCKET_WINDOWS + 1),
        "grp long, kind int, data binary, windows binary")
    found = scratch.write(packed.groupBy("grp").applyInArrow(_compare(size), _FOUND), "found")
    cuts = found.groupBy("doc", "row").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    joined = keyed.withColumn("doc_id", F.nullif("doc", F.lit(NO_ID))).join(cuts, ["doc", "row"], "left")
    return joined.select("doc_id", "text", "cuts").mapInArrow(
        _keep, "doc_id long, n_words long, n_removed long, kept binary")
