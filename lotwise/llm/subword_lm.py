"""Language-model scoring with a subword lattice.

A word's probability is a sum over all ways to segment it into pieces of an existing
vocabulary, whose scores weight them.  Forward recursion in log space computes that sum.
Words seen in training are further pieces of the lattice, which span a whole word: such a
piece weighs the word's discounted share of the training tokens, and the vocabulary's
segmentations share the mass that discounting frees.  A text's probability is the product
over its words and its end, so it is marginal over all segmentations of the text.

Words are counted over all training texts in hash groups.  Texts are then scored in
blocks: a block asks each group for its distinct words and gets counts and lattice
probabilities back, so traffic grows with distinct words, not tokens.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.scratch import Scratch
from lotwise.llm.shingles import WordHashes, words

#: The end of a text as a token; no word holds a space.
END = b" "
END_CHANCE = 0.001
DISCOUNT = 0.75
#: Characters in a block of texts, and distinct words that a counting task holds at once.
BLOCK_CHARS = 2_000_000
HELD_WORDS = 300_000


class Lattice:
    """log10 probabilities of words under a unigram model of pieces.

    ``scores`` holds a log weight by piece; a piece that starts with U+2581 begins a
    word.  Characters outside the vocabulary get ``unknown``, the lowest weight.
    """

    def __init__(self, scores: dict[str, float]):
        top = max(scores.values(), default=0.0)
        total = top + math.log(sum(math.exp(s - top) for s in scores.values()) or 1.0)
        self.scores = {p: s - total for p, s in scores.items()}
        self.unknown = min(self.scores.values(), default=-10.0) - math.log(1000)
        self.longest = max(map(len, scores), default=1)

    def log10(self, word: str) -> float:
        text, get, longest, unknown = "▁" + word, self.scores.get, self.longest, self.unknown
        n = len(text)
        ahead: list[list[float]] = [[] for _ in range(n + 1)]
        ahead[0].append(0.0)
        for i in range(n):
            paths = ahead[i]
            if not paths:
                continue
            top = max(paths)
            here = top + math.log(sum([math.exp(p - top) for p in paths])) if len(paths) > 1 else top
            ahead[i] = []
            for j in range(i + 1, min(n, i + longest) + 1):
                s = get(text[i:j])
                if s is not None:
                    ahead[j].append(here + s)
            if text[i] not in self.scores:
                ahead[i + 1].append(here + unknown)
        top = max(ahead[n])
        return (top + math.log(sum(math.exp(p - top) for p in ahead[n]))) / math.log(10)


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model as natural-log weights.

    A merge-ranked model scores a piece by minus its rank; Zipf's law turns ranks into
    frequencies.  A unigram model's scores are log probabilities already.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in pieces}
    if all(s == int(s) for s in scores.values()):
        # Single characters end such a table although they are common; they rank in the middle.
        return {p: -math.log(3 + (-s if len(p) > 1 else 300)) for p, s in scores.items()}
    return scores


def _group(h: np.ndarray, bits: int) -> np.ndarray:
    return (h >> np.uint64(64 - bits)).astype(np.int64)


def _count_words(bits: int):
    """Distinct words of a task's texts by group, with their counts in training texts."""
    def rows(counts: Counter, memo: WordHashes) -> pa.RecordBatch:
        found = list(counts)
        groups = _group(np.array([memo[w] for w in found], np.uint64), bits)
        order = np.argsort(groups, kind="stable")
        cuts = np.flatnonzero(np.diff(groups[order], prepend=-1))
        ends = [*cuts[1:].tolist(), len(order)]
        places = order.tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array(groups[order[cuts]]),
             pa.array([b"\n".join([found[i] for i in places[a:b]]) for a, b in zip(cuts, ends)], pa.binary()),
             pa.array([np.array([counts[found[i]] for i in places[a:b]], np.int64).tobytes()
                       for a, b in zip(cuts, ends)], pa.binary())], ["grp", "words", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, counts = WordHashes(), Counter()
        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist()):
                found = words(text.as_py())
                if train:
                    counts.update(found)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(found, 0))
                    counts[END] += 0
                if len(counts) > HELD_WORDS:
                    yield rows(counts, memo)
                    counts = Counter()
        if counts:
            yield rows(counts, memo)
    return run


def _sum_words(shared):
    """Each distinct word of a group: hash, count in training, lattice probability."""
    schema = pa.schema([("grp", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary()),
                        ("lattice", pa.binary()), ("total", pa.int64()), ("known", pa.int64())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        sums: Counter = Counter()
        for part, counts in zip(table.column("words"), table.column("counts")):
            for word, n in zip(part.as_py().split(b"\n"), np.frombuffer(counts.as_py(), np.int64).tolist()):
                sums[word] += n
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in sums], np.uint64)
        chance = np.array([math.log10(END_CHANCE) if w == END else
                           shared.value.log10(w.decode("utf-8", "replace")) + math.log10(1 - END_CHANCE)
                           for w in sums], np.float32)
        counts, order = np.array(list(sums.values()), np.int64), np.argsort(hashes)
        return pa.Table.from_pylist([{
            "grp": key[0].as_py(), "hashes": hashes[order].tobytes(), "counts": counts[order].tobytes(),
            "lattice": chance[order].tobytes(), "total": int(counts.sum()), "known": int((counts > 0).sum())}],
            schema=schema)
    return run


def _block_words(texts: pa.ChunkedArray, memo: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block's texts, each text closed by the end token, and their lengths."""
    found, sizes = [], []
    for text in texts:
        own = [memo[w] for w in words(text.as_py())]
        own.append(memo[END])
        found.append(np.array(own, np.uint64))
        sizes.append(len(own))
    return np.concatenate(found), np.array(sizes, np.int64)


def _ask(bits: int):
    schema = pa.schema([("grp", pa.int64()), ("block", pa.int64()), ("asked", pa.binary())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        distinct = np.unique(_block_words(table.column("text"), WordHashes())[0])
        groups = _group(distinct, bits)
        cuts = np.flatnonzero(np.diff(groups, prepend=-1))
        return pa.Table.from_arrays(
            [pa.array(groups[cuts]), pa.array([key[0].as_py()] * len(cuts), pa.int64()),
             pa.array([distinct[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(groups)])], pa.binary())],
            schema=schema)
    return run


def _answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
    schema = pa.schema([("block", pa.int64()), ("grp", pa.int64()), ("counts", pa.binary()),
                        ("lattice", pa.binary())])
    if not len(asked):
        return schema.empty_table()
    hashes, counts, lattice = (np.frombuffer(counted.column(c)[0].as_py(), t) for c, t in
                               (("hashes", np.uint64), ("counts", np.int64), ("lattice", np.float32)))
    places = [np.searchsorted(hashes, np.frombuffer(a.as_py(), np.uint64)) for a in asked.column("asked")]
    return pa.Table.from_arrays(
        [asked.column("block"), asked.column("grp"), pa.array([counts[p].tobytes() for p in places], pa.binary()),
         pa.array([lattice[p].tobytes() for p in places], pa.binary())], schema=schema)


def _score(total: int, known: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return schema.empty_table()
        found, sizes = _block_words(texts.column("text"), WordHashes())
        distinct, place = np.unique(found, return_inverse=True)
        answers = answers.sort_by("grp")
        counts, lattice = (np.frombuffer(b"".join(x.as_py() for x in answers.column(c)), t)
                           for c, t in (("counts", np.int64), ("lattice", np.float32)))
        base = np.log10((counts + 0.1) / (total + 0.1 * (known + 1)))
        own, rest = np.maximum(counts - DISCOUNT, 0), DISCOUNT * known
        with np.errstate(divide="ignore"):
            own = np.log10(own / total) if total else np.full(len(own), -np.inf)
            back = lattice.astype(np.float64) + (np.log10(rest / total) if total else 0.0)
        both = np.maximum(own, back) + np.log10(1 + 10 ** -np.abs(own - back))
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        assert len(distinct) == len(counts)
        return pa.Table.from_arrays(
            [texts.column("doc_id"), pa.array(sizes),
             *(pa.array(np.add.reduceat(v[place], starts)) for v in ((counts > 0).astype(np.int64), base, both))],
            schema=schema)
    return run


def score(docs: DataFrame, pieces: dict[str, float], train, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``train`` is a condition on ``docs``: where it holds, the text teaches the counts.
    ``score`` is the model's log10 probability of the text.  ``base_score`` is that of
    single words with 0.1 added to each count.  A null text counts as an empty one, whose
    only token is its end.  ``pieces`` holds the lattice's weights.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark, "subword-lm")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, chars // BLOCK_CHARS)
    bits = min(20, max(4, (chars // 1_000_000).bit_length()))
    shared = spark.sparkContext.broadcast(Lattice(pieces))
    counted = scratch.write(
        docs.select("text", "train").mapInArrow(_count_words(bits), "grp long, words binary, counts binary")
        .groupBy("grp").applyInArrow(_sum_words(shared), "grp long, hashes binary, counts binary, "
                                                         "lattice binary, total long, known long"), "counted")
    total, known = counted.agg(F.sum("total"), F.sum("known")).first()
    placed = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))
    asked = placed.groupBy("block").applyInArrow(_ask(bits), "grp long, block long, asked binary")
    answers = (asked.groupBy("grp").cogroup(counted.groupBy("grp"))
               .applyInArrow(_answer, "block long, grp long, counts binary, lattice binary"))
    return (placed.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_score(total or 0, known or 0),
                          "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(total or 0).cast("long")))
