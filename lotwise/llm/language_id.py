"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of labelled text.  A text is parsed
greedily into the longest phrases that the automaton knows; a text in the same
language needs few of them.  The language with the fewest phrases, each weighted
by the bits that point into its sample, wins.

Letters are compared in lower case; anything between words counts as one space.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that each language's automaton is built from at most, and sampled texts.
SAMPLE_CHARS = 30_000
SAMPLE_TEXTS = 40
#: Texts are parsed in strips of this many characters, side by side.
STRIP = 256
#: Texts that are parsed at once, and their characters, unless a single text has more.
PART_TEXTS, PART_CHARS = 200, 1 << 20
#: Letters that one automaton tells apart.  In a language with more, as in large scripts, the
#: rarer ones share so many of these places; letters that a language lacks never match in it.
ALPHABET = 62
SHARED = 24
UNKNOWN = "und"
_NEW_PHRASE = np.uint32(1 << 31)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``symbols``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Counts phrases against all languages' automata at once."""

    def __init__(self, samples: dict[str, str]):
        self.samples = samples
        self.languages = sorted(samples)
        self.tables: list[np.ndarray] | None = None

    def __getstate__(self):
        return {"samples": self.samples, "languages": self.languages, "tables": None}

    def _build(self) -> None:
        counts = {k: Counter(c for c in text.lower() if c.isalpha()) for k, text in self.samples.items()}
        number = {c: i + 2 for i, c in enumerate(sorted(set().union(*counts.values())))}
        self.letters = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            if (c := chr(code)).isalpha():
                self.letters[code] = number.get(c.lower(), 1)
        self.symbols = []
        for language in self.languages:
            found = sorted(counts[language], key=lambda c: (-counts[language][c], c))
            own = ALPHABET if len(found) <= ALPHABET else ALPHABET - SHARED
            symbols = np.ones(len(number) + 2, np.uint8)
            symbols[0] = 0
            for i, c in enumerate(found):
                symbols[number[c]] = 2 + (i if i < own else own + ord(c) % SHARED)
            self.symbols.append(symbols)
        tables, self.bits = [], []
        for language, symbols in zip(self.languages, self.symbols):
            sample = symbols[self.read(self.samples[language])]
            moves = suffix_automaton(sample.tolist())
            width = max(2, int(symbols.max()) + 1)  # one place for each letter of this language
            # Where a phrase can't go on, the next one starts with the same character.
            start = np.zeros(width, np.uint32)
            for c, to in moves[0].items():
                start[c] = to * width
            table = np.tile(start | _NEW_PHRASE, (len(moves), 1))
            for state, known in enumerate(moves):
                for c, to in known.items():
                    table[state, c] = to * width
            table[0] = start | _NEW_PHRASE
            tables.append(table.ravel())
            self.bits.append(math.log2(len(sample) + 2))
        self.tables = tables

    def read(self, text: str) -> np.ndarray:
        """The text as numbers of letters: 0 for all between words, 1 for letters in no sample."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        found = self.letters[codes]
        return found[(found != 0) | (np.concatenate(([1], found[:-1])) != 0)] if len(found) else found

    def costs(self, texts: list[str | None]) -> np.ndarray:
        """Bits a character that each text needs in each language; NaN without a letter."""
        if self.tables is None:
            self._build()
        parts = [self.read(t or "") for t in texts]
        sizes = np.array([len(p) if p.any() else 0 for p in parts])
        strips = -(-sizes // STRIP)
        owner = np.repeat(np.arange(len(texts)), strips)
        grid = np.zeros((int(strips.sum()), STRIP), np.uint32)
        used = np.zeros(len(grid), np.int64)
        at = 0
        for part, size, n in zip(parts, sizes, strips):
            if n:
                grid[at: at + n].ravel()[:size] = part
                used[at: at + n] = STRIP
                used[at + n - 1] = size - (n - 1) * STRIP
                at += n
        out = np.full((len(texts), len(self.languages)), np.nan)
        order = np.argsort(-used, kind="stable")
        columns, ends = np.ascontiguousarray(grid[order].T), np.searchsorted(-used[order], -np.arange(STRIP), "left")
        for k, table in enumerate(self.tables):
            symbols = self.symbols[k][columns]
            state = np.zeros(len(order), np.uint32)
            phrases = np.zeros(len(order), np.uint32)
            for step in range(STRIP):
                n = ends[step]  # the strips that are longer than this
                if not n:
                    break
                move = table[state[:n] + symbols[step, :n]]
                phrases[:n] += move >> np.uint32(31)
                state[:n] = move & ~_NEW_PHRASE
            total = np.bincount(owner[order], phrases, len(texts))
            with np.errstate(invalid="ignore", divide="ignore"):
                out[:, k] = np.where(sizes > 0, total * self.bits[k] / sizes, np.nan)
        return out


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> CrossParser:
    """Automata from a sample of labelled rows: about ``sample_texts`` texts and at most
    ``sample_chars`` characters a language, drawn by hash from its different texts.

    A text that is longer than the sample gives a passage of its words.  Rows without
    a letter or a language teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null").where(F.col("text").rlike(r"\p{L}")).withColumn("key", F.xxhash64("text"))
    counts = rows.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n"))
    # Whatever stands between words counts as one space, so a passage of words loses nothing.
    words = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    size = sample_chars // 4
    start = F.pmod("key", F.greatest(F.length(words) - size, F.lit(0)) + 1).cast("int") + 1
    passage = F.when(F.length("text") < sample_chars, F.col("text")).otherwise(F.substring(words, start, F.lit(size)))
    drawn = (rows.join(F.broadcast(counts), "lang")  # one row for each language, as is the parser
             .withColumn("draw", F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30)))
             .where(F.col("draw") * F.col("n") < sample_texts)
             .select("lang", "draw", passage.alias("text"))
             .groupBy("lang", "text", "draw").agg(F.lit(1).alias("one")))
    samples: dict[str, str] = {}
    for row in sorted(drawn.collect(), key=lambda r: (r.lang, r.draw, r.text)):
        held = samples.setdefault(row.lang, "")
        if len(held) + len(row.text) < sample_chars:
            samples[row.lang] = held + " " + row.text
    return CrossParser({k: v for k, v in samples.items() if any(c.isalpha() for c in v)})


def identify(docs: DataFrame, parser: CrossParser, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    The score runs from 0, when two languages fit alike, to 1.  A text that is null or
    has no letter is ``und`` with score 0, and so is all text when nothing was learned.
    Between languages that fit equally well, the first by name wins.
    Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _judge(shared.value, batch)

    # Spark repeats a deterministic function in each filter on its result, with a Python worker
    # and a parser of its own.
    judged: Column = F.arrow_udf(judge, "lang_pred string, score double").asNondeterministic()(F.col(text_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, judged.alias("_judged")).select(
        *kept, F.col("_judged.lang_pred"), F.col("_judged.score"))


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in parts of bounded size."""
    part, held = [], 0
    for text in texts:
        text = text.as_py()
        size = len(text or "")
        if part and (len(part) == PART_TEXTS or held + size > PART_CHARS):
            yield part
            part, held = [], 0
        part.append(text)
        held += size
    if part:
        yield part


def _judge(parser: CrossParser, texts: pa.Array) -> pa.StructArray:
    names, scores = [], []
    for part in _parts(texts):
        if not parser.languages:
            names += [UNKNOWN] * len(part)
            scores += [0.0] * len(part)
            continue
        for row in parser.costs(part):
            if np.isnan(row[0]):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(row.argmin())
            rest = np.delete(row, best)
            names.append(parser.languages[best])
            scores.append(float(1 - row[best] / rest.min()) if len(rest) else 1.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                      ["lang_pred", "score"])
