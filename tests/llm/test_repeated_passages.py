"""Removal of repeated passages, compared with a plain search for every window."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from lotwise.llm import repeated_passages
from lotwise.llm.repeated_passages import hashed_words, without_repeats


def by_hand(rows, size):
    """(id, words, removed, kept) of each row."""
    split = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for doc, words in zip(order, split):
        for at in range(len(words) - size + 1):
            key = tuple(words[at: at + size])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for (i, _), doc, words in zip(rows, order, split):
        gone = {at + k for at in range(len(words) - size + 1)
                if first[tuple(words[at: at + size])] < doc for k in range(size)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def texts():
    """Made-up documents that share passages, a common line, copies and odd rows."""
    draw = np.random.default_rng(3)
    word = lambda n: [f"w{x}" for x in draw.integers(0, 400, n)]
    shared, line = [word(n) for n in (7, 12, 30)], word(8)
    rows = []
    for i in range(150):
        parts = [word(int(draw.integers(0, 25)))]
        for _ in range(int(draw.integers(0, 4))):
            parts += [shared[draw.integers(0, 3)] if draw.random() < 0.5 else line, word(int(draw.integers(0, 9)))]
        rows.append((i, " ".join(sum(parts, []))))
    rows += [(i, rows[5][1]) for i in range(150, 170)]
    return rows + [(7, "\t\n".join(rows[9][1].split())), (7, rows[9][1]), (3, None), (200, ""), (None, rows[9][1]),
                   (None, None), (201, "ü\x1c ß " * 40), (202, "ü\x1c ß " * 30), (-4, rows[30][1])]


@pytest.mark.parametrize("crowded", [False, True])
def test_removed_words_equal_a_plain_search(spark, monkeypatch, crowded):
    if crowded:  # every bucket counts as crowded
        monkeypatch.setattr(repeated_passages, "CROWDED", 0)
        monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", 50)
    rows = texts()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, row int, cuts string")
    for size in (1, 6, 10):
        got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept))
               for r in without_repeats(table.repartition(5), size=size).collect()]
        assert sorted(got, key=repr) == by_hand(rows, size)


def test_no_rows_and_very_long_texts(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(table).collect() == []
    words = [str(x) for x in range(700_000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[300_000: 300_060])), (3, " ".join(words[-49:]))]
    got = without_repeats(spark.createDataFrame(rows, table.schema)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 60), (3, 0)]


def test_rows_of_one_window_that_share_an_id(spark):
    """Made-up rows: equal ones, and others under the same id, with just one window each."""
    one, other = " ".join("abcdefghij"), " ".join("klmnopqrst")
    rows = [(7, one), (7, one), (7, other), (7, one), (8, other), (9, f"{one} {other}"), (9, f"{one} {other}")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in without_repeats(table, size=10).collect()]
    assert sorted(got, key=repr) == by_hand(rows, 10)


def test_hashes_tell_words_apart_as_splitting_does():
    draw = np.random.default_rng(5)
    letters = np.frombuffer(b"ab\0\x1c\xc3 \t\n\x0b\x0c\r", np.uint8)
    texts = [b"", b" ", b"a", b"a\0", b"a\0\0 a", b"\n" * 20]
    texts += [draw.choice(letters, draw.integers(1, 300), p=[0.19] * 5 + [0.05 / 6] * 6).tobytes() for _ in range(500)]
    # Long words that differ in one byte only, made up for this test.
    texts += [b"x" * n + end for n in (7, 8, 15, 16, 63, 64, 65, 200) for end in (b"", b"y", b"z", b"\0")]
    hashes, lengths = hashed_words(texts)
    words = [w for t in texts for w in t.split()]
    assert lengths.tolist() == [len(t.split()) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_ordinary_words_are_not_hashed_one_by_one(monkeypatch):
    """A call for each word took most of the time."""
    calls, digest = [], xxhash.xxh3_64_intdigest
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", lambda word: calls.append(word) or digest(word))
    texts = [" ".join(f"word{i}" for i in range(a, a + 1000)) for a in (0, 500)]
    batch = pa.record_batch([pa.array([1, 2]), pa.array([1, 2]), pa.array(texts)], ["doc", "row", "text"])
    found = repeated_passages._weigh(50, 16)(iter([batch]))
    assert sum(sum(part.column(1).to_pylist()) for part in found) == 951 + 951 - 451
    assert not calls
