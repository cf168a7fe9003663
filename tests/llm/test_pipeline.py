"""The corpus pipeline from end to end, on a small folder of tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from lotwise.llm import key_bitmap

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def documents():
    """Made-up documents in two invented languages, with copies, secrets and odd rows."""
    draw = np.random.default_rng(8)
    words = {lang: ["".join(draw.choice(list(letters), 5)) for _ in range(300)]
             for lang, letters in (("aa", "abcdefg"), ("bb", "mnopqrs"))}
    text = lambda lang, n=80: " ".join(draw.choice(words[lang], n))
    rows = [(i, text(lang), lang, "web", 1) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100 + i, rows[4][1], "aa", "web", 1) for i in range(20)]
    rows += [(None, rows[4][1], "aa", "web", 1), (None, rows[4][1], "aa", None, None), (6, rows[7][1], "bb", "web", 1)]
    rows += [(None, text("bb"), None, None, None), (200, None, "aa", "web", 1), (201, " ", None, "web", None),
             (202, text("aa", 20_000), "aa", "web", 1)]
    return rows


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_one_of_each_and_drops_no_row_twice(spark, tmp_path):
    docs = write(spark, documents(), tmp_path)
    table = spark.read.parquet(f"{docs}/documents.parquet")
    known = corpus_pipeline.known_language(spark, table, docs).persist()
    assert {r.doc_id for r in table.collect()} - {r.doc_id for r in known.collect()} == {200, 201}
    kept = sorted((r.doc_id is None, r.doc_id or 0) for r in corpus_pipeline.one_of_each(spark, known, docs).collect())
    # Of each group the smallest id stays (a second document 6 copies 7), and a row without an id only if alone.
    assert kept == [(False, i) for i in sorted([*range(7), 6, *range(8, 60), 202])] + [(True, 0)]
    out = corpus_pipeline.run(spark, docs)
    assert out.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert 0 < out.count() <= len(kept) and out.where("n_tokens = 0").count() == 0


def test_few_rows_without_a_match_go_into_a_join(spark):
    rows = spark.range(60_000).selectExpr("id", "xxhash64(id) as key")
    keys = rows.where("id % 10 = 0")
    maybe, none = key_bitmap.split_by_key(rows, keys, 6_000, "key")
    assert maybe.where("id % 10 = 0").count() == 6_000 and 6_000 < maybe.count() < 9_000
    assert maybe.union(none).distinct().count() == maybe.count() + none.count() == 60_000


def test_texts_without_copies_stay_out_of_the_join(spark, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{write(spark, documents(), tmp_path)}/documents.parquet")
    moved = []
    split = corpus_pipeline.split_by_key

    def noted(*args):
        parts = split(*args)
        moved.append([part.count() for part in parts])
        return parts

    monkeypatch.setattr(corpus_pipeline, "split_by_key", noted)
    kept = corpus_pipeline.one_of_each(spark, docs, "").count()
    (joined, alone), = moved
    assert joined + alone == docs.count() and alone > 50 and kept >= alone


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, [], tmp_path)).collect() == []
