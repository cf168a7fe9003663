"""Operators on texts: compared with brute force, an exact round trip or held-out labels."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import byte_bpe, language_id, mixing, ngram_join, secret_scan, subword_lm

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cls string, block string"


def table(spark, texts, langs=None):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, None, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    draw = random.Random(3)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts = [None, "", " \n\t", "one", "One two", "one TWO", "a b c d e", "  x", "w " * 3000]
    for _ in range(25):  # near copies of one text, some too far apart to link directly
        copy = list(base)
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = f"v{draw.randrange(400)}"
        texts.append(" ".join(copy))
    texts += [" ".join(base), " ".join(base).upper()]
    texts += [" ".join(base[:60] + [f"u{i}{j}" for j in range(60)]) for i in range(4)]
    return texts


def brute_components(texts, n=5, percent=80):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    low = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_ngram_join_equals_brute_force(spark):
    texts = odd_texts()
    got = ngram_join.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(texts)
    assert ngram_join.near_duplicates(table(spark, [])).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    words = [" ".join(f"{w}{i}" for i in range(40)) for w in "abc"]
    rows = [(1, words[0]), (1, words[0]), (2, words[1]), (2, words[0] + " end"), (3, words[2]), (4, words[2]), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, words[0]), (2, words[1]), (3, words[2]), (5, "")]


def test_bpe_matches_the_reference_library_and_decodes_back(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    want = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN,
                             mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = odd_texts() + ["don't  stop\r\n\r\n 123 ½ 漢字 😀 <|endoftext|>", "x" * 5000, "\x1c\x85　 a"]
    bpe = byte_bpe.ByteBpe(spark, path)
    rows = (table(spark, texts).withColumn("ids", bpe.encode("text"))
            .withColumn("back", bpe.decode("ids")).collect())
    for r in rows:
        ids = [int.from_bytes(r.ids[i:i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert ids == want.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_perfect_hash_finds_members_only():
    values = {str(i).encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(values)
    assert None not in table.keys and all(table.get(k) == v for k, v in values.items())
    assert table.get(b"none") is None and byte_bpe.PerfectHash({}).get(b"") is None


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs.where(held), language_id.train(docs.where(~held))).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    train = table(spark, ["the cat and the dog " * 9, "der hund und die katze " * 9, None], ["en", "de", "en"])
    parser = language_id.train(train)
    texts = ["The Dog!", "und die", None, "", "12 %%", "ж"]
    got = [r.lang_pred for r in language_id.identify(table(spark, texts), parser).orderBy("doc_id").collect()]
    assert got[:5] == ["en", "de", "und", "und", "und"] and got[5] in ("en", "de")
    nothing = language_id.train(train.where("false"))
    assert {r.lang_pred for r in language_id.identify(table(spark, texts), nothing).collect()} == {"und"}


def test_each_text_is_judged_once_when_rows_are_kept_by_language(spark):
    docs = table(spark, ["the cat", "der hund", None], ["en", "de", "en"])
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.lang for r in known.collect()) == ["de", "en"]


def test_texts_are_parsed_in_parts_of_bounded_size(monkeypatch):
    parser = language_id.CrossParser({"en": "the cat and the dog", "de": "der hund und die katze"})
    texts = pa.array(["the dog " * 40, None, "und die", "", "12", "der hund " * 9, "cat"])
    whole = language_id._judge(parser, texts)
    monkeypatch.setattr(language_id, "PART_CHARS", 50)
    assert [len(p) for p in language_id._parts(texts)] == [1, 4, 1, 1]
    assert language_id._judge(parser, texts) == whole


def test_languages_of_copied_or_long_texts_are_learned(spark):
    # Invented words, so that each language is told from the others by them alone.
    texts = ["alo belu " * 9] * 3000 + [f"mira sotu {'x' * i}" for i in range(1, 9)] + ["12 " * 20_000 + "gorp wump " * 4000]
    langs = ["aa"] * 3008 + ["bb"]
    docs = table(spark, texts + ["kek zuz " * 5], langs + ["cc"])
    parser = language_id.train(docs, sample_texts=30)
    assert parser.languages == ["aa", "bb", "cc"] and "mira sotu" in parser.samples["aa"]
    assert "gorp wump" in parser.samples["bb"] and len(parser.samples["bb"]) < language_id.SAMPLE_CHARS


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = language_id.suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    found, front = set(), [((), 0)]
    while front:
        word, state = front.pop()
        for c, to in moves[state].items():
            found.add(word + (c,))
            front.append((word + (c,), to))
    assert found == parts


def test_lm_scores_equal_plain_counting(spark):
    texts = odd_texts()
    pieces = {"▁w": -1.0, "▁": -2.0, "w": -2.0, "1": -2.5, "12": -3.0, "v": -3.0}
    train = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    got = {r.doc_id: r for r in subword_lm.score(table(spark, texts), pieces, train).collect()}
    tokens = {i: (t or "").encode().lower().split() + [b" "] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert got[i].train_tokens == total and -1e6 < got[i].score < 0
    assert subword_lm.score(table(spark, []), pieces, train).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = {"▁a": 0.2, "▁": 0.1, "a": 0.2, "b": 0.2, "ab": 0.1, "▁ab": 0.2}
    lattice = subword_lm.Lattice({p: math.log(v) for p, v in pieces.items()})
    ways = 0.2 + 0.2 * 0.2 + 0.1 * 0.1 + 0.1 * 0.2 * 0.2  # ▁ab, ▁a|b, ▁|ab, ▁|a|b
    assert lattice.log10("ab") == pytest.approx(math.log10(ways))


def test_text_scores_sum_over_every_segmentation(spark):
    weights = {"▁a": 0.2, "▁": 0.1, "a": 0.2, "b": 0.2, "ab": 0.1, "▁ab": 0.2}
    learned, others = ["ab ab a", "ba", None, "ab B"], ["ab bab", "abba a a", "", "ab ab a"]
    tokens = [w for t in learned for w in (*(t or "").lower().split(), None)]  # None ends a text
    counts = {w: tokens.count(w) for w in tokens}
    freed = subword_lm.DISCOUNT * len(counts) / len(tokens)

    def ways(rest):
        """The chances of all segmentations, one by one."""
        if not rest:
            return [1.0]
        return [weights[rest[:n]] * more for n in range(1, len(rest) + 1) if rest[:n] in weights for more in ways(rest[n:])]

    def chance(word):
        end = subword_lm.END_CHANCE
        whole = (counts[word] - subword_lm.DISCOUNT) / len(tokens) if word in counts else 0.0
        return whole + freed * (end if word is None else (1 - end) * sum(ways("▁" + word)))
    docs = table(spark, learned + others)
    got = subword_lm.score(docs, {p: math.log(w) for p, w in weights.items()}, F.col("doc_id") < len(learned))
    scores = {r.doc_id: r.score for r in got.collect()}
    for i, text in enumerate(learned + others):
        want = sum(math.log10(chance(w)) for w in (*(text or "").lower().split(), None))
        assert scores[i] == pytest.approx(want, abs=1e-5)


def test_secrets_are_found_and_redacted(spark):
    # The credentials, numbers and addresses here are made up for the test.
    key, word = "AKIA" + "Q7ZX" * 4, "f3" * 12
    texts = [f"see {key} here", f'token = "{word}" end', "card 4418452524842581 paid", None, "",
             "mail bob.smith99@mail7.example.com", "plain words only", f"twice {key} and {key}"] + [
        f"password={i:05d}{word} and number {10**15 + i}" for i in range(40)]
    docs = table(spark, texts)
    found = secret_scan.secrets(secret_scan.fit(docs), F.col("text"), F.col("source"))
    rows = docs.select("doc_id", "text", found.alias("f"), secret_scan.redact(F.col("text"), found).alias("clean"))
    got = {r.doc_id: r for r in rows.collect()}
    assert [f.value for f in got[0].f] == [key] and got[1].clean == 'token = "[SECRET]" end'
    assert all(got[i].clean == texts[i] for i in (2, 3, 4, 5, 6)) and key not in got[7].clean
    assert secret_scan.fit(docs.where("false")).trees == []


def test_secrets_of_all_forms_are_found(spark):
    # All credentials, names and addresses here are made up for the test.
    part = "aB3dE6gH9kL2mN5pQ8sT"
    secret = {
        'password = "hunter2Xy9"': "hunter2Xy9", "password: 'correct horse'": "correct horse", "DB_PASSWORD=p@s/s.w:d": "p@s/s.w:d",
        '{"api_key": "k.1@x"}': "k.1@x", "<password>zebra</password>": "zebra", 'token: str = "abc"': "abc",
        "at postgres://bob:s3c.ret@db.example/x": "s3c.ret", f"key SG.{part}.{part}{part} end": f"SG.{part}.{part}{part}",
        f"see eyJ{part}.eyJ{part}.{part}.": f"eyJ{part}.eyJ{part}.{part}",
        f"to https://hooks.slack.com/services/T01/B02/{part} now": f"hooks.slack.com/services/T01/B02/{part}",
        f"Authorization: Bearer {part}": part, f"https://a.example/x?token={part}&page=2": part}
    plain = ["password = None", "token = read_token(path)", 'secret = "${SECRET}"', "max_tokens = 4096", "see a.b.example/c"]
    docs = table(spark, [*secret, *plain, "password = abc1 and password = abc1def2"])
    found = secret_scan.secrets(secret_scan.fit(docs), F.col("text"), F.col("source"))
    rows = docs.select("text", found.alias("f"), secret_scan.redact(F.col("text"), found).alias("clean")).collect()
    got = {r.text: r for r in rows}
    assert {t: [f.value for f in got[t].f] for t in secret} == {t: [v] for t, v in secret.items()}
    assert all(got[t].clean == t.replace(v, secret_scan.REDACTED) for t, v in secret.items())
    assert all(got[t].clean == t for t in plain)
    assert rows[-1].clean == "password = [SECRET] and password = [SECRET]"


def test_the_forest_decides_where_no_rule_does(spark):
    # All keys and words here are made up for the test.
    draw = random.Random(5)
    key = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    slug = lambda n: "-".join(draw.choice(("winter", "market", "report", "page", "today")) for _ in range(n))
    known = [f'the token = "{key(draw.randrange(20, 60))}" of today' for _ in range(150)]
    known += [f"the market number {draw.randrange(10**15, 10**16)} of today" for _ in range(150)]
    known += [f"the page {slug(draw.randrange(3, 10))}-{i} of today" for i in range(150)]
    keys, slugs = [key(40) for _ in range(20)], [f"{slug(2)}-2024-{slug(2)}-{i}-page" for i in range(20)]
    docs = table(spark, [*known, *(f"the page {v} of today" for v in keys + slugs)])
    forest = secret_scan.fit(docs)
    open_cases = docs.where(F.col("doc_id") >= len(known))
    kinds = open_cases.select(F.explode(secret_scan.findings(F.col("text"), F.col("source"), forest.words)).alias("f"))
    assert kinds.count() == 40 and kinds.where("f.kind is not null").count() == 0
    found = open_cases.select(F.explode(secret_scan.secrets(forest, F.col("text"), F.col("source"))).alias("f"))
    assert {r.f.value for r in found.collect()} == set(keys)


def test_very_long_secrets_are_found(spark):
    # The credentials and addresses here are made up for the test.
    long = "aB3dE6gH9k" * 2000
    docs = table(spark, [f'token = "{long}" end', f"at postgres://bob:{long}@db.example/x", f"<password>{long}</password>"])
    found = secret_scan.secrets(secret_scan.fit(docs), F.col("text"), F.col("source"))
    assert [[f.value for f in r.f] for r in docs.select(found.alias("f")).collect()] == [[long]] * 3


def test_rare_secrets_survive_a_bounded_sample(spark, monkeypatch):
    # All credentials here are made up for the test.
    monkeypatch.setattr(secret_scan, "SAMPLE", 20)
    common = [f"password={i:05d}{'f3' * 17} and number {10**15 + i}" for i in range(600)]
    docs = table(spark, [*common, "token: swordfish", "see AKIA" + "Q7ZX" * 4, '<secret>"' + "a1" * 9 + '"</secret>'])
    for learned in (docs, docs.where("doc_id < 600")):
        found = secret_scan.secrets(secret_scan.fit(learned), F.col("text"), F.col("source"))
        got = {r.doc_id: r.n for r in docs.select("doc_id", F.size(found).alias("n")).collect()}
        assert got[601] == got[602] == 1 and all(got[i] == 1 for i in range(600))


def test_raked_weights_fit_their_targets(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("_f", F.lit(1))
    rows = mixing.mix(docs, power=0.5).toPandas()
    assert len(rows) == docs.count() and rows.probability.between(0, 1).all() and rows.probability.max() == 1
    for margin in mixing.MARGINS:
        want = rows.groupby(margin).tokens.sum() ** 0.5
        got = (rows.tokens * rows.probability).groupby(rows[margin]).sum()
        assert (got / got.sum() - want / want.sum()).abs().max() < 0.01


def test_small_and_contradicting_cells_leave_the_mix_whole(spark):
    def rows(source, lang, n, first):
        return [(first + i, f"{lang} " * 100, lang, source, None, None, None) for i in range(n)]
    docs = rows("a", "en", 300, 0) + rows("b", "es", 200, 1000) + rows("b", "en", 20, 2000)
    tiny = [(9000, "one two three", "xx", "c", None, None, None)]
    for given in (docs, docs + tiny):
        got = mixing.mix(spark.createDataFrame(given, SCHEMA), keep=0.6).toPandas()
        assert abs((got.tokens * got.probability).sum() / got.tokens.sum() - 0.6) < 0.001
        assert got.probability.between(0.2, 1).all()


def test_mixing_takes_odd_rows(spark):
    rows = {r.doc_id: r for r in mixing.mix(table(spark, [None, "", "a b", "a b"])).collect()}
    assert rows[0].probability == rows[1].probability == 1 and rows[2].tokens == 2 and len(rows) == 4
    assert mixing.mix(table(spark, [])).count() == 0


def test_languages_with_many_letters_are_told_apart(spark):
    draw = np.random.default_rng(6)
    scripts = {"first": range(0x4E00, 0x4E00 + 900), "second": range(0x5E00, 0x5E00 + 900), "third": range(0xAC00, 0xAC00 + 900)}

    def text(letters):  # made-up words
        return " ".join("".join(map(chr, draw.choice(letters, 3))) for _ in range(60))

    rows = [(text(letters), name) for name, letters in scripts.items() for _ in range(30)]
    parser = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    fresh = spark.createDataFrame([(text(letters), name) for name, letters in scripts.items() for _ in range(10)],
                                  "text string, lang string")
    assert language_id.identify(fresh, parser).where("lang_pred <> lang").count() == 0
