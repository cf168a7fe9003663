"""Operators on embeddings and web pages, compared with brute force and round trips."""

from __future__ import annotations

import base64
import hashlib
import uuid

import numpy as np

from lotwise.llm import components, embedding_dedup, nearest, url_filter, warc
from lotwise.llm.scratch import Scratch, shared_folder
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, label int, data string"


def vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + draw.normal(size=16) * 0.13).tolist(), i % 2, None) for i in range(240)]
    rows += [(240 + i, rows[3][1], 1, None) for i in range(5)]
    rows += [(250, None, 1, None), (251, [0.0] * 16, 1, None), (252, [float("nan")] * 16, 1, None),
             (253, [None] * 16, 1, None), (254, rows[3][1], None, None), (260, rows[3][1], 0, None)]
    return rows, spark.createDataFrame(rows, VECTORS)


def usable(rows):
    return {r[0]: np.array(r[1], np.float32).astype(float) for r in rows if r[0] not in (250, 251, 252, 253)}


def test_embedding_links_equal_brute_force(spark):
    rows, table = vectors(spark)
    x, label = usable(rows), {r[0]: r[2] for r in rows}
    near = {a: {b for b in x if a != b and label[a] is not None and label[a] == label[b]
                and x[a] @ x[b] / np.linalg.norm(x[a]) / np.linalg.norm(x[b]) >= 0.98} for a in x}
    low = {r[0]: r[0] for r in rows}
    for _ in rows:
        low = {a: min([low[a], *(low[b] for b in near.get(a, ()))]) for a in low}
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(got) == len(rows) and sum(map(len, near.values())) > 100
    for a in low:
        assert (got[a].n_links, got[a].component_id) == (len(near.get(a, ())), low[a])
        assert got[a].kept == (low[a] == a)
    assert embedding_dedup.near_duplicates(table.where("false")).count() == 0


def test_vectors_of_any_length_keep_their_links(spark):
    rows = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0, 0.0], 1), (3, [2.0, 4.0], 1), (4, [1.0, 2.0, 0.01], 1),
            (5, [5.0, 1.0, 2.0], 2), (6, [5.0, 1.0, 2.0], 2), (7, [], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").coalesce(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(table).collect()}
    assert got == {1: (1, 1), 3: (1, 1), 2: (1, 2), 4: (1, 2), 5: (1, 5), 6: (1, 5), 7: (0, 7)}


def test_quantised_products_never_miss_a_pair():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 24))
    y = x[:200] + draw.normal(size=(200, 24)) * 0.2
    cosine = x @ y.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1))
    assert set(zip(*embedding_dedup.similar_pairs(x, y, 0.98))) == set(zip(*np.nonzero(cosine >= 0.98)))


def test_nearest_neighbours_reach_their_recall(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    rows = table.orderBy("vec_id").toPandas()
    x, ids = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy()
    got = nearest.nearest(table, F.col("vec_id") % 20 == 0).toPandas()
    hit = 0
    for q in ids[ids % 20 == 0]:
        scores = x @ x[ids == q][0]
        order = np.lexsort((ids, -scores))
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and own.score.is_monotonic_decreasing
        hit += len(set(ids[order[order != np.flatnonzero(ids == q)[0]]][:20]) & set(own.vec_id))
    assert hit / len(got) >= 0.9


def test_nearest_breaks_ties_by_id_and_skips_odd_vectors(spark):
    rows, table = vectors(spark)
    got = nearest.nearest(table, F.col("vec_id") == 3, k=100).orderBy("rank").collect()
    copies = [r for r in got if r.vec_id >= 240]
    assert [r.vec_id for r in copies] == [240, 241, 242, 243, 244, 254, 260]
    assert copies[-1].rank - copies[0].rank == 6 and len({r.score for r in copies}) == 1
    assert not nearest.nearest(table, F.col("vec_id") == 251).count()
    assert not nearest.nearest(table.where("false"), F.lit(True)).count()


def test_nearest_returns_all_rows_asked_for(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(60, 16)).astype(np.float32)
    x[7] *= 50
    for n in (21, 60):
        table = spark.createDataFrame([(i, x[i].tolist()) for i in range(n)], "vec_id long, embedding array<float>")
        got = nearest.nearest(table, F.lit(True)).toPandas()
        ranks = got.sort_values("rank").groupby("query_id")["rank"].apply(list)
        assert len(ranks) == n and all(r == list(range(1, 21)) for r in ranks)
        assert (got.query_id != got.vec_id).all() and not got.duplicated(["query_id", "vec_id"]).any()


def test_components_of_a_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 5), (5, 6)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(table, Scratch(spark, "test")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_url_verdicts_follow_rules_and_aliases(spark):
    link = '<html><link href="{}" rel="canonical"></html>'
    pages = [(1, "http://A.Bad.com/x?q=1", None, 0), (2, "http://other.net/1", link.format("http://a.bad.com/x"), 0),
             (3, "https://www.other.net/1/", "", 0), (4, "http://good.org/y", link.format("http://a.bad.com/z"), 0),
             (5, "http://alias.net/z", link.format("http://good.org/y"), 0), (6, None, None, 0), (7, "no scheme", None, 0),
             (8, "http://bad.com.example/x", None, 0), (9, "http://bad.com/ok/1", None, 0), (10, "http://moved.net/", "", 0)]
    rules = [("block", "bad.com", "/"), ("allow", "bad.com", "/ok"), ("allow", "good.org", "")]
    moved = spark.createDataFrame([("http://moved.net", "http://other.net/1"), (None, "x")], "a string, b string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string, node int")
    got = {r.page_id: r for r in url_filter.judge(table, rules, moved).collect()}
    assert (got[1].host, got[1].path, got[1].rule) == ("a.bad.com", "/x", "bad.com/")
    assert {i: r.verdict for i, r in got.items()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow",
        9: "allow", 10: "block"}
    assert (got[6].host, got[7].path) == ("", "")


def test_url_aliases_keep_queries_and_follow_relative_links(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://shop.net/index.php?id=1", link.format("http://bad.com/x")), (2, "http://shop.net/index.php?id=2", ""),
             (3, "http://shop.net/index.php?id=1&utm_source=mail", ""), (4, "http://news.net/a/b/c.html", link.format("../x?p=1&amp;q=2")),
             (5, "http://news.net/a/x?p=1&q=2", link.format("//bad.com/y")), (6, "http://news.net/a/b/d", link.format("c.html")),
             (7, "http://news.net/a/x", ""), (8, "http://news.net", link.format("a/x?p=1&q=2"))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge(table, [("block", "bad.com", "/")]).collect()}
    assert {i for i, v in got.items() if v == "block"} == {1, 3, 4, 5, 6, 8}


def test_short_domains_are_no_aliases_of_each_other(spark):
    urls = ["http://m.com/x", "http://www.com/x", "http://amp.com/x", "http://www.m.com/x", "http://m.co.uk/x",
            "http://www.co.uk/x", "http://m.shop.net/x", "http://shop.net/x"]
    table = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [("block", "m.com", ""), ("block", "m.co.uk", ""), ("block", "m.shop.net", "")]
    got = {r.page_id for r in url_filter.judge(table, rules).collect() if r.verdict == "block"}
    assert got == {0, 3, 4, 6, 7}


def test_archive_round_trip_is_deterministic(spark):
    texts = [None, "", "Grüße\r\n\r\nWARC/1.1", "same", "same", "same", "x" * 70_000, *(f"page {i}" for i in range(60))]
    pages = spark.createDataFrame([(i * 3, None if i == 4 else f"http://a b/{i}", t, 1) for i, t in enumerate(texts)],
                                  "page_id long, url string, html string, shard int")
    whole = {i * 3: (t or "").encode() for i, t in enumerate(texts)}
    files = []
    for parts in (1, 5):
        folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
        done = warc.write_archive(pages.repartition(parts), folder, shard_bytes=20_000, file_bytes=2_000)
        files.append(sorted((r.file, r.sha256) for r in done.collect()))
        rows = warc.read_archive(spark, folder).collect()
        assert sorted(r.page_id for r in rows) == sorted(whole)
        for r in rows:
            body = whole[r.page_id]
            last = max(i for i, b in whole.items() if b == body)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert (r.payload_bytes, r.refers_to) == (len(body), None if last == r.page_id else last)
            assert r.record_type == ("response" if last == r.page_id else "revisit")
            assert r.payload is None or bytes(r.payload) == body
    assert files[0] == files[1] and len(files[0]) > 3
