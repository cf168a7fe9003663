"""Streams end equal to the batch jobs, whatever the batch split, order or restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from lotwise.sources.tables import SCHEMAS, read_table
from lotwise.streaming import jobs as SJ


def _split_into_files(df, folder, name, n):
    """Write ``df`` as ``n`` files of shuffled rows named like the raw table."""
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    paths = []
    for i in reversed(range(n)):
        tmp = os.path.join(folder, f"_part{i}")
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"{name}_{i}.parquet")
        os.link(os.path.join(tmp, src), dst)
        paths.append(dst)
    return paths


def test_listing_stream_keeps_latest(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "listing_payloads")
    src = tempfile.mkdtemp(prefix="stream-list-")
    _split_into_files(payloads, src, "listing_payloads", 3)
    got = SJ.listing_stream_latest(spark, src)
    rows = got.collect()
    keys = [(r["lot_key"], r["contract_key"]) for r in rows]
    assert len(keys) == len(set(keys))
    batch = SJ._listing_candidates(payloads)
    want = (batch.groupBy("lot_key", "contract_key").agg(F.max(F.struct("fetched_at", "path", "page", "position")).alias("m"))
            .select("lot_key", "contract_key", "m.path", "m.page", "m.position"))
    assert got.select("lot_key", "contract_key", "path", "page", "position").exceptAll(want).count() == 0
    assert want.count() == len(rows)


def test_a_backlog_of_many_batches_is_settled_once(spark, monkeypatch):
    # Made-up results report: the buyer of the bids on page 3 stands on page 1, which arrives in another batch.
    texts = {1: "CPF/CNPJ: 111.XXX.XXX-01", 2: "no bids here", 3: "5555.000001-1 1.000,00 50,00 1.050,00"}
    src = tempfile.mkdtemp(prefix="stream-backlog-")
    pages = spark.createDataFrame([("a.pdf", page, text, None) for page, text in texts.items()], SCHEMAS["doc_pages"])
    _split_into_files(pages.where("page < 3"), src, "doc_pages", 2)
    stream = SJ.document_bids_stream(spark, src)
    recompute, calls = stream.recompute, []
    monkeypatch.setattr(stream, "recompute", lambda rows: calls.append(1) or recompute(rows))
    stream.run(SJ.table_stream(spark, src, "doc_pages", 1))
    assert stream.result().count() == 0
    late = tempfile.mkdtemp(prefix="stream-late-")
    [*_, path] = _split_into_files(pages.where("page = 3"), late, "doc_pages_late", 1)
    os.link(path, os.path.join(src, os.path.basename(path)))
    stream.run(SJ.table_stream(spark, src, "doc_pages", 1))
    stream.run(SJ.table_stream(spark, src, "doc_pages", 1))
    assert len(os.listdir(os.path.join(stream.checkpoint_dir, "commits"))) > len(calls) == 2
    assert [(r["page"], r["cpf_cnpj_mascarado"]) for r in stream.result().collect()] == [(3, "111.XXX.XXX-01")]


def test_a_snapshot_whose_newer_copy_is_empty_loses_its_lots(spark):
    # Made-up listing page, fetched again after its only lot was taken down.
    src = tempfile.mkdtemp(prefix="stream-empty-")
    for day, body in enumerate(['[{"numeroDolote": "5555.000001-1", "nuContrato": "5555.213.00000001-1"}]', "[]"], 1):
        page = spark.createDataFrame([("SP_1_2025-01-01.json", 1, dt.datetime(2025, 1, day), body)],
                                     SCHEMAS["listing_payloads"])
        tmp = tempfile.mkdtemp(prefix="stream-empty-part-")
        [path] = _split_into_files(page, tmp, f"listing_payloads_{day}", 1)
        os.link(path, os.path.join(src, os.path.basename(path)))
        assert SJ.listing_stream_latest(spark, src).count() == 2 - day
