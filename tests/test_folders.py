"""Saved files in folders give the same rows as the tables with the same contents."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from lotwise.operators.files import file_audit
from lotwise.sources import folders, payloads
from lotwise.sources.tables import SCHEMAS, read_table


def put(path, content: bytes | str):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def contents(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_files_give_the_rows_of_the_table(spark, sf_dir, tmp_path):
    table = read_table(spark, sf_dir, "listing_payloads")
    rows = table.where("page <= 3").orderBy("path", "page").limit(60).collect()
    rows = list({(r.path, r.page): r for r in rows}.values())
    cut = rows[4].asDict() | {"body": rows[4].body[:-20]}  # a file whose download broke off
    rows[4] = type(rows[4])(**cut)
    for r in rows:
        name = os.path.basename(r.path)[: -len(".json")]
        put(tmp_path / "a b+c" / f"{name}_page_{r.page}.json", "﻿" + r.body)
    put(tmp_path / "notes.txt", "[]")
    kept = [c for c in payloads.LISTING_ITEM_COLUMNS if c not in ("path", "fetched_at")]
    want = payloads.listing_items(spark.createDataFrame(rows, SCHEMAS["listing_payloads"])).select(*kept)
    saved = folders.listing_snapshots(spark, str(tmp_path))
    assert saved.schema.names == SCHEMAS["listing_payloads"].names
    got = payloads.listing_items(saved)
    assert contents(got.select(*kept)) == contents(want) and want.count() > 500
    assert got.where(~F.col("path").contains("/a b+c/")).count() == 0


def test_a_whole_snapshot_in_one_file_is_read_to_its_end(spark, tmp_path):
    lots = [{"id": i} for i in range(200)]  # made-up lots
    put(tmp_path / "SP_9859_2026-05-22.json", json.dumps({"total": 200, "itens": lots}))
    items = payloads.listing_items(folders.listing_snapshots(spark, str(tmp_path))).collect()
    assert [int(r.id) for r in sorted(items, key=lambda r: r.position)] == list(range(200))
    assert {(r.source_uf, r.source_codigo_cidade, r.source_date) for r in items} == {("SP", "9859", dt.date(2026, 5, 22))}


def test_audit_of_stored_documents(spark, tmp_path):
    good, empty, page, absent, old = (str(i) * 20 for i in range(1, 6))
    put(tmp_path / "edital" / f"{good}.pdf", b"%PDF-1.4 " + b"x" * 5000)
    put(tmp_path / "edital" / f"{empty}.pdf", b"")
    put(tmp_path / "catalogo" / f"{page}.pdf", "<html>not found</html>")
    put(tmp_path / "catalogo" / f"{old}.pdf", b"%PDF-1.4")
    os.utime(tmp_path / "catalogo" / f"{old}.pdf", (1, 1))
    os.chmod(tmp_path / "edital" / f"{empty}.pdf", 0)
    refs = spark.createDataFrame([(i, f"pdf/{i}.pdf") for i in (good, empty, page, absent, old)], "file_id string, path string")
    stored = folders.stored_documents(spark, str(tmp_path))
    assert stored.schema.names == SCHEMAS["stored_files"].names
    got = {r.file_id: (r.status, r.size_bytes) for r in file_audit(refs, stored).collect()}
    assert got == {good: ("ok", 5009), empty: ("empty", 0), page: ("not_pdf", 22), absent: ("missing", None), old: ("ok", 8)}
    recent = folders.stored_documents(spark, str(tmp_path), dt.datetime(2020, 1, 1))
    assert {r.status for r in file_audit(refs, recent).where(F.col("file_id") == old).collect()} == {"missing"}
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(modificationTime" in plan  # the source opens no file that this excludes


def test_a_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        folders.listing_snapshots(spark, str(tmp_path / "none"))
