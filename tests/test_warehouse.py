"""Warehouse tables against plain-Python joins over the same inputs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lotwise.plans.warehouse import Warehouse
from lotwise.sources.tables import SCHEMAS, read_table


def norm(v):
    if v is None:
        return None
    k = re.sub(r"[^A-Z0-9]", "", v.upper())
    return k or None


def find_date(v):
    if v is None:
        return None
    m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)
    try:
        if m:
            return dt.date.fromisoformat(m.group(0))
        m = re.search(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", v)
        if m:
            d, mo, y = m.group(0).split("/")
            return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None
    return None


def first_non_empty(*vals):
    for v in vals:
        if v is not None and v != "":
            return v
    return None


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_current_lots_places_and_dates(spark, request, which):
    folder = request.getfixturevalue(which)
    w = Warehouse(spark, folder)
    items = w.listing_items.collect()
    first = {}
    for r in sorted(items, key=lambda r: (r["path"], r["page"], r["position"])):
        k = (norm(r["numeroDolote"]), norm(r["nuContrato"]))
        if None in k or k in first:
            continue
        first[k] = r
    fmap = {}
    for r in read_table(spark, folder, "lot_file_map").collect():
        if r["file_id"] is None:
            continue
        key = (r["data_inicio"] is None, r["lote"] is None, r["lote"] or "",
               r["contrato"] is None, r["contrato"] or "")
        best = fmap.get(r["file_id"])
        if best is None or key < best[0]:
            fmap[r["file_id"]] = (key, r)
    cities = {r["codigo"]: r["nome"] for r in read_table(spark, folder, "cities").collect()}
    got = {}
    for r in w.current_lots.collect():
        got.setdefault((r["pdf_path"], r["position"]), []).append(r)
    checked = 0
    for rows in got.values():
        r = rows[0]
        lst = first.get((norm(r["lote"]), norm(r["contrato"])))
        fm = fmap.get(r["file_id"], (None, None))[1]
        assert r["listed"] == (lst is not None)
        l_uf = lst["source_uf"] if lst else None
        l_code = lst["source_codigo_cidade"] if lst else None
        assert r["uf"] == (l_uf if l_uf is not None else (fm["uf"] if fm else None))
        assert r["codigo_cidade"] == (l_code if l_code is not None else (fm["codigo_cidade"] if fm else None))
        city = cities.get(l_code) if l_code is not None else None
        assert r["cidade"] == (city if city is not None else (fm["cidade"] if fm else None))
        l_start = find_date(first_non_empty(lst["dataInicio"], lst["dataInicioLance"], lst["inicioLance"])) if lst else None
        want_start = l_start if l_start is not None else (find_date(fm["data_inicio"]) if fm else None)
        assert r["data_inicio_norm"] == want_start
        l_end = find_date(first_non_empty(lst["dataFim"], lst["dataFimLance"], lst["fimLance"])) if lst else None
        want_end = l_end if l_end is not None else (find_date(fm["data_fim"]) if fm else None)
        assert r["data_fim_norm"] == want_end
        checked += 1
    assert checked > 0


def _fid(v):
    m = re.search(r"[0-9]{20,}", v or "")
    return m.group(0) if m else None


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_result_file_map_and_latest_versions(spark, request, which):
    folder = request.getfixturevalue(which)
    w = Warehouse(spark, folder)
    meta = {r["file_id"]: r for r in w.auction_files.collect()}
    logs = {}
    for r in read_table(spark, folder, "download_log").collect():
        f = _fid(r["file_id"])
        if f is None:
            continue
        key = (r["download_ok"] is not True, r["uf"] is None, r["path"] is None, r["path"] or "",
               r["cidade"] is None, r["cidade"] or "")
        if f not in logs or key < logs[f][0]:
            logs[f] = (key, r)
    got = {r["file_id"]: r for r in w.result_files.collect()}
    assert set(got) == set(meta) | set(logs)
    for f, r in got.items():
        lg = logs.get(f, (None, None))[1]
        m = meta.get(f)
        want_uf = lg["uf"] if lg and lg["uf"] is not None else (m["uf"] if m else None)
        assert r["uf"] == want_uf
        assert r["cidade"] == (lg["cidade"] if lg else None)
        assert r["co_leilao"] == (m["co_leilao"] if m else None)
    # Newest catalog version per (auction, lot): latest file time, then path, then position.
    keys = {r["file_id"]: r for r in w.file_keys.collect()}
    best = {}
    for r in w.catalog.collect():
        k = keys.get(r["file_id"])
        if k is None or k["auction_key"] is None or r["lote"] is None:
            continue
        order = (k["file_ts"] is not None, k["file_ts"] or dt.datetime.min, r["pdf_path"], r["position"])
        key = (k["auction_key"], r["lote"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    latest = {(r["auction_key"], r["lote"]): r for r in w.latest_catalog.collect()}
    assert set(latest) == set(best)
    for key, (_, r) in best.items():
        assert (latest[key]["pdf_path"], latest[key]["position"]) == (r["pdf_path"], r["position"])


def test_all_lot_tables_read_one_classified_copy(spark):
    file = "data/55552025000000720250301101010.pdf"
    lots = [(file, kind, n, f"5555.00000{n}-1", None, "ANEL OURO", "1000.0", "2.0")
            for n, kind in enumerate(("historico", "vitrine"), 1)]
    bid = (file, 1, "111.XXX.XXX-01", "5555.000001-1", "1500.0", "50.0", None)
    w = Warehouse.from_frames(spark, catalog_rows=spark.createDataFrame(lots, SCHEMAS["catalog_rows"]),
                              bid_rows=spark.createDataFrame([bid], SCHEMAS["bid_rows"]))
    # A made-up material shows which tables read the copy.
    w.classified_catalog = w.classified_catalog.withColumn("material", F.lit("stored"))
    for table in (w.bids_table, w.historical_lots, w.current_lots):
        assert [r["material"] for r in table.collect()] == ["stored"]
