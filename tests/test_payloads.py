"""Payload readers against a plain-Python reading of the same JSON bodies."""

from __future__ import annotations

import json
import re

import pytest

from lotwise.sources import payloads as P
from lotwise.sources.tables import read_table


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def py_listing_items(rows):
    out = []
    by_path = {}
    seen = set()
    for r in rows:
        ident = (r["path"], r["page"], r["body"])
        if ident in seen:
            continue
        seen.add(ident)
        by_path.setdefault(r["path"], []).append(r)
    for path, pages in by_path.items():
        for r in sorted(pages, key=lambda x: x["page"]):
            try:
                body = json.loads(r["body"])
            except (ValueError, TypeError):
                continue
            if isinstance(body, list):
                lst = body
            elif isinstance(body, dict):
                lst = None
                for k in P.LISTING_LIST_KEYS:
                    if isinstance(body.get(k), list):
                        lst = body[k]
                        break
                if lst is None:
                    keys = sorted(k for k, v in body.items() if isinstance(v, list))
                    lst = body[keys[0]] if keys else []
            else:
                continue
            recs = [x for x in lst if isinstance(x, dict)]
            m = re.search(r"([A-Za-z]{2})_([^_/\\]+)_(\d{4}-\d{2}-\d{2})\.json$", path)
            for i, rec in enumerate(recs):
                out.append((path, r["page"], i, m.group(1) if m else None,
                            tuple(_text(rec.get(f)) for f in P.LISTING_FIELDS)))
            if len(recs) < P.LISTING_PAGE_SIZE:
                break
    return sorted(out, key=lambda x: (x[0], x[1], x[2]))


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_listing_items_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = read_table(spark, folder, "listing_payloads")
    got = sorted(((r["path"], r["page"], r["position"], r["source_uf"],
                   tuple(r[f] for f in P.LISTING_FIELDS))
                  for r in P.listing_items(raw).collect()), key=lambda x: (x[0], x[1], x[2]))
    want = py_listing_items(raw.collect())
    assert len(got) == len(want)
    assert got == want


def test_auction_files_source_keys(spark, sf_dir):
    df = P.auction_files_source(read_table(spark, sf_dir, "result_payloads"))
    rows = df.collect()
    ids = [r["file_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(re.fullmatch(r"\d{20,}", i) for i in ids)


def py_file_refs(bodies):
    out = set()

    def first(obj, keys):
        for k in keys:
            v = obj.get(k)
            if v is None:
                continue
            t = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            if t != "":
                return t
        return None

    def walk(x):
        if isinstance(x, dict):
            fid = first(x, P.FILE_REF_ID_KEYS)
            name = first(x, P.FILE_REF_NAME_KEYS)
            if fid is not None and name is not None and re.fullmatch(r"[0-9]{20,}", fid):
                out.add((fid, name))
            for v in x.values():
                walk(v)
        elif isinstance(x, list):
            for v in x:
                walk(v)

    for b in bodies:
        try:
            walk(json.loads(b))
        except ValueError:
            continue
    return sorted(out)


def test_json_file_refs_match_python(spark, odd_dir):
    import datetime as dt
    from lotwise.sources.tables import SCHEMAS

    # A made-up nested payload: refs at several depths, a '.pdf' id that must not count.
    nested = json.dumps({"a": [{"documento": "12345678901234567890123", "tipo": "Edital"},
                               {"x": {"file_id": "98765432109876543210", "nomeArquivo": "r.pdf"}},
                               {"nome": "11112222333344445555.pdf", "tipoArquivo": "Catálogo"}]})
    raw = read_table(spark, odd_dir, "result_payloads").unionByName(
        spark.createDataFrame([("raw/x.json", dt.datetime(2025, 1, 1), nested)],
                              SCHEMAS["result_payloads"]))
    got = sorted(tuple(r) for r in P.json_file_refs(raw).collect())
    assert got == py_file_refs([r["body"] for r in raw.collect()])
    assert ("12345678901234567890123", "Edital") in got


def _find_date(v, br_first=False):
    import datetime as dt
    if v is None:
        return None
    pats = [(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y")]
    if br_first:
        pats.reverse()
    for pat, fmt in pats:
        m = re.search(pat, v)
        if m:
            try:
                return dt.datetime.strptime(m.group(0), fmt).date()
            except ValueError:
                return None
    return None


def _first_text(obj, keys):
    for k in keys:
        v = obj.get(k)
        if v is None:
            continue
        t = v if isinstance(v, str) else json.dumps(v)
        if t != "":
            return t
    return None


def py_auction_files(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["path"]):
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        auctions = body if isinstance(body, list) else [body] if isinstance(body, dict) else []
        m = re.search(r"resultados_([A-Za-z]{2})_([^_/\\]+)_\d{4}-\d{2}-\d{2}_\d{4}-\d{2}-\d{2}\.json$",
                      r["path"])
        for a in auctions:
            if not isinstance(a, dict):
                continue
            files = a.get("arquivosPublicados")
            if isinstance(files, str):
                try:
                    files = json.loads(files.replace("'", '"'))
                except ValueError:
                    files = None
            if not isinstance(files, list):
                continue
            for f in files:
                if not isinstance(f, dict):
                    continue
                src = _first_text(f, ["nome", "documento", "arquivo"])
                fid = re.search(r"[0-9]{20,}", src or "")
                if not fid or fid.group(0) in out:
                    continue
                out[fid.group(0)] = (
                    _first_text(f, ["tipoArquivo", "tipo", "descricao"]),
                    a.get("coLeilao") if a.get("coLeilao") is not None else a.get("co_leilao"),
                    _find_date(_first_text(a, ["dtInicio", "dataInicio", "inicioLance"])),
                    _find_date(_first_text(a, ["dtFim", "dataFim", "fimLance"])),
                    a.get("codigoCentralizadora"), a.get("noUnidade"),
                    m.group(1) if m else None, m.group(2) if m else None, r["path"])
    return sorted((k,) + v for k, v in out.items())


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_auction_files_match_python(spark, request, which):
    raw = read_table(spark, request.getfixturevalue(which), "result_payloads")
    got = sorted(tuple(r) for r in P.auction_files_source(raw).collect())
    assert got == py_auction_files(raw.collect())


def test_records_under_a_key_with_a_dot_keep_all_pages(spark):
    from lotwise.sources.payloads import listing_items
    from lotwise.sources.tables import SCHEMAS

    # Made-up pages whose only list stands under an unusual key.
    body = json.dumps({"total": 81, "a.b[0]": [{"id": str(i)} for i in range(81)]})
    pages = spark.createDataFrame([("raw/vitrine/SP_1_2026-02-01.json", p, None, body) for p in (1, 2)],
                                  SCHEMAS["listing_payloads"])
    assert listing_items(pages).count() == 162
