"""Listing details of current lots and listings saved as CSV, on made-up records."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from lotwise.plans import jobs
from lotwise.plans.warehouse import Warehouse
from lotwise.sources import payloads as P
from lotwise.sources.sinks import export_csv
from lotwise.sources.tables import SCHEMAS, read_csv_first

SNAPSHOT = "raw/vitrine/SP_9001_2026-02-01.json"
EARLY, LATE = dt.datetime(2026, 2, 1, 8), dt.datetime(2026, 2, 1, 9)


def _payloads(spark, *rows):
    return spark.createDataFrame([(SNAPSHOT, page, at, json.dumps(body) if not isinstance(body, str) else body)
                                  for page, at, body in rows], SCHEMAS["listing_payloads"])


def test_a_page_saved_twice_counts_as_last_fetched(spark):
    full = [{"id": str(n)} for n in range(81)]
    pages = _payloads(spark, (1, EARLY, [{"id": "old"}]), (1, LATE, full), (1, LATE, full),
                      (1, dt.datetime(2026, 2, 2), '[{"id": "cut of'), (2, EARLY, [{"id": "last"}]),
                      (3, EARLY, [{"id": "beyond"}]))
    got = sorted(r["id"] for r in P.listing_items(pages).select("id").collect())
    assert got == sorted([r["id"] for r in full] + ["last"])


def test_current_lots_take_details_of_their_first_listing(spark):
    record = {"id": 77, "numeroDolote": "0001.000001-1", "nuContrato": "0001213000000011", "coLeilao": "5/2026",
              "noCentralizadora": "CN TESTE", "deLocalEndereco": "RUA A, 1", "edital": "123", "catalogo": " ",
              "urlImagemCapa": "/fotos/1.jpg", "urlImagemVerso": "", "siglaUf": "RJ", "nomeCidade": "NITEROI",
              "nome": "outra", "cidade": "  "}
    lots = [("v/1.pdf", "vitrine", 1, "0001.000001-1", "0001.213.00000001-1", "ANEL", "10.0", "1.0"),
            ("v/1.pdf", "vitrine", 1, "0001.000001-1", "0001.213.00000001-1", "ANEL", "10.0", "1.0"),
            ("v/1.pdf", "vitrine", 2, "0001.000002-2", None, "ANEL", "10.0", "1.0")]
    w = Warehouse.from_frames(spark, catalog_rows=spark.createDataFrame(lots, SCHEMAS["catalog_rows"]),
                              listing_payloads=_payloads(spark, (1, EARLY, [record, {**record, "id": 78}])))
    rows = w.current_lot_details(jobs.link_columns("IMG", "PDF/", "SEARCH")).orderBy("position").collect()
    assert len(rows) == 3 and rows[0] == rows[1]
    listed, other = rows[1], rows[2]
    assert (listed["listing_id"], listed["listing_leilao"], listed["listing_centralizadora"]) == ("77", "5/2026", "CN TESTE")
    assert (listed["uf"], listed["cidade"], listed["codigo_cidade"]) == ("RJ", "NITEROI", "9001")
    assert (listed["url_imagem_capa"], listed["url_imagem_verso"]) == ("IMG/fotos/1.jpg", None)
    assert (listed["edital_url"], listed["catalogo_url"], listed["search_url"]) == ("PDF/123.pdf", None, "SEARCH")
    assert listed["lookup_text"] == "RJ NITEROI lote 0001.000001-1 contrato 0001.213.00000001-1"
    assert other["listing_id"] is None and other["search_url"] is None
    assert other["lookup_text"] == "  lote 0001.000002-2 contrato "


def test_saved_listing_holds_the_same_texts_as_the_snapshots(spark):
    texts = ["007", 'a "b", c', "back\\slash", 'end\\"', "two\nlines", "two\r\nlines", "cr\ronly", "  outer  ", "", None,
             "\\", '"', "#x", "a,b", "\ttab\t", "null"]
    items = P.listing_items(_payloads(spark, (1, EARLY, [{"id": str(n), "deContrato": t, "arquivosPublicados": [t]}
                                                         for n, t in enumerate(texts)])))
    path = os.path.join(tempfile.mkdtemp(prefix="listing-"), "saved")
    export_csv(items.select(*P.SAVED_LISTING_SCHEMA.names), path)
    both = P.stacked_listings(read_csv_first(spark, [path + "-none", path], P.SAVED_LISTING_SCHEMA), items)
    by_origin = {o: sorted((tuple(r) for r in both.where(f"origin = '{o}'")
                            .drop("origin", "path", "page", "position").collect()), key=str) for o in ("csv", "json")}
    assert len(by_origin["csv"]) == len(texts) and by_origin["csv"] == by_origin["json"]
    assert both.where("origin = 'json' and deContrato = ''").isEmpty()
    none = P.stacked_listings(read_csv_first(spark, [path + "-none"], P.SAVED_LISTING_SCHEMA), items)
    assert none.count() == len(texts)
