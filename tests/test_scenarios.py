"""Small made-up scenarios: results metadata, auction keys, sale status and the
file-map fallback for current lots.  All ids, names and payloads are invented."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lotwise.functions import rules as R
from lotwise.plans.warehouse import Warehouse
from lotwise.sources import payloads as P
from lotwise.sources.tables import SCHEMAS

CAT_FILE = "55552025000000720250301101010"
CAT_NEW = "55552025000000720250310101010"
RES_FILE = "55552025000000720250401101010"
ORPHAN = "66662025000000120250501101010"


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_coin_classification(spark):
    df = spark.createDataFrame([("MOEDA DE OURO 900, PESO LOTE: 8,00G",)], "d string")
    up = R.upper_text(F.col("d"))
    r = df.select(R.lot_kind(up).alias("k"), R.fineness(up).alias("t"),
                  R.keyword_flags(up)["contem_moeda"].alias("m")).first()
    assert (r["k"], r["t"], r["m"]) == ("moeda", 0.9, True)


def test_results_json_aliases(spark):
    body = json.dumps([
        {"co_leilao": " 7/2025 ", "codigoCentralizadora": "5555", "dataInicio": "2025-03-20T10:00:00",
         "dataFim": "25/03/2025", "noUnidade": "CN TESTE",
         "arquivosPublicados": str([{"documento": CAT_FILE + ".pdf", "tipo": "Catálogo"},
                                    {"nome": RES_FILE, "descricao": "Relação CPF"}])},
        "not an auction",
    ])
    payloads = _df(spark, "result_payloads", [
        ("raw/resultados/resultados_SP_9000001_2025-03-01_2025-03-31.json",
         dt.datetime(2025, 4, 5), body),
        ("raw/resultados/broken.json", dt.datetime(2025, 4, 5), body[:40]),
    ])
    rows = {r["file_id"]: r for r in P.auction_files_source(payloads).collect()}
    assert set(rows) == {CAT_FILE, RES_FILE}
    r = rows[CAT_FILE]
    assert (r["co_leilao"], r["dt_inicio"], r["dt_fim"], r["uf"], r["codigo_cidade"]) == (
        " 7/2025 ", dt.date(2025, 3, 20), dt.date(2025, 3, 25), "SP", "9000001")
    assert rows[RES_FILE]["tipo_arquivo"] == "Relação CPF"


def test_keys_versions_and_sale_status(spark):
    body = json.dumps([{"coLeilao": "7/2025", "codigoCentralizadora": "5555",
                        "dtInicio": "20/03/2025", "dtFim": "25/03/2025",
                        "arquivosPublicados": [{"nome": CAT_FILE, "tipoArquivo": "Catálogo"},
                                               {"nome": CAT_NEW, "tipoArquivo": "Catálogo Atualizado"},
                                               {"nome": RES_FILE, "tipoArquivo": "Resultado CPF"}]}])
    w = Warehouse.from_frames(
        spark,
        result_payloads=_df(spark, "result_payloads", [
            ("raw/resultados/resultados_SP_9000001_2025-03-01_2025-03-31.json",
             dt.datetime(2025, 4, 5), body)]),
        catalog_rows=_df(spark, "catalog_rows", [
            (f"data/{CAT_FILE}.pdf", "historico", 0, "5555.000001-1", None, "ANEL OURO", "1000.0", "2.0"),
            (f"data/{CAT_FILE}.pdf", "historico", 1, "5555.000002-2", None, "COLAR OURO", "500", None),
            (f"data/{CAT_NEW}.pdf", "historico", 0, "5555.000001-1", None, "ANEL OURO", "900.0", "2.0"),
            (f"data/{ORPHAN}.pdf", "historico", 0, "6666.000001-1", None, "BRINCO", "NaN", "1.0"),
        ]),
        bid_rows=_df(spark, "bid_rows", [
            (f"data/{RES_FILE}.pdf", 1, "111.XXX.XXX-11", "5555.000001-1", "1080.0", "64.8", None)]),
    )
    keys = {r["file_id"]: r for r in w.auction_keys.collect()}
    assert keys[CAT_FILE]["auction_key"] == "5555|7/2025|2025-03-20"
    assert keys[CAT_FILE]["key_source"] == "metadata"
    assert keys[ORPHAN]["auction_key"] == "666620250000001"
    assert keys[ORPHAN]["auction_date"] == dt.date(2025, 5, 1)
    bid = w.bids_table.first()
    assert bid["valor_minimo"] == 900.0 and bid["total"] == 1080.0 + 64.8
    assert abs(bid["premium_vs_minimo"] - 0.2) < 1e-12
    hist = {(r["lote"], r["auction_key"]): r for r in w.historical_lots.collect()}
    assert hist[("5555.000001-1", "5555|7/2025|2025-03-20")]["sale_status"] == "vendido"
    assert hist[("5555.000001-1", "5555|7/2025|2025-03-20")]["valor_minimo"] == 900.0
    assert hist[("5555.000002-2", "5555|7/2025|2025-03-20")]["sale_status"] == "nao vendido"
    assert hist[("6666.000001-1", "666620250000001")]["sale_status"] == "sem resultado coletado"
    assert len(hist) == 3


def test_current_lot_falls_back_to_file_map(spark):
    w = Warehouse.from_frames(
        spark,
        catalog_rows=_df(spark, "catalog_rows", [
            (f"data/{CAT_FILE}.pdf", "vitrine", 0, "5555.000001-1", "5555.213.00000001-1",
             "ANEL OURO 750", "1000.0", "4.0")]),
        lot_file_map=_df(spark, "lot_file_map", [
            ("SP", "CIDADE TESTE", "9000001", None, None, "5555.000009-9", "x", "catalogo",
             CAT_FILE, True, "p"),
            ("SP", "CIDADE TESTE", "9000001", "2026-03-01", "2026-03-05", "5555.000009-9", "x",
             "catalogo", CAT_FILE, True, "p")]),
    )
    r = w.current_lots.first()
    assert r["listed"] is False and r["listing_id"] is None
    assert (r["uf"], r["cidade"], r["codigo_cidade"]) == ("SP", "CIDADE TESTE", "9000001")
    assert (r["data_inicio_norm"], r["data_fim_norm"]) == (dt.date(2026, 3, 1), dt.date(2026, 3, 5))
    assert r["minimo_por_g"] == 250.0 and r["gold_purity"] == "750 / 18k"
