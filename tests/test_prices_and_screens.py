"""Prices, scores, screens, rankings and the document store on small rows worked out by hand.

All lots, buyers and files are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.functions import pricing
from lotwise.operators import analytics as A
from lotwise.operators import files, search
from lotwise.plans.warehouse import Warehouse
from lotwise.sources.tables import SCHEMAS

FLAGS = ["contem_massa", "contem_enchimento", "contem_metal_nao_nobre", "contem_relogio", "contem_perola"]


def test_prices_against_the_spot_rate(spark):
    lots = spark.createDataFrame([(1, 1000.0, 10.0, 0.75), (2, 1000.0, 0.0, 0.75), (3, 1000.0, 10.0, None),
                                  (4, None, 10.0, 0.75)], "id int, v double, p double, t double")
    columns = pricing.pricing_columns(F.col("v"), F.col("p"), F.col("t"))
    got = {r.id: r for r in lots.select("id", *[c.alias(n) for n, c in columns.items()]).collect()}
    assert got[1].asDict() == pytest.approx({
        "id": 1, "lance_objetivo": 1050, "total_objetivo_com_tarifa": 1113, "valor_minimo_com_tarifa": 1060,
        "peso_fino_estimado_g": 7.5, "spot_por_g_teor": 546.75, "custo_minimo_por_g_bruto": 106,
        "custo_objetivo_por_g_bruto": 111.3, "custo_minimo_por_g_fino": 1060 / 7.5,
        "custo_objetivo_por_g_fino": 148.4, "spread_objetivo_vs_spot": 1 - 1113 / 5467.5})
    known = {i: {n for n in columns if got[i][n] is not None} for i in (2, 3, 4)}
    of_value = {"lance_objetivo", "total_objetivo_com_tarifa", "valor_minimo_com_tarifa"}
    assert known[2] == of_value | {"peso_fino_estimado_g", "spot_por_g_teor"}
    assert known[3] == of_value | {"custo_minimo_por_g_bruto", "custo_objetivo_por_g_bruto"}
    assert known[4] == {"peso_fino_estimado_g", "spot_por_g_teor"}


def test_rule_scores(spark):
    lots = [(0.30, 0.9, "moeda", []), (0.29, 0.75, "joia", FLAGS[:2]), (None, 0.999, "barra", FLAGS[4:]),
            (0.5, None, None, FLAGS[3:4]), (None, None, None, [])]
    table = spark.createDataFrame([(i, s, t, k, *(f in on for f in FLAGS)) for i, (s, t, k, on) in enumerate(lots)],
                                  "id int, s double, t double, k string, " + ", ".join(f"{f} boolean" for f in FLAGS))
    score = pricing.basic_score(F.col("s"), F.col("t"), F.col("k"), {f: F.col(f) for f in FLAGS})
    assert [r[0] for r in table.orderBy("id").select(score).collect()] == [7.0, 0.0, 3.0, 1.0, 0.0]


def test_opportunity_scores_and_clean_gold(spark):
    lots = [(350.0, "999 / 24k", "diamante", "com defeito", "Anel de ouro"),
            (350.01, "750 / 18k", "sem gemas", "sem defeito", "RELÓGIO DE OURO"),
            (700.0, None, None, None, "ouro e metal não nobre"), (None, "900", "sem gemas", None, None)]
    table = spark.createDataFrame([(i, *lot) for i, lot in enumerate(lots)], "id int, g double, p string, gem string, "
                                                                             "d string, text string")
    got = table.orderBy("id").select(pricing.opportunity_score(*(F.col(c) for c in ("g", "p", "gem", "d"))),
                                     pricing.clean_gold_flag(F.col("text"))).collect()
    assert [tuple(r) for r in got] == [(125, 1), (80, 0), (20, 0), (25, 0)]


def test_expected_bids_use_medians_of_past_sales(spark):
    bids = spark.createDataFrame([("ouro", "anel", "900", 1.2), ("ouro", "anel", "986", 1.4), ("ouro", "colar", "986", 2.0)],
                                 "material string, item_type string, gold_purity string, ratio double")
    lot = ("gem_group string, defect_status string, descricao string, minimo_por_g double, valor_minimo double, "
           "data_fim_norm date, material string, item_type string, gold_purity string")
    day = dt.date(2026, 2, 15)
    lots = spark.createDataFrame([("sem gemas", None, "OURO", 300.0, v, end, "ouro", "anel", purity) for v, end, purity in
                                  ((100.0, day, "986"), (200.0, day, "750 / 18k"), (300.0, dt.date(2026, 2, 14), "986"),
                                   (400.0, None, "986"))], lot)
    got = Warehouse(spark, "unused").current_opportunities_from(lots, bids, day).orderBy("valor_minimo").collect()
    assert [(r.expected_material_ratio, r.expected_type_ratio, r.expected_purity_ratio) for r in got] == [
        (1.4, pytest.approx(1.3), pytest.approx(1.7)), (1.4, pytest.approx(1.3), 1.5)]
    assert [r.expected_bid for r in got] == pytest.approx([100 * 4.4 / 3, 200 * 4.2 / 3])


def test_text_screen_takes_terms_literally(spark):
    texts = [("anel 50% ouro", None), ("anel 50 ouro", "Rua A_B"), ("COLAR", "rua AxB"), (None, None)]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id int, descricao string, deLocalEndereco string")

    def ids(*args):
        found = search.text_screen(table, *args, fields=["descricao", "deLocalEndereco"])
        return sorted(r.id for r in found.collect())

    assert ids() == [0, 1, 2, 3]
    assert ids(["50%"]) == [0] and ids(["a_b"]) == [1]
    assert ids(["ANEL", "rua"]) == [0, 1, 2] and ids(["ANEL", "rua"], "all") == [1]
    assert ids([], "any", ["ouro"]) == [2, 3]


def test_attribute_screen_fails_nulls_only_where_it_looks(spark):
    table = spark.createDataFrame([(1, "SP", 100.0, 0.9, True), (2, None, 200.0, None, False), (3, "RJ", None, 0.90005, None)],
                                  "id int, sgUf string, valor_minimo double, teor_detectado double, visivel_na_vitrine boolean")

    def ids(**options):
        return {r.id for r in search.attribute_screen(table, search.AttributeScreen(**options)).collect()}

    assert ids() == {1, 2, 3} and ids(uf=["SP", "RJ"]) == {1, 3} and ids(min_value=100.0) == {1, 2}
    assert ids(max_value=150.0) == {1} and ids(teor=[0.9]) == {1, 3}
    assert ids(visibility="visible") == {1} and ids(visibility="hidden") == {2}


def test_rankings_put_nulls_last_and_break_ties_by_place(spark):
    lots = [("a", 1, 5.0, 0.1, 10.0, 9.0), ("a", 2, 5.0, 0.2, None, 7.0), ("b", 1, None, 0.9, 5.0, 7.0), ("a", 0, 5.0, 0.1, 10.0, None)]
    table = spark.createDataFrame(lots, "pdf_path string, position int, score_basico double, spread_objetivo_vs_spot double, "
                                        "custo_objetivo_por_g_fino double, valor_minimo double")

    def order(*args):
        return [(r.pdf_path + str(r.position)) for r in search.rank_opportunities(table, *args).orderBy("rank").collect()]

    assert order() == order("no such order") == ["a2", "a0", "a1", "b1"]
    assert order("spread") == ["b1", "a2", "a0", "a1"] and order("cost-fino") == ["b1", "a0", "a1", "a2"]
    assert order("value") == ["a2", "b1", "a1", "a0"] and order("value", 2) == ["a2", "b1"]


def test_stored_documents_and_what_is_pending(spark):
    stored = [("x/good.pdf", 9, b"%PDF-1.4"), (r"x\back.pdf", 9, b"%PDF-1.4"), ("x/empty.pdf", 0, b""),
              ("x/page.pdf", 9, b"<html>"), ("x/page.pdf.part", 9, b"%PDF")]
    stored = spark.createDataFrame([(p, None, n, h) for p, n, h in stored], SCHEMAS["stored_files"])
    names = ["good", "back", "empty", "page", "absent", None, "good"]
    refs = spark.createDataFrame([(n, f"pdf/{n}") for n in names], "file_id string, path string")
    audit = files.file_audit(refs, stored).collect()
    assert sorted((r.file_id, r.status) for r in audit) == [
        ("absent", "missing"), ("back", "ok"), ("empty", "empty"), ("good", "ok"), ("page", "not_pdf")]
    announced = spark.createDataFrame([("page",), ("good",), ("new",)], "file_id string")
    pending = {r.file_id: r.referenced_by for r in files.pending_files(refs, announced, stored).collect()}
    assert pending == {"empty": "listing", "page": "both", "absent": "listing", "new": "results"}


def test_share_of_the_largest_buyers(spark):
    bids = spark.createDataFrame([(b, str(i), v, v) for i, (b, v) in enumerate([("x", 60.0), ("x", 0.0), ("y", 30.0), ("z", 10.0)])],
                                 "cpf_cnpj_mascarado string, lote string, lance double, total double")
    got = {r.cpf_cnpj_mascarado: r for r in A.buyer_summary(bids).collect()}
    assert {b: (r.lotes, r.lance_medio, r.share) for b, r in got.items()} == {"x": (2, 30.0, 0.6), "y": (1, 30.0, 0.3), "z": (1, 10.0, 0.1)}
    ranked = A.buyer_concentration(A.buyer_summary(bids))
    assert [(r.rank, r.cpf_cnpj_mascarado, round(r.cumulative_share, 9)) for r in ranked.orderBy("rank").collect()] == [
        (1, "x", 0.6), (2, "y", 0.9), (3, "z", 1.0)]
    top = A.top_buyer_share(ranked).first()
    assert (round(top.top6_share, 9), top.top1_lots, top.top2_lots, top.top3_lots) == (1.0, 2, 1, 1)
    assert A.top_buyer_share(ranked.where("rank < 3")).count() == 0
