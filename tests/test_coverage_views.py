"""Facets, histograms, coverage and leaderboards on small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

from lotwise.operators import analytics as A

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


def test_facets_are_sorted_by_code_point_and_skip_blanks(spark):
    lots = spark.createDataFrame(
        [("SP", "Évora", "anel", "ouro", "900", "sem gemas", DAYS[0], DAYS[1]),
         ("AM", "Zurique", "anel", " ", None, "sem gemas", DAYS[1], DAYS[2]), ("SP", "abc", "anel", "ouro", None, None, None, None)],
        ", ".join(f"{c} string" for c in A.FACETS) + ", data_inicio_norm date, data_fim_norm date")
    rows = A.facet_values(lots).collect()
    listed = {}
    for r in sorted((r for r in rows if r.position), key=lambda r: r.position):
        listed.setdefault(r.facet, []).append(r.value)
    assert listed == {"uf": ["AM", "SP"], "cidade": ["Zurique", "abc", "Évora"], "item_type": ["anel"], "material": ["ouro"],
                      "gold_purity": ["900"], "gem_group": ["sem gemas"]}
    assert {r.value: r.date_value for r in rows if r.facet == "date_bounds"} == {"min": DAYS[0], "max": DAYS[2]}


def test_histograms_count_each_lot_once_per_dimension(spark):
    lots = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "price_band string, weight_band string")
    got = {(r.dimension, r.band): r.lots for r in A.band_histograms(lots).collect()}
    assert got == {("price", "a"): 2, ("price", "b"): 1, ("weight", "x"): 1, ("weight", "y"): 1, ("weight", None): 1}


def test_coverage_of_history_and_of_current_lots(spark):
    history = spark.createDataFrame(
        [("k1", DAYS[0], None, True, True, "vendido"), ("k1", None, DAYS[1], True, False, "nao vendido"),
         ("k2", None, DAYS[1], False, False, "sem resultado coletado"), (None, None, None, False, False, "sem resultado coletado")],
        "auction_key string, auction_date date, catalog_date date, auction_has_results boolean, sold boolean, sale_status string")
    assert tuple(A.history_coverage(history).first()) == (4, 2, 2, 1, 1, 1, 2, DAYS[0], DAYS[1])
    lots = spark.createDataFrame([("SP", "x", DAYS[0], "f"), ("SP", None, DAYS[0], None), (None, None, None, "f")],
                                 "uf string, cidade string, data_inicio_norm date, file_id string")
    assert tuple(A.metadata_coverage(lots).first()) == (3, 2, 1, 2, 1, 2)


def test_leaderboards_rank_by_value_then_label(spark):
    def board(label, value, rows):
        return spark.createDataFrame(rows, f"{label} string, {value} double")

    got = A.leaderboards(board("material", "avg_ratio", [("b", 2.0), ("a", 2.0), ("c", None), ("d", 3.0)]),
                         board("item_type", "avg_ratio", [("t", 1.0)]), board("uf", "avg_ratio", [("SP", 1.0)]),
                         board("item_type", "offer_value", [(f"{i:02}", float(i)) for i in range(20)]),
                         board("cpf_cnpj_mascarado", "lance_total", [("p", 5.0)])).collect()
    assert [r.label for r in sorted((r for r in got if r.board == "material"), key=lambda r: r["rank"])] == ["d", "a", "b", "c"]
    offers = sorted((r["rank"], r.label) for r in got if r.board == "type_offer")
    assert offers[0] == (1, "19") and offers[-1] == (12, "08")
    assert len(got) == 4 + 1 + 1 + 12 + 1
