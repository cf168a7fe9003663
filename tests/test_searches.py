"""Faceted searches against plain-Python filtering and ordering of the same rows."""

from __future__ import annotations

from lotwise.operators import search as S
from lotwise.plans.warehouse import AS_OF_DEFAULT, Warehouse


def test_search_current_defaults(spark, sf_dir):
    opps = Warehouse(spark, sf_dir).opportunities_wide(AS_OF_DEFAULT)
    rows = opps.collect()
    s = S.CurrentSearch()
    excl = [t.strip().upper() for t in s.exclude.split(",") if t.strip()]
    keep = []
    for r in rows:
        d = (r["descricao"] or "").upper()
        if r["material"] not in s.material or r["gold_purity"] not in s.gold_purity:
            continue
        if any(t in d for t in excl):
            continue
        if r["valor_minimo"] is None or not (s.min_price <= r["valor_minimo"] <= s.max_price):
            continue
        if r["peso_g"] is not None and r["peso_g"] < s.min_weight:
            continue
        if r["minimo_por_g"] is not None and r["minimo_por_g"] > s.max_per_gram:
            continue
        keep.append(r)
    big = float("inf")
    keep.sort(key=lambda r: (-r["opportunity_score"],
                             r["minimo_por_g"] if r["minimo_por_g"] is not None else big,
                             r["pdf_path"], r["position"]))
    want = [(i + 1, r["pdf_path"], r["position"]) for i, r in enumerate(keep[:s.limit])]
    got = sorted((r["rank"], r["pdf_path"], r["position"]) for r in S.search_current(opps).collect())
    assert got == want


def test_search_history_nulls_pass(spark, sf_dir):
    hist = Warehouse(spark, sf_dir).historical_lots
    rows = hist.collect()
    s = S.HistorySearch(status="vendido", max_premium=0.3, order="premium")
    keep = [r for r in rows if r["sold"]
            and (r["premium_vs_minimo"] is None or r["premium_vs_minimo"] <= 0.3)
            and (r["peso_g"] is None or r["peso_g"] >= 0)
            and (r["valor_minimo"] is None or r["valor_minimo"] >= 0)]
    big = float("inf")
    keep.sort(key=lambda r: (r["premium_vs_minimo"] if r["premium_vs_minimo"] is not None else big,
                             r["pdf_path"], r["position"], r["cpf_cnpj_mascarado"] or "￿"))
    want = [(r["pdf_path"], r["position"], r["premium_vs_minimo"]) for r in keep[:s.limit]]
    got = [(r["pdf_path"], r["position"], r["premium_vs_minimo"])
           for r in sorted(S.search_history(hist, s).collect(), key=lambda r: r["rank"])]
    assert got == want
