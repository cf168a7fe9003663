"""Market views against DuckDB SQL over the same bids, current and historical tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from lotwise.operators import analytics as A
from lotwise.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    con = duckdb.connect()
    frames = {"b": w.bids_table, "c": w.current_lots, "h": w.historical_lots}
    for name, df in frames.items():
        con.register(name, df.toPandas())
    return w, con


def same(got, want):
    def norm(rows):
        return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r[:1]))
    got, want = norm(got), norm(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
                    assert (a is None) and (b is None or math.isnan(b)), (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def test_premium_by_material(built):
    w, con = built
    got = [tuple(r) for r in A.premium_by(w.bids_table, "material").collect()]
    want = con.execute("""
        SELECT material, count(*), avg(ratio), median(ratio), avg(premium_vs_minimo),
               median(total_por_g)
        FROM b GROUP BY material HAVING count(*) >= 5""").fetchall()
    same(got, want)


def test_premium_bands_and_backtest(built):
    w, con = built
    got = [tuple(r) for r in A.premium_bands(w.bids_table).collect()]
    want = con.execute("""
        SELECT CASE WHEN premium_vs_minimo IS NULL THEN NULL
                    WHEN premium_vs_minimo <= 0.05 THEN '00 <= 5%'
                    WHEN premium_vs_minimo <= 0.10 THEN '01 <= 10%'
                    WHEN premium_vs_minimo <= 0.20 THEN '02 <= 20%'
                    WHEN premium_vs_minimo <= 0.50 THEN '03 <= 50%'
                    WHEN premium_vs_minimo <= 1.0 THEN '04 <= 100%' ELSE '05 > 100%' END AS band,
               count(*), sum(lance), median(total_por_g)
        FROM b GROUP BY band""").fetchall()
    same(got, want)
    got = [tuple(r) for r in A.strategy_backtest(w.bids_table).collect()]
    want = con.execute("""
        SELECT m, count_if(premium_vs_minimo <= m), count(*),
               count_if(premium_vs_minimo <= m)::DOUBLE / nullif(count(*), 0)
        FROM b, (VALUES (0.05), (0.10), (0.20), (0.50), (1.00)) t(m) GROUP BY m""").fetchall()
    same([(float(r[0]),) + r[1:] for r in got], [(float(r[0]),) + r[1:] for r in want])


def test_geography_and_gems(built):
    w, con = built
    got = [tuple(r) for r in A.geography(w.bids_table).collect()]
    want = con.execute("""
        SELECT coalesce(uf, 'NA') AS g,
               count(DISTINCT CASE WHEN auction_key IS NOT NULL AND lote IS NOT NULL
                                   THEN auction_key || chr(0) || lote END),
               sum(lance), median(total_por_g), avg(ratio), count(DISTINCT cpf_cnpj_mascarado)
        FROM b GROUP BY g""").fetchall()
    same(got, want)
    got = [tuple(r) for r in A.gem_value(w.bids_table).collect()]
    want = con.execute("""
        SELECT CASE WHEN gem_group = 'sem gemas' THEN 'sem gemas' ELSE 'com gemas' END AS g,
               count(*), median(valor_minimo / nullif(peso_g, 0)), median(total_por_g), avg(ratio)
        FROM b GROUP BY g""").fetchall()
    same(got, want)


def test_current_value_and_sweet_spot(built):
    w, con = built
    got = [tuple(r) for r in A.current_value_by(w.current_lots, "gold_purity").collect()]
    want = con.execute("""
        SELECT gold_purity, count(*), sum(valor_minimo), median(minimo_por_g), sum(peso_g) / 1000.0
        FROM c GROUP BY gold_purity""").fetchall()
    same(got, want)
    got = [tuple(r) for r in A.price_sweet_spot(w.historical_lots, w.bids_table).collect()]
    want = con.execute("""
        WITH hh AS (SELECT price_band, count(*) n FROM h GROUP BY price_band),
             bb AS (SELECT price_band, count(*) s, avg(ratio) r, median(total_por_g) m
                    FROM b GROUP BY price_band)
        SELECT hh.price_band,
               CASE hh.price_band WHEN 'R$0-500' THEN 1 WHEN 'R$500-1k' THEN 2 WHEN 'R$1k-2k' THEN 3
                    WHEN 'R$2k-5k' THEN 4 WHEN 'R$5k-10k' THEN 5 WHEN 'R$10k-20k' THEN 6
                    WHEN 'R$20k+' THEN 7 ELSE 99 END,
               n, coalesce(s, 0), coalesce(s, 0)::DOUBLE / n, r, m
        FROM hh LEFT JOIN bb USING (price_band)""").fetchall()
    same(got, want)


def test_buyer_concentration_running_share(built):
    w, con = built
    got = [tuple(r) for r in A.buyer_concentration(A.buyer_profiles(w.bids_table)).collect()]
    want = con.execute("""
        WITH p AS (SELECT cpf_cnpj_mascarado, count(lote) lotes,
                          coalesce(sum(lance), 0) lance_total FROM b GROUP BY 1),
             t AS (SELECT sum(lance_total) tot FROM p),
             s AS (SELECT p.*, CASE WHEN tot = 0 THEN 0 ELSE lance_total / tot END share FROM p, t)
        SELECT cpf_cnpj_mascarado,
               row_number() OVER (ORDER BY lance_total DESC, lotes DESC,
                                  cpf_cnpj_mascarado ASC NULLS LAST),
               lotes, lance_total, share,
               sum(share) OVER (ORDER BY lance_total DESC, lotes DESC,
                                cpf_cnpj_mascarado ASC NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        FROM s""").fetchall()
    same(got, want)
