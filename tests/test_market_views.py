"""All market views at once equal the single ones, and a whole build writes every table and view."""

from __future__ import annotations

import os

import pytest

from lotwise.operators import analytics as A
from lotwise.operators.market_views import market_views
from lotwise.plans import jobs

SINGLE = {
    "market_summary": lambda b, c, h: A.market_summary(c, b, h), "universe": lambda b, c, h: A.universe(c, b, h),
    "premium_bands": lambda b, c, h: A.premium_bands(b), "strategy_backtest": lambda b, c, h: A.strategy_backtest(b),
    "premium_by_material": lambda b, c, h: A.premium_by(b, "material"),
    "premium_by_type": lambda b, c, h: A.premium_by(b, "item_type"),
    "premium_by_purity": lambda b, c, h: A.premium_by(b, "gold_purity"),
    "price_sweet_spot": lambda b, c, h: A.price_sweet_spot(h, b),
    "weight_sweet_spot": lambda b, c, h: A.weight_sweet_spot(h, b),
    "gem_value": lambda b, c, h: A.gem_value(b), "geography": lambda b, c, h: A.geography(b),
    "current_value_by_material": lambda b, c, h: A.current_value_by(c, "material"),
    "current_value_by_type": lambda b, c, h: A.current_value_by(c, "item_type"),
    "current_value_by_purity": lambda b, c, h: A.current_value_by(c, "gold_purity"),
}


def rows(df):
    return sorted(([v for v in r] for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r[:1]])


@pytest.fixture(scope="module")
def built(spark, data_root):
    counts = {r["name"]: r["rows"] for r in jobs.build_warehouse(spark, os.path.join(data_root, "sf0.001")).collect()}
    folder = os.path.join(spark.conf.get("spark.lotwise.output.dir"), "tables")
    return counts, {n: spark.read.parquet(os.path.join(folder, n)) for n in ("lances", "current_lots", "historical_lots")}, folder


def test_a_build_writes_each_view_as_computed_alone(spark, built):
    counts, tables, folder = built
    args = tables["lances"], tables["current_lots"], tables["historical_lots"]
    assert set(counts) == {*SINGLE, *tables, "buyers", "result_files", "history_periods", "history_files",
                           "buyer_concentration", "current_opportunities"}
    for name, single in SINGLE.items():
        want, got = single(*args), spark.read.parquet(os.path.join(folder, "views", name))
        assert got.dtypes == want.dtypes, name
        got, want = rows(got), rows(want)
        assert len(got) == len(want) == counts[name], name
        for g, w in zip(got, want):
            assert g == [pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in w], name


def test_views_of_empty_tables_equal_the_single_ones(built):
    args = [built[1][n].where("false") for n in ("lances", "current_lots", "historical_lots")]
    views = market_views(*args)
    for name in ("market_summary", "universe", "strategy_backtest", "geography", "price_sweet_spot"):
        assert rows(views[name]) == rows(SINGLE[name](*args)), name
