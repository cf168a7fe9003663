"""Join-column discovery, asset links and display formats against plain Python."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from lotwise.functions.formatting import brl, count_n, ratio_x
from lotwise.plans import jobs
from lotwise.plans.warehouse import Warehouse


def norm(v):
    if v is None:
        return None
    k = re.sub(r"[^A-Z0-9]", "", v.upper())
    return k or None


def test_discover_join_column(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    items = w.listing_items
    cols = [f.name for f in items.schema.fields if f.dataType.simpleString() == "string"]
    rows = items.collect()
    cat = w.catalog.where(F.col("catalog_set") == "vitrine").collect()
    want = []
    for target in ("lote", "contrato"):
        tv = {norm(r[target]) for r in cat} - {None}
        best = None
        for c in cols:
            n = len({norm(r[c]) for r in rows} - {None} & tv)
            if n > 0 and (best is None or n > best[1]):
                best = (c, n)
        if best:
            want.append((target,) + best)
    got = sorted(tuple(r) for r in jobs.discover_join_column(spark, sf_dir).collect())
    assert got == sorted(want)


def test_asset_links(spark, sf_dir):
    got = jobs.asset_links_of(Warehouse(spark, sf_dir).listing_items, "IMG", "PDF/", "SEARCH")
    items = {(r["path"], r["page"], r["position"]): r for r in Warehouse(spark, sf_dir).listing_items.collect()}
    for r in got.collect():
        it = items[(r["path"], r["page"], r["position"])]
        v = (it["urlImagemCapa"] or "").strip()
        want = None if not v else v if v.startswith(("http://", "https://")) else (
            "IMG" + v if v.startswith("/") else v)
        assert r["url_imagem_capa"] == want
        e = it["edital"]
        assert r["edital_url"] == (f"PDF/{e}.pdf" if e and e.strip() else None)
        assert r["lookup_text"] == (f"{it['sgUf'] or ''} lote {it['numeroDolote'] or ''} "
                                    f"contrato {it['nuContrato'] or ''}")


def _br(v, places):
    q = Decimal(v).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)
    s = f"{q:,.{places}f}"
    return s.replace(",", "_").replace(".", ",").replace("_", ".")


def test_display_formats(spark):
    vals = [1234.565, 0.005, 1234567.125, 2.5, 3.5, None, 1.0049999999, 999.995]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = df.select("v", brl(F.col("v"), 2).alias("b2"), brl(F.col("v"), 0).alias("b0"),
                     ratio_x(F.col("v")).alias("x")).collect()
    for r in rows:
        v = r["v"]
        if v is None:
            assert (r["b2"], r["b0"], r["x"]) == ("-", "-", "-")
            continue
        assert r["b2"] == "R$ " + _br(v, 2)
        assert r["b0"] == "R$ " + _br(v, 0)
        q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert r["x"] == f"{q:.2f}x"
    n = spark.createDataFrame([(v,) for v in [1234, 0, None, 1234567]], "v int")
    assert [r[0] for r in n.select(count_n(F.col("v"))).collect()] == ["1.234", "0", "-", "1.234.567"]
