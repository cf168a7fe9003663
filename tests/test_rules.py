"""Classification rules against a plain-Python statement of the same rules,
over every distinct description of the test tables and hand-made odd texts."""

from __future__ import annotations

import re
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from lotwise.functions import rules as R
from lotwise.functions.text import compact, fold, fold_upper
from lotwise.sources.tables import read_table


def py_fold(s):
    s = s or ""
    d = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return d.upper()


def py_material(f):
    for w, lbl in R.MATERIALS:
        if w in f:
            return lbl
    return "outro"


def py_purity(f):
    def word(p):
        return re.search(r"\b(?:" + p + r")\b", f) is not None
    if "OURO" not in f and not any(word(k) for k in R.KARAT_WORDS):
        return "sem ouro"
    for lbl, pats in R.PURITY_LABELS:
        if any(word(p) for p in pats):
            return lbl
    return "ouro baixo sem teor" if "OURO BAIXO" in f else "ouro sem teor"


def py_item_type(f):
    found = [lbl for lbl, ws in R.ITEM_TYPES if any(w in f for w in ws)]
    return ", ".join(found[:3]) if found else "outro"


def py_gems(f):
    found = [lbl for lbl, ws in R.GEMS if any(w in f for w in ws)]
    return ", ".join(found) if found else "sem gemas"


def py_defect(f):
    return "com defeito" if any(w in f for w in R.DEFECT_WORDS) else "sem defeito"


def py_fineness(u):
    for pat, val in [(r"OURO\s*999,9", 0.9999), (r"OURO\s*999", 0.999)] + [
            (r"OURO\s*,?\s*" + n, int(n) / 1000) for n in ("986", "917", "900", "800")]:
        if re.search(pat, u):
            return val
    return None


# Made-up descriptions that exercise accents, no-break spaces, ligatures and edge words.
ODD_TEXTS = [
    None, "", "anel de ouro  amarelo", "PÉROLA E BRILHANTE", "Aliança ouro 18k",
    "COURO", "ANÉIS DE OURO 750,00G", "OURO 999,9", "ouro, 986", "OURO9000", "24K",
    "OURO BRANCO BAIXO", "PAR DE BRINCOS", "relógio metal não nobre", "ﬁno ½ ouro",
    "OURO 999,5/1000", "AMASSADA AVARIADA", "PINGENTE E PENDENTE", "ÁNEL",
]


@pytest.fixture(scope="module")
def descriptions(spark, sf_dir, odd_dir):
    from pyspark.sql import types as T
    real = (read_table(spark, sf_dir, "catalog_rows").select("descricao")
            .union(read_table(spark, odd_dir, "catalog_rows").select("descricao")))
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS],
                                T.StructType([T.StructField("descricao", T.StringType())]))
    return real.union(odd).distinct()


def test_features_match_plain_python(descriptions):
    df = descriptions.withColumn("_f", fold_upper(F.col("descricao"))).select(
        "descricao", R.material(F.col("_f")).alias("material"),
        R.gold_purity(F.col("_f")).alias("purity"), R.item_type(F.col("_f")).alias("item"),
        R.gem_group(F.col("_f")).alias("gems"), R.defect_status(F.col("_f")).alias("defect"))
    bad = []
    for r in df.collect():
        f = py_fold(r["descricao"])
        want = (py_material(f), py_purity(f), py_item_type(f), py_gems(f), py_defect(f))
        got = (r["material"], r["purity"], r["item"], r["gems"], r["defect"])
        if want != got:
            bad.append((r["descricao"], want, got))
    assert not bad, bad[:5]


def test_flags_kind_and_fineness(descriptions):
    up = R.upper_text(F.col("descricao"))
    flags = R.keyword_flags(up)
    df = descriptions.select("descricao", R.fineness(up).alias("teor"), R.lot_kind(up).alias("kind"),
                             *[c.alias(n) for n, c in flags.items()])
    for r in df.collect():
        u = (r["descricao"] or "").upper()
        assert r["teor"] == py_fineness(u), r["descricao"]
        for name, words in R.KEYWORD_FLAGS:
            assert r[name] == any(w in u for w in words), (name, r["descricao"])
        kind = ("moeda" if "MOEDA" in u else "barra" if "BARRA" in u
                else "relogio" if ("RELÓGIO" in u or "RELOGIO" in u) else "joia")
        assert r["kind"] == kind


def test_fold_laws(descriptions):
    rows = descriptions.select("descricao", fold(F.col("descricao")).alias("f"),
                               compact(F.col("descricao")).alias("c")).collect()
    for r in rows:
        d = r["descricao"]
        want = " ".join(py_fold(d).split())
        assert r["f"] == want, d
        assert r["c"] == " ".join((d or "").split())


def test_bands_edges(spark):
    vals = [None, -5.0, 0.0, 499.99, 500.0, 999.0, 1000.0, 19999.0, 20000.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["v"]: (r["p"], r["o"]) for r in df.select(
        "v", R.price_band(F.col("v")).alias("p"), R.price_band_order(F.col("v")).alias("o")).collect()}
    assert got[None] == ("sem preco", 99)
    assert got[-5.0] == ("R$0-500", 1)
    assert got[500.0] == ("R$500-1k", 2)
    assert got[1000.0] == ("R$1k-2k", 3)
    assert got[20000.0] == ("R$20k+", 7)
    w = spark.createDataFrame([(v,) for v in [None, 2.99, 3.0, 100.0]], "v double")
    wb = {r["v"]: r["b"] for r in w.select("v", R.weight_band(F.col("v")).alias("b")).collect()}
    assert wb == {None: "sem peso", 2.99: "0-3g", 3.0: "3-5g", 100.0: "100g+"}
    p = spark.createDataFrame([(v,) for v in [None, 0.05, 1050 / 1000 - 1, 1.0, 1.5]], "v double")
    pb = [r["b"] for r in p.select(R.premium_band(F.col("v")).alias("b")).collect()]
    assert pb == [None, "00 <= 5%", "01 <= 10%", "04 <= 100%", "05 > 100%"]


def test_numbers_ids_and_dates(spark):
    from lotwise.functions.dates import find_date
    from lotwise.functions.ids import decode_columns
    from lotwise.functions.numbers import br_money, br_number, plain_double

    nums = spark.createDataFrame([(v,) for v in ["4310.0", " 12 ", "", "NaN", "Infinity",
                                                 "R$ 4.310,00", "1e400", "-2.5e3", None]], "v string")
    got = [r[0] for r in nums.select(plain_double(F.col("v"))).collect()]
    assert got == [4310.0, 12.0, None, None, None, None, None, -2500.0, None]
    money = spark.createDataFrame([(v,) for v in ["R$ 1.234,56", "R$ 350,00", "1.234,56", "R$ abc",
                                                  None, " R$1,5 ", "R$ -50,00"]], "v string")
    assert [r[0] for r in money.select(br_money(F.col("v"))).collect()] == [1234.56, 350.0, None,
                                                                             None, None, 1.5, -50.0]
    runs = spark.createDataFrame([(v,) for v in ["2.393,23", "1,2,3", "20,00"]], "v string")
    assert [r[0] for r in runs.select(br_number(F.col("v"))).collect()] == [2393.23, None, 20.0]
    ids = spark.createDataFrame([(p,) for p in [
        "C:\\dados\\x\\17372025000000120250303114749.pdf", "a/17372025000000120251301114749.pdf",
        "a/17372025000000120250303235960.pdf", "no-id.pdf"]], "p string")
    rows = ids.select(*[c.alias(n) for n, c in decode_columns(F.col("p")).items()]).collect()
    assert rows[0]["file_id"] == "17372025000000120250303114749"
    assert rows[0]["auction_prefix"] == "173720250000001"
    assert str(rows[0]["file_ts"]) == "2025-03-03 11:47:49"
    assert rows[1]["file_ts"] is None and rows[2]["file_ts"] is None
    assert rows[3]["file_id"] is None and rows[3]["auction_prefix"] is None
    dates = spark.createDataFrame([(v,) for v in ["2026-06-02 10:00:00", "02/06/2026", "x 2026-02-30",
                                                  "31/04/2026", "", None]], "v string")
    got = [str(r[0]) for r in dates.select(find_date(F.col("v"))).collect()]
    assert got == ["2026-06-02", "2026-06-02", "None", "None", "None", "None"]


def test_folding_covers_every_character_that_decomposes(spark):
    from lotwise.functions.text import strip_accents

    chars = [chr(c) for c in range(0xA0, sys.maxunicode + 1)
             if not 0xD800 <= c < 0xE000 and unicodedata.normalize("NFKD", chr(c)) != chr(c)]
    texts = ["".join(chars[i:i + 40]) for i in range(0, len(chars), 40)] + ["\uff2f\uff35\uff32\uff2f"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in rows.select("t", strip_accents(F.col("t"))).collect():
        assert got == "".join(c for c in unicodedata.normalize("NFKD", text)
                              if not unicodedata.category(c).startswith("M"))
