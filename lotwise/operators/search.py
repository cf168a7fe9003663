"""Screens, searches and ranked lists.

Filter options are dataclasses rather than SQL text; every term is matched
literally.  Searches end with a bounded top-k (``TakeOrderedAndProject``);
unbounded rankings use the distributed ``global_rank``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import upper
from lotwise.operators.ranking import global_rank, top_k

SCREEN_FIELDS = ["descricao", "deContrato", "deLocalEndereco", "noCentralizadora"]


def _any(conds):
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _all(conds):
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _term_in_fields(term: str, fields: Sequence[str]) -> Column:
    t = term.upper()
    return _any(upper(F.coalesce(F.col(f), F.lit(""))).contains(F.lit(t)) for f in fields)


def text_screen(df: DataFrame, include: Sequence[str] = (), mode: str = "any",
                exclude: Sequence[str] = (), fields: Sequence[str] = SCREEN_FIELDS) -> DataFrame:
    """Rows whose fields contain any (or all) wanted terms and none of the unwanted ones."""
    include, exclude = list(include), list(exclude)
    if not include:
        inc = F.lit(True)
    elif mode == "all":
        inc = _all(_term_in_fields(t, fields) for t in include)
    else:
        inc = _any(_term_in_fields(t, fields) for t in include)
    exc = ~_any(_term_in_fields(t, fields) for t in exclude)
    return df.where(inc & exc)


@dataclass
class AttributeScreen:
    """Optional filters on priced lots; each applies only when set, and a null fails it."""
    uf: Optional[Sequence[str]] = None
    centralizadora: Optional[Sequence[str]] = None
    location: Optional[Sequence[str]] = None
    min_value: Optional[float] = None
    max_value: Optional[float] = None
    min_weight: Optional[float] = None
    max_weight: Optional[float] = None
    tipo: Optional[Sequence[str]] = None
    teor: Optional[Sequence[float]] = None
    visibility: str = "all"
    lote: Optional[Sequence[str]] = None
    contrato: Optional[Sequence[str]] = None
    min_score: Optional[float] = None
    min_spread: Optional[float] = None
    max_cost_fino: Optional[float] = None


def attribute_screen(df: DataFrame, s: AttributeScreen) -> DataFrame:
    conds = []

    def terms_in(col, terms):
        u = upper(F.col(col))
        return _any(u.contains(F.lit(t.upper())) for t in terms)

    if s.uf:
        conds.append(F.col("sgUf").isin(*s.uf))
    if s.centralizadora:
        conds.append(terms_in("noCentralizadora", s.centralizadora))
    if s.location:
        conds.append(terms_in("deLocalEndereco", s.location))
    if s.min_value is not None:
        conds.append(F.col("valor_minimo") >= s.min_value)
    if s.max_value is not None:
        conds.append(F.col("valor_minimo") <= s.max_value)
    if s.min_weight is not None:
        conds.append(F.col("peso_g") >= s.min_weight)
    if s.max_weight is not None:
        conds.append(F.col("peso_g") <= s.max_weight)
    if s.tipo:
        conds.append(F.col("tipo_lote").isin(*s.tipo))
    if s.teor:
        conds.append(_any(F.abs(F.col("teor_detectado") - F.lit(v)) <= 0.0001 for v in s.teor))
    if s.visibility == "visible":
        conds.append(F.col("visivel_na_vitrine"))
    elif s.visibility == "hidden":
        conds.append(~F.col("visivel_na_vitrine"))
    if s.lote:
        conds.append(F.col("lote").isin(*s.lote))
    if s.contrato:
        conds.append(F.col("contrato").isin(*s.contrato))
    if s.min_score is not None:
        conds.append(F.col("score_basico") >= s.min_score)
    if s.min_spread is not None:
        conds.append(F.col("spread_objetivo_vs_spot") >= s.min_spread)
    if s.max_cost_fino is not None:
        conds.append(F.col("custo_objetivo_por_g_fino") <= s.max_cost_fino)
    # A null comparison is not true, so rows with a null value fail the filter.
    return df.where(F.coalesce(_all(conds), F.lit(False)))


# Named orders: (column, descending) pairs; nulls always sort last.
RANK_ORDERS = {
    "score": [("score_basico", True), ("spread_objetivo_vs_spot", True),
              ("custo_objetivo_por_g_fino", True)],
    "spread": [("spread_objetivo_vs_spot", True), ("score_basico", True),
               ("custo_objetivo_por_g_fino", True)],
    "cost-fino": [("custo_objetivo_por_g_fino", False), ("score_basico", True)],
    "value": [("valor_minimo", False)],
    "weight": [("peso_g", True)],
    "lot": [("lote", False)],
}


def _order_cols(spec):
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in spec]


def rank_opportunities(df: DataFrame, order: str = "score", limit: Optional[int] = None) -> DataFrame:
    cols = _order_cols(RANK_ORDERS.get(order, RANK_ORDERS["score"])) + [F.col("pdf_path").asc_nulls_last(),
                                                          F.col("position").asc_nulls_last()]
    if limit is not None:
        return top_k(df, cols, limit)
    return global_rank(df, cols).withColumn("rank", F.col("rank").cast("int"))


DEFAULT_MATERIALS = ["ouro"]
DEFAULT_PURITIES = ["999 / 24k", "986", "900", "750 / 18k"]
DEFAULT_EXCLUDE = "RELÓGIO, METAL NÃO NOBRE"
CURRENT_SEARCH_LIMIT = 800
HISTORY_SEARCH_LIMIT = 3000
BUYER_DETAIL_LIMIT = 1000


@dataclass
class CurrentSearch:
    """Faceted search of open lots; list facets apply when non-empty."""
    uf: Sequence[str] = ()
    cidade: Sequence[str] = ()
    item_type: Sequence[str] = ()
    material: Sequence[str] = field(default_factory=lambda: list(DEFAULT_MATERIALS))
    gold_purity: Sequence[str] = field(default_factory=lambda: list(DEFAULT_PURITIES))
    gem_group: Sequence[str] = ()
    defect: str = "all"
    start: Optional[object] = None
    end: Optional[object] = None
    include: str = ""
    exclude: str = DEFAULT_EXCLUDE
    min_price: float = 0.0
    max_price: float = 999999.0
    min_weight: float = 0.0
    max_per_gram: float = 700.0
    order: str = "score"
    limit: int = CURRENT_SEARCH_LIMIT


def _facets(s, names):
    conds = []
    for n in names:
        vals = list(getattr(s, n))
        if vals:
            conds.append(F.col(n).isin(*vals))
    return conds


def search_current(opps: DataFrame, s: CurrentSearch = CurrentSearch()) -> DataFrame:
    conds = _facets(s, ["uf", "cidade", "item_type", "material", "gold_purity", "gem_group"])
    if s.defect in ("sem defeito", "com defeito"):
        conds.append(F.col("defect_status") == s.defect)
    if s.start is not None:
        conds.append(F.col("data_inicio_norm") >= F.lit(s.start))
    if s.end is not None:
        conds.append(F.col("data_fim_norm") <= F.lit(s.end))
    desc_u = upper(F.coalesce(F.col("descricao"), F.lit("")))
    if s.include and s.include.strip():
        conds.append(desc_u.contains(F.lit(s.include.strip().upper())))
    for term in [t.strip() for t in s.exclude.split(",") if t.strip()]:
        conds.append(~desc_u.contains(F.lit(term.upper())))
    conds.append(F.col("valor_minimo").between(s.min_price, s.max_price))
    conds.append(F.col("peso_g").isNull() | (F.col("peso_g") >= s.min_weight))
    conds.append(F.col("minimo_por_g").isNull() | (F.col("minimo_por_g") <= s.max_per_gram))
    orders = {
        "score": [F.col("opportunity_score").desc_nulls_last(), F.col("minimo_por_g").asc_nulls_last()],
        "per_gram": [F.col("minimo_por_g").asc_nulls_last()],
        "price": [F.col("valor_minimo").desc_nulls_last()],
        "weight": [F.col("peso_g").desc_nulls_last()],
        "date": [F.col("data_inicio_norm").asc_nulls_last()],
    }
    cols = orders.get(s.order, orders["score"]) + [F.col("pdf_path").asc_nulls_last(),
                                                  F.col("position").asc_nulls_last()]
    found = opps.where(F.coalesce(_all(conds), F.lit(False)))
    return top_k(found, cols, s.limit).select(
        "pdf_path", "position", "lote", "uf", "cidade", "valor_minimo", "peso_g", "minimo_por_g",
        "opportunity_score", "expected_bid", "rank")


@dataclass
class HistorySearch:
    """Faceted search of past lots; numeric bounds let null values through."""
    uf: Sequence[str] = ()
    cidade: Sequence[str] = ()
    item_type: Sequence[str] = ()
    material: Sequence[str] = ()
    gold_purity: Sequence[str] = ()
    gem_group: Sequence[str] = ()
    status: str = "all"
    start: Optional[object] = None
    end: Optional[object] = None
    max_premium: float = 5.0
    min_weight: float = 0.0
    max_weight: float = 0.0
    min_value: float = 0.0
    max_value: float = 0.0
    text: str = ""
    order: str = "price"
    limit: int = HISTORY_SEARCH_LIMIT


def search_history(history: DataFrame, s: HistorySearch = HistorySearch()) -> DataFrame:
    d = F.coalesce(F.col("auction_date"), F.col("catalog_date"))
    conds = _facets(s, ["uf", "cidade", "item_type", "material", "gold_purity", "gem_group"])
    if s.status == "vendido":
        conds.append(F.col("sold"))
    elif s.status in ("nao vendido", "sem resultado coletado"):
        conds.append(F.col("sale_status") == s.status)
    if s.start is not None:
        conds.append(d >= F.lit(s.start))
    if s.end is not None:
        conds.append(d <= F.lit(s.end))

    def passes(col, cond):
        return F.col(col).isNull() | cond

    conds.append(passes("premium_vs_minimo", F.col("premium_vs_minimo") <= s.max_premium))
    conds.append(passes("peso_g", F.col("peso_g") >= s.min_weight))
    conds.append(passes("valor_minimo", F.col("valor_minimo") >= s.min_value))
    if s.max_weight > 0:
        conds.append(passes("peso_g", F.col("peso_g") <= s.max_weight))
    if s.max_value > 0:
        conds.append(passes("valor_minimo", F.col("valor_minimo") <= s.max_value))
    if s.text:
        conds.append(upper(F.coalesce(F.col("descricao"), F.lit(""))).contains(F.lit(s.text.upper())))
    orders = {
        "price": [F.col("valor_minimo").desc_nulls_last()],
        "premium": [F.col("premium_vs_minimo").asc_nulls_last()],
        "per_gram": [F.col("total_por_g").asc_nulls_last()],
        "date": [F.col("data").desc_nulls_last()],
    }
    cols = orders.get(s.order, orders["price"]) + [
        F.col("pdf_path").asc_nulls_last(), F.col("position").asc_nulls_last(),
        F.col("cpf_cnpj_mascarado").asc_nulls_last()]
    found = history.where(F.coalesce(_all(conds), F.lit(False))).withColumn("data", d)
    return top_k(found, cols, s.limit).select(
        "rank", "pdf_path", "position", "lote", "uf", "data", "valor_minimo", "lance",
        "premium_vs_minimo", "total_por_g", "sale_status", "cpf_cnpj_mascarado")


def buyer_detail(bids: DataFrame, buyer: str, limit: int = BUYER_DETAIL_LIMIT) -> DataFrame:
    rows = bids.where(F.col("cpf_cnpj_mascarado") == F.lit(buyer))
    cols = [F.col("lance").desc_nulls_last(), F.col("source_file").asc_nulls_last(),
            F.col("page").asc_nulls_last(), F.col("lote").asc_nulls_last()]
    return top_k(rows, cols, limit).select(
        "rank", "source_file", "page", "uf", "cidade", "auction_date", "lote", "contrato",
        "item_type", "material", "gold_purity", "lance", "total", "premium_vs_minimo",
        "total_por_g")
