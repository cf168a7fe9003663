"""Pricing against the spot gold rate and the rule scores.

With V the reserve, P the weight in grams and T the stated fineness:
target bid V(1+markup), with fee O = V(1+markup)(1+fee), reserve with fee
M = V(1+fee), fine grams G = P*T; costs per gross and fine gram divide M and O
by P and G; the spread to spot is 1 - O / (P * spot * T).  A null input or a
zero divisor gives null, never an infinity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import upper
from lotwise.functions.numbers import ratio
from lotwise.functions.rules import HIGH_PURITY, SCORED_FINENESS


@dataclass(frozen=True)
class PricingParams:
    """Spot price of 24k gold per gram, buyer's fee rate and bid markup over reserve."""
    spot_24k: float = 729.0
    fee_rate: float = 0.06
    bid_markup: float = 0.05


PRICING_COLUMNS = ["lance_objetivo", "total_objetivo_com_tarifa", "valor_minimo_com_tarifa",
                   "peso_fino_estimado_g", "spot_por_g_teor", "custo_minimo_por_g_bruto",
                   "custo_objetivo_por_g_bruto", "custo_minimo_por_g_fino",
                   "custo_objetivo_por_g_fino", "spread_objetivo_vs_spot"]


def pricing_columns(valor: Column, peso: Column, teor: Column, p: PricingParams = PricingParams()) -> dict:
    lance = valor * F.lit(1.0 + p.bid_markup)
    objetivo = lance * F.lit(1.0 + p.fee_rate)
    minimo = valor * F.lit(1.0 + p.fee_rate)
    fino = peso * teor
    spot_teor = F.lit(p.spot_24k) * teor
    return {
        "lance_objetivo": lance,
        "total_objetivo_com_tarifa": objetivo,
        "valor_minimo_com_tarifa": minimo,
        "peso_fino_estimado_g": fino,
        "spot_por_g_teor": spot_teor,
        "custo_minimo_por_g_bruto": ratio(minimo, peso),
        "custo_objetivo_por_g_bruto": ratio(objetivo, peso),
        "custo_minimo_por_g_fino": ratio(minimo, fino),
        "custo_objetivo_por_g_fino": ratio(objetivo, fino),
        "spread_objetivo_vs_spot": F.lit(1.0) - ratio(objetivo, peso * spot_teor),
    }


def basic_score(spread: Column, teor: Column, tipo_lote: Column, flags: dict) -> Column:
    """Rule score clipped to 0..10; a null comparison adds nothing."""
    def pts(cond, n):
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    s = (pts(spread >= 0.30, 3)
         + pts(teor.isin(*SCORED_FINENESS), 2)
         + pts(tipo_lote.isin("moeda", "barra"), 2)
         - pts(flags["contem_massa"], 2)
         - pts(flags["contem_enchimento"], 2)
         - pts(flags["contem_metal_nao_nobre"], 2)
         - pts(flags["contem_relogio"], 2)
         - pts(flags["contem_perola"], 1))
    return F.least(F.greatest(s, F.lit(0)), F.lit(10)).cast("double")


# minimo_por_g tiers of the opportunity score: (upper bound inclusive, points).
OPPORTUNITY_TIERS = [(350, 100), (450, 80), (550, 60), (650, 40)]
OPPORTUNITY_ELSE = 20


def opportunity_score(minimo_por_g: Column, gold_purity: Column, gem_group: Column,
                      defect_status: Column) -> Column:
    base = F.when(minimo_por_g.isNull(), F.lit(0))
    for bound, pts in OPPORTUNITY_TIERS:
        base = base.when(minimo_por_g <= bound, F.lit(pts))
    base = base.otherwise(F.lit(OPPORTUNITY_ELSE))
    return (base
            + F.when(gold_purity.isin(*HIGH_PURITY), 25).otherwise(0)
            + F.when(gem_group != "sem gemas", 10).otherwise(0)
            - F.when(defect_status == "com defeito", 10).otherwise(0)).cast("int")


def clean_gold_flag(descricao: Column) -> Column:
    """1 when the text names gold and is neither a watch nor base metal, else 0."""
    u = upper(F.coalesce(descricao, F.lit("")))
    bad = (u.contains("RELÓGIO") | u.contains("RELOGIO") | u.contains("METAL NÃO NOBRE")
           | u.contains("METAL NAO NOBRE"))
    return F.when(u.contains("OURO") & ~bad, 1).otherwise(0).cast("int")
