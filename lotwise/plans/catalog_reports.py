"""Priced catalogs: pricing, scoring, listing visibility, screens and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.pricing import PRICING_COLUMNS, PricingParams, basic_score, pricing_columns
from lotwise.functions.rules import fineness, keyword_flags, lot_kind, upper_text
from lotwise.operators.ranking import global_rank


def with_pricing(df: DataFrame, params: PricingParams = PricingParams()) -> DataFrame:
    """Add teor_detectado, tipo_lote, the ten pricing columns and score_basico."""
    tmp = "__upper"
    df = df.withColumn(tmp, upper_text(F.col("descricao")))
    up = F.col(tmp)
    df = df.withColumns({"teor_detectado": fineness(up), "tipo_lote": lot_kind(up)})
    df = df.withColumns(pricing_columns(F.col("valor_minimo"), F.col("peso_g"),
                                        F.col("teor_detectado"), params))
    score = basic_score(F.col("spread_objetivo_vs_spot"), F.col("teor_detectado"),
                        F.col("tipo_lote"), keyword_flags(up))
    return df.withColumn("score_basico", score).drop(tmp)


SEGMENTS = ["moeda", "barra", "ouro_986"]


def analyze_catalog(lots: DataFrame, params: PricingParams = PricingParams()) -> DataFrame:
    """Every extracted lot priced, scored, segmented and ranked."""
    priced = with_pricing(lots, params)
    segment = (F.when(F.col("tipo_lote").isin("moeda", "barra"), F.col("tipo_lote"))
               .when(F.col("teor_detectado") == 0.986, "ouro_986"))
    priced = priced.withColumn("segment", segment)
    order = [F.col("score_basico").desc_nulls_last(), F.col("spread_objetivo_vs_spot").desc_nulls_last(),
             F.col("source_file").asc_nulls_last(), F.col("block_no").asc_nulls_last()]
    ranked = global_rank(priced.select(
        "source_file", "block_no", "lote", "tipo_lote", "teor_detectado", "spread_objetivo_vs_spot",
        "custo_objetivo_por_g_fino", "score_basico", "segment"), order)
    return ranked


def analyze_catalog_summary(analyzed: DataFrame, params: PricingParams = PricingParams()) -> DataFrame:
    return analyzed.agg(
        F.count("*").alias("lots"),
        F.count_if(F.col("segment") == "moeda").alias("coin_lots"),
        F.count_if(F.col("segment") == "barra").alias("bar_lots"),
        F.count_if(F.col("teor_detectado") == 0.986).alias("fine_986_lots"),
    ).withColumns({"spot_24k": F.lit(params.spot_24k), "fee_rate": F.lit(params.fee_rate),
                   "bid_markup": F.lit(params.bid_markup)})
