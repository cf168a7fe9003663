"""Market views over the bids (B), historical lots (H) and current lots (C).

Every view is a grouped aggregation that combines partially before its
shuffle (counts, sums, means); medians are exact and interpolated.  Groups are
label sets of bounded size (materials, bands, states), and the one-row
summaries are single global aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.formatting import percent
from lotwise.functions.numbers import ratio
from lotwise.functions.rules import PRICE_BANDS, WEIGHT_BANDS, band_order_of_label, premium_band
from lotwise.operators.medians import grouped_medians
from lotwise.operators.ranking import global_rank, top_k

BACKTEST_MARKUPS = [0.05, 0.10, 0.20, 0.50, 1.00]
MIN_GROUP_BIDS = 5
TOP_LABELS = 3
STATES_MAX_CHARS = 100


def _sum_or_zero(col):
    return F.coalesce(F.sum(col), F.lit(0.0))


def _agg(df: DataFrame, keys: list, aggs: list, medians: dict, few_groups: bool = True) -> DataFrame:
    """Aggregates and exact medians per ``keys``, which are labels unless ``few_groups`` is off."""
    return grouped_medians(df, keys, medians, aggs, few_groups)


def buyer_summary(bids: DataFrame) -> DataFrame:
    per = bids.groupBy("cpf_cnpj_mascarado").agg(
        F.count("lote").alias("lotes"),
        _sum_or_zero("lance").alias("lance_total"),
        _sum_or_zero("total").alias("total_com_tarifa"),
        F.avg("lance").alias("lance_medio"),
    )
    total = per.agg(F.sum("lance_total").alias("_all"))
    return (per.crossJoin(F.broadcast(total))
            .withColumn("share", ratio(F.col("lance_total"), F.col("_all"))).drop("_all"))


PROFILE_LABELS = {"item_type": "tipos", "material": "materiais", "gold_purity": "teores"}


def _top_labels(bids: DataFrame) -> DataFrame:
    """Each buyer's most frequent labels of each kind: count desc, label asc, first three."""
    stacked = bids.select("cpf_cnpj_mascarado", F.inline(F.array(*[
        F.struct(F.lit(out).alias("kind"), F.col(c).alias("label"))
        for c, out in PROFILE_LABELS.items()])))
    counts = (stacked.where(F.col("label").isNotNull())
              .groupBy("cpf_cnpj_mascarado", "kind", "label").agg(F.count("*").alias("n")))

    def top(kind):
        mine = F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("k"), F.col("label").alias("v")))
        return F.array_join(F.transform(F.slice(F.array_sort(F.collect_list(mine)), 1, TOP_LABELS),
                                        lambda e: e["v"]), ", ")

    return (counts.groupBy(F.col("cpf_cnpj_mascarado").alias("_k"))
            .agg(*[top(out).alias(out) for out in PROFILE_LABELS.values()]))


def buyer_profiles(bids: DataFrame) -> DataFrame:
    base = _agg(bids, ["cpf_cnpj_mascarado"], [
        F.count("lote").alias("lotes"),
        _sum_or_zero("lance").alias("lance_total"),
        _sum_or_zero("total").alias("total_com_tarifa"),
        F.avg("lance").alias("lance_medio"),
        F.avg("premium_vs_minimo").alias("premium_medio"),
        F.avg("ratio").alias("ratio_medio"),
        F.left(F.array_join(F.array_sort(F.collect_set("uf")), ", "), F.lit(STATES_MAX_CHARS))
        .alias("estados"),
        F.min("auction_date").alias("primeira_data"),
        F.max("auction_date").alias("ultima_data"),
    ], {"total_por_g_mediano": F.col("total_por_g")}, few_groups=False)
    labels = _top_labels(bids)
    # One row per buyer, kept because the total reads it again.
    base = base.join(labels, base["cpf_cnpj_mascarado"].eqNullSafe(labels["_k"]), "left").persist()
    total = base.agg(F.sum("lance_total").alias("_all"))
    share = F.when(F.col("_all") == 0, F.lit(0.0)).otherwise(
        ratio(F.col("lance_total"), F.col("_all")))
    return (base.crossJoin(F.broadcast(total)).withColumn("share", share).drop("_all")
            .select("cpf_cnpj_mascarado", "lotes", "lance_total", "total_com_tarifa", "lance_medio",
                    "premium_medio", "ratio_medio", "total_por_g_mediano", "estados", "tipos",
                    "materiais", "teores", "primeira_data", "ultima_data", "share"))


def buyer_concentration(profiles: DataFrame) -> DataFrame:
    """Buyers by money bid with the running share, ranked without a single-task window."""
    order = [F.col("lance_total").desc(), F.col("lotes").desc(),
             F.col("cpf_cnpj_mascarado").asc_nulls_last()]
    ranked = global_rank(profiles.select("cpf_cnpj_mascarado", "lotes", "lance_total", "share"),
                         order, "rank", running_sum="share", running_col="cumulative_share")
    return ranked.select("cpf_cnpj_mascarado", "rank", "lotes", "lance_total", "share",
                         "cumulative_share")


RANKED_MEASURES = ["lotes", "premium_medio", "ratio_medio"]


def buyer_rankings(profiles: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` first buyers by lots won, by mean premium and by mean sale ratio."""
    profiles = profiles.persist()  # one row per buyer, read once per measure
    boards = [top_k(profiles.select(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), "*"),
                    [F.col("value").desc_nulls_last(), F.col("cpf_cnpj_mascarado").asc_nulls_last()], n)
              for m in RANKED_MEASURES]
    return reduce(DataFrame.unionByName, boards).select(
        "measure", "rank", "cpf_cnpj_mascarado",
        F.when(F.col("cpf_cnpj_mascarado").contains("/"), "CNPJ").otherwise("CPF").alias("buyer_kind"),
        "value", percent(F.col("share")).alias("share_pct"), "lance_total", "tipos", "materiais",
        "teores", "estados")


def top_buyer_share(concentration: DataFrame) -> DataFrame:
    agg = concentration.agg(
        F.count("*").alias("_n"),
        F.sum(F.when(F.col("rank") <= 6, F.col("share"))).alias("top6_share"),
        F.max(F.when(F.col("rank") == 1, F.col("lotes"))).alias("top1_lots"),
        F.max(F.when(F.col("rank") == 2, F.col("lotes"))).alias("top2_lots"),
        F.max(F.when(F.col("rank") == 3, F.col("lotes"))).alias("top3_lots"),
    )
    return agg.where(F.col("_n") >= 3).drop("_n")


def history_date():
    return F.coalesce(F.col("auction_date"), F.col("catalog_date"))


MARKET_SUMMARY_COLUMNS = [
    "lots_in_vitrine", "winning_rows", "buyer_count", "auction_count", "current_offer_value",
    "lance_total", "current_median_min_per_g", "median_premium", "avg_ratio", "median_total_per_g",
    "active_states", "active_cities", "current_weight_kg", "min_history_date", "max_history_date",
    "min_current_date", "max_current_date"]
UNIVERSE_COLUMNS = [
    "historical_catalog_lots", "current_lots", "arrematacoes", "compradores", "leiloes",
    "historical_states", "historical_cities", "historical_lance_total", "current_offer_value",
    "current_weight_kg", "current_median_min_per_g", "min_history_date", "max_history_date",
    "min_current_date", "max_current_date"]


def market_summary(current: DataFrame, bids: DataFrame, history: DataFrame) -> DataFrame:
    c = _agg(current, [], [
        F.count("*").alias("lots_in_vitrine"),
        _sum_or_zero("valor_minimo").alias("current_offer_value"),
        F.count_distinct("uf").alias("active_states"),
        F.count_distinct("cidade").alias("active_cities"),
        (F.sum("peso_g") / 1000.0).alias("current_weight_kg"),
        F.min("data_inicio_norm").alias("min_current_date"),
        F.max("data_fim_norm").alias("max_current_date"),
    ], {"current_median_min_per_g": F.col("minimo_por_g")})
    b = _agg(bids, [], [
        F.count("*").alias("winning_rows"),
        F.count_distinct("cpf_cnpj_mascarado").alias("buyer_count"),
        F.count_distinct("auction_key").alias("auction_count"),
        _sum_or_zero("lance").alias("lance_total"),
        F.avg("ratio").alias("avg_ratio"),
    ], {"median_premium": F.col("premium_vs_minimo"), "median_total_per_g": F.col("total_por_g")})
    h = history.agg(F.min(history_date()).alias("min_history_date"),
                    F.max(history_date()).alias("max_history_date"))
    return c.crossJoin(b).crossJoin(h).select(*MARKET_SUMMARY_COLUMNS)


def universe(current: DataFrame, bids: DataFrame, history: DataFrame) -> DataFrame:
    h = history.agg(F.count("*").alias("historical_catalog_lots"),
                    F.min(history_date()).alias("min_history_date"),
                    F.max(history_date()).alias("max_history_date"))
    c = _agg(current, [], [
        F.count("*").alias("current_lots"),
        F.sum("valor_minimo").alias("current_offer_value"),
        (F.sum("peso_g") / 1000.0).alias("current_weight_kg"),
        F.min("data_inicio_norm").alias("min_current_date"),
        F.max("data_fim_norm").alias("max_current_date"),
    ], {"current_median_min_per_g": F.col("minimo_por_g")})
    b = bids.agg(
        F.count("*").alias("arrematacoes"),
        F.count_distinct("cpf_cnpj_mascarado").alias("compradores"),
        F.count_distinct("auction_key").alias("leiloes"),
        F.count_distinct("uf").alias("historical_states"),
        F.count_distinct("cidade").alias("historical_cities"),
        F.sum("lance").alias("historical_lance_total"),
    )
    return h.crossJoin(c).crossJoin(b).select(*UNIVERSE_COLUMNS)


def premium_bands(bids: DataFrame) -> DataFrame:
    banded = bids.withColumn("premium_band", premium_band(F.col("premium_vs_minimo")))
    return _agg(banded, ["premium_band"],
                [F.count("*").alias("lots"), F.sum("lance").alias("lance_total")],
                {"median_total_per_g": F.col("total_por_g")})


def strategy_backtest(bids: DataFrame, markups=BACKTEST_MARKUPS) -> DataFrame:
    """Bids a markup would have won, per markup, in one pass over the bids."""
    return win_rates(bids.agg(F.count("*").alias("total_result_lots"), *markup_wins(markups)), markups)


def markup_wins(markups=BACKTEST_MARKUPS) -> list:
    """Aggregates of bids: how many each markup would have won."""
    return [F.count_if(F.col("premium_vs_minimo") <= F.lit(m)).alias(f"_w{i}") for i, m in enumerate(markups)]


def win_rates(one: DataFrame, markups=BACKTEST_MARKUPS) -> DataFrame:
    """One row per markup from a single row of ``markup_wins`` and the number of all bids."""
    rows = F.array(*[F.struct(F.lit(m).cast("double").alias("bid_markup"),
                              F.col(f"_w{i}").alias("lots_that_would_win"))
                     for i, m in enumerate(markups)])
    return one.select(F.inline(rows), "total_result_lots").select(
        "bid_markup", "lots_that_would_win", "total_result_lots",
        ratio(F.col("lots_that_would_win").cast("double"), F.col("total_result_lots"))
        .alias("win_rate"))


def premium_by(bids: DataFrame, dim: str, min_rows: int = MIN_GROUP_BIDS) -> DataFrame:
    out = _agg(bids, [dim], [F.count("*").alias("lots"), F.avg("ratio").alias("avg_ratio"),
                             F.avg("premium_vs_minimo").alias("avg_premium")],
               {"median_ratio": F.col("ratio"), "median_total_per_g": F.col("total_por_g")})
    return (out.where(F.col("lots") >= min_rows)
            .select(dim, "lots", "avg_ratio", "median_ratio", "avg_premium", "median_total_per_g"))


def approx_premium_by(bids: DataFrame, dim: str, min_rows: int = MIN_GROUP_BIDS,
                      accuracy: int = 10000) -> DataFrame:
    """premium_by with medians from mergeable quantile sketches (rank error ≤ n/accuracy)."""
    return (bids.groupBy(dim).agg(
        F.count("*").alias("lots"), F.avg("ratio").alias("avg_ratio"),
        F.percentile_approx("ratio", 0.5, accuracy).alias("median_ratio"),
        F.avg("premium_vs_minimo").alias("avg_premium"),
        F.percentile_approx("total_por_g", 0.5, accuracy).alias("median_total_per_g"))
        .where(F.col("lots") >= min_rows))


def approx_market_medians(current: DataFrame, bids: DataFrame, accuracy: int = 10000,
                          rsd: float = 0.01) -> DataFrame:
    c = current.agg(F.percentile_approx("minimo_por_g", 0.5, accuracy)
                    .alias("current_median_min_per_g"))
    b = bids.agg(
        F.percentile_approx("premium_vs_minimo", 0.5, accuracy).alias("median_premium"),
        F.percentile_approx("total_por_g", 0.5, accuracy).alias("median_total_per_g"),
        F.approx_count_distinct("cpf_cnpj_mascarado", rsd).alias("buyer_count"),
        F.approx_count_distinct("auction_key", rsd).alias("auction_count"))
    return c.crossJoin(b)


def _sweet_spot(history: DataFrame, bids: DataFrame, band: str, bands) -> DataFrame:
    h = history.groupBy(band).agg(F.count("*").alias("catalog_lots"))
    b = _agg(bids, [band], [F.count("*").alias("sold_lots"), F.avg("ratio").alias("avg_ratio")],
             {"median_total_per_g": F.col("total_por_g")})
    return sweet_spot(h, b, band, bands)


def sweet_spot(h: DataFrame, b: DataFrame, band: str, bands) -> DataFrame:
    """Sale rate and prices per band, from counts of offered lots and statistics of sold ones."""
    j = h.join(b, h[band].eqNullSafe(b[band]), "left").select(
        h[band].alias(band), "catalog_lots", "sold_lots", "avg_ratio", "median_total_per_g")
    sold = F.coalesce(F.col("sold_lots"), F.lit(0)).cast("long")
    return j.select(band, band_order_of_label(F.col(band), bands).alias("band_order"),
                    "catalog_lots", sold.alias("sold_lots"),
                    ratio(sold.cast("double"), F.col("catalog_lots")).alias("sale_rate"),
                    "avg_ratio", "median_total_per_g")


def price_sweet_spot(history: DataFrame, bids: DataFrame) -> DataFrame:
    return _sweet_spot(history, bids, "price_band", PRICE_BANDS)


def weight_sweet_spot(history: DataFrame, bids: DataFrame) -> DataFrame:
    return _sweet_spot(history, bids, "weight_band", WEIGHT_BANDS)


def gem_bucket():
    return F.when(F.col("gem_group") == "sem gemas", "sem gemas").otherwise("com gemas")


def gem_value(bids: DataFrame) -> DataFrame:
    rows = bids.withColumn("gem_bucket", gem_bucket())
    out = _agg(rows, ["gem_bucket"], [F.count("*").alias("lots"), F.avg("ratio").alias("avg_ratio")],
               {"median_min_per_g": ratio(F.col("valor_minimo"), F.col("peso_g")),
                "median_total_per_g": F.col("total_por_g")})
    return out.select("gem_bucket", "lots", "median_min_per_g", "median_total_per_g", "avg_ratio")


def geography(bids: DataFrame) -> DataFrame:
    pair = F.when(F.col("auction_key").isNotNull() & F.col("lote").isNotNull(),
                  F.struct("auction_key", "lote"))
    rows = bids.withColumn("uf", F.coalesce(F.col("uf"), F.lit("NA")))
    out = _agg(rows, ["uf"], [
        F.count_distinct(pair).alias("lots"),
        F.sum("lance").alias("lance_total"),
        F.avg("ratio").alias("avg_ratio"),
        F.count_distinct("cpf_cnpj_mascarado").alias("buyers")],
        {"median_total_per_g": F.col("total_por_g")})
    return out.select("uf", "lots", "lance_total", "median_total_per_g", "avg_ratio", "buyers")


def current_value_by(current: DataFrame, dim: str) -> DataFrame:
    out = _agg(current, [dim], [
        F.count("*").alias("lots"), F.sum("valor_minimo").alias("offer_value"),
        (F.sum("peso_g") / 1000.0).alias("weight_kg")],
        {"median_min_per_g": F.col("minimo_por_g")})
    return out.select(dim, "lots", "offer_value", "median_min_per_g", "weight_kg")


def history_coverage(history: DataFrame) -> DataFrame:
    d = history_date()
    return history.agg(
        F.count("*").alias("rows"),
        F.count_distinct(d).alias("distinct_dates"),
        F.count_distinct("auction_key").alias("auctions"),
        F.count_distinct(F.when(F.col("auction_has_results"), F.col("auction_key")))
        .alias("auctions_with_results"),
        F.count_if(F.col("sold")).alias("sold_rows"),
        F.count_if(F.col("sale_status") == "nao vendido").alias("unsold_rows"),
        F.count_if(F.col("sale_status") == "sem resultado coletado").alias("unknown_rows"),
        F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def band_histograms(current: DataFrame) -> DataFrame:
    rows = F.array(F.struct(F.lit("price").alias("dimension"), F.col("price_band").alias("band")),
                   F.struct(F.lit("weight").alias("dimension"), F.col("weight_band").alias("band")))
    return (current.select(F.inline(rows)).groupBy("dimension", "band")
            .agg(F.count("*").alias("lots")))


FACETS = ["uf", "cidade", "item_type", "material", "gold_purity", "gem_group"]


def facet_values(open_lots: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
                      for f in FACETS])
    vals = (open_lots.select(F.inline(pairs))
            .where(F.col("value").isNotNull() & (F.trim(F.col("value")) != "")).distinct())
    # Code-point order: compare the UTF-8 bytes.
    w = Window.partitionBy("facet").orderBy(F.encode(F.col("value"), "UTF-8"))
    facets = vals.select("facet", "value", F.row_number().over(w).cast("int").alias("position"),
                         F.lit(None).cast("date").alias("date_value"))
    bounds = open_lots.agg(F.min("data_inicio_norm").alias("mn"), F.max("data_fim_norm").alias("mx"))
    b = bounds.select(F.inline(F.array(
        F.struct(F.lit("date_bounds").alias("facet"), F.lit("min").alias("value"),
                 F.lit(None).cast("int").alias("position"), F.col("mn").alias("date_value")),
        F.struct(F.lit("date_bounds").alias("facet"), F.lit("max").alias("value"),
                 F.lit(None).cast("int").alias("position"), F.col("mx").alias("date_value")))))
    return facets.unionByName(b)


def metadata_coverage(current: DataFrame) -> DataFrame:
    return current.agg(
        F.count("*").alias("total"),
        F.count("uf").alias("with_uf"),
        F.count("cidade").alias("with_cidade"),
        F.count("data_inicio_norm").alias("with_start"),
        F.count_if(F.col("uf").isNotNull() & F.col("cidade").isNotNull()
                   & F.col("data_inicio_norm").isNotNull()).alias("with_uf_city_date"),
        F.count("file_id").alias("with_file_id"))


LEADERBOARD_SIZES = {"material": 15, "item_type": 15, "uf": 15, "type_offer": 12, "buyer": 15}


def leaderboards(by_material: DataFrame, by_type: DataFrame, geo: DataFrame,
                 offer_by_type: DataFrame, profiles: DataFrame) -> DataFrame:
    boards = [
        ("material", by_material, "material", "avg_ratio"),
        ("item_type", by_type, "item_type", "avg_ratio"),
        ("uf", geo, "uf", "avg_ratio"),
        ("type_offer", offer_by_type, "item_type", "offer_value"),
        ("buyer", profiles, "cpf_cnpj_mascarado", "lance_total"),
    ]
    out = None
    for board, df, label, value in boards:
        part = top_k(df.select(F.col(label).cast("string").alias("label"),
                               F.col(value).cast("double").alias("value")),
                     [F.col("value").desc_nulls_last(), F.col("label").asc_nulls_last()],
                     LEADERBOARD_SIZES[board])
        part = part.select(F.lit(board).alias("board"), "rank", "label", "value")
        out = part if out is None else out.unionByName(part)
    return out
