"""Every market view of a warehouse from a few passes over its tables.

The views group the same bids, or the same lots on offer, by one label each:
material, purity, state, price band and so on.  Here each row is counted under
all its labels at once, and under none for the totals, so one aggregation
serves all views.  Rows combine before they are shuffled, and a table is read
twice however many views there are (exact medians take two passes).  Distinct
buyers, auctions and lots are counted in a pass of their own, which carries
nothing but their keys.

``lotwise.operators.analytics`` computes single views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.numbers import ratio
from lotwise.functions.rules import PRICE_BANDS, WEIGHT_BANDS, premium_band
from lotwise.operators import analytics as A
from lotwise.operators.medians import grouped_medians
from lotwise.sources.sinks import pin

#: The label kind under which all rows of a table count.
ALL = "all"
LABELS = {"material": "material", "type": "item_type", "purity": "gold_purity"}
BANDS = {"price_band": PRICE_BANDS, "weight_band": WEIGHT_BANDS}


def _under(labels: dict[str, Column]) -> Column:
    """One row (dim, label) for each label of a row, and one for the total."""
    return F.inline(F.array(*[F.struct(F.lit(dim).alias("dim"), label.cast("string").alias("label"))
                              for dim, label in {**labels, ALL: F.lit(None)}.items()]))


def _of_all(column: str) -> Column:
    """The number of different values in the whole table; for columns of few values."""
    return F.size(F.collect_set(F.when(F.col("dim") == ALL, F.col(column)))).cast("long")


def bid_statistics(bids: DataFrame) -> DataFrame:
    """Counts, means, totals and medians of the bids under each label."""
    labels = {**{c: F.col(c) for c in [*LABELS.values(), *BANDS]}, "gem_bucket": A.gem_bucket(),
              "premium_band": premium_band(F.col("premium_vs_minimo")), "uf": F.coalesce("uf", F.lit("NA"))}
    rows = bids.select("ratio", "premium_vs_minimo", "total_por_g", "lance", "valor_minimo", "peso_g",
                       F.col("uf").alias("state"), "cidade", _under(labels))
    return grouped_medians(rows, ["dim", "label"], {
        "median_ratio": F.col("ratio"), "median_total_per_g": F.col("total_por_g"),
        "median_premium": F.col("premium_vs_minimo"),
        "median_min_per_g": ratio(F.col("valor_minimo"), F.col("peso_g")),
    }, [F.count("*").alias("lots"), F.avg("ratio").alias("avg_ratio"), F.avg("premium_vs_minimo").alias("avg_premium"),
        F.sum("lance").alias("lance_total"), _of_all("state").alias("states"), _of_all("cidade").alias("cities"),
        *A.markup_wins()], few_groups=True)


def bid_distincts(bids: DataFrame) -> DataFrame:
    """Different buyers, auctions and lots in each state and in all."""
    def key(kind: str, first: str, second: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(first).alias("first"), second.cast("string").alias("second"))

    keys = F.array(key("buyers", "cpf_cnpj_mascarado", F.lit("")), key("auctions", "auction_key", F.lit("")),
                   key("sold_lots", "auction_key", F.col("lote")))
    rows = (bids.select(_under({"uf": F.coalesce("uf", F.lit("NA"))}), keys.alias("keys"))
            .select("dim", "label", F.inline("keys")).where("first is not null and second is not null"))
    return rows.distinct().groupBy("dim", "label").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("buyers", "auctions", "sold_lots")])


def offer_statistics(current: DataFrame) -> DataFrame:
    """Counts, values and weights of the lots on offer under each label."""
    rows = current.select("valor_minimo", "peso_g", "minimo_por_g", "data_inicio_norm", "data_fim_norm", "uf", "cidade",
                          _under({c: F.col(c) for c in LABELS.values()}))
    return grouped_medians(rows, ["dim", "label"], {"median_min_per_g": F.col("minimo_por_g")}, [
        F.count("*").alias("lots"), F.sum("valor_minimo").alias("offer_value"),
        (F.sum("peso_g") / 1000.0).alias("weight_kg"), _of_all("uf").alias("states"), _of_all("cidade").alias("cities"),
        F.min("data_inicio_norm").alias("min_date"), F.max("data_fim_norm").alias("max_date")], few_groups=True)


def history_statistics(history: DataFrame) -> DataFrame:
    """Number and dates of the lots ever offered under each price and weight band."""
    return (history.select(A.history_date().alias("date"), _under({c: F.col(c) for c in BANDS}))
            .groupBy("dim", "label").agg(F.count("*").alias("lots"), F.min("date").alias("min_date"),
                                         F.max("date").alias("max_date")))


def _total(statistics: DataFrame, **columns: str) -> DataFrame:
    """The row of all rows, with ``columns`` as new name = old name; a row too if there were none."""
    one = statistics.sparkSession.range(1).select(F.lit(ALL).alias("dim"))
    return one.join(statistics, "dim", "left").select(*[F.col(old).alias(new) for new, old in columns.items()])


def market_views(bids: DataFrame, current: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
    """The market views by name, over stored tables of bids, lots on offer and lots ever offered."""
    b, d, c, h = (pin(t) for t in (bid_statistics(bids), bid_distincts(bids), offer_statistics(current),
                                   history_statistics(history)))

    def by(statistics: DataFrame, dim: str) -> DataFrame:
        return statistics.where(F.col("dim") == dim).withColumnRenamed("label", dim)

    summary = _total(b, winning_rows="lots", lance_total="lance_total", avg_ratio="avg_ratio",
                     median_premium="median_premium", median_total_per_g="median_total_per_g",
                     historical_states="states", historical_cities="cities")
    for part in (
            _total(d, buyer_count="buyers", auction_count="auctions"),
            _total(c, lots_in_vitrine="lots", current_offer_value="offer_value", current_weight_kg="weight_kg",
                   current_median_min_per_g="median_min_per_g", active_states="states", active_cities="cities",
                   min_current_date="min_date", max_current_date="max_date"),
            _total(h, historical_catalog_lots="lots", min_history_date="min_date", max_history_date="max_date")):
        summary = summary.crossJoin(part)
    summary = summary.fillna(0, ["winning_rows", "historical_states", "historical_cities", "buyer_count", "auction_count",
                                 "lots_in_vitrine", "active_states", "active_cities", "historical_catalog_lots"])
    same = {"current_lots": "lots_in_vitrine", "arrematacoes": "winning_rows", "compradores": "buyer_count",
            "leiloes": "auction_count", "historical_lance_total": "lance_total"}
    wins = _total(b, total_result_lots="lots", **{w: w for w in b.columns if w.startswith("_w")}).fillna(0)
    views = {
        "market_summary": summary.fillna(0.0, ["current_offer_value", "lance_total"]).select(*A.MARKET_SUMMARY_COLUMNS),
        "universe": summary.withColumns({new: F.col(old) for new, old in same.items()}).select(*A.UNIVERSE_COLUMNS),
        "premium_bands": by(b, "premium_band").select("premium_band", "lots", "lance_total", "median_total_per_g"),
        "strategy_backtest": A.win_rates(wins),
        "gem_value": by(b, "gem_bucket").select("gem_bucket", "lots", "median_min_per_g", "median_total_per_g",
                                                "avg_ratio"),
        "geography": by(b, "uf").drop("lots").join(by(d, "uf").drop("dim"), "uf", "left").select(
            "uf", F.coalesce("sold_lots", F.lit(0)).alias("lots"), "lance_total", "median_total_per_g", "avg_ratio",
            F.coalesce("buyers", F.lit(0)).alias("buyers")),
    }
    for name, dim in LABELS.items():
        views[f"premium_by_{name}"] = by(b, dim).where(F.col("lots") >= A.MIN_GROUP_BIDS).select(
            dim, "lots", "avg_ratio", "median_ratio", "avg_premium", "median_total_per_g")
        views[f"current_value_by_{name}"] = by(c, dim).select(
            dim, "lots", "offer_value", "median_min_per_g", "weight_kg")
    for band, bands in BANDS.items():
        views[band.replace("band", "sweet_spot")] = A.sweet_spot(
            by(h, band).select(band, F.col("lots").alias("catalog_lots")),
            by(b, band).withColumnRenamed("lots", "sold_lots"), band, bands)
    return views
