"""Whole auctions: what is on offer, how past ones went, and whether their bids can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.numbers import ratio
from lotwise.functions.text import blank_to_null
from lotwise.operators.medians import grouped_medians

#: A bid line read twice, from the same page of the same document.
BID_COPY = ["source_file", "page", "cpf_cnpj_mascarado", "lote", "lance"]
FEE_SHARE = 0.06
#: Amounts are rounded to cents; sums of two may be off by one more.
CENTS = 0.015


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def newest_lots(lots: DataFrame, file_keys: DataFrame, latest_catalog: DataFrame) -> DataFrame:
    """``lots`` without those that a later catalog version of their auction lists again, each once."""
    keys = file_keys.select("file_id", "auction_key")
    newest = latest_catalog.select("auction_key", "lote", F.struct("pdf_path", "position").alias("_newest"))
    return (lots.dropDuplicates(["pdf_path", "position"]).join(keys, "file_id", "left")
            .join(newest, ["auction_key", "lote"], "left")
            .where(F.col("_newest").isNull() | (F.col("_newest") == F.struct("pdf_path", "position"))))


def auction_agenda(lots: DataFrame, periods: DataFrame, cities: DataFrame, as_of) -> DataFrame:
    """Auctions that are open on ``as_of`` or start later, by city and first day.

    An auction is known from its announced period, from its lots, or both.  It lasts until
    the latest end date that either gives.
    """
    auction = ["codigo_cidade", "data_inicio"]
    offered = grouped_medians(
        lots.withColumn("data_inicio", F.col("data_inicio_norm")).dropna(subset=auction), auction,
        {"median_min_per_g": F.col("minimo_por_g")},
        [F.max("data_fim_norm").alias("_lots_end"), F.count("*").alias("lots"),
         F.count_if("listed").alias("listed_lots"), F.sum("valor_minimo").alias("reserve_total"),
         (F.sum("peso_g") / 1000).alias("weight_kg")])
    announced = periods.dropna(subset=auction).groupBy(*auction).agg(
        F.max("data_fim").alias("_announced_end"), F.lit(True).alias("announced"))
    place = cities.select(F.col("codigo").alias("codigo_cidade"), "uf", F.col("nome").alias("cidade"))
    return (announced.join(offered, auction, "full")
            .withColumn("data_fim", F.greatest("_lots_end", "_announced_end"))
            .where(F.col("data_fim") >= F.lit(as_of))
            .join(place, "codigo_cidade", "left")
            .fillna(False, ["announced"]).fillna(0, ["lots", "listed_lots", "reserve_total", "weight_kg"])
            .select(*auction, "data_fim", "uf", "cidade",
                    F.when(F.col("data_inicio") <= F.lit(as_of), "open").otherwise("upcoming").alias("state"),
                    "announced", "lots", "listed_lots", "reserve_total", "weight_kg", "median_min_per_g"))


def auction_outcomes(lots: DataFrame, bids: DataFrame, with_results: DataFrame) -> DataFrame:
    """Lots offered and sold, money bid and competition of each past auction.

    ``lots`` are historical lots, which repeat for each bid on them; ``with_results`` tells
    where an auction's results are known from.  Without results no sale rate is given, as
    lots then only look unsold.
    """
    offered = (lots.where("auction_key is not null").groupBy("auction_key", "lote", "pdf_path", "position")
               .agg(F.max("sold").alias("sold"), F.max("valor_minimo").alias("valor_minimo"),
                    F.min("catalog_date").alias("catalog_date"))
               .groupBy("auction_key")
               .agg(F.count("lote").alias("lots"), F.count_if(F.col("sold") & F.col("lote").isNotNull()).alias("sold_lots"),
                    _total(F.col("valor_minimo")).alias("reserve_total"), F.min("catalog_date").alias("_catalog_date")))
    bids = bids.where("auction_key is not null").dropDuplicates(BID_COPY)
    won = grouped_medians(bids, ["auction_key"], {"median_ratio": F.col("ratio")},
                          [F.count("*").alias("bids"), _total(F.col("lance")).alias("lance_total"),
                           F.min("auction_date").alias("_auction_date")])
    buyers = (bids.where("cpf_cnpj_mascarado is not null").groupBy("auction_key", "cpf_cnpj_mascarado")
              .agg(_total(F.col("lance")).alias("_spent"))
              .groupBy("auction_key").agg(F.count("*").alias("buyers"), F.max("_spent").alias("_top")))
    known = with_results.select("auction_key", F.col("source").alias("results"))
    return (offered.join(won, "auction_key", "full").join(buyers, "auction_key", "left")
            .join(known, "auction_key", "left").fillna("none", ["results"])
            .fillna(0, ["lots", "sold_lots", "reserve_total", "bids", "lance_total", "buyers"])
            .select("auction_key", F.least("_catalog_date", "_auction_date").alias("first_date"), "results",
                    "lots", "sold_lots",
                    F.when(F.col("results") != "none", ratio(F.col("sold_lots"), F.col("lots"))).alias("sale_rate"),
                    "reserve_total", "bids", "lance_total", "median_ratio", "buyers",
                    ratio(F.col("_top"), F.col("lance_total")).alias("top_buyer_share")))


def check_bids(bids: DataFrame) -> DataFrame:
    """``bids`` with ``failed_checks``, the names of the checks that each row fails.

    - ``unreadable``: no bid or no fee; ``total``: not their sum; ``fee``: not 6 % of the bid.
    - ``below_reserve``: less than the lot's reserve; ``no_catalog``: no such lot; ``no_buyer``.
    - ``conflict``: the lot's auction has another winner or price for it.
    - ``repeat``: a further copy of a line.  The copy with the fewest other failures is the
      one that stays.

    A missing value fails no comparison, except that it conflicts with a known one.
    """
    outcome = F.struct("cpf_cnpj_mascarado", "lance")
    disputed = (bids.where("auction_key is not null").groupBy("auction_key", "lote")
                .agg((~F.min(outcome).eqNullSafe(F.max(outcome))).alias("_disputed")).where("_disputed")
                .select(F.col("auction_key").alias("_auction"), F.col("lote").alias("_lot"), "_disputed"))
    lance, fee = F.col("lance"), F.col("tarifa")
    checks = {
        "unreadable": lance.isNull() | fee.isNull(),
        "total": F.abs(F.col("total") - (lance + fee)) > CENTS,
        "fee": F.abs(fee - FEE_SHARE * lance) > CENTS,
        "below_reserve": lance < F.col("valor_minimo"),
        "no_catalog": F.col("catalog_pdf_path").isNull(),
        "no_buyer": blank_to_null(F.col("cpf_cnpj_mascarado")).isNull(),
        "conflict": F.col("_disputed"),
    }
    failed = F.filter(F.array(*[F.when(c, name) for name, c in checks.items()]), lambda c: c.isNotNull())
    copies = Window.partitionBy(*BID_COPY).orderBy(F.size("failed_checks"))
    return (bids.join(disputed, (F.col("auction_key") == F.col("_auction")) & F.col("lote").eqNullSafe(F.col("_lot")), "left")
            .withColumn("failed_checks", failed).withColumn("_copy", F.row_number().over(copies))
            .withColumn("failed_checks", F.when(F.col("_copy") > 1, F.array_append("failed_checks", F.lit("repeat")))
                        .otherwise(F.col("failed_checks")))
            .select(*bids.columns, "failed_checks"))
