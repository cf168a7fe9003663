"""The warehouse tables: bids (``lances``), historical lots, current lots and
the current opportunities view.

``Warehouse`` wraps one data folder.  Only the small tables with a row per file
are stored on the way; lots and bids stay plans, so a question reads and
shuffles just the columns it needs.  Lots are classified where they are read,
before any join, and their descriptions travel only to results that show them.  Joins are plain
equi-joins: adaptive execution turns a side into a broadcast only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and keeps the
shuffle join otherwise.  Explicit broadcasts are used only for aggregates
whose size is bounded by a fixed label set.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.dates import find_date, first_non_empty
from lotwise.functions.ids import file_id
from lotwise.functions.numbers import br_money, ratio
from lotwise.functions.pricing import clean_gold_flag, opportunity_score
from lotwise.functions.rules import FEATURE_COLUMNS, UNKNOWN_LOT, with_lot_features
from lotwise.functions.text import blank_to_null, norm_join_key
from lotwise.operators import catalog as C
from lotwise.operators.medians import grouped_medians
from lotwise.sources import payloads as P
from lotwise.sources.sinks import pin
from lotwise.sources.tables import SCHEMAS, Tables

AS_OF_DEFAULT = _dt.date(2026, 2, 15)
DEFAULT_RATIO = 1.5

BIDS_COLUMNS = ["source_file", "page", "result_file_id", "auction_key", "auction_date", "uf",
                "cidade", "codigo_cidade", "cpf_cnpj_mascarado", "lote", "lance", "tarifa",
                "total", "catalog_pdf_path", "contrato", "descricao", "valor_minimo", "peso_g",
                "premium_vs_minimo", "ratio", "lance_por_g", "total_por_g"] + FEATURE_COLUMNS

HISTORICAL_COLUMNS = (["auction_key", "lote", "contrato", "pdf_path", "position", "descricao",
                       "valor_minimo", "peso_g", "catalog_date", "catalog_ts", "uf", "cidade"]
                      + FEATURE_COLUMNS
                      + ["lance", "total", "premium_vs_minimo", "total_por_g",
                         "cpf_cnpj_mascarado", "auction_date", "sold", "auction_has_results",
                         "sale_status"])

CURRENT_COLUMNS = (["pdf_path", "position", "file_id", "lote", "contrato", "descricao",
                    "valor_minimo", "peso_g", "listed", "listing_id", "listing_valor", "uf",
                    "cidade", "codigo_cidade", "data_inicio_norm", "data_fim_norm",
                    "minimo_por_g"] + FEATURE_COLUMNS)

OPPORTUNITY_COLUMNS = ["pdf_path", "position", "lote", "contrato", "descricao", "uf", "cidade",
                       "valor_minimo", "peso_g", "minimo_por_g", "data_fim_norm", "material",
                       "item_type", "gold_purity", "expected_material_ratio",
                       "expected_type_ratio", "expected_purity_ratio", "expected_ratio",
                       "expected_bid", "clean_gold_flag", "opportunity_score"]

# Details of a lot and the field of its listing that holds each.
LISTING_DETAILS = {
    "listing_id": "id", "listing_leilao": "coLeilao", "listing_descricao": "deContrato",
    "listing_centralizadora": "noCentralizadora", "listing_local_retirada": "deLocalEndereco",
    "listing_data_divulgacao": "dataDivulgacao", "listing_data_resultado": "dataResultado",
    "listing_data_lance": "dataDeLance", "listing_edital_file_id": "edital",
    "listing_catalogo_file_id": "catalogo",
}
# Names under which a listing's record may give its place.
PLACE_FIELDS = {"uf": ("uf", "siglaUf"), "cidade": ("cidade", "nome_cidade", "nomeCidade", "nome"),
                "codigo_cidade": ("codigo_cidade", "codigoCidade", "codigo")}

START_ALIASES = ["dataInicio", "dataInicioLance", "inicioLance"]
END_ALIASES = ["dataFim", "dataFimLance", "fimLance"]


def listing_start(df=None):
    return find_date(first_non_empty(*[F.col(c) for c in START_ALIASES]))


def listing_end(df=None):
    return find_date(first_non_empty(*[F.col(c) for c in END_ALIASES]))


# Labels whose past sale ratios set the expected bid, and the column of each one's median.
EXPECTED_RATIOS = {"material": "expected_material_ratio", "item_type": "expected_type_ratio",
                   "gold_purity": "expected_purity_ratio"}


def label_medians(bids: DataFrame, keys=()) -> DataFrame:
    """Exact median sale ratio per ``keys`` and label of material, item type and purity."""
    stacked = bids.select(*keys, "ratio", F.inline(F.array(*[
        F.struct(F.lit(dim).alias("dim"), F.col(dim).alias("label")) for dim in EXPECTED_RATIOS])))
    return grouped_medians(stacked, [*keys, "dim", "label"], {"median_ratio": F.col("ratio")},
                           few_groups=True)


def with_expected_ratio(lots: DataFrame, medians: DataFrame, keys=()) -> DataFrame:
    """Add each lot's three expected ratios and their mean; labels without sales count as 1.5."""
    for dim, name in EXPECTED_RATIOS.items():
        ratios = medians.where(F.col("dim") == dim).select(
            *keys, F.col("label").alias(dim), F.col("median_ratio").alias(name))
        lots = (lots.join(F.broadcast(ratios), [*keys, dim], "left")
                .withColumn(name, F.coalesce(name, F.lit(DEFAULT_RATIO))))
    by_material, by_type, by_purity = (F.col(c) for c in EXPECTED_RATIOS.values())
    return lots.withColumn("expected_ratio", (by_material + by_type + by_purity) / 3.0)


def classified_lots(catalog_rows: DataFrame) -> DataFrame:
    """Typed lots with their file id and features."""
    return with_lot_features(C.conform_catalog(catalog_rows))


def typed_bids(bid_rows: DataFrame) -> DataFrame:
    """Typed bids with the id of their results file."""
    return C.conform_bids(bid_rows).withColumn("result_file_id", file_id(F.col("source_file")))


class FrameTables:
    """Raw tables supplied as DataFrames; a missing one is an empty typed table."""

    def __init__(self, spark: SparkSession, frames: dict):
        self.spark = spark
        self.frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        df = self.frames.get(name)
        if df is None:
            df = self.spark.createDataFrame([], SCHEMAS[name])
        return df


class Warehouse:
    """Lazily built tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, tables=None):
        self.spark = spark
        self.t = tables if tables is not None else Tables(spark, data_dir)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Warehouse":
        """A warehouse over given DataFrames; tables not given are empty."""
        return cls(spark, tables=FrameTables(spark, frames))

    # --- shared inputs -------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return C.conform_catalog(self.t.catalog_rows)

    @cached_property
    def decoded(self) -> DataFrame:
        return C.decode_file_ids(C.document_paths(self.t.catalog_rows, self.t.bid_rows))

    @cached_property
    def auction_files(self) -> DataFrame:
        return P.auction_files_source(self.t.result_payloads)

    @cached_property
    def result_files(self) -> DataFrame:
        return pin(C.result_file_map(self.t.download_log, self.auction_files))

    @cached_property
    def file_keys(self) -> DataFrame:
        """Per file id: auction key, key source, auction date and publication time."""
        return pin(C.auction_keys(self.decoded, self.result_files))

    @cached_property
    def auction_keys(self) -> DataFrame:
        return self.file_keys.select(*C.AUCTION_KEY_COLUMNS)

    @cached_property
    def classified_catalog(self) -> DataFrame:
        """Typed and classified lots.  A caller that reads them often may put a stored copy here."""
        return classified_lots(self.t.catalog_rows)

    @cached_property
    def latest_catalog(self) -> DataFrame:
        return C.latest_catalog_version(self.catalog, self.file_keys)

    @cached_property
    def listing_items(self) -> DataFrame:
        return P.listing_items(self.t.listing_payloads)

    # --- bids ----------------------------------------------------------------
    @cached_property
    def bids(self) -> DataFrame:
        """Typed bids with the id of their results file."""
        return typed_bids(self.t.bid_rows)

    @cached_property
    def keyed_bids(self) -> DataFrame:
        """Bids with the key and date of their auction."""
        keys = self.file_keys.select(F.col("file_id").alias("result_file_id"), "auction_key",
                                     "auction_date")
        return self.bids.join(keys, "result_file_id", "left")

    @cached_property
    def bids_table(self) -> DataFrame:
        place = self.result_files.select(F.col("file_id").alias("result_file_id"), "uf", "cidade",
                                         "codigo_cidade")
        lot = (C.latest_catalog_version(self.classified_catalog, self.file_keys, FEATURE_COLUMNS)
               .select("auction_key", "lote", F.col("pdf_path").alias("catalog_pdf_path"), "contrato",
                       "descricao", "valor_minimo", "peso_g", *FEATURE_COLUMNS))
        j = (self.keyed_bids.join(place, "result_file_id", "left")
             .join(lot, ["auction_key", "lote"], "left"))
        premium = ratio(F.col("lance"), F.col("valor_minimo")) - 1
        j = j.withColumns({
            "premium_vs_minimo": premium,
            "ratio": 1 + premium,
            "lance_por_g": ratio(F.col("lance"), F.col("peso_g")),
            "total_por_g": ratio(F.col("total"), F.col("peso_g")),
            **{c: F.coalesce(F.col(c), F.lit(label)) for c, label in UNKNOWN_LOT.items()},
        })
        return j.select(*BIDS_COLUMNS)

    @cached_property
    def auctions_with_results(self) -> DataFrame:
        return C.auctions_with_results(self.keyed_bids, self.result_files)

    # --- historical lots -----------------------------------------------------
    def historical_lots_from(self, bids_table: DataFrame) -> DataFrame:
        hist = self.classified_catalog.where(F.col("catalog_set") == "historico")
        keyed = (C.latest_catalog_version(hist, self.file_keys, FEATURE_COLUMNS)
                 .withColumn("file_id", file_id(F.col("pdf_path"))))
        fk = self.file_keys.select("file_id", "auction_key", "file_ts", "auction_date")
        loose = (hist.join(fk, "file_id", "left")
                 .where(F.col("auction_key").isNull() | F.col("lote").isNull())
                 .select("auction_key", "lote", "pdf_path", "position", "contrato", "descricao",
                         "valor_minimo", "peso_g", "file_id",
                         F.col("file_ts").alias("catalog_ts"), *FEATURE_COLUMNS)
                 .dropDuplicates(["pdf_path", "position"]))
        rows = keyed.select("auction_key", "lote", "pdf_path", "position", "contrato",
                            "descricao", "valor_minimo", "peso_g", "file_id",
                            "catalog_ts", *FEATURE_COLUMNS).unionByName(loose)
        dates = self.file_keys.select("file_id", F.col("auction_date").alias("catalog_date"))
        place = self.result_files.select("file_id", "uf", "cidade")
        rows = rows.join(dates, "file_id", "left").join(place, "file_id", "left")
        sale = (bids_table.where(F.col("auction_key").isNotNull())
                .select("auction_key", "lote", "lance", "total", "premium_vs_minimo",
                        "total_por_g", "cpf_cnpj_mascarado", "auction_date",
                        F.lit(True).alias("_sold")))
        with_results = self.auctions_with_results.select(
            "auction_key", F.lit(True).alias("auction_has_results"))
        j = (rows.join(sale, ["auction_key", "lote"], "left")
             .join(with_results, "auction_key", "left"))
        sold = F.coalesce(F.col("_sold"), F.lit(False))
        has = F.coalesce(F.col("auction_has_results"), F.lit(False))
        return j.select(
            *[c for c in HISTORICAL_COLUMNS if c not in ("sold", "auction_has_results", "sale_status")],
            sold.alias("sold"), has.alias("auction_has_results"),
            F.when(sold, "vendido").when(has, "nao vendido").otherwise("sem resultado coletado")
            .alias("sale_status"))

    @cached_property
    def historical_lots(self) -> DataFrame:
        return self.historical_lots_from(self.bids_table)

    # --- current lots --------------------------------------------------------
    @cached_property
    def current_lots(self) -> DataFrame:
        return self.current_lots_with(self.listing_items, {})

    def current_lots_with(self, listing_items: DataFrame, more: dict[str, Column]) -> DataFrame:
        """Current lots with ``more`` columns of the listing that each lot matched, null without one."""
        cur = self.classified_catalog.where(F.col("catalog_set") == "vitrine")
        items = listing_items.withColumns({
            "_lk": norm_join_key(F.col("numeroDolote")), "_ck": norm_join_key(F.col("nuContrato")),
        }).where(F.col("_lk").isNotNull() & F.col("_ck").isNotNull())
        lcols = {
            "listing_id": F.col("id"), "listing_valor_raw": F.col("valor"),
            "l_uf": F.col("source_uf"), "l_codigo": F.col("source_codigo_cidade"),
            "l_inicio": listing_start(), "l_fim": listing_end(), **more,
        }
        first_listing = (items.groupBy("_lk", "_ck")
                         .agg(F.min_by(F.struct(*[c.alias(n) for n, c in lcols.items()]),
                                       F.struct("path", "page", "position")).alias("l"))
                         .select("_lk", "_ck", "l"))
        fm = self.t.lot_file_map.where(F.col("file_id").isNotNull())
        fm_pick = (fm.groupBy("file_id").agg(F.min_by(
            F.struct("uf", "cidade", "codigo_cidade", "data_inicio", "data_fim"),
            F.struct(F.col("data_inicio").isNull(), F.col("lote").isNull(), "lote",
                     F.col("contrato").isNull(), "contrato", "uf", "cidade", "codigo_cidade",
                     "data_fim", "tipo", "path")).alias("m")))
        cities = self.t.cities.select(F.col("codigo").alias("_code"), F.col("nome").alias("_nome"))
        j = (cur.withColumns({"_lk": norm_join_key(F.col("lote")),
                              "_ck": norm_join_key(F.col("contrato"))})
             .join(first_listing, ["_lk", "_ck"], "left")
             .join(fm_pick, "file_id", "left")
             .join(cities, F.col("l.l_codigo") == F.col("_code"), "left"))
        listed = F.col("l").isNotNull()
        j = j.select(
            "pdf_path", "position", "file_id", "lote", "contrato", "descricao", "valor_minimo",
            "peso_g", listed.alias("listed"), F.col("l.listing_id").alias("listing_id"),
            br_money(F.col("l.listing_valor_raw")).alias("listing_valor"),
            F.coalesce("l.l_uf", "m.uf").alias("uf"),
            F.coalesce("_nome", "m.cidade").alias("cidade"),
            F.coalesce("l.l_codigo", "m.codigo_cidade").alias("codigo_cidade"),
            F.coalesce("l.l_inicio", find_date(F.col("m.data_inicio"))).alias("data_inicio_norm"),
            F.coalesce("l.l_fim", find_date(F.col("m.data_fim"))).alias("data_fim_norm"),
            ratio(F.col("valor_minimo"), F.col("peso_g")).alias("minimo_por_g"), *FEATURE_COLUMNS,
            *[F.col(f"l.{name}").alias(name) for name in more],
        )
        return j.select(*CURRENT_COLUMNS, *more)

    def current_lot_details(self, links: dict[str, Column]) -> DataFrame:
        """Each current lot with its listing's details, ``links`` (columns over a listing) and place.

        A place is the first one given by the listing's record, else that of the lot.
        """
        fields = tuple(f for names in PLACE_FIELDS.values() for f in names)
        places = {f"_{place}": F.coalesce(*[blank_to_null(F.col(f)) for f in names])
                  for place, names in PLACE_FIELDS.items()}
        details = {name: F.col(field) for name, field in LISTING_DETAILS.items() if name != "listing_id"}
        lots = self.current_lots_with(P.listing_items(self.t.listing_payloads, fields), {**details, **links, **places})
        lots = lots.withColumns({p: F.coalesce(F.col(f"_{p}"), blank_to_null(F.col(p))) for p in PLACE_FIELDS})
        parts = [F.coalesce(c, F.lit("")) for c in ("uf", "cidade", "lote", "contrato")]
        return lots.select("pdf_path", "position", "lote", "contrato", *PLACE_FIELDS, *LISTING_DETAILS, *links,
                           F.format_string("%s %s lote %s contrato %s", *parts).alias("lookup_text"))

    # --- opportunities -------------------------------------------------------
    @staticmethod
    def open_lots(current_lots: DataFrame, as_of=AS_OF_DEFAULT) -> DataFrame:
        return current_lots.where(F.col("data_fim_norm") >= F.lit(as_of))

    @staticmethod
    def expected_ratio_table(bids_table: DataFrame) -> DataFrame:
        """Exact median sale ratio per material, item type and purity label.

        One row per (dimension, label): bounded by the label sets, so safe to
        broadcast, and kept, because three joins read it.
        """
        return label_medians(bids_table).persist()

    def current_opportunities_from(self, current_lots: DataFrame, bids_table: DataFrame,
                                   as_of=AS_OF_DEFAULT) -> DataFrame:
        j = with_expected_ratio(self.open_lots(current_lots, as_of), self.expected_ratio_table(bids_table))
        return j.withColumns({
            "expected_bid": F.col("valor_minimo") * F.col("expected_ratio"),
            "clean_gold_flag": clean_gold_flag(F.col("descricao")),
            "opportunity_score": opportunity_score(F.col("minimo_por_g"), F.col("gold_purity"),
                                                   F.col("gem_group"), F.col("defect_status")),
        })

    def opportunities_wide(self, as_of=AS_OF_DEFAULT) -> DataFrame:
        """Open lots with every current-lot column plus expectations and scores."""
        return self.current_opportunities_from(self.current_lots, self.bids_table, as_of)

    def current_opportunities(self, as_of=AS_OF_DEFAULT) -> DataFrame:
        return self.opportunities_wide(as_of).select(*OPPORTUNITY_COLUMNS)
