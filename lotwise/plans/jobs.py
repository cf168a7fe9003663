"""Runnable jobs: each takes a Spark session and the folder of raw tables and
returns its result as a DataFrame.  Jobs that build a stored table write it
under the shared output folder (see ``lotwise.sources.sinks``) and return the
table as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions import rules as R
from lotwise.functions.ids import decode_columns
from lotwise.functions.formatting import brl, count_n, ratio_x
from lotwise.functions.numbers import br_money
from lotwise.functions.pricing import PRICING_COLUMNS, PricingParams
from lotwise.functions.text import blank_to_null, compact, fold, norm_join_key, trim_ws
from lotwise.operators import analytics as A
from lotwise.operators import auctions as AU
from lotwise.operators import catalog as C
from lotwise.operators import documents as D
from lotwise.operators import files as FL
from lotwise.operators import reconcile as RC
from lotwise.operators import search as S
from lotwise.operators import trends as TR
from lotwise.operators.market_views import market_views
from lotwise.plans import catalog_reports as CR
from lotwise.plans.warehouse import (AS_OF_DEFAULT, OPPORTUNITY_COLUMNS, Warehouse, label_medians,
                                     with_expected_ratio)
from lotwise.sources import dimensions as DM
from lotwise.sources import folders as FO
from lotwise.sources import payloads as P
from lotwise.sources import saved_store as ST
from lotwise.sources.sinks import export_csv, pin, table_location, write_report, write_table
from lotwise.sources.tables import Tables, read_csv_first

HOT_BUYER_EXAMPLE = "118.XXX.XXX-07"


# --- documents ---------------------------------------------------------------
def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pages joined in order, with page and failure counts."""
    return D.assemble_documents(Tables(spark, data_dir).doc_pages)


def extract_catalog_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots cut from catalog text: lot, contract, reserve, weight and description."""
    return D.extract_catalog_lots(Tables(spark, data_dir).doc_pages)


def extract_bid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning-bid lines with the buyer header in force."""
    return D.extract_bid_results(Tables(spark, data_dir).doc_pages)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.classify_documents(Tables(spark, data_dir).doc_pages)


def document_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory per document; also writes the count of documents per type."""
    inv = D.document_inventory(Tables(spark, data_dir).doc_pages)
    write_table(D.documents_per_type(inv), "documents_per_type")
    return inv


def catalog_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document extraction report; writes the extracted lots with file id and type."""
    pages = Tables(spark, data_dir).doc_pages
    lots = D.extract_catalog_lots(pages)
    report = D.catalog_batch(pages, lots)
    tagged = lots.join(report.select(F.col("path").alias("source_file"), "file_id", "detected_type"),
                       "source_file", "left").withColumn("path", F.col("source_file"))
    write_table(tagged, "catalog_batch_lots")
    return report


def parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots and bids per document; raises when either side is empty overall."""
    pages = Tables(spark, data_dir).doc_pages
    lots = D.extract_catalog_lots(pages)
    bids = D.extract_bid_results(pages)
    # One row per document, kept because the check reads it first.
    summary = D.parse_summary(pages, lots, bids).persist()
    totals = summary.agg(F.sum("catalog_rows").alias("c"), F.sum("bid_rows").alias("b")).first()
    if not totals["c"] or not totals["b"]:
        raise ValueError(f"extraction produced {totals['c'] or 0} lots and {totals['b'] or 0} bids")
    return summary


def analyze_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced, scored and ranked catalog lots; writes the summary and one table per segment."""
    t = Tables(spark, data_dir)
    lots = D.extract_catalog_lots(t.doc_pages)
    analyzed = write_table(CR.analyze_catalog(lots), "analyze_catalog/all_ranked")
    tables = {"summary": CR.analyze_catalog_summary(analyzed)}
    for seg in CR.SEGMENTS:
        tables[seg] = analyzed.where(F.col("segment") == seg)
    write_report(tables, "analyze_catalog")
    return analyzed


def catalog_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    lots = D.extract_catalog_lots(t.doc_pages)
    return RC.catalog_with_results(lots, D.extract_bid_results(t.doc_pages))


def analyze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids keyed to the newest catalog version; writes lots, bids, summaries and buyers."""
    pages = Tables(spark, data_dir).doc_pages
    lots = write_table(D.extract_catalog_lots(pages), "analyze_results/lots")
    bids = write_table(D.extract_bid_results(pages), "analyze_results/bids")
    write_table(D.parse_summary(pages, lots, bids), "analyze_results/parse_summary")
    merged = write_table(RC.analyze_results(lots, bids), "analyze_results/merged")
    write_table(A.buyer_summary(merged), "analyze_results/buyers")
    return merged


# --- per-description rules -------------------------------------------------------
def _descriptions(spark, data_dir):
    return (Tables(spark, data_dir).catalog_rows
            .select(F.coalesce(F.col("descricao"), F.lit("")).alias("descricao")).distinct())


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _descriptions(spark, data_dir).withColumn("_u", R.upper_text(F.col("descricao")))
    flags = R.keyword_flags(F.col("_u"))
    return d.select("descricao", *[c.alias(n) for n, c in flags.items()])


def lot_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _descriptions(spark, data_dir)
    return d.select("descricao", R.lot_kind(R.upper_text(F.col("descricao"))).alias("tipo_lote"))


def fineness(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _descriptions(spark, data_dir)
    return d.select("descricao", R.fineness(R.upper_text(F.col("descricao"))).alias("teor_detectado"))


def _folded_rule(spark, data_dir, name, rule):
    from lotwise.functions.text import fold_upper
    d = _descriptions(spark, data_dir).withColumn("_f", fold_upper(F.col("descricao")))
    return d.select("descricao", rule(F.col("_f")).alias(name))


def material(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded_rule(spark, data_dir, "material", R.material)


def gold_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded_rule(spark, data_dir, "gold_purity", R.gold_purity)


def item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded_rule(spark, data_dir, "item_type", R.item_type)


def gem_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded_rule(spark, data_dir, "gem_group", R.gem_group)


def defect_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folded_rule(spark, data_dir, "defect_status", R.defect_status)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Tables(spark, data_dir).catalog_rows.select("descricao").distinct()
    return d.select("descricao", fold(F.col("descricao")).alias("folded"),
                    compact(F.col("descricao")).alias("compact"))


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    v = C.conform_catalog(Tables(spark, data_dir).catalog_rows).select("valor_minimo").distinct()
    return v.select("valor_minimo", R.price_band(F.col("valor_minimo")).alias("price_band"),
                    R.price_band_order(F.col("valor_minimo")).alias("band_order"))


def weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    v = C.conform_catalog(Tables(spark, data_dir).catalog_rows).select("peso_g").distinct()
    return v.select("peso_g", R.weight_band(F.col("peso_g")).alias("weight_band"),
                    R.weight_band_order(F.col("peso_g")).alias("band_order"))


def lot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = C.conform_catalog(Tables(spark, data_dir).catalog_rows)
    return R.with_lot_features(cat).select("pdf_path", "position", "lote", *R.FEATURE_COLUMNS)


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conform_catalog(Tables(spark, data_dir).catalog_rows)


def pricing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = C.conform_catalog(Tables(spark, data_dir).catalog_rows)
    return CR.with_pricing(cat).select("pdf_path", "position", "lote", "teor_detectado", *PRICING_COLUMNS)


def basic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = C.conform_catalog(Tables(spark, data_dir).catalog_rows)
    return CR.with_pricing(cat).select("pdf_path", "position", "lote", "score_basico")


# DuckDB statement of buyer_kind over the raw bid_rows table.
BUYER_KIND_SQL = """
SELECT DISTINCT cpf_cnpj_mascarado,
       CASE WHEN contains(cpf_cnpj_mascarado, '/') THEN 'CNPJ' ELSE 'CPF' END AS buyer_kind
FROM bid_rows WHERE cpf_cnpj_mascarado IS NOT NULL
"""


def buyer_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    b = (Tables(spark, data_dir).bid_rows.select("cpf_cnpj_mascarado")
         .where(F.col("cpf_cnpj_mascarado").isNotNull()).distinct())
    return b.select("cpf_cnpj_mascarado",
                    F.when(F.col("cpf_cnpj_mascarado").contains("/"), "CNPJ").otherwise("CPF")
                    .alias("buyer_kind"))


# --- listings --------------------------------------------------------------------
def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat listing records; writes the count of unreadable bodies per path."""
    t = Tables(spark, data_dir)
    write_table(P.unreadable_bodies(t.listing_payloads), "listing_unreadable_bodies")
    return P.listing_items(t.listing_payloads)


def parse_br_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    items = P.listing_items(Tables(spark, data_dir).listing_payloads)
    return items.select("path", "page", "position", "valor", br_money(F.col("valor")).alias("valor_num"))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from lotwise.plans.warehouse import listing_end, listing_start
    items = P.listing_items(Tables(spark, data_dir).listing_payloads)
    return items.select("path", "page", "position", listing_start().alias("data_inicio"),
                        listing_end().alias("data_fim")).withColumn(
        "display_inicio", F.date_format("data_inicio", "dd-MM-yyyy"))


def normalize_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    items = P.listing_items(t.listing_payloads)
    raw = (items.select(F.col("numeroDolote").alias("raw"))
           .union(items.select(F.col("nuContrato").alias("raw")))
           .union(t.catalog_rows.select(F.col("lote").alias("raw")))
           .union(t.catalog_rows.select(F.col("contrato").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", norm_join_key(F.col("raw")).alias("norm_key"))


# Base addresses for links; callers pass their own.
IMAGE_BASE = "https://img.example"
PDF_BASE = "https://doc.example/"
SEARCH_URL = "https://list.example/search"
IMAGE_FIELDS = [("urlImagemCapa", "url_imagem_capa"), ("urlImagemFrente", "url_imagem_frente"),
                ("urlImagemFrenteP", "url_imagem_frente_p"), ("urlImagemVerso", "url_imagem_verso"),
                ("urlImagemVersoP", "url_imagem_verso_p")]


def link_columns(image_base: str = IMAGE_BASE, pdf_base: str = PDF_BASE,
                 search_url: str = SEARCH_URL) -> dict[str, Column]:
    """Addresses of a listing's images, notice, catalog and search page, by column name."""
    def image(col):
        v = trim_ws(F.col(col))
        return (F.when(v.isNull() | (v == ""), F.lit(None).cast("string"))
                .when(v.startswith("http://") | v.startswith("https://"), v)
                .when(v.startswith("/"), F.concat(F.lit(image_base), v)).otherwise(v))

    def doc(col):
        return F.when(blank_to_null(F.col(col)).isNotNull(),
                      F.concat(F.lit(pdf_base), F.col(col), F.lit(".pdf")))

    return {**{name: image(field) for field, name in IMAGE_FIELDS},
            "edital_url": doc("edital"), "catalogo_url": doc("catalogo"),
            "search_url": F.when(blank_to_null(F.col("id")).isNotNull(), F.lit(search_url))}


def asset_links_of(items: DataFrame, image_base: str = IMAGE_BASE, pdf_base: str = PDF_BASE,
                   search_url: str = SEARCH_URL) -> DataFrame:
    lookup = F.concat(F.coalesce("sgUf", F.lit("")), F.lit(" lote "), F.coalesce("numeroDolote", F.lit("")),
                      F.lit(" contrato "), F.coalesce("nuContrato", F.lit("")))
    links = link_columns(image_base, pdf_base, search_url)
    return items.select("path", "page", "position", *[c.alias(name) for name, c in links.items()],
                        lookup.alias("lookup_text"))


def asset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return asset_links_of(P.listing_items(Tables(spark, data_dir).listing_payloads))


def current_lot_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lots with the branch, pick-up address, dates, links and place of their listing."""
    return Warehouse(spark, data_dir).current_lot_details(link_columns())


def stacked_listings(spark: SparkSession, data_dir: str, csv_paths: list[str]) -> DataFrame:
    """The first CSV listing that exists in ``csv_paths``, stacked with the JSON snapshots."""
    return P.stacked_listings(read_csv_first(spark, csv_paths, P.SAVED_LISTING_SCHEMA),
                              P.listing_items(Tables(spark, data_dir).listing_payloads))


def catalog_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return RC.catalog_with_listing(w.catalog.where(F.col("catalog_set") == "vitrine"), w.listing_items)


def catalog_only_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return RC.catalog_only_lots(w.catalog.where(F.col("catalog_set") == "vitrine"), w.listing_items)


def discover_join_column(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return RC.discover_join_column(w.catalog.where(F.col("catalog_set") == "vitrine"), w.listing_items)


def _priced_listing(spark, data_dir):
    w = Warehouse(spark, data_dir)
    joined = RC.catalog_with_listing(w.catalog.where(F.col("catalog_set") == "vitrine"), w.listing_items)
    return CR.with_pricing(joined)


def text_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = catalog_with_listing(spark, data_dir)
    return S.text_screen(rows).select("pdf_path", "position", "lote", "descricao", "numeroDolote",
                                      "visivel_na_vitrine")


def attribute_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.attribute_screen(_priced_listing(spark, data_dir), S.AttributeScreen())
    return rows.select("pdf_path", "position", "lote", "valor_minimo", "peso_g", "score_basico",
                       "spread_objetivo_vs_spot", "visivel_na_vitrine")


def rank_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.attribute_screen(_priced_listing(spark, data_dir), S.AttributeScreen())
    return S.rank_opportunities(rows, "score").select(
        "rank", "pdf_path", "position", "lote", "score_basico", "spread_objetivo_vs_spot",
        "custo_objetivo_por_g_fino")


# --- file ids, keys and results metadata ------------------------------------------
def decode_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.decode_file_ids(C.document_paths(t.catalog_rows, t.bid_rows))


def auction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).auction_keys


def auction_files_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.auction_files_source(Tables(spark, data_dir).result_payloads)


def json_file_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.json_file_refs(Tables(spark, data_dir).result_payloads)


def result_file_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per results file; writes table result_files."""
    return write_table(Warehouse(spark, data_dir).result_files, "result_files")


def latest_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).latest_catalog


def auctions_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).auctions_with_results


# --- warehouse tables ------------------------------------------------------------
def bids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning-bid table; writes table lances."""
    return write_table(Warehouse(spark, data_dir).bids_table, "lances")


def historical_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every past lot with its sale outcome; writes table historical_lots."""
    w = Warehouse(spark, data_dir)
    bids = write_table(w.bids_table, "lances")
    return write_table(w.historical_lots_from(bids), "historical_lots")


def current_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active lots enriched from listings and the file map; writes current_lots and its coverage."""
    lots = write_table(Warehouse(spark, data_dir).current_lots, "current_lots")
    write_table(A.metadata_coverage(lots), "metadata_coverage")
    return lots


def current_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open lots on 2026-02-15 with expected bid and opportunity score."""
    return Warehouse(spark, data_dir).current_opportunities(AS_OF_DEFAULT)


def format_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    o = Warehouse(spark, data_dir).current_opportunities(AS_OF_DEFAULT)
    return o.select("pdf_path", "lote", "contrato",
                    brl(F.col("valor_minimo"), 2).alias("valor_minimo_brl"),
                    brl(F.col("expected_bid"), 0).alias("expected_bid_brl"),
                    ratio_x(F.col("expected_ratio"), 2).alias("expected_ratio_x"),
                    count_n(F.col("opportunity_score")).alias("opportunity_score_n"))


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.metadata_coverage(Warehouse(spark, data_dir).current_lots)


# --- buyers and market views ---------------------------------------------------------
def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.buyer_summary(Warehouse(spark, data_dir).bids_table)


def buyer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer table; writes table buyers."""
    return write_table(A.buyer_profiles(Warehouse(spark, data_dir).bids_table), "buyers")


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.buyer_concentration(A.buyer_profiles(Warehouse(spark, data_dir).bids_table))


def top_buyer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_buyer_share(buyer_concentration(spark, data_dir))


def buyer_detail(spark: SparkSession, data_dir: str, buyer: str = HOT_BUYER_EXAMPLE) -> DataFrame:
    return S.buyer_detail(Warehouse(spark, data_dir).bids_table, buyer)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.market_summary(w.current_lots, w.bids_table, w.historical_lots)


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.universe(w.current_lots, w.bids_table, w.historical_lots)


def premium_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.premium_bands(Warehouse(spark, data_dir).bids_table)


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.strategy_backtest(Warehouse(spark, data_dir).bids_table)


def premium_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.premium_by(Warehouse(spark, data_dir).bids_table, "material")


def premium_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.premium_by(Warehouse(spark, data_dir).bids_table, "item_type")


def premium_by_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.premium_by(Warehouse(spark, data_dir).bids_table, "gold_purity")


def approx_premium_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_premium_by(Warehouse(spark, data_dir).bids_table, "material")


def approx_market_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.approx_market_medians(w.current_lots, w.bids_table)


def price_sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.price_sweet_spot(w.historical_lots, w.bids_table)


def weight_sweet_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.weight_sweet_spot(w.historical_lots, w.bids_table)


def gem_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.gem_value(Warehouse(spark, data_dir).bids_table)


def geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.geography(Warehouse(spark, data_dir).bids_table)


def current_value_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.current_value_by(Warehouse(spark, data_dir).current_lots, "material")


def current_value_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.current_value_by(Warehouse(spark, data_dir).current_lots, "item_type")


def current_value_by_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.current_value_by(Warehouse(spark, data_dir).current_lots, "gold_purity")


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.history_coverage(Warehouse(spark, data_dir).historical_lots)


def band_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.band_histograms(Warehouse(spark, data_dir).current_lots)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return A.facet_values(w.open_lots(w.current_lots))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    b = w.bids_table
    return A.leaderboards(A.premium_by(b, "material"), A.premium_by(b, "item_type"), A.geography(b),
                          A.current_value_by(w.current_lots, "item_type"), A.buyer_profiles(b))


def search_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_current(Warehouse(spark, data_dir).opportunities_wide(AS_OF_DEFAULT))


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_history(Warehouse(spark, data_dir).historical_lots)


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    pages = t.doc_pages
    lots = D.extract_catalog_lots(pages)
    bids = D.extract_bid_results(pages)
    merged = RC.analyze_results(lots, bids)
    files = P.auction_files_source(t.result_payloads)
    log = t.download_log
    one = lots.agg(F.count("*").alias("catalog_rows_extracted"))
    one = one.crossJoin(bids.agg(F.count("*").alias("bid_rows_extracted"),
                                 F.count_distinct("cpf_cnpj_mascarado").alias("buyers")))
    one = one.crossJoin(merged.agg(F.count("source_file_catalogo").alias("bids_matched")))
    one = one.crossJoin(files.agg(F.count("*").alias("result_files_listed")))
    one = one.crossJoin(log.agg(
        F.count_distinct("file_id").alias("files_logged"),
        F.count_distinct(F.when(F.col("download_ok"), F.col("file_id"))).alias("files_stored")))
    return one.select("catalog_rows_extracted", "bid_rows_extracted", "bids_matched", "buyers",
                      "result_files_listed", "files_logged", "files_stored")


# --- prices through time ----------------------------------------------------------------
def reserve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published reserve price of each lot, with its period and change."""
    w = Warehouse(spark, data_dir)
    return TR.reserve_history(w.catalog, w.file_keys)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots that appeared, went or changed price between listing snapshots of a city."""
    w = Warehouse(spark, data_dir)
    return TR.listing_changes(w.listing_items, P.readable_snapshots(w.t.listing_payloads))


def expected_bid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the expected bid per month, had it been forecast from earlier months only."""
    bids = Warehouse(spark, data_dir).bids_table
    medians = label_medians(TR.toward_later_months(bids), ["month"]).persist()
    tested = TR.with_month(bids).where("month is not null and lance > 0 and valor_minimo > 0")
    forecast = F.col("valor_minimo") * F.col("expected_ratio")
    return TR.forecast_errors(with_expected_ratio(tested, medians, ["month"]).withColumn("forecast", forecast))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past sales most like each open lot, and the bid they suggest."""
    w = Warehouse(spark, data_dir)
    return TR.comparable_sales(w.open_lots(w.current_lots), w.bids_table)


def buyer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top buyers by lots won and by premium paid."""
    return A.buyer_rankings(A.buyer_profiles(Warehouse(spark, data_dir).bids_table))


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prices rise: monthly medians with their change to the month and the year before."""
    bids = Warehouse(spark, data_dir).bids_table
    return TR.market_trends(pin(bids.select("auction_date", "uf", "gold_purity", "lance", "ratio", "lance_por_g")))


# --- auctions ------------------------------------------------------------------------
def auction_agenda(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT) -> DataFrame:
    """Open and coming auctions of each city and what they offer."""
    w = Warehouse(spark, data_dir)
    lots = pin(AU.newest_lots(w.current_lots.select(
        "pdf_path", "position", "file_id", "lote", "codigo_cidade", "data_inicio_norm", "data_fim_norm", "listed",
        "valor_minimo", "peso_g", "minimo_por_g"), w.file_keys, w.latest_catalog))
    return AU.auction_agenda(lots, DM.normalize_periods(w.t.periods), DM.city_table(w.t.cities), as_of)


def auction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each past auction went, and which ones still lack results."""
    w = Warehouse(spark, data_dir)
    bids = pin(w.bids_table.select("source_file", "page", "auction_key", "auction_date", "cpf_cnpj_mascarado", "lote",
                                   "lance", "total", "ratio", "premium_vs_minimo", "total_por_g"))
    return AU.auction_outcomes(w.historical_lots_from(bids), bids, w.auctions_with_results)


def audit_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check that a winning bid fails.

    Writes the sound bids as ``bids_checked``, the others as ``bids_quarantine`` and the
    failures of each check as ``bid_failures``.
    """
    checked = pin(AU.check_bids(Warehouse(spark, data_dir).bids_table))
    write_table(checked.where(F.size("failed_checks") == 0).drop("failed_checks"), "bids_checked")
    failed = write_table(checked.where(F.size("failed_checks") > 0), "bids_quarantine")
    failures = failed.select("source_file", "page", "auction_key", "lote", "cpf_cnpj_mascarado", "lance",
                             F.explode("failed_checks").alias("failed_check"))
    write_table(failures.groupBy("failed_check").agg(F.count("*").alias("bids")), "bid_failures")
    return failures


# --- dimensions and the document store ------------------------------------------------
# DuckDB statement of city_table (all states) over the raw cities table.
CITY_TABLE_SQL = """
SELECT codigo, nome, uf FROM (
  SELECT codigo, trim(nome) AS nome,
         CASE WHEN siglaUf IS NOT NULL AND trim(siglaUf) <> '' THEN siglaUf ELSE source_uf END AS uf,
         row_number() OVER (PARTITION BY codigo
                            ORDER BY siglaUf IS NULL, trim(nome)) AS rn
  FROM cities) WHERE rn = 1
"""


def city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.city_table(Tables(spark, data_dir).cities)


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return DM.normalize_periods(Tables(spark, data_dir).periods)


def lot_file_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.lot_file_refs(P.listing_items(Tables(spark, data_dir).listing_payloads))


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot-to-file map of listed lots; writes it, the unique file index and the pending list."""
    t = Tables(spark, data_dir)
    items = P.listing_items(t.listing_payloads)
    fmap = write_table(FL.extract_history(FL.lot_file_refs(items), items, t.stored_files),
                       "history_lot_file_map")
    write_table(FL.unique_files(fmap), "history_files")
    write_table(FL.pending_files(fmap, P.auction_files_source(t.result_payloads), t.stored_files),
                "history_pending_files")
    return fmap


# DuckDB statement of unique_files over the raw lot_file_map table.
UNIQUE_FILES_SQL = """
SELECT tipo, file_id, download_ok, path FROM (
  SELECT *, row_number() OVER (
    PARTITION BY file_id
    ORDER BY CASE tipo WHEN 'edital' THEN 1 WHEN 'catalogo' THEN 2
                       WHEN 'arquivo_publicado' THEN 9 ELSE 5 END,
             CASE WHEN download_ok THEN 0 WHEN NOT download_ok THEN 1 ELSE 2 END,
             path ASC NULLS LAST, tipo ASC NULLS LAST) AS rn
  FROM lot_file_map WHERE file_id IS NOT NULL) WHERE rn = 1
"""


def unique_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.unique_files(Tables(spark, data_dir).lot_file_map)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return FL.file_audit(t.lot_file_map, t.stored_files)


# DuckDB statement of city_download_status over the raw tables.
CITY_DOWNLOAD_STATUS_SQL = r"""
WITH named AS (
  SELECT regexp_extract(path, 'resultados_[A-Za-z]{2}_([^_/]+)_[0-9-]{10}_[0-9-]{10}\.json$', 1) AS city,
         right(path, 26) AS days, json_valid(body) AS good FROM result_payloads),
answers AS (
  SELECT city, count(*) AS answers, count(*) FILTER (good) AS good_answers,
         max(CASE WHEN good THEN days[12:21]::DATE END) AS fetched_to
  FROM (SELECT city, days, bool_or(good) AS good FROM named WHERE city <> '' GROUP BY ALL) GROUP BY city),
files AS (
  SELECT city, count(*) AS files, count(*) FILTER (stored) AS files_stored
  FROM (SELECT codigo_cidade AS city, file_id, bool_or(download_ok) AS stored FROM download_log
        WHERE codigo_cidade IS NOT NULL AND file_id IS NOT NULL GROUP BY ALL) GROUP BY city),
places AS (
  SELECT codigo AS city, trim(nome) AS nome,
         CASE WHEN trim(siglaUf) <> '' THEN siglaUf ELSE source_uf END AS uf FROM cities
  QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY siglaUf IS NULL, trim(nome)) = 1)
SELECT city AS codigo_cidade, nome, uf,
       CASE WHEN coalesce(answers, 0) = 0 THEN 'missing' WHEN good_answers = 0 THEN 'broken'
            WHEN good_answers < answers THEN 'partial' ELSE 'ok' END AS status,
       coalesce(answers, 0) AS answers, coalesce(good_answers, 0) AS good_answers,
       coalesce(files, 0) AS files, coalesce(files_stored, 0) AS files_stored, fetched_to
FROM places FULL JOIN answers USING (city) FULL JOIN files USING (city)
"""


def city_download_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the results of each city were fetched, and how many of their files are stored."""
    t = Tables(spark, data_dir)
    return FL.city_status(DM.city_table(t.cities), t.result_payloads, t.download_log)


def download_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each results download run fetched from every city; writes its files with their state too."""
    t = Tables(spark, data_dir)
    answers = FL.run_answers(t.result_payloads)
    files = write_table(FL.run_files(answers, t.download_log), "download_run_files")
    return write_table(FL.run_status(answers, files, DM.city_table(t.cities)), "download_run_status")


def snapshot_listing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flat listing records of a folder of saved snapshot files."""
    return P.listing_items(FO.listing_snapshots(spark, folder))


def saved_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Auction periods of each city in a folder of saved city lists and periods."""
    return DM.normalize_periods(FO.saved_periods(spark, folder, DM.city_table(FO.saved_cities(spark, folder))))


def load_saved_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """What each file of a store gave.

    Writes the lots, published files, periods and cities that the files hold as
    ``loaded/<table>``, and the files that hold nothing sound as ``loaded/quarantine``.
    """
    store = pin(ST.read_store(spark, folder, manifest))
    t = ST.stored_tables(store)
    for name, table in {"listing_items": P.listing_items(t["listing_payloads"]),
                        "auction_files": P.auction_files_source(t["result_payloads"]),
                        "periods": DM.normalize_periods(t["periods"]), "cities": DM.city_table(t["cities"]),
                        "quarantine": store.where("status <> 'ok'").drop("body")}.items():
        write_table(table, f"loaded/{name}")
    return ST.file_report(store)


def document_folder_audit(spark: SparkSession, data_dir: str, documents: str) -> DataFrame:
    """Whether each document that a listed lot refers to is a sound PDF below the folder ``documents``."""
    return FL.file_audit(Tables(spark, data_dir).lot_file_map, FO.stored_documents(spark, documents))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files still to download; written as the table a restarted download run resumes from."""
    t = Tables(spark, data_dir)
    pend = FL.pending_files(t.lot_file_map, P.auction_files_source(t.result_payloads), t.stored_files)
    return write_table(pend, "pending_files")


MERGE_COLUMNS = ["auction_key", "lote", "pdf_path", "valor_minimo", "catalog_ts", "sold",
                 "sale_status", "lance", "cpf_cnpj_mascarado"]
MERGE_BATCHES = 3


def historical_lots_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical lots kept up to date by merging the inputs in batches.

    The raw tables are split into batches by a hash of each row and merged out
    of order, one batch twice, into the stored table; the result equals a full
    rebuild over all rows.
    """
    import hashlib
    import os

    from lotwise.plans.incremental import MERGE_INPUTS, HistoricalLotsStore
    from lotwise.sources.sinks import output_dir

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    store = HistoricalLotsStore(spark, os.path.join(output_dir(spark), "merge", f"historical-{tag}"))
    t = Tables(spark, data_dir)
    split = {}
    for name in MERGE_INPUTS:
        df = getattr(t, name)
        split[name] = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns), F.lit(MERGE_BATCHES)))
    for b in [2, 0, 1, 0]:
        store.merge(f"b{b}", {n: df.where(F.col("_b") == b).drop("_b") for n, df in split.items()})
    return store.table().select(*MERGE_COLUMNS)


def opportunity_report(spark: SparkSession, data_dir: str, include=(), mode: str = "any",
                       exclude=(), screen: S.AttributeScreen | None = None, order: str = "score",
                       limit: int | None = None) -> DataFrame:
    """Priced active lots joined to listings, screened and ranked, as a three-table report.

    Writes ``summary`` (catalog, visible, catalog-only and filtered counts, the
    coin, bar and 0.986 segment counts and the parameters), ``filtered`` (the
    screened, ranked lots) and ``all_ranked`` (every lot ranked); returns ``filtered``.
    """
    params = PricingParams()
    priced = _priced_listing(spark, data_dir)
    ranked_all = S.rank_opportunities(priced, order)
    screened = S.attribute_screen(S.text_screen(priced, include, mode, exclude),
                                  screen or S.AttributeScreen())
    filtered = S.rank_opportunities(screened, order, limit)
    tables = write_report({"all_ranked": ranked_all, "filtered": filtered}, "opportunity_report")
    f = tables["filtered"]
    # A lot may have several listings: each catalog row counts once.
    lots = priced.groupBy("pdf_path", "position", "lote", "contrato").agg(
        F.bool_or("visivel_na_vitrine").alias("visible"), F.first("tipo_lote").alias("tipo_lote"),
        F.first("teor_detectado").alias("teor_detectado"))
    settings = {k: F.lit(str(v)) for k, v in vars(screen or S.AttributeScreen()).items()
                if v is not None}
    summary = (lots.agg(
        F.count("*").alias("catalog_lots"),
        F.count_if("visible").alias("visible_lots"),
        F.count_if(~F.col("visible")).alias("catalog_only_lots"),
        F.count_if(F.col("tipo_lote") == "moeda").alias("coin_lots"),
        F.count_if(F.col("tipo_lote") == "barra").alias("bar_lots"),
        F.count_if(F.col("teor_detectado") == 0.986).alias("fine_986_lots"))
        .crossJoin(f.agg(F.count("*").alias("filtered_lots")))
        .withColumns({"spot_24k": F.lit(params.spot_24k), "fee_rate": F.lit(params.fee_rate),
                      "bid_markup": F.lit(params.bid_markup), "order": F.lit(order),
                      "limit": F.lit(limit).cast("int"),
                      "include": F.lit(", ".join(include)), "mode": F.lit(mode),
                      "exclude": F.lit(", ".join(exclude)),
                      "screen": F.to_json(F.struct(*(c.alias(k) for k, c in settings.items())))}))
    write_table(summary, "reports/opportunity_report/summary")
    return f


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse tables and every view, and return each one's row count.

    Tables: lances, historical_lots, current_lots, buyers, result_files, history_periods
    and history_files.  Views are computed from the written tables, written under
    ``views/`` and exported as CSV under ``exports/``.
    """
    w = Warehouse(spark, data_dir)
    # Three tables read the lots, so they are typed and classified once.
    w.classified_catalog = pin(w.classified_catalog)
    tables = {
        "result_files": write_table(w.result_files, "result_files"),
        "lances": write_table(w.bids_table, "lances"),
        "current_lots": write_table(w.current_lots, "current_lots"),
        "history_periods": write_table(DM.normalize_periods(w.t.periods), "history_periods"),
        "history_files": write_table(FL.unique_files(w.t.lot_file_map), "history_files"),
    }
    tables["historical_lots"] = write_table(w.historical_lots_from(tables["lances"]), "historical_lots")
    tables["buyers"] = write_table(A.buyer_profiles(tables["lances"]), "buyers")
    b, c, h = tables["lances"], tables["current_lots"], tables["historical_lots"]
    views = {
        **market_views(b, c, h), "buyer_concentration": A.buyer_concentration(tables["buyers"]),
        "current_opportunities": w.current_opportunities_from(c, b, AS_OF_DEFAULT)
        .select(*OPPORTUNITY_COLUMNS),
    }
    written = dict(tables)
    for name, df in views.items():
        written[name] = write_table(df, f"views/{name}")
        export_csv(written[name], table_location(spark, f"exports/{name}"))
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "name string, rows long")
