"""Typing, keying and deduplication of catalog and bid rows.

Auctions are identified from results metadata when it is available (branch,
auction number and start date), else from the document file id.  Catalogs
are republished, so lots are reduced to their newest version per
``(auction_key, lote)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.ids import decode_columns, file_id
from lotwise.functions.numbers import plain_double
from lotwise.functions.text import trim_ws, blank_to_null

CONFORMED_CATALOG = ["pdf_path", "catalog_set", "position", "file_id", "lote", "contrato",
                     "descricao", "valor_minimo", "peso_g"]


def conform_catalog(catalog_rows: DataFrame) -> DataFrame:
    """Declared types: numbers to doubles (malformed to null), keys kept as text."""
    return catalog_rows.select(
        "pdf_path", "catalog_set", "position",
        file_id(F.col("pdf_path")).alias("file_id"),
        "lote", "contrato", "descricao",
        plain_double(F.col("valor_minimo")).alias("valor_minimo"),
        plain_double(F.col("peso_g")).alias("peso_g"),
    )


def conform_bids(bid_rows: DataFrame) -> DataFrame:
    """Bid rows with numbers typed; a missing total is bid plus fee."""
    lance = plain_double(F.col("lance"))
    tarifa = plain_double(F.col("tarifa"))
    total = plain_double(F.col("total"))
    return bid_rows.select(
        "source_file", "page", "cpf_cnpj_mascarado", "lote",
        lance.alias("lance"), tarifa.alias("tarifa"),
        F.coalesce(total, lance + tarifa).alias("total"),
    )


def decode_file_ids(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """file_id, auction_prefix, file_ts and file_date of each path."""
    cols = decode_columns(F.col(path_col))
    return paths.select(F.col(path_col).alias("path"), *[c.alias(n) for n, c in cols.items()])


def document_paths(catalog_rows: DataFrame, bid_rows: DataFrame) -> DataFrame:
    """Distinct non-null document paths of catalogs and bids."""
    return (catalog_rows.select(F.col("pdf_path").alias("path"))
            .union(bid_rows.select(F.col("source_file").alias("path")))
            .where(F.col("path").isNotNull()).distinct())


def log_file_choice(download_log: DataFrame) -> DataFrame:
    """One download-log row per file id: success first, then known state, path, city."""
    fid = file_id(F.col("file_id"))
    log = download_log.withColumn("_fid", fid).where(F.col("_fid").isNotNull())
    # Ascending sort key: the smallest struct wins.
    key = F.struct(
        F.when(F.col("download_ok") == F.lit(True), 0).otherwise(1),
        F.when(F.col("uf").isNotNull(), 0).otherwise(1),
        F.when(F.col("path").isNotNull(), 0).otherwise(1), F.col("path"),
        F.when(F.col("cidade").isNotNull(), 0).otherwise(1), F.col("cidade"),
        F.col("codigo_cidade"), F.col("file_name"), F.col("data_inicio"), F.col("data_fim"))
    cols = ["uf", "cidade", "codigo_cidade", "file_name", "download_ok", "path",
            "data_inicio", "data_fim"]
    return (log.groupBy(F.col("_fid").alias("file_id"))
            .agg(F.min_by(F.struct(*cols), key).alias("r"))
            .select("file_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


RESULT_FILE_COLUMNS = ["file_id", "uf", "cidade", "codigo_cidade", "file_name", "download_ok",
                       "path", "data_inicio", "data_fim", "tipo_arquivo", "co_leilao",
                       "dt_inicio", "dt_fim", "codigo_centralizadora", "no_unidade",
                       "resultados_json_path"]


def result_file_map(download_log: DataFrame, auction_files: DataFrame) -> DataFrame:
    """Full outer join of the download log and the results metadata by file id."""
    log = log_file_choice(download_log).alias("l")
    meta = auction_files.alias("m")
    j = log.join(meta, F.col("l.file_id") == F.col("m.file_id"), "full")
    return j.select(
        F.coalesce("l.file_id", "m.file_id").alias("file_id"),
        F.coalesce("l.uf", "m.uf").alias("uf"),
        F.col("l.cidade").alias("cidade"),
        F.coalesce("l.codigo_cidade", "m.codigo_cidade").alias("codigo_cidade"),
        "l.file_name", "l.download_ok", "l.path", "l.data_inicio", "l.data_fim",
        "m.tipo_arquivo", "m.co_leilao", "m.dt_inicio", "m.dt_fim",
        "m.codigo_centralizadora", "m.no_unidade", "m.resultados_json_path",
    )


def metadata_auction_key(codigo_centralizadora, co_leilao, dt_inicio):
    """'branch|auction number|yyyy-MM-dd', or null without a number or a start date."""
    branch = F.coalesce(trim_ws(codigo_centralizadora), F.lit(""))
    return F.when(blank_to_null(co_leilao).isNotNull() & dt_inicio.isNotNull(),
                  F.concat_ws("|", branch, trim_ws(co_leilao), F.date_format(dt_inicio, "yyyy-MM-dd")))


def auction_keys(decoded: DataFrame, file_map: DataFrame) -> DataFrame:
    """Auction key and date of every file id: metadata first, else the file id prefix.

    Also carries the file's publication timestamp (``file_ts``), which the
    newest-version rules read.
    """
    ids = (decoded.where(F.col("file_id").isNotNull())
           .groupBy("file_id").agg(F.first("auction_prefix").alias("auction_prefix"),
                                   F.first("file_date").alias("file_date"),
                                   F.first("file_ts").alias("file_ts")))
    meta = file_map.select("file_id", "codigo_centralizadora", "co_leilao", "dt_inicio")
    j = ids.join(meta, "file_id", "left")
    mkey = metadata_auction_key(F.col("codigo_centralizadora"), F.col("co_leilao"), F.col("dt_inicio"))
    return j.select(
        "file_id",
        F.coalesce(mkey, F.col("auction_prefix")).alias("auction_key"),
        F.when(mkey.isNotNull(), "metadata").otherwise("file_id").alias("key_source"),
        F.coalesce(F.col("dt_inicio"), F.col("file_date")).alias("auction_date"),
        "file_ts",
    )


AUCTION_KEY_COLUMNS = ["file_id", "auction_key", "key_source", "auction_date"]


LATEST_COLUMNS = ["auction_key", "lote", "pdf_path", "position", "catalog_set", "contrato",
                  "descricao", "valor_minimo", "peso_g", "catalog_ts"]


def latest_catalog_version(catalog: DataFrame, fkeys: DataFrame, extra=()) -> DataFrame:
    """Newest row per (auction_key, lote): latest file time (null oldest), then path, position.

    ``extra`` names further columns of ``catalog`` to keep.  A lot has a few
    versions at most, so its rows are ranked in place: columns that a caller
    does not read are never shuffled.
    """
    newest = Window.partitionBy("auction_key", "lote").orderBy(
        *[F.col(c).desc_nulls_last() for c in ("file_ts", "pdf_path", "position")])
    return (catalog.join(fkeys.select("file_id", "auction_key", "file_ts"), "file_id", "left")
            .where(F.col("auction_key").isNotNull() & F.col("lote").isNotNull())
            .withColumn("_version", F.row_number().over(newest)).where("_version = 1")
            .withColumnRenamed("file_ts", "catalog_ts").select(*LATEST_COLUMNS, *extra))


def auctions_with_results(bids: DataFrame, file_map: DataFrame) -> DataFrame:
    """Auctions with a winning bid or a published results file, and where that is known from."""
    from_bids = (bids.where(F.col("auction_key").isNotNull()).select("auction_key").distinct()
                 .withColumn("_b", F.lit(True)))
    t = F.lower(F.col("tipo_arquivo"))
    is_result = t.contains("resultado") | t.contains("cpf") | t.contains("cnpj")
    from_files = (file_map.where(is_result)
                  .select(metadata_auction_key(F.col("codigo_centralizadora"), F.col("co_leilao"),
                                               F.col("dt_inicio")).alias("auction_key"))
                  .where(F.col("auction_key").isNotNull()).distinct()
                  .withColumn("_f", F.lit(True)))
    j = from_bids.join(from_files, "auction_key", "full")
    return j.select("auction_key",
                    F.when(F.col("_b") & F.col("_f"), "both").when(F.col("_b"), "bids")
                    .otherwise("files").alias("source"))
