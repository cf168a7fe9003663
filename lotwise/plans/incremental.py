"""Merge batches of new inputs into the stored historical lot table.

Lots and bids belong to files, and files belong to auctions.  The store keeps
lot and bid rows, typed and classified once on arrival, partitioned by a hash
bucket of their file, which never changes, and what is known of each file (its paths, download log and mentions
in results metadata) in small tables with a few rows per file.  The key of a
file's auction follows from these, so late metadata can move a file to another
auction without moving its rows.

A batch affects the auctions of the files that it holds or mentions: those they
belong to now, and those they belonged to at earlier merges, which the store
remembers.  Only these auctions are rebuilt.  That reads the buckets of their
files and rewrites the buckets of their lots; all others stay untouched.  A
newer catalog version or a new bid therefore replaces rows instead of adding
them, and an older version arriving late loses to the newer one already stored.

Each batch's rows are stored under its id, so applying a batch again, after a
failure for example, rewrites the same rows and leaves the same table.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.ids import file_id
from lotwise.operators import catalog as C
from lotwise.plans.warehouse import Warehouse, classified_lots, typed_bids
from lotwise.sources import payloads as P
from lotwise.sources.sinks import pin
from lotwise.sources.tables import SCHEMAS
from lotwise.streaming.path_state import _exists

MERGE_INPUTS = ["catalog_rows", "bid_rows", "result_payloads", "download_log"]
#: Bucket of rows without a file id, and of lots without an auction.
NO_KEY = -1


class HistoricalLotsStore:
    """The stored historical lot table and the inputs merged into it.

    ``buckets`` is the number of parts that lots and inputs are spread over.  A
    store must always be opened with the number it was created with.
    """

    def __init__(self, spark: SparkSession, store_dir: str, buckets: int = 64):
        self.spark = spark
        self.store_dir = store_dir
        self.buckets = buckets

    def _dir(self, *parts) -> str:
        return os.path.join(self.store_dir, *parts)

    def bucket(self, key: Column) -> Column:
        hashed = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        return F.when(key.isNotNull(), hashed).otherwise(NO_KEY)

    def table(self) -> DataFrame | None:
        """The merged historical lots (placeholders removed)."""
        path = self._dir("historical_lots")
        if not _exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(~F.col("_placeholder")).drop("_placeholder", "_bucket")

    def merged_batches(self) -> DataFrame | None:
        path = self._dir("batches")
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def _add(self, batch_id: str, name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store a batch's rows of one kind; return these and the rows of all batches."""
        writer = rows.write.mode("overwrite")
        if "_bucket" in rows.columns:
            writer = (rows.hint("rebalance", F.col("_bucket")).write.mode("overwrite")
                      .option("partitionOverwriteMode", "static").partitionBy("_bucket"))
        writer.parquet(self._dir("inputs", name, f"batch={batch_id}"))
        mine, stored = (self.spark.read.schema(rows.schema).parquet(self._dir("inputs", name, *part))
                        .select(*rows.columns) for part in ((f"batch={batch_id}",), ()))
        return mine, stored

    def _file_auctions(self, file_keys: DataFrame, result_files: DataFrame) -> DataFrame:
        """(file_id, auction_key): the auction a file's rows belong to, and the one it is announced for."""
        announced = C.metadata_auction_key(F.col("codigo_centralizadora"), F.col("co_leilao"), F.col("dt_inicio"))
        return (file_keys.select("file_id", "auction_key")
                .union(result_files.select("file_id", announced))
                .where("file_id is not null and auction_key is not null").distinct())

    def _buckets_of(self, keys: DataFrame, name: str) -> list[int]:
        """Buckets that hold some of ``keys``; there are never more than ``self.buckets``."""
        return [r[0] for r in keys.select(self.bucket(F.col(name))).distinct().collect()]

    def merge(self, batch_id: str, frames: dict[str, DataFrame]) -> None:
        """Merge a batch: tables named as in ``MERGE_INPUTS``, of which any may be missing."""
        spark = self.spark
        given = {n: frames[n].select(*SCHEMAS[n].fieldNames()) if frames.get(n) is not None
                 else spark.createDataFrame([], SCHEMAS[n]) for n in MERGE_INPUTS}
        lots, all_lots = self._add(batch_id, "catalog_rows", classified_lots(given["catalog_rows"]).withColumn(
            "_bucket", self.bucket(F.col("file_id"))))
        bids, all_bids = self._add(batch_id, "bid_rows", typed_bids(given["bid_rows"]).withColumn(
            "_bucket", self.bucket(F.col("result_file_id"))))
        documents, all_documents = self._add(batch_id, "documents", C.decode_file_ids(C.document_paths(lots, bids)))
        published, all_published = self._add(batch_id, "published", P.published_files(given["result_payloads"]))
        log, all_log = self._add(batch_id, "download_log", given["download_log"])

        result_files = pin(C.result_file_map(all_log, P.first_mentions(all_published)))
        file_keys = pin(C.auction_keys(all_documents, result_files))
        touched = (documents.select("file_id").union(published.select("file_id"))
                   .union(log.select(file_id(F.col("file_id")))).distinct())
        belongs = pin(self._file_auctions(file_keys, result_files).join(touched, "file_id", "left_semi"))
        auctions = belongs.select("auction_key")
        past = self._dir("file_auctions")
        if _exists(spark, past):
            auctions = auctions.union(spark.read.schema(belongs.schema).parquet(past)
                                      .join(touched, "file_id", "left_semi").select("auction_key"))
        auctions = pin(auctions.distinct())
        without_file = not lots.where(F.col("_bucket") == NO_KEY).isEmpty()
        self._rebuild(auctions, without_file, all_lots, all_bids, file_keys, result_files)
        belongs.write.mode("overwrite").parquet(os.path.join(past, f"batch={batch_id}"))
        (spark.createDataFrame([(batch_id, _dt.datetime.now())], "batch_id string, merged_at timestamp")
         .write.mode("overwrite").parquet(self._dir("batches", f"batch={batch_id}")))

    def _rebuild(self, auctions: DataFrame, without_file: bool, lots: DataFrame, bids: DataFrame,
                 file_keys: DataFrame, result_files: DataFrame) -> None:
        """Replace the stored lots of ``auctions`` and, if asked, those without a file id."""
        files = pin(file_keys.join(auctions, "auction_key", "left_semi").select("file_id"))
        read = self._buckets_of(files, "file_id")

        def rows_of(table: DataFrame, file: str) -> DataFrame:
            return (table.where(F.col("_bucket").isin(read))
                    .join(files.withColumnRenamed("file_id", file), file, "left_semi").select(*table.columns))

        scope = rows_of(lots, "file_id")
        written = self._buckets_of(auctions, "auction_key")
        if without_file:
            scope = scope.union(lots.where(F.col("_bucket") == NO_KEY))
            written.append(NO_KEY)
        if not written:
            return
        part = Warehouse.from_frames(self.spark)
        part.classified_catalog = scope.drop("_bucket")
        part.bids = rows_of(bids, "result_file_id").drop("_bucket")
        part.result_files, part.file_keys = result_files, file_keys
        fresh = part.historical_lots.withColumns({
            "_placeholder": F.lit(False), "_bucket": self.bucket(F.col("auction_key"))})
        # Only buckets that receive rows are overwritten, so each gets a placeholder, which
        # readers skip: a bucket whose auctions all moved away is then emptied too.
        merged = fresh.unionByName(
            self.spark.createDataFrame([(b, True) for b in written], "_bucket int, _placeholder boolean"),
            allowMissingColumns=True)
        path = self._dir("historical_lots")
        if _exists(self.spark, path):
            # The kept rows come from the table that is rewritten, so they are stored apart first.
            merged = merged.unionByName(pin(
                self.spark.read.schema(merged.schema).parquet(path)
                .where(F.col("_bucket").isin(written) & (F.col("_bucket") != NO_KEY) & ~F.col("_placeholder"))
                .join(auctions, "auction_key", "left_anti")))
        (merged.hint("rebalance", F.col("_bucket")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path))
