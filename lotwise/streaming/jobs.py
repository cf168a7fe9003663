"""Streams over the raw tables: bids extracted as result pages arrive, and
the latest state of each listed lot as listing pages arrive."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import norm_join_key
from lotwise.operators.documents import extract_bid_results
from lotwise.sources.payloads import listing_items
from lotwise.sources.sinks import output_dir
from lotwise.sources.tables import SCHEMAS
from lotwise.streaming.path_state import PathStateStream

LATEST_COLUMNS = ["lot_key", "contract_key", "path", "page", "position", "fetched_at",
                  "numeroDolote", "nuContrato", "valor", "coLeilao", "dataFim"]


def table_stream(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Stream one raw table in ``data_dir``: its files, or the part files of its folder.

    A micro-batch takes files of up to ``batch_bytes`` in all, and at least one.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{data_dir}/{name}*.parquet"))


def _state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(output_dir(spark), "streams", f"{job}-{tag}")


def _bid_schema(spark):
    empty = spark.createDataFrame([], SCHEMAS["doc_pages"])
    return extract_bid_results(empty).schema


def document_bids_stream(spark: SparkSession, data_dir: str) -> PathStateStream:
    return PathStateStream(spark, _state_dir(spark, "document_bids", data_dir), "path",
                           lambda pages: extract_bid_results(pages).withColumn(
                               "path", F.col("source_file")),
                           _bid_schema(spark))


def document_stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids extracted from result pages streamed in; each document's bids are upserted."""
    stream = document_bids_stream(spark, data_dir)
    stream.run(table_stream(spark, data_dir, "doc_pages"))
    return stream.result().drop("path")


def _listing_candidates(payloads: DataFrame) -> DataFrame:
    """Per snapshot path, the newest record of each lot key within that path."""
    items = listing_items(payloads).withColumns({
        "lot_key": norm_join_key(F.col("numeroDolote")),
        "contract_key": norm_join_key(F.col("nuContrato")),
    }).where(F.col("lot_key").isNotNull())
    payload = [c for c in LATEST_COLUMNS if c not in ("lot_key", "contract_key")]
    order = F.struct("fetched_at", "path", "page", "position")
    return (items.groupBy("lot_key", "contract_key", "path")
            .agg(F.max_by(F.struct(*payload), order).alias("r"))
            .select("lot_key", "contract_key", *[F.col(f"r.{c}").alias(c) for c in payload]))


def listing_latest_stream(spark: SparkSession, data_dir: str) -> PathStateStream:
    empty = spark.createDataFrame([], SCHEMAS["listing_payloads"])
    return PathStateStream(spark, _state_dir(spark, "listing_latest", data_dir), "path",
                           _listing_candidates, _listing_candidates(empty).schema)


def listing_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per listed lot from listing pages streamed in, late snapshots included."""
    stream = listing_latest_stream(spark, data_dir)
    stream.run(table_stream(spark, data_dir, "listing_payloads"))
    cands = stream.result()
    payload = [c for c in LATEST_COLUMNS if c not in ("lot_key", "contract_key")]
    order = F.struct("fetched_at", "path", "page", "position")
    return (cands.groupBy("lot_key", "contract_key")
            .agg(F.max_by(F.struct(*payload), order).alias("r"))
            .select("lot_key", "contract_key", *[F.col(f"r.{c}").alias(c) for c in payload]))
