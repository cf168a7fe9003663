"""Runnable jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (byte_bpe, embedding_dedup, language_id, mixing, nearest, ngram_join,
                         repeated_passages, secret_scan, subword_lm, url_filter, warc)
from lotwise.llm.scratch import Scratch


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """Which of ``parts`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the smallest id of their group of near copies."""
    return ngram_join.near_duplicates(_read(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Documents' token counts, with digests of the ids and of the text decoded from them."""
    bpe = byte_bpe.ByteBpe(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                            "byte_bpe_50k.tiktoken"))
    ids = _read(spark, folder, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return (ids.withColumn("decoded", bpe.decode("ids"))
            .select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' languages, learned from three of four labelled documents."""
    docs = _read(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    parser = language_id.train(docs.where("not held_out"))
    return (language_id.identify(docs.select("doc_id", "held_out", "text"), parser)
            .select("doc_id", "held_out", "lang_pred", "score"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their near copies of the same label counted, and one kept of each group."""
    return embedding_dedup.near_duplicates(_read(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, folder: str, piece_file: str | None = None) -> DataFrame:
    """Log probabilities of documents, learned from nine of ten."""
    docs = _read(spark, folder, "documents")
    pieces = subword_lm.read_pieces(piece_file or os.path.join(os.environ["TOKENIZER_DIR"],
                                                               "piece_bpe_32k.model"))
    return (subword_lm.score(docs, pieces, _fold(10) != 0)
            .select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in documents, one row each, with the forest's probability."""
    docs = _read(spark, folder, "documents")
    forest = secret_scan.fit(docs)
    found = secret_scan.secrets(forest, F.col("text"), F.col("source"))
    return docs.select("doc_id", F.explode(found).alias("f")).select("doc_id", "f.value", "f.name", "f.probability")


#: (verdict, host, path prefix)
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter.judge(_read(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to a new WARC archive in the shared folder, as read back from it."""
    archive = Scratch(spark, "warc").folder
    warc.write_archive(_read(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest",
                                                    "record_type", "refers_to")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their probability in a mix that tempers large sources, languages and topics."""
    return mixing.mix(_read(spark, folder, "documents"), keep=mixing.KEEP).drop("text", "n_chars")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds, as digests."""
    return (repeated_passages.without_repeats(_read(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
