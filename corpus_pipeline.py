"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Null and blank texts have no
language and go in the first stage; an empty table passes through all of them.  ``run`` stores every
stage's result in the shared folder, and the next one reads it from there, so a failure
never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import language_id, mixing, ngram_join, secret_scan
from lotwise.llm.byte_bpe import ByteBpe
from lotwise.llm.key_bitmap import split_by_key
from lotwise.llm.scratch import Scratch

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language, which becomes their ``lang``."""
    found = language_id.identify(docs, language_id.train(docs))
    return (found.where(F.col("lang_pred") != language_id.UNKNOWN)
            .withColumn("lang", F.col("lang_pred")).select(*COLUMNS))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id.

    Ids can repeat or be null, so a row is known by its id and a hash of id and text.  A
    row without an id counts as the last of its group.
    """
    row = ["row_id", "row_key"]
    docs = (docs.withColumn("row_id", F.coalesce("doc_id", F.lit(2**63 - 1)))
            .withColumn("row_key", F.xxhash64("doc_id", "text")))
    groups = ngram_join.near_duplicates(docs, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    placed = docs.groupBy(*row).agg(F.count("*").alias("copies")).join(groups.distinct(), "row_key")
    first = placed.groupBy("component_id").agg(F.min(F.struct(*row)).alias("first"))
    rest = Scratch(spark, "one-of-each").write(
        placed.join(first, "component_id").withColumn("kept", F.struct(*row) == F.col("first"))
        .where("copies > 1 or not kept").select(*row, "kept"), "rest")
    found, repeated = rest.agg(F.count("*"), F.max("kept")).first()
    if not found:
        return docs.select(*COLUMNS)
    # Most texts are the only one of their kind, and need not move for the join.
    docs, alone = split_by_key(docs, rest, found, "row_key")
    once = alone.union(docs.join(rest, row, "left_anti").select(*docs.columns)).select(*COLUMNS)
    if not repeated:
        return once
    return once.union(docs.join(rest.where("kept"), row, "left_semi").groupBy(*row)
                      .agg(F.min(F.struct(*COLUMNS)).alias("one")).select("one.*"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    found = secret_scan.secrets(secret_scan.fit(docs), F.col("text"), F.col("source"))
    return (docs.withColumn("text", secret_scan.redact(F.col("text"), found))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less."""
    return mixing.mix(docs, keep=mixing.KEEP).where("sampled").select(*COLUMNS)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids, packed as little-endian unsigned 32-bit integers."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (docs.select("doc_id", "lang", "source", bpe.encode("text").alias("ids"))
            .withColumn("n_tokens", (F.length("ids") / 4).cast("long")))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("secret scan", without_secrets),
    ("mixing", mixed),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for turn, (_, stage) in enumerate(STAGES):
        docs = scratch.write(stage(spark, docs, sf_dir), f"stage-{turn}")
    return docs
