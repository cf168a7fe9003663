"""A restartable stream whose result for a document depends on all its rows.

Rows of one source path (a document or a listing snapshot) may arrive in any
micro-batch and in any order, and the result for that path is a function of
all of them.

Each micro-batch only adds its raw rows, as ``raw/epoch=N`` (a replayed epoch
after a restart rewrites the same folder, so nothing is lost or repeated).  When
no more input is available, the stored results are settled once for all new
epochs: the rows of every path that they touched are read back and their results
recomputed, and these replace the path's former results.  So a row costs the same
however many micro-batches it takes to bring in a backlog.  Both tables are
partitioned by a hash bucket of the path; only touched buckets are read and rewritten.

Progress is tracked by the stream's checkpoint and by the last settled epoch, so
a run that stopped at any point resumes where it ended.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.sources.sinks import pin

PATH_BUCKETS = 64
#: Partition columns of the raw table.
PARTITIONS = [T.StructField("epoch", T.IntegerType()), T.StructField("_bucket", T.IntegerType())]


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(PATH_BUCKETS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class PathStateStream:
    """Per-path results of a stream of rows keyed by ``path_col``."""

    def __init__(self, spark: SparkSession, state_dir: str, path_col: str,
                 recompute: Callable[[DataFrame], DataFrame], result_schema: T.StructType):
        self.spark = spark
        self.state_dir = state_dir
        self.path_col = path_col
        self.recompute = recompute
        self.result_schema = result_schema

    @property
    def raw_dir(self) -> str:
        return os.path.join(self.state_dir, "raw")

    @property
    def result_dir(self) -> str:
        return os.path.join(self.state_dir, "result")

    @property
    def checkpoint_dir(self) -> str:
        return os.path.join(self.state_dir, "checkpoint")

    @property
    def settled_dir(self) -> str:
        return os.path.join(self.state_dir, "settled")

    def handle_batch(self, batch: DataFrame, epoch: int) -> None:
        """Add the rows of one micro-batch to the raw table."""
        rows = batch.withColumn("_bucket", _bucket(F.col(self.path_col)))
        (rows.hint("rebalance", F.col("_bucket")).write.mode("overwrite").partitionBy("_bucket")
         .parquet(os.path.join(self.raw_dir, f"epoch={epoch}")))

    def settle(self, schema: T.StructType) -> None:
        """Replace the results of all paths with rows in epochs that came after the last settled one."""
        spark = self.spark
        if not _exists(spark, self.raw_dir):
            return
        raw = spark.read.schema(T.StructType([*schema, *PARTITIONS])).parquet(self.raw_dir)
        last = -1
        if _exists(spark, self.settled_dir):
            last = spark.read.schema("epoch int").parquet(self.settled_dir).agg(F.max("epoch")).first()[0]
        new = raw.where(F.col("epoch") > last)
        touched = pin(new.select(self.path_col, "_bucket").distinct())
        buckets = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        if not buckets:
            return
        newest = new.agg(F.max("epoch")).first()[0]
        key = [self.path_col, "_bucket"]
        stored = raw.where(F.col("_bucket").isin(buckets)).join(touched, key, "left_semi").select(*schema.names)
        # Only buckets that receive rows are overwritten, so each gets a row without a path,
        # which readers skip: a bucket whose paths have no results any more is then emptied too.
        merged = (self.recompute(stored).withColumn("_bucket", _bucket(F.col(self.path_col)))
                  .unionByName(spark.createDataFrame([(b,) for b in buckets], "_bucket int"), allowMissingColumns=True))
        if _exists(spark, self.result_dir):
            # The kept rows come from the table that is rewritten, so they are stored apart first.
            merged = merged.unionByName(pin(
                spark.read.schema(merged.schema).parquet(self.result_dir)
                .where(F.col("_bucket").isin(buckets) & F.col(self.path_col).isNotNull())
                .join(touched, key, "left_anti")))
        (merged.hint("rebalance", F.col("_bucket")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(self.result_dir))
        spark.createDataFrame([(newest,)], "epoch int").coalesce(1).write.mode("append").parquet(self.settled_dir)

    def run(self, source: DataFrame) -> None:
        """Process everything available in the streaming ``source`` and stop."""
        q = (source.writeStream.foreachBatch(self.handle_batch)
             .option("checkpointLocation", self.checkpoint_dir)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        self.settle(source.schema)

    def result(self) -> DataFrame:
        if not _exists(self.spark, self.result_dir):
            return self.spark.createDataFrame([], self.result_schema)
        return (self.spark.read.parquet(self.result_dir).drop("_bucket")
                .where(F.col(self.path_col).isNotNull()))
