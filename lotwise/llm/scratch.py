"""Intermediate tables in the cluster's shared folder.

Iterative and multi-pass operators write what later passes read again.  A
written table cuts the lineage, so a lost executor costs only the tasks it
ran.  Each ``Scratch`` has a folder of its own and removes nothing else.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, else the warehouse folder (as in local sessions)."""
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))


#: Rows that go to a Python worker at once.  Texts can be long, and both sides hold a whole batch.
BATCH_ROWS = 500
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that start inside hand their rows to Python in small batches."""
    before = spark.conf.get(_BATCH_CONF)
    spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_CONF, before)


class Scratch:
    """Tables of one run, each dropped as soon as nothing reads it any more."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as Parquet under a new ``name`` and return the stored table."""
        path = f"{self.folder}/{name}"
        with small_batches(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
