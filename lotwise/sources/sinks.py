"""Where built tables are written, and how.

Tables go under one shared folder: the setting ``spark.lotwise.output.dir`` when
given, else a ``lotwise`` folder inside the cluster's checkpoint directory
(``spark.checkpoint.dir``).  Writing a table replaces its previous contents
through Spark's overwrite mode, so a rerun after a failure rewrites the same
table; reading it back cuts the lineage for the plans built on top of it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.lotwise.output.dir"


def output_dir(spark: SparkSession) -> str:
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return base
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(ckpt, "lotwise")


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(output_dir(spark), "tables", name)


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the table as written."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_report(tables: dict[str, DataFrame], name: str) -> dict[str, DataFrame]:
    """Write a named set of tables (one dataset per sheet) under ``reports/name``."""
    out = {}
    for sheet, df in tables.items():
        out[sheet] = write_table(df, os.path.join("reports", name, sheet))
    return out


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the cluster's ``spark.checkpoint.dir`` the context's checkpoint folder.

    Without that setting, checkpoints go under the warehouse folder, which is shared too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = (spark.conf.get("spark.checkpoint.dir", None)
            or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"))
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new Parquet folder under the checkpoint folder and read it.

    Used for the tables with one row per file that several joins read: it cuts
    their lineage, so consumers and task retries after a lost executor read
    stored columnar files instead of rebuilding them from the raw payloads.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, "pinned", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; quotes, line breaks and outer white space survive."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines."""
    df.write.mode("overwrite").json(path)
