"""Declared schemas of the raw input tables and their Parquet reader.

Identifiers stay text (leading zeros matter, file ids have 20+ digits); money
and weights arrive as text and are typed by the conform steps, never inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "catalog_rows": _schema(("pdf_path", S), ("catalog_set", S), ("position", I), ("lote", S),
                            ("contrato", S), ("descricao", S), ("valor_minimo", S), ("peso_g", S)),
    "bid_rows": _schema(("source_file", S), ("page", I), ("cpf_cnpj_mascarado", S), ("lote", S),
                        ("lance", S), ("tarifa", S), ("total", S)),
    "doc_pages": _schema(("path", S), ("page", I), ("text", S), ("error", S)),
    "listing_payloads": _schema(("path", S), ("page", I), ("fetched_at", T.TimestampNTZType()),
                                ("body", S)),
    "result_payloads": _schema(("path", S), ("fetched_at", T.TimestampNTZType()), ("body", S)),
    "download_log": _schema(("file_id", S), ("uf", S), ("cidade", S), ("codigo_cidade", S),
                            ("data_inicio", S), ("data_fim", S), ("file_name", S),
                            ("download_ok", B), ("path", S)),
    "lot_file_map": _schema(("uf", S), ("cidade", S), ("codigo_cidade", S), ("data_inicio", S),
                            ("data_fim", S), ("lote", S), ("contrato", S), ("tipo", S),
                            ("file_id", S), ("download_ok", B), ("path", S)),
    "stored_files": _schema(("path", S), ("modification_time", T.TimestampNTZType()),
                            ("length", L), ("head", T.BinaryType())),
    "periods": _schema(("codigo_cidade", S), ("cidade", S), ("uf", S), ("payload", S)),
    "cities": _schema(("codigo", S), ("nome", S), ("siglaUf", S), ("source_uf", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    Parquet's own types are kept when they agree; timestamp columns written
    without a zone are read as ``timestamp_ntz``.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            from pyspark.sql import functions as F
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def read_csv_first(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Read the first existing CSV of a priority list as text, conformed to ``schema`` by name.

    Columns missing from the file become typed nulls, as do empty cells; extra columns are dropped.
    With no existing file the result is an empty table of that schema.
    """
    from pyspark.sql import functions as F

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            raw = (spark.read.option("header", True).option("multiLine", True)
                   .option("escape", '"').csv(p))
            cols = [F.nullif(raw[f.name], F.lit("")).cast(f.dataType).alias(f.name) if f.name in raw.columns
                    else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
            return raw.select(*cols)
    return spark.createDataFrame([], schema)
