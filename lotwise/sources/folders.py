"""Files saved by the crawlers, read as the raw tables that the payload readers take.

- Listing snapshots: ``UF_CITYCODE_yyyy-MM-dd.json``, or one file a page, as
  ``UF_CITYCODE_yyyy-MM-dd_page_N.json``.
- Places: ``UF/cidades.json`` lists a state's cities, and ``UF/CITYCODE/periodos.json`` the
  auction periods of a city.
- Documents: PDF files anywhere below a folder.

Folders are searched to any depth.  Texts are UTF-8, with or without a byte order mark.  A
file that is not valid JSON, or holds no list, gives no rows; a folder that does not exist
is an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.sources.payloads import listing_pages
from lotwise.sources.tables import SCHEMAS

_PAGE = r"_page_([0-9]{1,9})\.json$"
#: First bytes that are kept of a document, enough to tell what it is.
HEAD_BYTES = 8


def _decoded(address: str) -> Column:
    """The plain path of a file, which Spark gives as an encoded address with one to three slashes."""
    plain = F.url_decode(F.replace(F.col(address), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^file:/+", "file:/")


def saved_texts(spark: SparkSession, folder: str, names: str = "*.json") -> DataFrame:
    """(path, fetched_at, body): one row for each file below ``folder`` whose name fits ``names``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=names)
    return files.select(_decoded("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
                        F.regexp_replace("value", "^﻿", "").alias("body"))


def listing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Saved listing snapshots as the ``listing_payloads`` table.

    Pages saved one by one get the path of their snapshot and their own number; a file
    that holds a whole snapshot is its first page.
    """
    page = F.regexp_extract("path", _PAGE, 1)
    return (saved_texts(spark, folder)
            .withColumn("page", F.coalesce(F.nullif(page, F.lit("")).cast("int"), F.lit(1)))
            .withColumn("path", F.regexp_replace("path", _PAGE, ".json"))
            .select(*SCHEMAS["listing_payloads"].names))


def _records(texts: DataFrame) -> DataFrame:
    """(path, record): the JSON text of each object in the files' lists."""
    return (listing_pages(texts.withColumn("page", F.lit(1)))
            .select("path", F.explode("records").alias("record")))


def _above(levels: int) -> Column:
    """The name of the folder so many levels above a file."""
    return F.element_at(F.split("path", "/"), -1 - levels)


def saved_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The saved city lists of all states as the ``cities`` table; the parent folder names the state."""
    fields = T.StructType([f for f in SCHEMAS["cities"] if f.name != "source_uf"])
    return (_records(saved_texts(spark, folder, "cidades.json"))
            .select(F.from_json("record", fields).alias("r"), F.upper(_above(1)).alias("source_uf"))
            .select("r.*", "source_uf"))


def saved_periods(spark: SparkSession, folder: str, cities: DataFrame) -> DataFrame:
    """The saved auction periods as the ``periods`` table, with the city names of ``cities``."""
    names = cities.groupBy(F.col("codigo").alias("codigo_cidade")).agg(F.min("nome").alias("cidade"))
    return (_records(saved_texts(spark, folder, "periodos.json"))
            .select(_above(1).alias("codigo_cidade"), F.upper(_above(2)).alias("uf"), F.col("record").alias("payload"))
            .join(names, "codigo_cidade", "left").select(*SCHEMAS["periods"].names))


def stored_documents(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """The PDF files below ``folder`` as the ``stored_files`` table.

    Empty files are listed but not opened, and have no modification time here.  ``since``
    leaves out other files that were last changed before it, also without opening them, so
    a repeated audit reads new files only.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.pdf").load(folder))
    # Spark's readers skip empty files, but the listing that it keeps on the driver has them.
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "file string").select(_decoded("file").alias("path"))
    empty = listed.join(files.select(_decoded("_metadata.file_path").alias("path")), "path", "left_anti")
    if since:
        files = files.where(F.col("modificationTime") >= F.lit(since))
    found = files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length",
                         F.substring("content", 1, HEAD_BYTES).alias("head"))
    return found.unionByName(empty.select(
        "path", F.lit(None).cast("timestamp_ntz").alias("modification_time"),
        F.lit(0).cast("long").alias("length"), F.lit(b"").alias("head")))
