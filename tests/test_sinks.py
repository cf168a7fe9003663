"""Sources and sinks: CSV export read back exactly, and the report tables."""

from __future__ import annotations

import os
import tempfile

from lotwise.plans import jobs
from lotwise.sources.sinks import export_csv, table_location
from lotwise.sources.tables import SCHEMAS, read_csv_first, read_table


def test_csv_round_trip_with_quotes_and_newlines(spark, odd_dir):
    rows = read_table(spark, odd_dir, "catalog_rows")
    # Made-up rows with an embedded quote, comma and line break.
    extra = spark.createDataFrame([("x/1.pdf", "vitrine", 1, "0001.000001-1", None,
                                    'ANEL "A", LINHA\nDOIS', "10.0", None)], SCHEMAS["catalog_rows"])
    df = rows.unionByName(extra)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "catalog")
    export_csv(df, out)
    back = read_csv_first(spark, [out + "_missing", out], SCHEMAS["catalog_rows"])
    norm = lambda d: d.na.fill("")  # CSV writes nulls and empty strings alike
    assert norm(back).exceptAll(norm(df)).count() == 0
    assert norm(df).exceptAll(norm(back)).count() == 0
    empty = read_csv_first(spark, [out + "_none"], SCHEMAS["catalog_rows"])
    assert empty.count() == 0 and empty.schema == SCHEMAS["catalog_rows"]


def test_opportunity_report_tables(spark, sf_dir):
    filtered = jobs.opportunity_report(spark, sf_dir)
    all_ranked = spark.read.parquet(table_location(spark, "reports/opportunity_report/all_ranked"))
    summary = spark.read.parquet(table_location(spark, "reports/opportunity_report/summary")).first()
    n = all_ranked.count()
    assert filtered.count() == n == summary["filtered_lots"]
    # A lot with several listings is ranked once for each, but counted once.
    rows = read_table(spark, sf_dir, "catalog_rows").where("catalog_set = 'vitrine'")
    lots = rows.select("pdf_path", "position", "lote", "contrato").distinct().count()
    assert summary["catalog_lots"] == lots < n
    assert summary["visible_lots"] + summary["catalog_only_lots"] == lots
    assert '"visibility":"all"' in summary["screen"]
    ranks = sorted(r["rank"] for r in filtered.select("rank").collect())
    assert ranks == list(range(1, n + 1))
