"""Jobs compared with their DuckDB statements over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from lotwise.plans import jobs

CASES = [
    ("buyer_kind", jobs.buyer_kind, jobs.BUYER_KIND_SQL, ["bid_rows"]),
    ("unique_files", jobs.unique_files, jobs.UNIQUE_FILES_SQL, ["lot_file_map"]),
    ("city_table", jobs.city_table, jobs.CITY_TABLE_SQL, ["cities"]),
    ("city_download_status", jobs.city_download_status, jobs.CITY_DOWNLOAD_STATUS_SQL,
     ["cities", "result_payloads", "download_log"]),
]


@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_duckdb(spark, request, which, name, job, sql, tables):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)
    df = job(spark, folder)
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == want
