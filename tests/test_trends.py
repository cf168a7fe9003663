"""Prices through time, on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F
from lotwise.operators.medians import grouped_medians

D = dt.date


def test_medians_of_small_and_large_groups_with_ties(spark):
    # Group 0 has 300,000 values, two thirds of them equal; groups 1 to 4 have 1 to 4 values.
    big = spark.range(300000).select(F.lit(0).alias("g"), F.when(F.col("id") % 3 == 0, F.col("id"))
                                     .otherwise(7).cast("double").alias("v"))
    small = spark.createDataFrame([(n, float(i * i)) for n in range(1, 5) for i in range(n)] + [(5, None)],
                                  "g int, v double")
    got = {r["g"]: r["m"] for r in grouped_medians(big.union(small), ["g"], {"m": F.col("v")}).collect()}
    want = {n: statistics.median([float(i * i) for i in range(n)]) for n in range(1, 5)}
    assert got == {0: 7.0, 5: None, **want}
    spread = spark.range(250000).select((F.col("id") * 2.0).alias("v"))
    assert grouped_medians(spread, [], {"m": F.col("v")}, few_groups=True).first()["m"] == 249999.0
