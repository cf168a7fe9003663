"""How far each city's results were fetched, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from lotwise.operators.files import city_status
from lotwise.sources.tables import SCHEMAS


def test_status_of_each_city(spark):
    name = "raw/resultados_SP_{}_2026-01-01_2026-01-{}.json".format
    payloads = [(name(1, 10), None, "[]"), (name(1, 20), None, "[{}]"), (name(2, 10), None, "[{"), (name(3, 10), None, "[{"),
                (name(3, 10), None, "{}"), (name(3, 20), None, None), (name(8, 31), None, "[]"), ("notes.json", None, "[]")]
    log = [("f1", "SP", "A", "1", None, None, None, False, None), ("f1", "SP", "A", "1", None, None, None, True, "p"),
           ("f2", "SP", "A", "1", None, None, None, None, None), ("f3", "SP", "Z", "9", None, None, None, True, "p"),
           (None, "SP", "A", "1", None, None, None, True, "p")]
    cities = [(str(i), n, "SP") for i, n in enumerate("ABCD", start=1)]
    got = city_status(spark.createDataFrame(cities, "codigo string, nome string, uf string"),
                      spark.createDataFrame(payloads, SCHEMAS["result_payloads"]),
                      spark.createDataFrame(log, SCHEMAS["download_log"]))
    day = lambda d: dt.date(2026, 1, d)
    assert sorted(map(tuple, got.collect())) == [
        ("1", "A", "SP", "ok", 2, 2, 2, 1, day(20)), ("2", "B", "SP", "broken", 1, 0, 0, 0, None),
        ("3", "C", "SP", "partial", 2, 1, 0, 0, day(10)), ("4", "D", "SP", "missing", 0, 0, 0, 0, None),
        ("8", None, None, "ok", 1, 1, 0, 0, day(31)), ("9", None, None, "missing", 0, 0, 1, 1, None)]
