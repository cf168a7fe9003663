"""Merging the inputs in batches, out of order and one batch twice, equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from lotwise.functions.rules import with_lot_features
from lotwise.plans import jobs
from lotwise.plans.incremental import HistoricalLotsStore
from lotwise.plans.warehouse import Warehouse, classified_lots
from lotwise.sources.tables import SCHEMAS


def test_merge_equals_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = jobs.historical_lots_merge(spark, folder)
    want = Warehouse(spark, folder).historical_lots.select(*jobs.MERGE_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def lot(file, number, price="1000.0"):
    return (f"data/{file}.pdf", "historico", number, f"5555.00000{number}-1", None, "ANEL OURO", price, "2.0")


def announcement(spark, day, auction, file, kind="Resultado CPF"):
    """Made-up results metadata, saved for the month that begins on ``day``."""
    body = json.dumps([{"coLeilao": auction, "codigoCentralizadora": "5555", "dtInicio": "20/03/2025",
                        "arquivosPublicados": [{"nome": file, "tipoArquivo": kind}]}])
    path = f"raw/resultados/resultados_SP_9000001_{day}_2025-12-31.json"
    return spark.createDataFrame([(path, dt.datetime(2025, 6, 1), body)], SCHEMAS["result_payloads"])


def rows(spark, name, *values):
    return spark.createDataFrame(list(values), SCHEMAS[name])


def test_a_batch_reads_and_writes_only_the_buckets_of_its_auctions(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    store = HistoricalLotsStore(spark, folder, buckets=64)
    old = [f"{5000 + i}2025000000720250301101010" for i in range(12)]
    newer = "50002025000000720250401101010"
    store.merge("first", {"catalog_rows": rows(spark, "catalog_rows", *[lot(f, 1) for f in old])})
    assert store.table().count() == 12

    ids = spark.createDataFrame([(f, f[:-14]) for f in [*old, newer]], "file string, auction string")
    places = {r[0]: (r[1], r[2]) for r in ids.select(
        "file", store.bucket(F.col("file")), store.bucket(F.col("auction"))).collect()}
    used = [{places[f][k] for f in (old[0], newer)} for k in (0, 1)]
    broken = []
    # Made-up damage: reading any part that has nothing to do with the batch would fail.
    for part, own in (("inputs/catalog_rows/batch=first", used[0]), ("historical_lots", used[1])):
        for bucket in glob.glob(os.path.join(folder, part, "_bucket=*")):
            if int(bucket.split("=")[-1]) not in own:
                broken.append(os.path.join(bucket, "damaged.parquet"))
                with open(broken[-1], "w") as f:
                    f.write("no parquet")
    assert len(broken) > 12
    store.merge("second", {"catalog_rows": rows(spark, "catalog_rows", lot(newer, 1, "900.0"))})
    for path in broken:
        os.remove(path)
    prices = {r["auction_key"]: r["valor_minimo"] for r in store.table().collect()}
    assert prices == {f[:-14]: 900.0 if f == old[0] else 1000.0 for f in old}


def test_a_results_file_that_moves_to_another_auction_leaves_its_old_one(spark):
    store = HistoricalLotsStore(spark, tempfile.mkdtemp(prefix="merge-"), buckets=4)
    seven, eight, results = (f"5555202500000{n}20250301101010" for n in ("07", "08", "09"))
    first = announcement(spark, "2025-01-01", "7", seven, "Catálogo").union(
        announcement(spark, "2025-01-02", "8", eight, "Catálogo"))
    store.merge("lots", {"catalog_rows": rows(spark, "catalog_rows", lot(seven, 1), lot(eight, 2)),
                         "result_payloads": first.union(announcement(spark, "2025-03-01", "7", results))})

    def status():
        return {r["auction_key"].split("|")[1]: r["sale_status"] for r in store.table().collect()}

    assert status() == {"7": "nao vendido", "8": "sem resultado coletado"}
    # An earlier answer arrives late and counts: the file belongs to auction 8.
    store.merge("late", {"result_payloads": announcement(spark, "2025-02-01", "8", results)})
    assert status() == {"7": "sem resultado coletado", "8": "nao vendido"}


def test_lots_without_a_file_id_and_empty_batches(spark):
    store = HistoricalLotsStore(spark, tempfile.mkdtemp(prefix="merge-"), buckets=4)
    store.merge("empty", {})
    assert store.table() is None
    known = "55552025000000720250301101010"
    store.merge("a", {"catalog_rows": rows(spark, "catalog_rows", lot("loose", 1), lot(known, 1))})
    store.merge("b", {"catalog_rows": rows(spark, "catalog_rows", lot("loose", 2))})
    store.merge("a", {"catalog_rows": rows(spark, "catalog_rows", lot("loose", 1), lot(known, 1))})
    store.merge("empty", {})
    got = sorted((r["auction_key"] or "", r["position"]) for r in store.table().collect())
    assert got == [("", 1), ("", 2), (known[:-14], 1)]
    assert {r["batch_id"] for r in store.merged_batches().collect()} == {"empty", "a", "b"}


def test_results_announced_in_a_later_batch_change_the_sale_status(spark):
    # Made-up auction without bids: its results file appears a month after its catalog.
    catalog, results = "55552025000000720250301101010", "55552025000000720250401101010"

    def announce(month, file, kind):
        body = json.dumps([{"coLeilao": "7/2025", "codigoCentralizadora": "5555", "dtInicio": "20/03/2025",
                            "arquivosPublicados": [{"nome": file, "tipoArquivo": kind}]}])
        path = f"raw/resultados/resultados_SP_9000001_2025-{month}-01_2025-{month}-28.json"
        return spark.createDataFrame([(path, dt.datetime(2025, 6, 1), body)], SCHEMAS["result_payloads"])

    store = HistoricalLotsStore(spark, os.path.join(tempfile.mkdtemp(prefix="merge-"), "store"))
    lot = (f"data/{catalog}.pdf", "historico", 0, "5555.000001-1", None, "ANEL OURO", "1000.0", "2.0")
    store.merge("march", {"catalog_rows": spark.createDataFrame([lot], SCHEMAS["catalog_rows"]),
                          "result_payloads": announce("03", catalog, "Catálogo")})
    assert [r["sale_status"] for r in store.table().collect()] == ["sem resultado coletado"]
    store.merge("april", {"result_payloads": announce("04", results, "Resultado CPF")})
    assert [r["sale_status"] for r in store.table().collect()] == ["nao vendido"]


def test_lots_are_classified_once_however_often_their_auction_is_rebuilt(spark, monkeypatch):
    seen = []

    def classified(rows):
        seen.append(rows.count())
        return classified_lots(rows)

    monkeypatch.setattr("lotwise.plans.incremental.classified_lots", classified)
    monkeypatch.setattr("lotwise.plans.warehouse.with_lot_features", lambda df: with_lot_features(df.withColumn(
        "descricao", F.concat("descricao", F.lit(" +")))))
    store = HistoricalLotsStore(spark, tempfile.mkdtemp(prefix="merge-"), buckets=4)
    file = "55552025000000720250301101010"
    for n in (1, 2):
        store.merge(f"b{n}", {"catalog_rows": rows(spark, "catalog_rows", lot(file, n))})
    assert seen == [1, 1]
    # Made-up mark: each pass of the classification would add another one to a description.
    assert [r["descricao"] for r in store.table().collect()] == ["ANEL OURO +"] * 2
