"""Whitened embeddings, compared with numpy on the whole table."""

from __future__ import annotations

import numpy as np

from lotwise.llm import whitening

SCHEMA = "vec_id long, vector array<double>, component string"


def test_whitening_equals_numpy(spark, monkeypatch):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(2500, 5)) @ draw.normal(size=(5, 5)) + 1e6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(9, x[9].tolist(), None)] * 300
    rows += [(None, None, "x"), (1, [None] * 5, "x"), (2, [1.0, float("nan"), 0.0, 0.0, 0.0], "x"), (3, [], "x"),
             (4, [float("-inf")] * 5, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).drop("component").withColumnRenamed("vec_id", "id")
    models = whitening.fit(table, components=3)
    assert list(models) == [5] and models[5].n == 2500 and models[5].identity_error < 1e-6
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.apply(table, models).toPandas()
    assert len(got) == 3 * 2800 and got.groupby(["id", "component"]).whitened.nunique().eq(1).all()
    wide = got.drop_duplicates(["id", "component"]).pivot(index="id", columns="component", values="whitened").to_numpy()
    want = (x - x.mean(0)) @ (vectors / np.sqrt(values))[:, ::-1][:, :3]
    signs = np.sign((wide * want).sum(0))
    assert np.allclose(wide * signs, want, atol=1e-6)
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:3] / values.sum())


def test_lengths_are_apart_and_constant_dimensions_have_no_value(spark):
    rows = [(1, [0.0, 5.0], ""), (2, [2.0, 5.0], ""), (3, [7.0], "")]
    table = spark.createDataFrame(rows, SCHEMA).drop("component")
    models = whitening.fit(table)
    got = {(r.vec_id, r.component): r.whitened for r in whitening.apply(table, models).collect()}
    assert {k: v and abs(v) for k, v in got.items()} == {(1, 1): 1, (2, 1): 1, (1, 2): None, (2, 2): None, (3, 1): None}
    assert models[1].identity_error is None
    empty = table.where("false")
    assert whitening.fit(empty) == {} and whitening.apply(empty, models).collect() == []
