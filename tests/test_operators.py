"""Generic operators against brute force on small made-up inputs with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from scoutbook.operators.profiling import exact_quantiles
from scoutbook.operators.ranking import global_index, top_k_distinct, top_k_per_group
from scoutbook.operators.splits import hash_split
from scoutbook.operators.versions import earliest_by, latest_by


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.integers(0, 20, 501)]  # many ties
    rows += [("b", 7.5)]  # a single value
    rows += [("c", float(v)) for v in rng.normal(size=64)]
    rows += [("c", None), ("d", None)]  # missing values are skipped; d has none
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    got = {(r.g, r.p): r.v for r in exact_quantiles(df, "g", "v", (0.0, 0.25, 0.5, 0.9, 1.0)).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert not any(k[0] == "d" for k in got)


def test_exact_quantiles_narrow_to_few_values(spark):
    # a third of all values are equal, and the wanted ranks lie on both sides of their edge
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(size=20_000), np.full(10_000, 0.5), [np.inf, -np.inf]])
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double").repartition(7)
    edge = int((vals < 0.5).sum())
    probs = (0.1, 0.5, (edge - 1) / (len(vals) - 1), (edge - 0.5) / (len(vals) - 1), (edge + 9_999.5) / (len(vals) - 1), 0.999)
    got = {r.p: r.v for r in exact_quantiles(df, "g", "v", probs, few=20).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_exact_quantiles_of_nothing(spark):
    assert exact_quantiles(spark.createDataFrame([], "g string, v double"), "g", "v").collect() == []


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(13)
    rows = global_index(df, [F.col("x").desc()], "i").collect()
    assert sorted(r.i for r in rows) == list(range(5000))
    assert all(r.x == 4999 - r.i for r in rows)


def test_top_k_distinct_with_many_copies(spark):
    # made-up rows: the newest key is copied 40 times, so the first take is all copies
    rows = [(100, "x")] * 40 + [(99, "y"), (98, "z"), (98, "z"), (97, "w")]
    df = spark.createDataFrame(rows, "t int, name string").repartition(5)
    got = [(r["rank"], r.t, r.name) for r in top_k_distinct(df, [F.col("t").desc()], 3).orderBy("rank").collect()]
    assert got == [(1, 100, "x"), (2, 99, "y"), (3, 98, "z")]
    few = top_k_distinct(df.where("t = 100"), [F.col("t").desc()], 3).collect()
    assert len(few) == 1


def test_latest_and_earliest(spark):
    rows = [(1, 10, "old"), (1, 30, "new"), (1, 20, "mid"), (1, 30, "new"), (2, 5, "only")]
    df = spark.createDataFrame(rows, "k int, t int, v string").repartition(3)
    assert {r.k: r.v for r in latest_by(df, ["k"], "t").collect()} == {1: "new", 2: "only"}
    assert {r.k: r.v for r in earliest_by(df, ["k"], "t").collect()} == {1: "old", 2: "only"}


def test_top_k_per_group_keeps_ties_in_order(spark):
    rows = [("g", i % 3, f"p{i:02d}") for i in range(10)] + [("h", 1, "q")]
    df = spark.createDataFrame(rows, "g string, s int, name string")
    got = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("name").asc()], 4).collect()
    g = sorted((r["rank"], r.name) for r in got if r.g == "g")
    assert g == [(1, "p02"), (2, "p05"), (3, "p08"), (4, "p01")]
    assert [r.name for r in got if r.g == "h"] == ["q"]


def test_hash_split_weights(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    parts = {r.part: r["count"] for r in hash_split(df, "k", (0.7, 0.2, 0.1), 5, names=("a", "b", "c")).groupBy("part").count().collect()}
    assert set(parts) == {"a", "b", "c"}
    assert abs(parts["a"] / 20000 - 0.7) < 0.02 and abs(parts["c"] / 20000 - 0.1) < 0.015
