"""Operators checked against brute-force versions on small frames built here.

The frames include odd rows: NULL keys and values, repeated values, ties, a
group with a single row and an empty group.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regimelens.operators import model
from regimelens.operators.quantiles import exact_quantiles, rank_bounds, with_bucket
from regimelens.operators.ranking import hash_rank, running_sum_before


def _interp(values, q):
    v = sorted(values)
    if not v:
        return None
    pos = q * (len(v) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 3000), (None, 5)):
        for _ in range(n):
            rows.append((g, float(rng.choice([rng.gauss(0, 100), 0.0, 1.0, 1.0]))))
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    for method in ("select", "buffer"):
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, method=method,
                                                  accuracy=200).collect()}
        for g in ("a", "b", "c", "d", None, "e"):
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g]["n"] == len(vals)
            for name, q in probs.items():
                want = _interp(vals, q)
                if want is None:
                    assert got[g][name] is None
                else:
                    assert got[g][name] == pytest.approx(want, rel=1e-12, abs=1e-9), (g, name)


def test_quantiles_by_buckets_of_overlapping_groups(spark):
    rng = random.Random(11)
    values = [rng.choice([rng.gauss(0, 100), 0.0, -0.0, 1.0]) for _ in range(2000)] + [None] * 3
    rows = [(i, v) for i, v in enumerate(values)]
    members = {"all": range(2003), "one": [5], "two": [5, 6], "ties": [i for i, v in rows if v == 0.0], "empty": [2000, 2001],
               None: range(1000, 2003), **{f"g{j}": range(j, 2003, j + 2) for j in range(150)}}
    groups = spark.createDataFrame([(g, i) for g, own in members.items() for i in own], "g string, i int")
    df = with_bucket(spark.createDataFrame(rows, "i int, v double"), "v", "b", buckets=16).join(groups, "i")
    probs = {"p0": 0.0, "p50": 0.5, "p90": 0.9}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, bucket="b").collect()}
    assert got.keys() == members.keys()
    for g, own in members.items():
        kept = [values[i] for i in own if values[i] is not None]
        assert got[g]["n"] == len(kept)
        for name, q in probs.items():
            assert got[g][name] == (pytest.approx(_interp(kept, q), rel=1e-12, abs=1e-9) if kept else None), (g, name)


def test_gathered_band_stops_growing_with_the_rows(spark):
    for n in (20_000, 400_000):
        df = spark.range(n, numPartitions=4).select(
            F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("g"),
            F.when(F.col("id") % 5 == 0, 7.0).otherwise((F.col("id") * 7919 % n) / 3.0).alias("v"))
        df = df.unionByName(spark.createDataFrame([("empty", None)], df.schema))
        bounds, groups = rank_bounds(df, ["g"], "v", [0.5, 0.99], gathered=40)
        assert groups == 3
        between = df.join(bounds, "g").where("v is not null").groupBy("g").agg(
            *[F.count_if((F.col("v") > F.col(f"_lo{i}")) & (F.col("v") < F.col(f"_hi{i}"))).alias(f"c{i}")
              for i in (0, 1)]).collect()
        assert len(between) == 2 and all(max(r["c0"], r["c1"]) <= 40 for r in between)
        values = df.toPandas()
        for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}, gathered=40).collect():
            v = values.loc[values["g"] == r["g"], "v"].dropna()
            assert r["n"] == len(v)
            if len(v):
                assert np.allclose([r["p50"], r["p99"]], np.quantile(v, [0.5, 0.99]), rtol=1e-12)


def test_running_sum_before_counts_strictly_smaller(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 40)), rng.randint(0, 5)) for _ in range(700)]
    df = spark.createDataFrame(rows, "x double, w long")
    out = running_sum_before(df, "x", ["w"], buckets=16).collect()
    for r in out:
        assert r["w_before"] == sum(w for x, w in rows if x < r["x"])


def test_hash_rank_is_a_dense_order_per_key(spark):
    rows = [(k, i, (i * 7919) % 101 - 50) for k in ("x", "y") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i long, h long")
    df = df.withColumn("h", F.col("h") * F.lit(10 ** 16))
    got = hash_rank(df, ["k"], "h", ["i"], bits=4).collect()
    for k in ("x", "y"):
        mine = sorted((r["h"], r["i"], r["rank"]) for r in got if r["k"] == k)
        assert [r for _, _, r in mine] == list(range(1, 301))


def _frame(spark, n_pos, n_neg):
    rows = [(f"a{i % 7}", f"2024-01-{(i % 28) + 1:02d}", i, 1) for i in range(n_pos)]
    rows += [(f"b{i % 5}", f"2024-02-{(i % 28) + 1:02d}", i, 0) for i in range(n_neg)]
    return (spark.createDataFrame(rows, "account string, d string, i long, target int")
            .select(F.concat("account", F.lit("-"), F.col("i").cast("string")).alias("account"),
                    F.to_date("d").alias("date"), "target"))


def test_stratified_split_exact_share_and_deterministic(spark):
    frame = _frame(spark, 123, 47)
    a = model.stratified_split(frame)
    b = model.stratified_split(frame.repartition(5).orderBy(F.rand(1)))
    counts = {(r["target"], r["split"]): r["count"] for r in a.groupBy("target", "split").count().collect()}
    assert counts[(1, "test")] == 25 and counts[(1, "train")] == 98
    assert counts[(0, "test")] == 9 and counts[(0, "train")] == 38
    key = ["account", "date", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))


def test_roc_auc_matches_all_pairs(spark):
    rng = random.Random(11)
    rows = [(round(rng.random(), 1), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "probability double, target int")
    got = model.roc_auc(df).first()
    pos = [s for s, t in rows if t == 1]
    neg = [s for s, t in rows if t == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert (got["n_positive"], got["n_negative"]) == (len(pos), len(neg))
    empty = model.roc_auc(df.where("target = 1")).first()
    assert empty["auc"] is None and empty["n_negative"] == 0


def test_classification_report_by_hand(spark):
    rows = [(1, 1)] * 5 + [(1, 0)] * 3 + [(0, 0)] * 4 + [(0, 1)] * 2
    df = spark.createDataFrame(rows, "target int, prediction int")
    rep = {r["label"]: r for r in model.classification_report(df).collect()}
    p1, r1 = 5 / 7, 5 / 8
    p0, r0 = 4 / 7, 4 / 6
    f1 = 2 * p1 * r1 / (p1 + r1)
    f0 = 2 * p0 * r0 / (p0 + r0)
    assert rep["Profit Day"]["precision"] == pytest.approx(p1)
    assert rep["Loss Day"]["recall"] == pytest.approx(r0)
    assert rep["accuracy"]["f1"] == pytest.approx(9 / 14) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f1"] == pytest.approx((f0 + f1) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((r0 * 6 + r1 * 8) / 14)
    assert rep["weighted avg"]["support"] == 14
    only_zero = {r["label"]: r for r in model.classification_report(
        spark.createDataFrame([(0, 0)] * 3, "target int, prediction int")).collect()}
    assert only_zero["Profit Day"]["precision"] == 0.0 and only_zero["Profit Day"]["f1"] == 0.0


def _blobs(spark, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 0], [0, 0, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(size=(40, 3)) for c in centres])
    pts = np.vstack([pts, pts[:3]])  # repeated points
    rows = [(f"acc{i}", *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "account string, x double, y double, z double"), pts
