"""Metrics and drift on the worked examples, plus grouping and scale properties."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import drift, metrics
from riskloom.plans import monitoring


def _scores(spark, pos, neg, group="g"):
    rows = [(group, float(s), 1) for s in pos] + [(group, float(s), 0) for s in neg]
    return spark.createDataFrame(rows, "grp string, score double, label int")


def test_auc_gini_ks_and_confusion_example(spark):
    df = _scores(spark, [0.9, 0.8, 0.5], [0.8, 0.3, 0.1])
    r = metrics.performance(df, ["grp"]).first()
    assert r["auc"] == pytest.approx(5 / 6)
    for m in ("gini", "ks", "accuracy", "precision", "recall", "f1"):
        assert r[m] == pytest.approx(2 / 3), m


def test_single_class_group_gives_null(spark):
    r = metrics.auc_ks(_scores(spark, [0.2, 0.4], []), ["grp"]).first()
    assert r["auc"] is None and r["ks"] is None and r["n_negative"] == 0


def test_precision_zero_when_nothing_predicted_positive(spark):
    r = metrics.confusion(_scores(spark, [0.1], [0.2]), ["grp"]).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def _brute_auc_ks(pos, neg):
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    ks = max(abs(sum(p <= t for p in pos) / len(pos) - sum(n <= t for n in neg) / len(neg))
             for t in set(pos) | set(neg))
    return pairs / (len(pos) * len(neg)), ks


def test_exact_auc_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    pos = [round(rnd.random(), 2) for _ in range(300)]
    neg = [round(rnd.random() ** 2, 2) for _ in range(400)]
    r = metrics.auc_ks(_scores(spark, pos, neg), ["grp"]).first()
    auc, ks = _brute_auc_ks(pos, neg)
    assert r["auc"] == pytest.approx(auc, abs=1e-12)
    assert r["ks"] == pytest.approx(ks, abs=1e-12)


def test_auc_does_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    pos = [rnd.random() for _ in range(200)]
    neg = [rnd.random() * 0.8 for _ in range(200)]
    df = _scores(spark, pos, neg)
    a = metrics.auc_ks(df.repartition(1), ["grp"]).first()
    b = metrics.auc_ks(df.repartition(7), ["grp"]).first()
    assert a == b


def _long(spark, base, cur):
    rows = [("v", "2024-01-01", x) for x in base] + [("v", "2024-02-01", x) for x in cur]
    return spark.createDataFrame(rows, "variable string, snapshot_date string, value double") \
        .withColumn("snapshot_date", F.to_date("snapshot_date"))


BASE = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
CUR = [0.0, 2.0, 2.75, 3.0, 5.0, 9.0, 9.0, None]


def test_quantile_bins_example(spark):
    df = _long(spark, BASE, CUR)
    edges = drift.decile_edges(df.where("snapshot_date = '2024-01-01'"), ["variable"], bins=4)
    assert edges.first()["edges"] == [2.75, 4.5, 6.25]
    binned = (df.where("snapshot_date = '2024-02-01'").join(edges, "variable")
                .select(drift.bin_of("value", "edges", 4).alias("b")).collect())
    assert sorted(r["b"] for r in binned) == [1, 1, 1, 2, 3, 4, 4, 4]


def test_psi_numeric_example(spark):
    out = drift.psi_numeric(_long(spark, BASE, CUR), "2024-01-01", bins=4).first()
    assert out["psi"] == pytest.approx(0.274652, abs=1e-6)
    no_null = drift.psi_numeric(_long(spark, BASE, CUR[:-1]), "2024-01-01", bins=4).first()
    assert no_null["psi"] == pytest.approx(0.220935, abs=1e-6)


def test_psi_against_itself_is_zero(spark):
    out = drift.psi_numeric(_long(spark, BASE, BASE), "2024-01-01").first()
    assert out["psi"] == pytest.approx(0.0, abs=1e-12)


def test_mean_shift_example(spark):
    out = drift.mean_shift(_long(spark, BASE, CUR), "2024-01-01").first()
    assert out["csi"] == pytest.approx(0.046761, abs=1e-6)


def test_psi_categorical_example(spark):
    rows = [("v", "2024-01-01", c) for c in "aabb"] + [("v", "2024-02-01", c) for c in "abbc"]
    df = spark.createDataFrame(rows, "variable string, snapshot_date string, value string") \
        .withColumn("snapshot_date", F.to_date("snapshot_date"))
    out = drift.psi_categorical(df, "2024-01-01").first()
    assert out["psi"] == pytest.approx(3.280591, abs=1e-6)


def test_drift_tiers(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.25,), (None,), (float("nan"),)], "v double")
    tiers = [r[0] for r in df.select(drift.drift_tier("v")).collect()]
    assert tiers == ["Stable", "Moderate", "Significant", "Significant", "Significant"]


def test_histogram_shares_sum_to_one(spark):
    rows = [("v", "baseline", float(i)) for i in range(10)] + [("v", "current", 4.0), ("v", "current", None)]
    df = spark.createDataFrame(rows, "variable string, side string, value double")
    h = drift.equal_width_histogram(df).collect()
    by_side = {}
    for r in h:
        by_side.setdefault(r["side"], []).append(r["share"])
    assert all(len(v) == 20 for v in by_side.values())
    assert all(math.isclose(sum(v), 1.0) for v in by_side.values())


def test_breach_needs_two_ks_months(spark):
    rows = [("m", f"2024-0{i}-01", False, False, ks) for i, ks in zip(range(1, 5), [True, True, False, True])]
    df = spark.createDataFrame(rows, "model_version string, snapshot_date string, auc_breach boolean, "
                                     "gini_breach boolean, ks_breach boolean") \
        .withColumn("snapshot_date", F.to_date("snapshot_date"))
    out = metrics.persistent_breach(df).orderBy("snapshot_date").collect()
    assert [r["breach"] for r in out] == [False, True, False, False]


def test_thresholds_flag_only_gini_for_july_style_metrics(spark):
    df = spark.createDataFrame([(0.7457, 0.4914, 0.4460), (None, None, None)], "auc double, gini double, ks double")
    out = metrics.threshold_breaches(df).collect()
    assert [(r["auc_breach"], r["gini_breach"], r["ks_breach"]) for r in out] == [(False, True, False),
                                                                                 (False, False, False)]


def test_distributed_quantiles_equal_percentile(spark):
    from riskloom.operators import ranking
    rnd = random.Random(11)
    rows = [("a", float(rnd.randint(0, 40))) for _ in range(500)] + [("b", rnd.random()) for _ in range(333)] \
        + [("c", 2.0), ("d", None)]
    df = spark.createDataFrame(rows, "variable string, value double")
    levels = [i / 10 for i in range(1, 10)]
    expected = {r["variable"]: r["q"] for r in df.where("value is not null").groupBy("variable").agg(
        F.percentile("value", F.array(*[F.lit(q) for q in levels])).alias("q")).collect()}
    found = {r["variable"]: r["quantiles"] for r in ranking.exact_quantiles(df, ["variable"], levels).collect()}
    assert set(found) == set(expected) == {"a", "b", "c"}
    for k in expected:
        assert found[k] == pytest.approx(expected[k], abs=1e-12)


def test_one_extreme_value_leaves_the_slices_even(spark):
    from riskloom.operators import ranking
    points = spark.range(20_000).select(F.lit("a").alias("g"), F.when(F.col("id") == 0, 1e15).otherwise(
        F.col("id").cast("double")).alias("v"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        sizes = [r["count"] for r in ranking.sorted_slices(points, ["g"], "v").groupBy(ranking.SLICE).count().collect()]
    finally:
        spark.conf.set(merging, "true")
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def test_rows_of_one_variable_are_binned_where_they_are(spark, monkeypatch, capsys):
    clicks = spark.createDataFrame([("2024-01-01", 1), ("2024-01-01", 3), ("2024-02-01", 2)], "day string, fe_8 int")
    clicks = clicks.select(F.to_date("day").alias("snapshot_date"), "fe_8")
    monkeypatch.setattr(monitoring, "silver_table", lambda *_: clicks)
    # Large tables are joined by sorting, which would bring all rows of the variable into one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        bins = monitoring.quantile_bins(spark, "")
        bins.explain()
        assert "BroadcastHashJoin [variable" in capsys.readouterr().out
        assert sorted((r["snapshot_date"].month, r["bin"], r["n"]) for r in bins.collect()) == [(1, 1, 1), (1, 10, 1), (2, 5, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
