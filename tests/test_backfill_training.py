"""Laws of the layered build and of the training inputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from riskloom.plans import modeling, pipeline


def _read(spark, path):
    return sorted(spark.read.parquet(path).collect())


def test_backfill_equals_month_by_month_and_reruns_change_nothing(spark, sf0001):
    together = tempfile.mkdtemp(prefix="layers-")
    apart = tempfile.mkdtemp(prefix="layers-")
    counts = pipeline.build_layers(spark, sf0001, together, "2023-04-01", "2023-06-01").collect()
    # Months one at a time, out of order.
    for m in ("2023-06-01", "2023-04-01", "2023-05-01"):
        pipeline.build_layers(spark, sf0001, apart, m, m)
    for layer in ("gold/feature_store", "gold/label_store", "silver/lms_loan_daily", "bronze/features_attributes"):
        assert _read(spark, f"{together}/{layer}") == _read(spark, f"{apart}/{layer}"), layer
    before = _read(spark, f"{together}/gold/feature_store")
    pipeline.build_layers(spark, sf0001, together, "2023-05-01", "2023-05-01")
    assert _read(spark, f"{together}/gold/feature_store") == before
    assert [r["snapshot_date"].isoformat() for r in counts] == ["2023-04-01", "2023-05-01", "2023-06-01"]


def test_cleaned_months_are_written_where_they_are(spark, sf0001, monkeypatch):
    write, shuffles = pipeline.write_by_month, {}

    def watched(df, path, *args, **options):
        # Shuffles are numbered in order, and asking takes a number too.
        before = spark._jsc.sc().newShuffleId()
        write(df, path, *args, **options)
        shuffles[path.split("/")[-2]] = shuffles.get(path.split("/")[-2], 0) + spark._jsc.sc().newShuffleId() - before - 1

    monkeypatch.setattr(pipeline, "write_by_month", watched)
    pipeline.build_layers(spark, sf0001, tempfile.mkdtemp(prefix="layers-"), "2023-04-01", "2023-05-01")
    assert shuffles["silver"] == 0 < shuffles["bronze"]


def test_month_without_history_is_skipped(spark, sf0001):
    out = tempfile.mkdtemp(prefix="layers-")
    counts = pipeline.build_layers(spark, sf0001, out, "2023-01-01", "2023-01-01").first()
    assert counts["feature_rows"] == 0


def test_splits_are_disjoint_and_ordered(spark, sf001):
    splits = modeling.ordinal_split(spark, sf001).orderBy("feature_month").collect()
    assert [r["split"] for r in splits] == ["train"] * 6 + ["val", "test", "oot"]
    rows = modeling.training_set(spark, sf001)
    per_month = rows.groupBy("feature_month").agg(F.count_distinct("split").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_month)


def test_folds_are_balanced_within_label_and_month(spark, sf001):
    folds = modeling.stratified_folds(spark, sf001)
    sizes = folds.groupBy("label", "feature_month", "fold").count().groupBy("label", "feature_month").agg(
        (F.max("count") - F.min("count")).alias("gap"), F.count("*").alias("k")).collect()
    assert all(r["gap"] <= 1 for r in sizes)
    again = modeling.stratified_folds(spark, sf001)
    assert sorted(folds.collect()) == sorted(again.collect())


def test_month_lists_match_the_stores(spark, sf001):
    from riskloom.plans.inputs import feature_store, label_store, store_months
    feats, labels = store_months(spark, sf001)
    feature_store_months = feature_store(spark, sf001).select("snapshot_date").distinct()
    label_store_months = label_store(spark, sf001).select("snapshot_date").distinct()
    assert sorted(feats.collect()) == sorted(feature_store_months.collect())
    assert sorted(labels.collect()) == sorted(label_store_months.collect())
