"""Late rows change the months they touch, and only those."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.config import RAW_SOURCES
from riskloom.plans import pipeline, refresh
from riskloom.plans.landing import land_history, landed_counts
from riskloom.sources.tables import read_exports, read_raw


def _files(root, layer):
    return {month: sorted(os.listdir(f"{root}/{layer}/{month}")) for month in os.listdir(f"{root}/{layer}") if "=" in month}


def _rows(spark, root, layer):
    return sorted(spark.read.parquet(f"{root}/{layer}").withColumn("snapshot_date", F.col("snapshot_date").cast("string"))
                  .collect(), key=repr)


def test_a_refresh_equals_a_full_build_and_leaves_other_months(spark, sf001):
    out, full = (tempfile.mkdtemp(prefix="stores-") for _ in range(2))
    tables = {n: read_raw(spark, sf001, n).where("snapshot_date between '2023-09-01' and '2024-08-31'") for n in RAW_SOURCES}
    # One customer's activity of February arrives late, and so do all ledger rows of May.
    customer = tables["feature_clickstream"].where("snapshot_date = '2024-02-01'").groupBy("Customer_ID").count().join(
        tables["lms_loan_daily"].where("loan_start_date = '2024-04-01'"), "Customer_ID").first()["Customer_ID"]
    conditions = {"feature_clickstream": (F.col("snapshot_date") == "2024-02-01") & (F.col("Customer_ID") == customer),
                  "lms_loan_daily": F.col("snapshot_date") == "2024-05-01"}
    late = {n: tables[n].where(F.coalesce(c, F.lit(False))) for n, c in conditions.items()}
    early = tables | {n: tables[n].where(~F.coalesce(c, F.lit(False))) for n, c in conditions.items()}
    refresh.build_gold(early, out)
    before = {layer: _files(out, layer) for layer in ("features", "labels")}
    changed = {(r["layer"], r["snapshot_date"].month): r for r in refresh.refresh_gold(tables, late, out).collect()}
    refresh.build_gold(tables, full)
    for layer, touched in (("features", {3, 4, 5}), ("labels", {5})):
        assert _rows(spark, out, layer) == _rows(spark, full, layer)
        after = _files(out, layer)
        assert {int(m[-5:-3]) for m in after if after[m] != before[layer].get(m)} == touched
    assert changed["features", 4]["n_changed"] >= 1 and changed["features", 4]["n_added"] == 0
    assert changed["features", 5]["n_added"] == changed["features", 5]["n_rows"] > 0
    assert changed["labels", 5]["n_added"] == changed["labels", 5]["n_rows"] > 0
    assert refresh.refresh_gold(tables, late, out).count() == 0


def test_a_backfill_forgets_months_that_left_the_source(spark, sf0001):
    source, out, fresh = (tempfile.mkdtemp(prefix="layers-") for _ in range(3))
    for name in RAW_SOURCES:
        read_raw(spark, sf0001, name).where("snapshot_date <> '2023-05-01'").write.parquet(f"{source}/{name}.parquet")
    pipeline.build_layers(spark, sf0001, out, "2023-04-01", "2023-06-01")
    again = pipeline.build_layers(spark, source, out, "2023-04-01", "2023-06-01").collect()
    assert again == pipeline.build_layers(spark, source, fresh, "2023-04-01", "2023-06-01").collect()
    for layer in ("gold/feature_store", "gold/label_store", "silver/lms_loan_daily", "bronze/features_attributes"):
        assert _rows(spark, out, layer) == _rows(spark, fresh, layer), layer


def test_a_full_delivery_replaces_the_history(spark):
    out = tempfile.mkdtemp(prefix="bronze-")
    rows = spark.createDataFrame([("a", "2023-01-01"), ("b", "2023-02-01"), (None, "n/a"), ("c", None)],
                                 "Customer_ID string, snapshot_date string")
    land_history(rows, f"{out}/activity")
    for _ in range(2):
        land_history(rows.where("coalesce(snapshot_date, '') <> '2023-01-01'"), f"{out}/activity")
        found = landed_counts(spark, out, ["activity"]).collect()
        assert sorted((str(r["snapshot_date"]), r["row_count"]) for r in found) == [("2023-02-01", 1), ("None", 2)]


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_exports_with_other_columns_are_one_table(spark, order):
    out = tempfile.mkdtemp(prefix="exports-")
    exports = {"old": spark.sql("select 'a' Customer_ID, '2023-01-01' snapshot_date, 1 fe_1"),
               "new": spark.sql("select 7 extra, 3 fe_2, 2 fe_1, 'n/a' snapshot_date, 'b' Customer_ID")}
    for place, name in enumerate(order):
        exports[name].write.parquet(f"{out}/{place}")
    found = read_exports(spark, out, "feature_clickstream")
    assert "extra" not in found.columns and found.columns[:3] == ["Customer_ID", "snapshot_date", "fe_1"]
    assert sorted((r["Customer_ID"], str(r["snapshot_date"]), r["fe_1"], r["fe_2"], r["fe_20"]) for r in found.collect()) == [
        ("a", "2023-01-01", 1, None, None), ("b", "None", 2, 3, None)]
