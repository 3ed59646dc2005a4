"""A purge removes expired customers everywhere and touches nothing else."""

from __future__ import annotations

import os
import tempfile

from riskloom.plans.retention import expired_customers, purge, store_by_date


def _stored(path):
    return {day: sorted(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if "=" in day}


def test_a_purge_rewrites_only_dates_that_lose_rows(spark):
    # Made-up rows: "old" has expired, "Old" and "new" have not, "undated" has no valid date.
    rows = [("old", "2024-01-01", 1), ("old", "n/a", 2), ("old", "2024-02-01", 3), ("new", "2024-01-01", 4), ("new", "2024-01-01", 4),
            ("new", "2024-08-01", 5), ("Old", "2024-07-01", 6), ("undated", "2024-02-30", 7), (None, "2023-01-01", 8), (None, None, 9)]
    ledger = spark.createDataFrame(rows, "Customer_ID string, snapshot_date string, amount int")
    expired = expired_customers(ledger, "2024-06-01")
    assert [r["Customer_ID"] for r in expired.collect()] == ["old"]
    path = tempfile.mkdtemp(prefix="ledger-")
    store_by_date(ledger, path)
    before = _stored(path)
    found = {str(r["snapshot_date"]): (r["n_removed"], r["n_kept"]) for r in purge(spark, {"ledger": path}, expired).collect()}
    assert found == {"None": (1, 2), "2023-01-01": (0, 1), "2024-01-01": (1, 2), "2024-02-01": (1, 0), "2024-07-01": (0, 1),
                     "2024-08-01": (0, 1)}
    after = _stored(path)
    changed = {day.split("=")[1] for day in before if before[day] != after.get(day)}
    assert changed == {"__HIVE_DEFAULT_PARTITION__", "2024-01-01", "2024-02-01"}
    kept = [tuple(r) for r in spark.read.parquet(path).select("Customer_ID", "snapshot_date", "amount").collect()]
    assert sorted(kept, key=repr) == sorted((r for r in rows if r[0] != "old"), key=repr)
    assert not [r for r in purge(spark, {"ledger": path}, expired).collect() if r["n_removed"]]
