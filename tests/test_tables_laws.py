"""Table-maintenance laws: idempotent landing, registry upsert, append-only promotion log."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F
from riskloom.plans import landing


def test_landing_a_month_twice_is_idempotent_and_leaves_other_months(spark, sf0001):
    out = tempfile.mkdtemp(prefix="bronze-")
    first = landing.land_month(spark, sf0001, out, "2024-01-01").collect()
    landing.land_month(spark, sf0001, out, "2024-02-01")
    jan = sorted(spark.read.parquet(f"{out}/lms_loan_daily").where(
        F.col("snapshot_date") == F.lit(datetime.date(2024, 1, 1))).collect())
    again = landing.land_month(spark, sf0001, out, "2024-01-01").collect()
    assert sorted(first) == sorted(again)
    jan2 = sorted(spark.read.parquet(f"{out}/lms_loan_daily").where(
        F.col("snapshot_date") == F.lit(datetime.date(2024, 1, 1))).collect())
    assert jan == jan2
    months = {r[0] for r in spark.read.parquet(f"{out}/lms_loan_daily").select("snapshot_date").distinct().collect()}
    assert months == {datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)}
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert counts["lms_loan_daily"] == len(jan)


def test_landing_a_month_without_rows_reports_zero(spark, sf0001):
    out = tempfile.mkdtemp(prefix="bronze-")
    rows = landing.land_month(spark, sf0001, out, "1999-01-01").collect()
    assert all(r["row_count"] == 0 for r in rows) and len(rows) == 4
