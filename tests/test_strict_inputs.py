"""Values that look valid to a cast, and reads that fail, must not pass unnoticed."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.functions.cleaning import clean_number, parse_date, strip_padding
from riskloom.operators.splits import history_splits
from riskloom.sources.sinks import write_table
from riskloom.streaming.upsert_table import BucketedUpsertTable


def test_only_plain_numbers_and_dates_are_read(spark):
    texts = ["12", "12d", "Infinity", "NaN", "-1.5e2", ".5", "_7_", "1\n2", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        clean_number("t").alias("n"), strip_padding("t").alias("p")).collect()
    expected = [12, None, None, None, -150, 0.5, 7, None, None, None]
    assert [r.n for r in rows] == expected and [r.p for r in rows] == expected
    dates = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",), ("2024-02-30",)], "t string")
    assert [r[0] for r in dates.select(parse_date("t")).collect()] == [datetime.date(2024, 1, 2), None, None]


def test_overwriting_a_table_removes_its_old_partitions(spark, tmp_path):
    rows, path = spark.range(4).withColumn("part", F.col("id") % 2), str(tmp_path / "table")
    write_table(rows, path, "part")
    write_table(rows.where("part = 0"), path, "part")
    assert {r.part for r in spark.read.parquet(path).collect()} == {0}


def test_a_damaged_manifest_fails_the_batch(spark, tmp_path):
    rows = spark.range(3)
    table = BucketedUpsertTable(spark, str(tmp_path / "state"), ["id"], rows.schema, lambda df: df.distinct(), 2)
    table.apply_batch(rows, 0)
    # Made up for the test: a manifest file that isn't Parquet.
    (tmp_path / "state" / "_manifest" / "part-damaged.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        table.apply_batch(spark.range(1), 1)


def test_splits_do_not_share_a_month(spark):
    days = ["2023-10-05", "2023-11-10", "2023-11-20", "2023-12-15"]
    loans = spark.createDataFrame([(datetime.date.fromisoformat(d),) for d in days], "loan_start_date date")
    found = {(str(r.loan_start_date)[:7], r.split) for r in history_splits(loans).collect()}
    assert found == {("2023-10", "test"), ("2023-11", "test"), ("2023-12", "oot")}
