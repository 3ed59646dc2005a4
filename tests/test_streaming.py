"""Streaming upserts survive restarts and equal the batch definitions.

The extracts below are made up for the test: three loans over a few months,
with late rows, a re-extract with corrected amounts, exact repeats, a null
customer and an unparsable snapshot date.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from riskloom.operators import gold, silver
from riskloom.sources.tables import RAW_SCHEMAS
from riskloom.streaming import ledger as streams

T = datetime.datetime


def _row(loan, cust, start, n, overdue, snap, ts, paid=10.0):
    return (loan, cust, start, 10, n, 100.0, 10.0, paid, overdue, 100.0 - 10 * n, snap, ts)


EXTRACTS = [
    [_row("L1", "C1", "2024-01-01", i, 0.0, f"2024-0{i + 1}-01", T(2024, i + 1, 2)) for i in range(4)],
    [_row("L2", "C2", "2024-01-01", i, 5.0 if i == 2 else 0.0, f"2024-0{i + 1}-01", T(2024, i + 1, 2))
     for i in range(5)],
    [_row("L1", "C1", "2024-01-01", 4, 0.0, "2024-05-01", T(2024, 5, 2)),
     _row("L1", "C1", "2024-01-01", 4, 0.0, "2024-05-01", T(2024, 5, 2)),
     _row("L3", None, "2024-01-01", 4, 9.0, "2024-05-01", T(2024, 5, 3)),
     _row("L3", "C3", "2024-01-01", 4, 1.0, "n/a", T(2024, 5, 3))],
    # Late re-extract: L1 instalment 4 turns overdue, arriving months later.
    [_row("L1", "C1", "2024-01-01", 4, 7.0, "2024-05-01", T(2024, 8, 20), paid=3.0)],
]


def _write_extract(spark, folder, i, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["lms_loan_daily"]).coalesce(1).write.parquet(
        os.path.join(folder, f"extract={i:03d}"))


def _all_rows(spark):
    return spark.createDataFrame([r for e in EXTRACTS for r in e], RAW_SCHEMAS["lms_loan_daily"])


def test_ledger_upsert_with_restarts_equals_latest_extract(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    os.makedirs(src)
    for i, rows in enumerate(EXTRACTS[:2]):
        _write_extract(spark, src, i, rows)
    streams.run_ledger_upsert(spark, src, table, ckpt, files_per_trigger=1)
    for i, rows in enumerate(EXTRACTS[2:], start=2):
        _write_extract(spark, src, i, rows)
    # Restart: a new query on the same checkpoint picks up only the new files.
    kept = streams.run_ledger_upsert(spark, src, table, ckpt, files_per_trigger=1).read()
    expected = streams.latest_extract(streams.typed_extract(_all_rows(spark)))
    assert sorted(kept.collect()) == sorted(expected.collect())
    l1 = kept.where((F.col("loan_id") == "L1") & (F.col("installment_num") == 4)).first()
    assert l1["overdue_amt"] == 7.0 and l1["paid_amt"] == 3.0
    # Rerunning with nothing new changes nothing.
    again = streams.run_ledger_upsert(spark, src, table, ckpt, files_per_trigger=1).read()
    assert sorted(again.collect()) == sorted(kept.collect())


def test_label_stream_equals_batch_label_store(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    os.makedirs(src)
    for i, rows in enumerate(EXTRACTS):
        _write_extract(spark, src, i, rows)
        streams.run_label_stream(spark, src, table, ckpt)
    kept = streams.label_table(spark, table).read()
    batch = gold.label_store(silver.clean_ledger(_all_rows(spark)))
    assert sorted(kept.collect()) == sorted(batch.collect())
    by_loan = {r["Customer_ID"]: r["label"] for r in kept.collect()}
    assert by_loan == {"C1": 1, "C2": 0}
