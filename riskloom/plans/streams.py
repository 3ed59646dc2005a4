"""Streaming jobs over the raw ledger file of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import fresh_work_dir
from riskloom.streaming import ledger as ledger_streams

LEDGER_FILE = "lms_loan_daily.parquet"


def ledger_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger into the current-ledger table and return the kept table."""
    work = fresh_work_dir(spark, "ledger-stream")
    table = ledger_streams.run_ledger_upsert(spark, root, f"{work}/table", f"{work}/checkpoint", glob=LEDGER_FILE)
    return table.read()


def label_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger into the month-four label store and return the kept table."""
    work = fresh_work_dir(spark, "label-stream")
    table = ledger_streams.run_label_stream(spark, root, f"{work}/table", f"{work}/checkpoint", glob=LEDGER_FILE)
    return table.read()
