"""Shared inputs of the jobs: raw, silver and gold tables built from a raw folder."""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import RAW_SOURCES
from riskloom.operators import gold, silver
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import write_by_month
from riskloom.sources.tables import read_raw


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_raw(spark, root, name)


def silver_table(spark: SparkSession, root: str, name: str, month=None) -> DataFrame:
    return silver.SILVER_CLEANERS[name](read_raw(spark, root, name), month)


def shift_month(day: str, k: int) -> str:
    """The ``yyyy-MM-dd`` date ``k`` calendar months later, at most the end of its month."""
    d = datetime.date.fromisoformat(day)
    year, month = divmod(d.year * 12 + d.month - 1 + k, 12)
    return datetime.date(year, month + 1, min(d.day, calendar.monthrange(year, month + 1)[1])).isoformat()


def features_from(tables: dict[str, DataFrame], months=None, since: str | None = None) -> DataFrame:
    """Gold feature rows of every month, of some, or of those from ``since`` on, from raw tables by name.

    Only the raw rows that those months depend on are read: their own and the
    activity of the three months before each.
    """
    own = history = None
    if months is not None:
        own = [str(m) for m in months]
        history = sorted({shift_month(m, -k) for m in own for k in range(gold.LOOKBACK_MONTHS + 1)})
    elif since is not None:
        own = F.col("snapshot_date") >= since
        history = F.col("snapshot_date") >= shift_month(since, -gold.LOOKBACK_MONTHS)
    return gold.feature_store(
        silver.clean_attributes(tables["features_attributes"], own),
        silver.clean_financials(tables["features_financials"], own),
        silver.clean_clickstream(tables["feature_clickstream"], history),
        silver.clean_ledger(tables["lms_loan_daily"], own),
    )


def feature_store_plan(spark: SparkSession, root: str, months=None, since: str | None = None) -> DataFrame:
    """The lazy plan of ``features_from`` for the raw tables under ``root``."""
    return features_from({name: read_raw(spark, root, name) for name in RAW_SOURCES}, months, since)


def feature_store(spark: SparkSession, root: str, columns=None, months=None, since: str | None = None) -> DataFrame:
    """Gold feature rows of the chosen months, built from the raw tables under ``root``.

    The table is written once, partitioned by month, to the shared work
    folder and read back, as the gold layer would be: jobs that scan it
    several times (baseline and current months, numeric and categorical
    drift) then prune partitions of a stored table instead of rebuilding
    the joins and aggregates each time. ``columns`` limits the table to the
    columns a job reads.
    """
    plan = feature_store_plan(spark, root, months, since)
    if columns is not None:
        # Catalyst prunes the aggregates and joins that feed unused columns.
        keep = ["Customer_ID", "loan_start_date", "snapshot_date"]
        plan = plan.select(*keep, *[c for c in columns if c not in keep])
    path = f"{fresh_work_dir(spark, 'gold')}/feature_store"
    write_by_month(plan, path)
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)


def store_months(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Months of the feature and label stores, found without building either store."""
    ledger = silver_table(spark, root, "lms_loan_daily").select("snapshot_date", "loan_start_date", "mob")
    clicks = silver_table(spark, root, "feature_clickstream").select("snapshot_date")
    return gold.feature_months(clicks, ledger), gold.label_months(ledger)


def label_store(spark: SparkSession, root: str, months=None) -> DataFrame:
    """Gold label rows of every month or of some."""
    return gold.label_store(silver_table(spark, root, "lms_loan_daily", months))
