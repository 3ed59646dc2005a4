"""Gold-layer jobs: the point-in-time feature store and the delayed label store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import gold
from riskloom.plans.inputs import feature_store_plan, silver_table
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import read_by_month, write_by_month


def gold_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """New-loan features of every month, written per month and read back."""
    store = feature_store_plan(spark, root)
    path = f"{fresh_work_dir(spark, 'gold')}/feature_store"
    write_by_month(store, path)
    return read_by_month(spark, path, like=store)


def gold_label_store(spark: SparkSession, root: str) -> DataFrame:
    """Delayed month-four labels of every month, written per month and read back."""
    labels = gold.label_store(silver_table(spark, root, "lms_loan_daily"))
    path = f"{fresh_work_dir(spark, 'gold')}/label_store"
    write_by_month(labels, path)
    return read_by_month(spark, path, like=labels)
