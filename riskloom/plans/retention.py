"""Removal of customers whose loans ended long ago from every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_AS_OF, RAW_SOURCES
from riskloom.functions.cleaning import parse_date
from riskloom.operators.profile import union_all
from riskloom.plans.inputs import feature_store_plan, label_store, raw, shift_month
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import materialize, write_by_month

RETENTION_MONTHS = 6
#: Tables are stored by this date; their own columns stay as they are.
STORED_BY = "stored_date"
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


def expired_customers(ledger_raw: DataFrame, before: str) -> DataFrame:
    """Customers whose dated ledger rows are all from before that day."""
    last = ledger_raw.where("Customer_ID is not null").groupBy("Customer_ID").agg(
        F.max(parse_date("snapshot_date")).alias("last"))
    return last.where(F.col("last") < F.lit(before).cast("date")).select("Customer_ID")


def store_by_date(table: DataFrame, path: str) -> None:
    """Store a table by snapshot date; rows without a valid one are stored together."""
    write_by_month(table.withColumn(STORED_BY, parse_date("snapshot_date")), path, STORED_BY)


def purge(spark: SparkSession, paths: dict[str, str], expired: DataFrame) -> DataFrame:
    """Remove all rows of the customers in ``expired`` from tables stored by ``store_by_date``.

    Only dates that lose rows are rewritten. What stays of them is set aside
    first, so that a purge that breaks off loses nothing. Returns the rows
    removed and kept per table and date stored before.
    """
    work = fresh_work_dir(spark, "purge")
    expired = materialize(expired.distinct(), f"{work}/expired")
    marked = expired.withColumn("gone", F.lit(True))
    counts = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        before = materialize(stored.select(STORED_BY, "Customer_ID").join(marked, "Customer_ID", "left").groupBy(STORED_BY).agg(
            F.count("*").alias("n_before"), F.count("gone").alias("n_found")), f"{work}/{name}-counts")
        touched = [row[STORED_BY] for row in before.where("n_found > 0").select(STORED_BY).collect()]
        if touched:
            dated = [day for day in touched if day is not None]
            chosen = F.col(STORED_BY).isin(dated) if dated else F.lit(False)
            if None in touched:
                chosen = chosen | F.col(STORED_BY).isNull()
            kept = materialize(stored.where(chosen).join(expired, "Customer_ID", "left_anti").select(*stored.columns),
                               f"{work}/{name}-kept")
            write_by_month(kept, path, STORED_BY, months=[_UNDATED if day is None else day for day in touched])
        after = spark.read.schema(stored.schema).parquet(path).groupBy(F.col(STORED_BY).alias("day")).agg(F.count("*").alias("n_after"))
        kept_rows = F.coalesce("n_after", F.lit(0))
        counts.append(before.join(after, F.col(STORED_BY).eqNullSafe(F.col("day")), "left").select(
            F.lit(name).alias("table_name"), F.col(STORED_BY).alias("snapshot_date"),
            (F.col("n_before") - kept_rows).alias("n_removed"), kept_rows.alias("n_kept")))
    return union_all(counts)


def retention_purge(spark: SparkSession, root: str, run_date: str = DEFAULT_AS_OF, months: int = RETENTION_MONTHS,
                    out: str | None = None) -> DataFrame:
    """Store the raw, score and gold tables, then purge customers without a ledger row in the last ``months`` months."""
    out = out or fresh_work_dir(spark, "stored")
    tables = {name: raw(spark, root, name) for name in (*RAW_SOURCES, "score_log", "candidate_scores")}
    tables |= {"gold_feature_store": feature_store_plan(spark, root), "gold_label_store": label_store(spark, root)}
    paths = {name: f"{out}/{name}" for name in tables}
    for name, table in tables.items():
        store_by_date(table, paths[name])
    return purge(spark, paths, expired_customers(tables["lms_loan_daily"], shift_month(run_date, -months)))
