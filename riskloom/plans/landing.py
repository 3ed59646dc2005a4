"""Landing (bronze), cleaning (silver) and raw-data profiling jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import RAW_SOURCES
from riskloom.functions.cleaning import parse_date
from riskloom.operators import profile, silver
from riskloom.plans.inputs import raw, silver_table
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import read_by_month, write_by_month, write_table
from riskloom.sources.tables import read_raw

DEFAULT_LANDING_MONTH = "2024-01-01"
PROFILED_NUMERIC_FINANCIALS = (
    "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment", "Changed_Credit_Limit",
    "Num_Credit_Inquiries", "Outstanding_Debt", "Credit_Utilization_Ratio", "Credit_History_Years",
    "Credit_History_Months", "Credit_History_Age_Months", "Total_EMI_per_month",
    "Amount_invested_monthly", "Monthly_Balance",
)


def land_month(spark: SparkSession, raw_root: str, bronze_root: str, month: str,
               sources=RAW_SOURCES) -> DataFrame:
    """Land each raw source's rows of ``month`` into ``bronze_root/<table>``.

    Rows are landed as given, with ``snapshot_date`` parsed to a date; the
    month's partition is replaced and other months stay. A source without
    rows for the month writes nothing. Returns rows landed per source; the
    count is observed during the write, so the source is read once.
    """
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("snapshot_date", T.DateType()),
                           T.StructField("row_count", T.LongType())])
    rows = []
    for name in sources:
        df = read_raw(spark, raw_root, name)
        if "snapshot_date" not in df.columns:
            raise ValueError(f"raw source {name} has no snapshot_date column")
        landed = (df.where(F.col("snapshot_date") == F.lit(month))
                    .withColumn("snapshot_date", parse_date("snapshot_date"))
                    .where(F.col("snapshot_date").isNotNull()))
        seen = Observation(f"landed_{name}")
        write_by_month(landed.observe(seen, F.count(F.lit(1)).alias("n")), f"{bronze_root}/{name}")
        rows.append((name, month, _observed_count(seen, landed)))
    data = [(n, datetime.date.fromisoformat(m), c) for n, m, c in rows]
    return spark.createDataFrame(data, schema)


def _observed_count(seen: Observation, landed: DataFrame) -> int:
    """Rows counted during the write; recounted when the write ran no job.

    When adaptive execution proves the input empty it replaces the plan,
    observation included, so the count is taken from the filtered source
    instead (a pruned scan of one month).
    """
    try:
        return int(seen.get.get("n", 0) or 0)
    except Exception:
        return int(landed.count())


def bronze_ingest(spark: SparkSession, root: str, month: str = DEFAULT_LANDING_MONTH) -> DataFrame:
    """Land one month of every raw source into a fresh bronze folder; rows landed per source."""
    return land_month(spark, root, fresh_work_dir(spark, "bronze"), month)


def _silver_job(spark: SparkSession, root: str, name: str, month=None) -> DataFrame:
    cleaned = silver_table(spark, root, name, month)
    path = f"{fresh_work_dir(spark, 'silver')}/{name}"
    write_by_month(cleaned, path)
    return read_by_month(spark, path, like=cleaned)


def silver_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned attribute snapshots, written per month and read back."""
    return _silver_job(spark, root, "features_attributes")


def silver_financials(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned financial snapshots, written per month and read back."""
    return _silver_job(spark, root, "features_financials")


def silver_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Typed activity snapshots, written per month and read back."""
    return _silver_job(spark, root, "feature_clickstream")


def silver_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Typed ledger with months on book and overdue flag, written per month and read back."""
    return _silver_job(spark, root, "lms_loan_daily")


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count per snapshot month of every raw source, in date order."""
    frames = [profile.snapshot_counts(raw(spark, root, n).select("snapshot_date"), n) for n in RAW_SOURCES]
    return profile.union_all(frames).orderBy("table_name", F.asc_nulls_last("snapshot_date"))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest date of each dated column of each raw source."""
    frames = [profile.date_coverage(raw(spark, root, n).select("snapshot_date"), n, "snapshot_date")
              for n in RAW_SOURCES]
    frames.append(profile.date_coverage(raw(spark, root, "lms_loan_daily").select("loan_start_date"),
                                        "lms_loan_daily", "loan_start_date"))
    return profile.union_all(frames)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows and rows without a customer in every raw source."""
    names = (*RAW_SOURCES, "score_log", "model_metadata")
    return profile.union_all([profile.duplicate_audit(read_raw(spark, root, n, declared=False), n)
                              for n in names])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency and share of the raw categorical values, most frequent first."""
    attrs = raw(spark, root, "features_attributes")
    fins = raw(spark, root, "features_financials")
    frames = [profile.value_counts(attrs, "Occupation")]
    frames += [profile.value_counts(fins, c) for c in ("Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour")]
    return profile.union_all(frames)


def late_row_audit(spark: SparkSession, root: str, lag_days: int = 7) -> DataFrame:
    """Rows extracted after their month was processed, and months needing a rerun."""
    return profile.union_all([
        profile.late_rows(raw(spark, root, n).select("snapshot_date", "extract_ts"), n, lag_days)
        for n in ("lms_loan_daily", "feature_clickstream")])


def approx_distinct_borrowers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct borrowers and loans per ledger snapshot month (HyperLogLog++)."""
    ledger = raw(spark, root, "lms_loan_daily")
    d = parse_date("snapshot_date")
    return (ledger.where(d.isNotNull()).groupBy(d.alias("snapshot_date"))
                  .agg(F.approx_count_distinct("Customer_ID", rsd).alias("borrowers"),
                       F.approx_count_distinct("loan_id", rsd).alias("loans")))


def approx_feature_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of every cleaned numeric financial column per month."""
    fins = silver_table(spark, root, "features_financials")
    long = fins.unpivot([F.col("snapshot_date")],
                        [F.col(c).cast("double").alias(c) for c in PROFILED_NUMERIC_FINANCIALS],
                        "column", "value")
    q = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (long.where(F.col("value").isNotNull()).groupBy("column", "snapshot_date")
                .agg(q.cast("array<double>").alias("_q"))
                .select("column", "snapshot_date", F.col("_q")[0].alias("q25"),
                        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def unexpected_categories(spark: SparkSession, root: str) -> DataFrame:
    """Loan-type list elements that are neither an expected type nor the default."""
    from riskloom.config import DEFAULT_LOAN_TYPE, LOAN_TYPES
    fins = silver_table(spark, root, "features_financials").select("Type_of_Loan_list")
    expected = [*LOAN_TYPES, DEFAULT_LOAN_TYPE]
    items = fins.select(F.explode(F.array_distinct("Type_of_Loan_list")).alias("value"))
    return (items.where(~F.col("value").isin(expected)).groupBy("value")
                 .agg(F.count("*").alias("n_rows")))


def cleaning_audit(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write the rows that cleaning drops to quarantine tables and count lost values per column."""
    quarantine = quarantine or fresh_work_dir(spark, "quarantine")
    counts = []
    for name in RAW_SOURCES:
        rows = raw(spark, root, name)
        write_table(silver.dropped_rows(rows), f"{quarantine}/{name}")
        counts.append(silver.lost_values(rows, name))
    return profile.union_all(counts)


def land_history(delivery: DataFrame, path: str) -> None:
    """Replace everything landed under ``path`` with a full delivery, partitioned by snapshot date.

    Months that the delivery lacks disappear. Rows whose date is unreadable are
    landed without one.
    """
    dated = delivery.withColumn("snapshot_date", parse_date("snapshot_date"))
    write_table(dated.hint("rebalance", "snapshot_date"), path, partition_col="snapshot_date")


def landed_counts(spark: SparkSession, bronze_root: str, sources=RAW_SOURCES) -> DataFrame:
    """Rows per landed source and snapshot date."""
    return profile.union_all([
        spark.read.parquet(f"{bronze_root}/{name}").groupBy("snapshot_date").agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.col("snapshot_date").cast("date"), "row_count") for name in sources])
