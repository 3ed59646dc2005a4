"""Multi-month and monthly-cycle jobs that chain the layers."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FIRST_DEPLOYMENT, LABEL_MOB, RAW_SOURCES, TRAINING_MONTHS
from riskloom.functions.cleaning import parse_date
from riskloom.operators import gold, governance, silver
from riskloom.plans import governance as governance_jobs
from riskloom.plans import monitoring
from riskloom.plans.inputs import raw, shift_month
from riskloom.plans.lifecycle import ModelLifecycle, month_range
from riskloom.session import fresh_work_dir, path_exists
from riskloom.sources.sinks import read_by_month, write_by_month
from riskloom.sources.tables import read_raw
from riskloom.sources.versions import VersionedTable

DEFAULT_RUN_DATE = "2024-12-01"


def build_layers(spark: SparkSession, raw_root: str, out_root: str, first: str, last: str,
                 lookback: int = gold.LOOKBACK_MONTHS) -> DataFrame:
    """Land, clean and build gold for every month of [first, last] in one run.

    Each layer is one plan over all months of the range. Only months of the
    range are replaced, with nothing where the sources no longer have rows, so
    that a rerun equals a fresh build. The activity lookback of the first months is
    cleaned from the raw rows in the same plan (and not written), so each
    month's features depend only on raw data of that month and the three
    before it, whatever was run earlier. Months without three prior months
    of activity yield no feature rows.
    """
    months = month_range(first, last)
    for name in RAW_SOURCES:
        landed = (read_raw(spark, raw_root, name).where(F.col("snapshot_date").isin(months))
                  .withColumn("snapshot_date", parse_date("snapshot_date")))
        write_by_month(landed, f"{out_root}/bronze/{name}", months=months)
    cleaned = {}
    for name in RAW_SOURCES:
        bronze = spark.read.parquet(f"{out_root}/bronze/{name}").where(
            F.col("snapshot_date").isin([datetime.date.fromisoformat(m) for m in months]))
        bronze = bronze.withColumn("snapshot_date", F.date_format("snapshot_date", "yyyy-MM-dd"))
        df = silver.SILVER_CLEANERS[name](bronze)
        # Cleaning keeps the rows where they are, and the landed files hold one month each.
        write_by_month(df, f"{out_root}/silver/{name}", months=months, rebalance=False)
        cleaned[name] = read_by_month(spark, f"{out_root}/silver/{name}", like=df).where(
            F.col("snapshot_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    history = month_range(shift_month(first, -lookback), last)
    clicks = silver.clean_clickstream(raw(spark, raw_root, "feature_clickstream"), history)
    features = gold.feature_store(cleaned["features_attributes"], cleaned["features_financials"], clicks,
                                  cleaned["lms_loan_daily"])
    write_by_month(features, f"{out_root}/gold/feature_store", months=months)
    labels = gold.label_store(cleaned["lms_loan_daily"])
    write_by_month(labels, f"{out_root}/gold/label_store", months=months)
    spine = spark.createDataFrame([(datetime.date.fromisoformat(m),) for m in months], "snapshot_date date")
    frange = F.col("snapshot_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
    fcount = _count_months(spark, f"{out_root}/gold/feature_store", frange, "feature_rows")
    lcount = _count_months(spark, f"{out_root}/gold/label_store", frange, "label_rows")
    return (spine.join(fcount, "snapshot_date", "left").join(lcount, "snapshot_date", "left")
                 .select("snapshot_date", F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"),
                         F.coalesce("label_rows", F.lit(0)).cast("long").alias("label_rows")))


def _count_months(spark: SparkSession, path: str, cond, name: str) -> DataFrame:
    """Rows per month of a layer; a layer that was never written has none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"snapshot_date date, {name} long")
    df = spark.read.schema("snapshot_date date").parquet(path)
    return df.where(cond).groupBy("snapshot_date").agg(F.count("*").alias(name))


def months_of(spark: SparkSession, root: str) -> tuple[str, str]:
    """First and last snapshot month of the raw sources."""
    bounds = [read_raw(spark, root, name).agg(F.min(parse_date("snapshot_date")).alias("first"),
                                              F.max(parse_date("snapshot_date")).alias("last")).first()
              for name in RAW_SOURCES]
    found = [b for b in bounds if b["first"]]
    if not found:
        raise ValueError(f"no dated rows in the raw sources under {root}")
    return min(b["first"] for b in found).isoformat(), max(b["last"] for b in found).isoformat()


def monthly_backfill(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rebuild landing, cleaned, feature and label layers for a month range, by default all months of the sources."""
    if first is None or last is None:
        earliest, latest = months_of(spark, root)
        first, last = first or earliest, last or latest
    return build_layers(spark, root, fresh_work_dir(spark, "layers"), first, last)


def monthly_cycle(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                  state_dir: str | None = None) -> DataFrame:
    """One scheduled run: layers, promotion, training, registry, scoring and monitoring.

    ``state_dir`` holds the layers and models that earlier runs left. Without it
    the history that a run needs is built first, and the month before is run to
    have a candidate to deploy. Returns one row per step with the rows it produced.
    """
    work = state_dir or fresh_work_dir(spark, "cycle")
    new = not path_exists(spark, f"{work}/gold/feature_store")
    first = shift_month(run_date, -TRAINING_MONTHS - LABEL_MOB - 1) if new else run_date
    layers = build_layers(spark, root, work, first, run_date).where(F.col("snapshot_date") == F.to_date(F.lit(run_date)))
    gold_tables = [spark.read.parquet(f"{work}/gold/{name}") for name in ("feature_store", "label_store")]
    cycle = ModelLifecycle(spark, *gold_tables, f"{work}/models", min(run_date, FIRST_DEPLOYMENT))
    if new:
        cycle.run(shift_month(run_date, -1))
    cycle.run(run_date)
    done = cycle.runs().where(F.col("run_month") == F.to_date(F.lit(run_date))).first()
    documents = raw(spark, root, "model_metadata")
    if done["candidate_version"]:
        documents = documents.unionByName(spark.read.parquet(f"{cycle.models}/{done['candidate_version']}/metadata"))
    registry = VersionedTable(spark, f"{work}/registry")
    entries = governance.registry_rows(governance.parse_documents(documents), None)
    governance_jobs.update_registry(registry, entries, done["deployed_version"])
    reports = monitoring.write_monitoring_reports(spark, root, f"{work}/reports").where(
        F.col("label_snapshot") == F.to_date(F.lit(run_date)))
    row = layers.first()
    steps = [("layers", row["feature_rows"] + row["label_rows"]), ("promote", int(done["deployed_version"] is not None)),
             ("train", int(done["candidate_version"] is not None)), ("register", registry.read().count()),
             ("score", done["n_scored"]), ("monitor", reports.count())]
    return spark.createDataFrame([(datetime.date.fromisoformat(run_date), *step) for step in steps],
                                 "run_date date, step string, rows long")
