"""Bring the stored gold tables up to date when rows arrive after their month was built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import RAW_SOURCES
from riskloom.functions.cleaning import parse_date
from riskloom.operators import gold
from riskloom.operators.profile import union_all
from riskloom.operators.silver import clean_ledger
from riskloom.plans.inputs import features_from
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import materialize, write_by_month
from riskloom.sources.tables import read_raw

REFRESH_AT = "2024-09-01 00:00:00"
KEYS = ["Customer_ID", "loan_start_date"]
#: Tables whose rows can arrive late; the others come with their month.
LATE_SOURCES = ("feature_clickstream", "lms_loan_daily")


def touched_months(late_activity: DataFrame, late_ledger: DataFrame) -> dict[str, list[str]]:
    """Months of each gold layer that late raw rows can change.

    An activity row is history for the three months after its own. A ledger row
    can reveal a label in its month and, at the start of a loan, a new loan.
    """
    activity = late_activity.select(parse_date("snapshot_date").alias("month")).distinct().select(
        F.explode(F.sequence(F.lit(1), F.lit(gold.LOOKBACK_MONTHS))).alias("k"), "month")
    ledger = late_ledger.select(parse_date("snapshot_date").alias("month"),
                                (F.col("snapshot_date") == F.col("loan_start_date")).alias("starts"))
    found = (activity.select(F.lit("features").alias("layer"), F.add_months("month", F.col("k")).alias("month"))
             .union(ledger.where("starts").select(F.lit("features"), "month"))
             .union(ledger.select(F.lit("labels"), "month")).where("month is not null").distinct())
    months = {"features": [], "labels": []}
    for row in found.collect():
        months[row["layer"]].append(row["month"].isoformat())
    return {layer: sorted(names) for layer, names in months.items()}


def build_gold(tables: dict[str, DataFrame], out: str, months: dict[str, list[str]] | None = None) -> None:
    """Build the feature and label stores under ``out``: every month, or only those given for each layer."""
    chosen = months or {"features": None, "labels": None}
    if chosen["features"] != []:
        write_by_month(features_from(tables, chosen["features"]), f"{out}/features", months=chosen["features"] or ())
    if chosen["labels"] != []:
        labels = gold.label_store(clean_ledger(tables["lms_loan_daily"], chosen["labels"]))
        write_by_month(labels, f"{out}/labels", months=chosen["labels"] or ())


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per month that differs: rows afterwards, new keys and keys with other values."""
    values = [c for c in after.columns if c not in (*KEYS, "snapshot_date")]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEYS, "snapshot_date", F.struct(*values).alias(name))

    both = packed(after, "new").join(packed(before, "old"), [*KEYS, "snapshot_date"], "full")
    counts = both.groupBy("snapshot_date").agg(
        F.count("new").alias("n_rows"), F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
        F.count_if(F.col("new").isNull()).alias("n_gone"))
    return counts.where("n_added + n_changed + n_gone > 0").drop("n_gone")


def refresh_gold(tables: dict[str, DataFrame], late: dict[str, DataFrame], out: str) -> DataFrame:
    """Rebuild the months of the stores under ``out`` that ``late`` rows touch; what changed per layer and month.

    ``tables`` are the raw tables with the late rows among them. Other stored
    months are neither read nor written.
    """
    spark = tables["lms_loan_daily"].sparkSession
    months = touched_months(late["feature_clickstream"], late["lms_loan_daily"])

    def stored(layer: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{layer}").where(F.col("snapshot_date").cast("string").isin(months[layer]))

    # The old rows are set aside before their files are replaced.
    work = fresh_work_dir(spark, "refresh")
    before = {layer: materialize(stored(layer), f"{work}/{layer}") for layer in months}
    build_gold(tables, out, months)
    return union_all([changes(before[layer], stored(layer)).select(
        F.lit(layer).alias("layer"), "snapshot_date", "n_rows", "n_added", "n_changed") for layer in months])


def late_refresh(spark: SparkSession, root: str, refresh_at: str = REFRESH_AT, out: str | None = None) -> DataFrame:
    """Build both stores from what had arrived by ``refresh_at`` (UTC), then refresh them with the rest.

    Only snapshots before that time count. Returns the months that changed.
    """
    out = out or f"{fresh_work_dir(spark, 'gold')}/stores"
    moment = F.lit(f"{refresh_at} UTC").cast("timestamp")
    tables = {name: read_raw(spark, root, name).where(F.col("snapshot_date") < refresh_at[:10]) for name in RAW_SOURCES}
    early = tables | {name: tables[name].where(F.col("extract_ts") < moment) for name in LATE_SOURCES}
    build_gold(early, out)
    late = {name: tables[name].where(F.col("extract_ts") >= moment) for name in LATE_SOURCES}
    return refresh_gold(tables, late, out)
