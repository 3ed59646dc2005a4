"""Training windows and splits.

The training window pairs feature month m with label month m + 4 and takes
the latest nine such months as of a date. Month lists are tiny (one row per
month), so ordering them needs no care; the row-level work is joins against
the chosen months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import (
    CV_FOLDS,
    HISTORY_SPLITS,
    LABEL_MOB,
    SEARCH_SEED,
    SPLIT_PLAN,
    TRAINING_MONTHS,
)

KEYS = ["Customer_ID", "loan_start_date"]


def aligned_months(features: DataFrame, labels: DataFrame, as_of: str, n: int = TRAINING_MONTHS,
                   lag: int = LABEL_MOB) -> DataFrame:
    """The latest ``n`` feature months whose label month (m + lag) exists and is <= as_of.

    Returns ``feature_month``, ``label_month``, ``recency`` (1 = latest); no
    rows when fewer than ``n`` months are aligned.
    """
    fm = features.select(F.col("snapshot_date").alias("feature_month")).distinct()
    lm = labels.select(F.col("snapshot_date").alias("label_month")).distinct()
    aligned = (fm.withColumn("label_month", F.add_months("feature_month", lag))
                 .where(F.col("label_month") <= F.to_date(F.lit(as_of)))
                 .join(lm, "label_month", "left_semi"))
    # One row per month: a single small partition is the right plan here.
    months = Window.orderBy(F.desc("feature_month"))
    ranked = aligned.select("feature_month", "label_month",
                            F.row_number().over(months).cast("int").alias("recency"),
                            F.count("*").over(Window.partitionBy(F.lit(1))).alias("_n"))
    return ranked.where((F.col("recency") <= n) & (F.col("_n") >= n)).drop("_n")


def ordinal_split(window: DataFrame, plan=SPLIT_PLAN) -> DataFrame:
    """Assign the window's months, oldest first, to the splits of ``plan``."""
    n = sum(k for _, k in plan)
    position = F.lit(n + 1) - F.col("recency")  # 1 = oldest
    expr, upto = None, 0
    for name, k in plan:
        upto += k
        cond = position <= upto
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return window.select("feature_month", "label_month", expr.alias("split"))


def training_rows(features: DataFrame, labels: DataFrame, splits: DataFrame) -> DataFrame:
    """Feature rows of each window month inner-joined to their label month's labels."""
    months = splits.select(F.col("feature_month").alias("snapshot_date"), "label_month", "split")
    feats = features.join(months, "snapshot_date", "inner")
    labs = labels.select(*KEYS, F.col("snapshot_date").alias("label_month"), "label")
    return feats.join(labs, [*KEYS, "label_month"], "inner").withColumn("feature_month", F.col("snapshot_date"))


def split_stats(rows: DataFrame) -> DataFrame:
    """Rows and label rate (3 decimals, half up) per split."""
    return rows.groupBy("split").agg(F.count("*").alias("n_rows"),
                                     F.round(F.avg("label"), 3).alias("y_rate"))


def stratified_folds(rows: DataFrame, folds: int = CV_FOLDS, seed: int = SEARCH_SEED,
                     strata=("label", "feature_month")) -> DataFrame:
    """Fold per row, balanced within every stratum, fixed by the row's key and the seed.

    Rows are ranked inside their stratum by a seeded hash of the loan key
    (the key breaks hash ties) and dealt round-robin, so fold sizes differ by
    at most one and do not depend on partitioning. The rank uses a window
    partitioned by stratum and hash range, plus the sizes of the ranges
    before it, so even a very large stratum spreads over many tasks.
    """
    h = F.xxhash64(*[F.col(k) for k in KEYS], F.lit(seed))
    ranged = rows.withColumn("_h", h).withColumn("_r", F.pmod(F.shiftright("_h", 54), F.lit(1024)))
    g = list(strata)
    sizes = ranged.groupBy(*g, "_r").count()
    before = Window.partitionBy(*g).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*g, "_r", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*g, "_r").orderBy("_h", *KEYS)
    ranked = ranged.join(offsets, [*g, "_r"], "inner").withColumn(
        "_rank", F.col("_off") + F.row_number().over(inside) - 1)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop(
        "_h", "_r", "_off", "_rank")


def history_splits(loans: DataFrame, splits=HISTORY_SPLITS) -> DataFrame:
    """Calendar splits counted back from the latest start month M (disjoint ranges)."""
    # The latest month is a scalar subquery, evaluated once.
    latest = loans.agg(F.max("loan_start_date")).scalar()
    back = F.months_between(F.trunc(latest, "month"), F.trunc("loan_start_date", "month")).cast("int")
    expr = None
    for name, lo, hi in splits:
        cond = back.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    tagged = loans.withColumn("split", expr)
    return tagged.where(F.col("split").isNotNull())
