"""Gold layer: point-in-time feature store and delayed label store.

The feature store holds one row per new loan (customer and start month),
built only from data available at the loan's start: that month's customer
attributes and financials, and the activity of the three months before it.
The label store tells, four months later, whether the loan was overdue at
month on book four. Both are keyed by an explicit ``snapshot_date`` so one
plan builds one month or the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import (
    ACTIVITY_MEASURES,
    ATTRIBUTE_FEATURES,
    DEFAULT_LOAN_TYPE,
    FINANCIAL_FEATURES,
    LABEL_DEF,
    LABEL_MOB,
    LOAN_TYPES,
)
from riskloom.functions.cleaning import default_array

KEYS = ["Customer_ID", "loan_start_date"]
LOOKBACK_MONTHS = 3


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key: the most complete row, then the greatest values.

    Exports repeat rows (with some values blanked) and a pooled account can
    carry several rows per month. Picking one deterministic row keeps the
    feature store at one row per loan. The choice is a single aggregate, so
    Spark combines rows map-side before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    filled = sum((F.col(c).isNotNull().cast("int") for c in values), F.lit(0))
    best = F.max(F.struct(filled.alias("_filled"), *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def static_features(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Inner join of cleaned attributes and financials per customer and month."""
    attrs = one_row_per_key(attributes.select("Customer_ID", "snapshot_date", *ATTRIBUTE_FEATURES),
                            ["Customer_ID", "snapshot_date"])
    fins = one_row_per_key(financials.select("Customer_ID", "snapshot_date", *FINANCIAL_FEATURES),
                           ["Customer_ID", "snapshot_date"])
    return attrs.join(fins, ["Customer_ID", "snapshot_date"], "inner")


def new_loans(ledger: DataFrame) -> DataFrame:
    """Distinct loans (customer, start month) seen in the snapshot of their start.

    A pooled account holds many loans per start month; they share one key,
    as the feature and label stores are keyed by customer and start date.
    """
    return (ledger.where(F.col("snapshot_date") == F.col("loan_start_date"))
                  .select(*KEYS).distinct()
                  .withColumn("snapshot_date", F.col("loan_start_date")))


def months_with_history(activity_months: DataFrame, lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """Months (column ``snapshot_date``) whose ``lookback`` prior months all have activity.

    ``activity_months`` holds the distinct activity months; each is spread
    to the months it serves as history for, and a month is ready when all
    ``lookback`` of them are present. Only month lists are involved.
    """
    have = activity_months.select(F.col("snapshot_date").alias("_m")).distinct()
    serves = have.select(F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("_k"), "_m")
    return (serves.select(F.add_months("_m", F.col("_k")).alias("snapshot_date"))
                  .groupBy("snapshot_date").count()
                  .where(F.col("count") == lookback).select("snapshot_date"))


def lookback_activity(clickstream: DataFrame, loans: DataFrame, measures=ACTIVITY_MEASURES,
                      lookback: int = LOOKBACK_MONTHS) -> DataFrame:
    """``avg_<m>_L3M``, ``sum_<m>_L3M`` and ``<m>_LM`` per loan (null without activity).

    The range condition ``start - 3 months <= snapshot < start`` is turned
    into an equi-join: each loan is expanded to its three lookback months and
    left-joined to the activity of that customer and month, so the join is
    hash-partitioned on (customer, month) and no customer's whole history
    meets in one task. Every loan of ``loans`` keeps one output row.

    Last-month features come from the month's first row: the earliest extract,
    then the most complete, then the smallest values. Numbering the joined rows
    leaves plain sums and maxima to aggregate, which need no sorting of whole rows.
    """
    wanted = loans.select(*KEYS, F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("_k"))
    wanted = wanted.withColumn("snapshot_date", F.add_months("loan_start_date", -F.col("_k")))
    activity = clickstream.select("Customer_ID", "snapshot_date", "extract_ts", *measures)
    filled = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    month = Window.partitionBy("Customer_ID", "snapshot_date", "loan_start_date").orderBy(
        "extract_ts", filled.desc(), *measures)
    joined = wanted.join(activity, ["Customer_ID", "snapshot_date"], "left").withColumn(
        "_last", (F.col("_k") == 1) & (F.row_number().over(month) == 1))
    sums = joined.groupBy(*KEYS).agg(*[F.sum(m).alias(f"_s_{m}") for m in measures],
                                     *[F.count(m).alias(f"_c_{m}") for m in measures],
                                     *[F.max(F.when(F.col("_last"), F.col(m))).alias(f"{m}_LM") for m in measures])
    return sums.select(*KEYS, *[F.try_divide(f"_s_{m}", f"_c_{m}").alias(f"avg_{m}_L3M") for m in measures],
                       *[F.col(f"_s_{m}").alias(f"sum_{m}_L3M") for m in measures], *[f"{m}_LM" for m in measures])


def multi_hot_loan_types(df: DataFrame, list_col: str = "Type_of_Loan_list",
                         loan_types=LOAN_TYPES, default: str = DEFAULT_LOAN_TYPE) -> DataFrame:
    """One 0/1 column per expected loan type and the default; unknown types set none."""
    filled = default_array(list_col, default)
    flags = [F.when(F.array_contains(filled, t), 1).otherwise(0).alias(f"LoanType_{t.replace(' ', '_')}")
             for t in (*loan_types, default)]
    return df.select(*[c for c in df.columns if c != list_col], *flags)


def feature_store(attributes: DataFrame, financials: DataFrame, clickstream: DataFrame,
                  ledger: DataFrame, measures=ACTIVITY_MEASURES) -> DataFrame:
    """The gold feature table, one row per new loan and month.

    Inputs are silver tables (any set of months). A month is built only when
    all three months before it have activity; otherwise it yields no rows.
    Static features come from the snapshot equal to the loan's start month
    (left join, so a loan without them keeps nulls); activity features are
    zero when there is no activity. Each input is scanned once: the loans
    flow through the lookback aggregate and then meet the static features.
    """
    ready = months_with_history(clickstream)
    loans = new_loans(ledger).join(ready, "snapshot_date", "left_semi")
    activity = lookback_activity(clickstream, loans, measures)
    activity_cols = [c for c in activity.columns if c not in KEYS]
    store = (activity.withColumn("snapshot_date", F.col("loan_start_date"))
                     .join(static_features(attributes, financials), ["Customer_ID", "snapshot_date"], "left")
                     .fillna(0, subset=activity_cols))
    ordered = ["Customer_ID", "loan_start_date", "snapshot_date", *ATTRIBUTE_FEATURES,
               *FINANCIAL_FEATURES, *activity_cols]
    return multi_hot_loan_types(store.select(*ordered))


def feature_months(clickstream: DataFrame, ledger: DataFrame) -> DataFrame:
    """The months (``snapshot_date``) in which the feature store has rows.

    A month has feature rows exactly when it has new loans and three months
    of activity history, so the month list is found without building the
    features themselves.
    """
    ready = months_with_history(clickstream.select("snapshot_date").distinct())
    months = (ledger.where(F.col("snapshot_date") == F.col("loan_start_date"))
                    .select("snapshot_date").distinct())
    return months.join(ready, "snapshot_date", "left_semi")


def label_months(ledger: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """The months (``snapshot_date``) in which the label store has rows."""
    mature = ledger.where((F.col("mob") <= mob) &
                          (F.add_months("loan_start_date", mob) <= F.col("snapshot_date")))
    return mature.select("snapshot_date").distinct()


def label_store(ledger: DataFrame, mob: int = LABEL_MOB, label_def: str = LABEL_DEF) -> DataFrame:
    """Delayed labels: overdue at month on book ``mob``, dated by the revealing snapshot.

    Within each snapshot d, ledger rows with ``mob <= 4`` are grouped by
    customer and start date, keeping loans with ``start + 4 months <= d``;
    the label is the largest overdue flag. The maturity filter runs before
    the aggregate, so only the rows that can count are shuffled.
    """
    mature = ledger.where((F.col("mob") <= mob) &
                          (F.add_months("loan_start_date", mob) <= F.col("snapshot_date")))
    return (mature.groupBy("Customer_ID", "loan_start_date", "snapshot_date")
                  .agg(F.max("dpd_flag").cast("int").alias("label"))
                  .select("Customer_ID", "loan_start_date", "label",
                          F.lit(label_def).alias("label_def"), "snapshot_date"))
