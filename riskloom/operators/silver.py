"""Silver layer: clean and type the raw monthly snapshots.

Each cleaner is one projection over the raw rows (no shuffle). Rows without a
customer or with a snapshot date that does not parse are dropped; repeated
rows stay, as they were exported. ``keep`` names further columns of the raw
table that the cleaned rows carry along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import ACTIVITY_MEASURES
from riskloom.functions.cleaning import (
    bounded_number,
    clean_number,
    month_floor,
    null_if_in,
    parse_date,
    parse_duration_part,
    parse_loan_list,
    regex_keep,
    round_half_up,
    strip_padding,
    threshold_flag,
    truncate,
)

SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"
# Placeholder and junk values that stand for a missing value in the raw exports.
OCCUPATION_PLACEHOLDER = "_______"
CREDIT_MIX_JUNK = "_"
PAYMENT_BEHAVIOUR_JUNK = "!@9#%8"
MONTHLY_BALANCE_JUNK = "__-333333333333333333333333333__"
CHANGED_LIMIT_JUNK = "_"


def keyed_snapshot_rows(raw: DataFrame, month=None) -> DataFrame:
    """Rows with a customer and a parsable snapshot date, optionally some months.

    ``month`` is a 'yyyy-MM-dd' text, several of them, or a condition on the raw
    text, which is pushed into the Parquet scan. The date is parsed once here.
    """
    df = raw
    if isinstance(month, str):
        month = [month]
    if month is not None:
        df = df.where(month if isinstance(month, Column) else F.col("snapshot_date").isin([str(m) for m in month]))
    return (df.where(F.col("Customer_ID").isNotNull())
              .withColumn("snapshot_date", parse_date("snapshot_date"))
              .where(F.col("snapshot_date").isNotNull()))


def clean_attributes(raw: DataFrame, month=None, keep=()) -> DataFrame:
    """Bounded age with a validity flag, checked SSN, null occupation placeholder."""
    df = keyed_snapshot_rows(raw, month)
    age = bounded_number(truncate(clean_number("Age")), 0, 120).try_cast("int")
    return df.select(
        "Customer_ID",
        "Name",
        age.alias("Age"),
        F.when(age.isNotNull(), 1).otherwise(0).alias("Age_valid"),
        regex_keep("SSN", SSN_PATTERN).alias("SSN"),
        null_if_in("Occupation", [OCCUPATION_PLACEHOLDER]).alias("Occupation"),
        "snapshot_date",
        *keep,
    )


def clean_financials(raw: DataFrame, month=None, keep=()) -> DataFrame:
    """Strip junk, cap counts, parse loan-type lists and credit-history length."""
    df = keyed_snapshot_rows(raw, month)
    loans = parse_loan_list("Type_of_Loan")
    years = parse_duration_part("Credit_History_Age", "Years")
    months = parse_duration_part("Credit_History_Age", "Months")

    def count(name, lo=None, hi=None):
        return bounded_number(truncate(clean_number(name)), lo, hi).try_cast("int").alias(name)

    changed = F.when(F.col("Changed_Credit_Limit") == CHANGED_LIMIT_JUNK, F.lit(None)).otherwise(
        round_half_up(clean_number("Changed_Credit_Limit", remove_underscores=False), 2))
    balance = F.when(F.col("Monthly_Balance") == MONTHLY_BALANCE_JUNK, F.lit(None)).otherwise(
        clean_number("Monthly_Balance", remove_underscores=False))
    return df.select(
        "Customer_ID",
        round_half_up(clean_number("Annual_Income"), 2).alias("Annual_Income"),
        clean_number("Monthly_Inhand_Salary", False).alias("Monthly_Inhand_Salary"),
        count("Num_Bank_Accounts", 0, 11),
        count("Num_Credit_Card", None, 11),
        count("Interest_Rate", None, 34),
        F.size(loans).alias("Num_of_Loan"),
        "Type_of_Loan",
        loans.alias("Type_of_Loan_list"),
        truncate(clean_number("Delay_from_due_date", False)).try_cast("int").alias("Delay_from_due_date"),
        count("Num_of_Delayed_Payment", None, 28),
        changed.alias("Changed_Credit_Limit"),
        truncate(clean_number("Num_Credit_Inquiries", False)).try_cast("int").alias("Num_Credit_Inquiries"),
        null_if_in("Credit_Mix", [CREDIT_MIX_JUNK]).alias("Credit_Mix"),
        clean_number("Outstanding_Debt").alias("Outstanding_Debt"),
        clean_number("Credit_Utilization_Ratio", False).alias("Credit_Utilization_Ratio"),
        "Credit_History_Age",
        years.alias("Credit_History_Years"),
        months.alias("Credit_History_Months"),
        F.try_add(F.try_multiply(years, F.lit(12)), months).alias("Credit_History_Age_Months"),
        "Payment_of_Min_Amount",
        clean_number("Total_EMI_per_month", False).alias("Total_EMI_per_month"),
        strip_padding("Amount_invested_monthly").alias("Amount_invested_monthly"),
        null_if_in("Payment_Behaviour", [PAYMENT_BEHAVIOUR_JUNK]).alias("Payment_Behaviour"),
        balance.alias("Monthly_Balance"),
        "snapshot_date",
        *keep,
    )


def clean_clickstream(raw: DataFrame, month=None, keep=()) -> DataFrame:
    """Keyed rows with the twenty activity measures as doubles."""
    df = keyed_snapshot_rows(raw, month)
    return df.select(
        "Customer_ID",
        "snapshot_date",
        *[F.col(m).cast("double").alias(m) for m in ACTIVITY_MEASURES],
        "extract_ts",
        *keep,
    )


def clean_ledger(raw: DataFrame, month=None, keep=()) -> DataFrame:
    """Typed ledger with months on book, overdue flag and month-floored dates."""
    df = keyed_snapshot_rows(raw, month)
    start = parse_date("loan_start_date")
    return df.select(
        "loan_id",
        "Customer_ID",
        start.alias("loan_start_date"),
        "tenure",
        "installment_num",
        "loan_amt",
        "due_amt",
        "paid_amt",
        "overdue_amt",
        "balance",
        "snapshot_date",
        "extract_ts",
        F.col("installment_num").alias("mob"),
        threshold_flag(F.col("overdue_amt"), 0.0).alias("dpd_flag"),
        month_floor(start).alias("loan_start_month"),
        month_floor("snapshot_date").alias("snapshot_month"),
        *keep,
    )


SILVER_CLEANERS = {
    "features_attributes": clean_attributes,
    "features_financials": clean_financials,
    "feature_clickstream": clean_clickstream,
    "lms_loan_daily": clean_ledger,
}


def dropped_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that every cleaner drops, as given, with all ``reasons``."""
    reasons = F.array_compact(F.array(
        F.when(F.col("Customer_ID").isNull(), "no Customer_ID"),
        F.when(parse_date("snapshot_date").isNull(), "snapshot_date is no date")))
    return raw.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def lost_values(raw: DataFrame, table_name: str) -> DataFrame:
    """Per column that cleaning keeps: rows, and values that it turns into null.

    The two columns that decide whether a row is kept are counted over all rows.
    """
    clean = SILVER_CLEANERS[table_name]
    kept = clean(raw.withColumn("_raw", F.struct("*")), keep=("_raw",))
    decisive = {"Customer_ID": F.col("Customer_ID").isNull(), "snapshot_date": parse_date("snapshot_date").isNull()}
    others = [c for c in raw.columns if c in kept.columns and c not in decisive]
    lost = {c: F.col(f"_raw.{c}").isNotNull() & F.col(c).isNull() for c in others}

    def counted(rows: DataFrame, bad: dict[str, Column]) -> DataFrame:
        counts = rows.agg(F.count("*").alias("n_rows"), *[F.count_if(cond).alias(c) for c, cond in bad.items()])
        return counts.unpivot(["n_rows"], list(bad), "column", "n_bad")

    return counted(raw, decisive).union(counted(kept, lost)).select(
        F.lit(table_name).alias("table_name"), "column", "n_rows", "n_bad", F.try_divide("n_bad", "n_rows").alias("share"))
