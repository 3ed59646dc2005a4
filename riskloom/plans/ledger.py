"""Label-store and loan-ledger analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import ledger
from riskloom.plans.inputs import raw, silver_table


def label_cumulative_mob(spark: SparkSession, root: str) -> DataFrame:
    """Overdue at any instalment up to month on book four, per loan key."""
    return ledger.cumulative_label(silver_table(spark, root, "lms_loan_daily"))


def label_ever_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history label: ever overdue in any ledger row, per loan key."""
    return ledger.ever_overdue(silver_table(spark, root, "lms_loan_daily"))


def vintage_overdue_curve(spark: SparkSession, root: str) -> DataFrame:
    """Arrears rate of each origination month by month on book."""
    return ledger.vintage_curve(silver_table(spark, root, "lms_loan_daily"))


def ledger_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Instalments re-extracted with different paid or overdue amounts."""
    return ledger.restatements(raw(spark, root, "lms_loan_daily"))


def _onset(spark: SparkSession, root: str, k: int) -> DataFrame:
    rows = raw(spark, root, "lms_loan_daily").select("Customer_ID", "installment_num", "overdue_amt")
    return ledger.customer_onset_flags(rows, k)


def align_customer_flags(spark: SparkSession, root: str) -> DataFrame:
    """Late-arrears and clean-start flags per customer, a missing side counting as false."""
    flags = _onset(spark, root, 4)
    return flags.select("Customer_ID", F.col("late_overdue").alias("flag_a"),
                        F.col("clean_before").alias("flag_b"),
                        (F.col("late_overdue") & F.col("clean_before")).alias("both"))


def late_onset_customers(spark: SparkSession, root: str, ks=(4, 5)) -> DataFrame:
    """The qualifying customer ids per k: first arrears only from instalment k on."""
    frames = [_onset(spark, root, k).where(F.col("late_overdue") & F.col("clean_before"))
              .select(F.lit(k).alias("k"), "Customer_ID") for k in ks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def late_onset_share(spark: SparkSession, root: str, ks=(4, 5)) -> DataFrame:
    """Share of customers whose arrears start only from instalment k, over two bases."""
    frames = []
    for k in ks:
        flags = _onset(spark, root, k)
        q = F.col("late_overdue") & F.col("clean_before")
        agg = flags.agg(F.count_if(q).alias("n_q"), F.count("*").alias("n_all"),
                        F.count_if(F.col("ever_overdue")).alias("n_ever"),
                        F.count_if(q & F.col("ever_overdue")).alias("n_q_ever"))
        frames.append(agg.select(F.lit(k).alias("k"), F.lit("all").alias("base"),
                                 F.col("n_q").alias("n_qualified"), F.col("n_all").alias("n_base")))
        frames.append(agg.select(F.lit(k).alias("k"), F.lit("ever_overdue").alias("base"),
                                 F.col("n_q_ever").alias("n_qualified"), F.col("n_ever").alias("n_base")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("k").cast("int"), "base", F.col("n_qualified").cast("long"),
                      F.col("n_base").cast("long"),
                      F.try_divide(100.0 * F.col("n_qualified"), F.col("n_base")).alias("pct"))


def overdue_capture(spark: SparkSession, root: str) -> DataFrame:
    """How many ever-overdue customers were already overdue by instalment four."""
    flags = _onset(spark, root, 4)
    agg = flags.agg(F.count_if("ever_overdue").alias("n_ever"), F.count_if("overdue_by_k").alias("n_by_4"))
    return agg.select(F.col("n_ever").cast("long"), F.col("n_by_4").cast("long"),
                      F.try_divide(F.col("n_by_4").cast("double"), F.col("n_ever")).alias("capture"))


def prior_loan_history(spark: SparkSession, root: str) -> DataFrame:
    """Repayment of each borrower's earlier loans as known on the day a new loan starts."""
    return ledger.prior_history(silver_table(spark, root, "lms_loan_daily"))


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly moves of loans between arrears states."""
    return ledger.roll_rates(raw(spark, root, "lms_loan_daily"))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Skipped instalments and balances that don't follow from the payments."""
    return ledger.reconcile(raw(spark, root, "lms_loan_daily"))
