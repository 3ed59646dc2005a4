"""Loan-ledger analytics: delayed-label variants, vintages and restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import LABEL_DEF_CUMULATIVE, LABEL_MOB
from riskloom.functions.cleaning import parse_date


def _overdue():
    return F.col("overdue_amt") > 0


def ever_overdue(ledger: DataFrame) -> DataFrame:
    """default_flag per (customer, start date): 1 if any row in any month is overdue."""
    return ledger.groupBy("Customer_ID", "loan_start_date").agg(
        F.max(F.when(_overdue(), 1).otherwise(0)).cast("int").alias("default_flag"))


def cumulative_label(ledger: DataFrame, mob: int = LABEL_MOB, label_def: str = LABEL_DEF_CUMULATIVE) -> DataFrame:
    """Overdue at any instalment up to ``mob``, for loans that reached ``mob``."""
    early = ledger.where(F.col("mob") <= mob)
    agg = early.groupBy("Customer_ID", "loan_start_date").agg(
        F.max(F.when(_overdue(), 1).otherwise(0)).cast("int").alias("label"),
        F.max((F.col("mob") == mob).cast("int")).alias("_reached"))
    return agg.where(F.col("_reached") == 1).select(
        "Customer_ID", "loan_start_date", "label", F.lit(label_def).alias("label_def"),
        F.add_months("loan_start_date", mob).alias("snapshot_date"))


def latest_state(ledger: DataFrame, keys=("loan_id", "mob"), order_col: str = "extract_ts") -> DataFrame:
    """The latest-extracted row per key (rows with equal extract time are copies)."""
    values = [c for c in ledger.columns if c not in keys and c != order_col]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order_col))
    return ledger.groupBy(*keys).agg(F.max(order_col).alias(order_col), best.alias("_s")) \
        .select(*keys, order_col, *[F.col(f"_s.{c}").alias(c) for c in values])


def vintage_curve(ledger: DataFrame) -> DataFrame:
    """Share of each origination month's loans in arrears at each month on book."""
    state = latest_state(ledger.select("loan_id", "mob", "extract_ts", "loan_start_month", "overdue_amt"))
    # The state holds one row per loan and mob, so counting rows counts loans
    # (no distinct aggregation, which would need an extra shuffle).
    return (state.groupBy("loan_start_month", "mob")
                 .agg(F.count("loan_id").alias("n_loans"),
                      F.count_if(_overdue()).alias("n_overdue"),
                      F.sum("overdue_amt").alias("overdue_balance"))
                 .select("loan_start_month", "mob", "n_loans", "n_overdue",
                         (F.col("n_overdue") / F.col("n_loans")).alias("overdue_rate"), "overdue_balance"))


def restatements(ledger_raw: DataFrame) -> DataFrame:
    """Instalments whose first and latest extracts differ in paid or overdue amount."""
    first = F.min_by(F.struct("overdue_amt", "paid_amt"), F.col("extract_ts"))
    last = F.max_by(F.struct("overdue_amt", "paid_amt"), F.col("extract_ts"))
    agg = ledger_raw.groupBy("loan_id", "installment_num").agg(
        F.min("extract_ts").alias("first_extract"), F.max("extract_ts").alias("last_extract"),
        first.alias("_f"), last.alias("_l"))
    changed = (~F.col("_f.paid_amt").eqNullSafe(F.col("_l.paid_amt"))
               | ~F.col("_f.overdue_amt").eqNullSafe(F.col("_l.overdue_amt")))
    flag_first = F.coalesce(F.col("_f.overdue_amt") > 0, F.lit(False))
    flag_last = F.coalesce(F.col("_l.overdue_amt") > 0, F.lit(False))
    two_extracts = F.col("first_extract") < F.col("last_extract")
    return agg.where(two_extracts & changed).select(
        "loan_id", "installment_num", "first_extract", "last_extract",
        F.col("_f.overdue_amt").alias("overdue_first"), F.col("_l.overdue_amt").alias("overdue_last"),
        F.col("_f.paid_amt").alias("paid_first"), F.col("_l.paid_amt").alias("paid_last"),
        (flag_first != flag_last).alias("flips"))


def customer_onset_flags(ledger_raw: DataFrame, k: int) -> DataFrame:
    """Per customer: overdue from instalment k on, and clean (all amounts exactly 0) before k.

    ``late_overdue`` is true when some row with installment >= k is overdue;
    ``clean_before`` is true when rows before k exist and all have amount 0
    (a null amount is not 0); ``has_before`` tells whether such rows exist.
    """
    rows = ledger_raw.where(F.col("Customer_ID").isNotNull())
    before = F.col("installment_num") < k
    return rows.groupBy("Customer_ID").agg(
        F.bool_or(~before & _overdue()).alias("late_overdue"),
        F.count_if(before).alias("_n_before"),
        F.count_if(before & (F.col("overdue_amt") == 0)).alias("_n_zero_before"),
        F.bool_or(_overdue()).alias("ever_overdue"),
        F.bool_or(_overdue() & (F.col("installment_num") <= k)).alias("overdue_by_k"),
    ).select("Customer_ID", F.coalesce("late_overdue", F.lit(False)).alias("late_overdue"),
             ((F.col("_n_before") > 0) & (F.col("_n_before") == F.col("_n_zero_before"))).alias("clean_before"),
             F.coalesce("ever_overdue", F.lit(False)).alias("ever_overdue"),
             F.coalesce("overdue_by_k", F.lit(False)).alias("overdue_by_k"))


def prior_history(ledger: DataFrame) -> DataFrame:
    """Each borrower's earlier loans as known on the day that a new loan starts.

    A ledger row is known from the day after its loan's start, its snapshot and
    its extract. So each loan gives a few dated changes to the borrower's totals,
    and the totals on any day are running sums over the changes until then. The
    changes are added up per borrower and day first: an account with very many
    loans has no more of them than there are days.
    """
    extracted = F.date_from_unix_date(F.expr("unix_micros(extract_ts) div 86400000000").cast("int"))
    rows = ledger.where("loan_start_date is not null").withColumn(
        "day", F.date_add(F.greatest("loan_start_date", "snapshot_date", extracted), 1))
    days = rows.groupBy("Customer_ID", "loan_id", "day").agg(
        F.max(F.struct("installment_num", "extract_ts", "balance")).alias("state"),
        F.max(F.when(_overdue(), 1).otherwise(0)).alias("overdue"),
        F.max(F.when(_overdue(), F.col("snapshot_date"))).alias("last_overdue"))
    order = Window.partitionBy("Customer_ID", "loan_id").orderBy("day")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Decimals add up exactly, so that a repaid loan leaves nothing behind.
    totals = days.select("Customer_ID", "loan_id", "day", "last_overdue", F.max("overdue").over(until).alias("n_overdue_loans"),
                         F.coalesce(F.max("state").over(until)["balance"], F.lit(0.0)).cast("decimal(38,10)").alias("open_balance"))
    changes = totals.select("Customer_ID", "day", "last_overdue", F.when(F.lag("day").over(order).isNull(), 1).otherwise(0)
                            .alias("n_loans"), *[(F.col(c) - F.coalesce(F.lag(c).over(order), F.lit(0))).alias(c)
                                                 for c in ("n_overdue_loans", "open_balance")])
    starts = ledger.where("loan_start_date is not null").select("Customer_ID", F.col("loan_start_date").alias("day")).distinct()
    sums = ("n_loans", "n_overdue_loans", "open_balance")
    daily = (changes.withColumn("starts", F.lit(False))
             .unionByName(starts.withColumn("starts", F.lit(True)), allowMissingColumns=True)
             .groupBy("Customer_ID", "day").agg(F.bool_or("starts").alias("starts"), F.max("last_overdue").alias("last_overdue"),
                                                *[F.sum(c).alias(c) for c in sums]))
    so_far = Window.partitionBy("Customer_ID").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = daily.select("Customer_ID", "day", "starts", F.max("last_overdue").over(so_far).alias("last_overdue"),
                         *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums])
    return known.where("starts").select(
        "Customer_ID", F.col("day").alias("loan_start_date"), F.col("n_loans").cast("long"),
        F.col("n_overdue_loans").cast("long"), F.col("open_balance").cast("double"), "last_overdue")


def arrears_state() -> Column:
    """Instalments behind: 0 to 3, where 3 stands for three or more."""
    behind = F.round(F.col("overdue_amt") / F.col("due_amt"))
    return (F.when(~F.coalesce(_overdue(), F.lit(False)), 0)
            .when(~F.coalesce(F.col("due_amt") > 0, F.lit(False)), 1)
            .otherwise(F.least(F.greatest(behind, F.lit(1)), F.lit(3))).cast("int"))


def roll_rates(ledger_raw: DataFrame) -> DataFrame:
    """How many loans move from each arrears state to each other one, month by month.

    The latest extract of each instalment counts. Missing instalments give no move.
    """
    latest = latest_state(ledger_raw.select("loan_id", F.col("installment_num").alias("mob"), "extract_ts",
                                            "loan_start_date", "overdue_amt", "due_amt"))
    order = Window.partitionBy("loan_id").orderBy("mob")
    states = latest.select("mob", parse_date("loan_start_date").alias("start"), arrears_state().alias("to_state"),
                           F.lag("mob").over(order).alias("last_mob"), F.lag(arrears_state()).over(order).alias("from_state"))
    moves = states.where("mob = last_mob + 1 and start is not null").groupBy(
        F.trunc(F.add_months("start", F.col("mob")), "month").alias("month"), "from_state", "to_state").agg(
        F.count("*").alias("n_loans"))
    # At most sixteen rows a month are left to share out.
    return moves.withColumn("share", F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("month", "from_state")))


def reconcile(ledger_raw: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Instalments that don't follow from the loan's previous one.

    The latest extract of each instalment counts. ``n_missing`` is how many
    instalments are skipped before this one; ``gap`` is what the balance lacks
    after the payment (null behind skipped instalments and unknown amounts). A
    loan begins with its amount as the balance before instalment 0. Gaps below
    ``tolerance`` are rounding.
    """
    latest = latest_state(ledger_raw.select("loan_id", "installment_num", "extract_ts", "loan_amt", "paid_amt", "balance"),
                          ("loan_id", "installment_num"))
    order = Window.partitionBy("loan_id").orderBy("installment_num")
    last = F.lag("installment_num").over(order)
    before = F.when(last.isNull(), F.col("loan_amt")).otherwise(F.lag("balance").over(order))
    compared = latest.select(
        "loan_id", F.col("installment_num").cast("int"), (F.col("installment_num") - F.coalesce(last, F.lit(-1)) - 1).cast("long").alias("n_missing"),
        F.round((before - F.col("paid_amt") - F.col("balance")).cast("double"), 2).alias("gap"))
    return compared.withColumn("gap", F.when(F.col("n_missing") <= 0, F.col("gap"))).where(
        (F.col("n_missing") > 0) | (F.abs("gap") >= tolerance))
