"""Exact, grouped model-performance metrics: ROC AUC, Gini, KS and confusion counts.

All metrics take grouping columns, so one job evaluates every model version
and month at once. AUC and KS need running class counts over sorted scores.
A single global window would put a whole group into one task, so scores are
collapsed to distinct values and the running sums are taken over even slices of
them (see ``ranking``), however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import ALERT_FLOORS, LABEL_MOB, SCORE_CUTOFF
from riskloom.functions.cleaning import parse_date
from riskloom.operators.ranking import running_totals, sorted_slices


def score_points(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
                 ranked: bool = True) -> DataFrame:
    """Class counts per group and distinct score: ``score``, ``pos``, ``neg``.

    This is the only pass over the scored rows; every metric below is
    derived from it. With ``ranked`` the points are stored in sorted slices,
    ready for running sums.
    """
    g = list(group_cols)
    points = df.groupBy(*g, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    return sorted_slices(points, g, "score") if ranked else points


def rank_curve(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group and distinct score: class counts at the score and strictly below it.

    Output columns: group columns, ``score``, ``pos``, ``neg``, ``pos_below``,
    ``neg_below``, ``n_pos``, ``n_neg`` (group totals).
    """
    curve = running_totals(points, group_cols, "score", ["pos", "neg"])
    return curve.select(*group_cols, "score", "pos", "neg", F.col("pos_total").alias("n_pos"),
                        F.col("neg_total").alias("n_neg"), "pos_below", "neg_below")


def auc_ks_from_points(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact AUC (ties count half), Gini and two-sample KS per group; null without both classes."""
    curve = rank_curve(points, group_cols)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    pairs = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    gap = F.abs((F.col("pos_below") + F.col("pos")) / F.col("n_pos")
                - (F.col("neg_below") + F.col("neg")) / F.col("n_neg"))
    out = curve.groupBy(*group_cols).agg(
        F.first("n_pos").alias("n_positive"), F.first("n_neg").alias("n_negative"),
        F.sum(F.when(both, pairs)).alias("_pairs"), F.max(F.when(both, gap)).alias("ks"))
    auc = F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                 F.col("_pairs") / (F.col("n_positive").cast("double") * F.col("n_negative")))
    return out.select(*group_cols, F.col("n_positive").cast("long").alias("n_positive"),
                      F.col("n_negative").cast("long").alias("n_negative"),
                      auc.alias("auc"), (2 * auc - 1).alias("gini"), F.col("ks").cast("double").alias("ks"))


def auc_ks(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC, Gini and KS per group of scored rows."""
    return auc_ks_from_points(score_points(df, group_cols, score, label), group_cols)


def confusion_from_points(points: DataFrame, group_cols: list[str], cutoff: float = SCORE_CUTOFF) -> DataFrame:
    """Confusion counts and accuracy, precision, recall, F1 of class 1 at ``score > cutoff``."""
    pred = F.col("score") > F.lit(cutoff)
    counts = points.groupBy(*group_cols).agg(
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).cast("long").alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return counts.select(*group_cols, "tp", "fp", "fn", "tn",
                         ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
                         precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def confusion(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
              cutoff: float = SCORE_CUTOFF) -> DataFrame:
    """Confusion metrics per group of scored rows (one aggregate pass)."""
    return confusion_from_points(score_points(df, group_cols, score, label, ranked=False), group_cols, cutoff)


def performance(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label",
                cutoff: float = SCORE_CUTOFF) -> DataFrame:
    """AUC, Gini, KS and confusion metrics per group, with row and positive counts.

    Both metric families come from the same stored score points, so
    the scored rows are aggregated once.
    """
    points = score_points(df, group_cols, score, label)
    ranked = auc_ks_from_points(points, group_cols)
    conf = confusion_from_points(points, group_cols, cutoff)
    return (ranked.join(conf, group_cols, "inner")
                  .select(*group_cols, (F.col("n_positive") + F.col("n_negative")).alias("n_loans"),
                          "n_positive", "auc", "gini", "ks", "accuracy", "precision", "recall", "f1"))


def loan_outcomes(ledger_raw: DataFrame, mob: int = LABEL_MOB) -> DataFrame:
    """Outcome per loan_id: 1 if some ledger row at instalment ``mob`` is overdue, else 0.

    Loans without a row at that instalment have no outcome. Every raw row
    counts (a null amount is not overdue).
    """
    return (ledger_raw.where(F.col("installment_num") == mob)
                      .groupBy("loan_id")
                      .agg(F.max(F.when(F.col("overdue_amt") > 0, 1).otherwise(0)).cast("int").alias("label")))


def distinct_scores(score_log: DataFrame) -> DataFrame:
    """One row per (model_version, loan_id); repeated log rows count once.

    Rows with the same version and loan are copies, so keeping any one of
    them is exact; the de-duplication is a map-side-combined aggregate.
    """
    scores = score_log.select("model_version", "loan_id", "Customer_ID", "prediction_score",
                              parse_date("snapshot_date").alias("snapshot_date"))
    return scores.dropDuplicates(["model_version", "loan_id"])


def scored_outcomes(score_log: DataFrame, ledger_raw: DataFrame, lag_months: int = LABEL_MOB) -> DataFrame:
    """Each distinct score joined on loan_id to the outcome revealed ``lag`` months later."""
    scores = distinct_scores(score_log)
    return (scores.join(loan_outcomes(ledger_raw, lag_months), "loan_id", "inner")
                  .select("model_version", "loan_id", "Customer_ID",
                          F.col("snapshot_date").alias("prediction_snapshot"),
                          F.add_months("snapshot_date", lag_months).alias("label_snapshot"),
                          "prediction_score", "label"))


def threshold_breaches(perf: DataFrame, floors: dict = ALERT_FLOORS) -> DataFrame:
    """Flags for metrics below the alert floors; a null metric never breaches."""
    return perf.select("*", *[F.coalesce(F.col(m) < F.lit(t), F.lit(False)).alias(f"{m}_breach")
                              for m, t in floors.items()])


def persistent_breach(flags: DataFrame, version_col: str = "model_version",
                      month_col: str = "snapshot_date") -> DataFrame:
    """breach = AUC or Gini breach, or a KS breach this month and the previous calendar month.

    The previous month is found by an equi-join on ``month - 1``, so a gap in
    the months counts as no breach.
    """
    prev = flags.select(F.col(version_col), F.add_months(F.col(month_col), 1).alias(month_col),
                        F.col("ks_breach").alias("_prev_ks"))
    joined = flags.join(prev, [version_col, month_col], "left")
    breach = (F.col("auc_breach") | F.col("gini_breach")
              | (F.col("ks_breach") & F.coalesce(F.col("_prev_ks"), F.lit(False))))
    return joined.select(*flags.columns, breach.alias("breach"))


def calibration(scored: DataFrame, group_col: str = "model_version") -> DataFrame:
    """Predicted and observed default rates per group and score band of a tenth.

    ``captured`` is the share of the group's defaults in this band and those above.
    """
    # Counting borders avoids the rounding of score x 10.
    borders = F.array(*[F.lit(k / 10) for k in range(1, 10)])
    band = F.size(F.filter(borders, lambda border: border <= F.col("score")))
    bands = scored.groupBy(group_col, band.alias("band")).agg(
        F.count("*").alias("n_loans"), F.sum("label").alias("n_defaults"), F.avg("score").alias("mean_score"))
    group = Window.partitionBy(group_col)
    above = group.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return bands.select(group_col, "band", "n_loans", "n_defaults", "mean_score",
                        (F.col("n_defaults") / F.col("n_loans")).alias("default_rate"),
                        F.try_divide(F.sum("n_defaults").over(above), F.sum("n_defaults").over(group)).alias("captured"))
