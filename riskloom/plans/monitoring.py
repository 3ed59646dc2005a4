"""Model monitoring jobs: live performance of stored scores and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import (
    ALERT_FLOORS,
    DRIFT_BASELINE,
    DRIFT_CATEGORICAL,
    DRIFT_NUMERIC,
    OUTCOME_LAG_MONTHS,
)
from riskloom.functions.cleaning import parse_date
from riskloom.operators import drift, governance, metrics
from riskloom.plans.inputs import feature_store, raw, silver_table, store_months
from riskloom.session import fresh_work_dir

GROUP = ["model_version", "snapshot_date"]
CHAMPION = "credit_model_2024-05-01"
CHALLENGER = "credit_model_2024-04-01"
BASELINE_WINDOW = ("2023-05-01", "2023-10-01")


def _outcomes(spark: SparkSession, root: str, scores: str = "score_log") -> DataFrame:
    ledger = raw(spark, root, "lms_loan_daily").select("loan_id", "installment_num", "overdue_amt")
    return metrics.scored_outcomes(raw(spark, root, scores), ledger, OUTCOME_LAG_MONTHS)


def scored_rows(spark: SparkSession, root: str, scores: str = "score_log") -> DataFrame:
    """Stored scores of the table ``scores`` with known outcomes, per version and month."""
    return _outcomes(spark, root, scores).select("model_version", F.col("prediction_snapshot").alias("snapshot_date"),
                                         "loan_id", F.col("prediction_score").alias("score"), "label")


def prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored score paired with the loan's month-four outcome."""
    return _outcomes(spark, root)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each model version, pooled over its months."""
    return metrics.auc_ks(scored_rows(spark, root), ["model_version"]).select(
        "model_version", "n_positive", "n_negative", "auc")


def gini(spark: SparkSession, root: str) -> DataFrame:
    """Gini (2 AUC - 1) per model version and month."""
    return metrics.auc_ks(scored_rows(spark, root), GROUP).select(*GROUP, "gini")


def ks_statistic(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS statistic per model version and month."""
    return metrics.auc_ks(scored_rows(spark, root), GROUP).select(*GROUP, "ks")


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates at the 0.5 cut-off per model version and month."""
    return metrics.confusion(scored_rows(spark, root), GROUP)


def score_performance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Discrimination and confusion metrics per model version and month."""
    return metrics.performance(scored_rows(spark, root), GROUP)


def threshold_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Metrics below the monitoring floors per model version and month."""
    perf = score_performance_by_month(spark, root)
    return metrics.threshold_breaches(perf).select(*GROUP, "auc_breach", "gini_breach", "ks_breach")


def breach_flag(spark: SparkSession, root: str) -> DataFrame:
    """Action flag: AUC or Gini breach, or KS breached two calendar months running."""
    return metrics.persistent_breach(threshold_breaches(spark, root)).select(*GROUP, "breach")


def monitoring_reports(scored: DataFrame, version: str | None = None, floors: dict = ALERT_FLOORS) -> DataFrame:
    """Monthly report rows of a model version (or every version when None)."""
    if version is not None:
        scored = scored.where(F.col("model_version") == version)
    perf = metrics.threshold_breaches(metrics.performance(scored, GROUP), floors)
    flagged = metrics.persistent_breach(perf)
    return flagged.select(
        "model_version", F.col("snapshot_date").alias("prediction_snapshot"),
        F.add_months("snapshot_date", OUTCOME_LAG_MONTHS).alias("label_snapshot"),
        "n_loans", "auc", "gini", "ks", "accuracy", "precision", "recall", "f1",
        F.col("auc_breach").alias("auc_threshold_breached"),
        F.col("gini_breach").alias("gini_threshold_breached"),
        F.col("ks_breach").alias("ks_threshold_breached"),
        F.col("breach").alias("breach_flag"))


def monitoring_report(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Monthly monitoring report rows (every version unless one is given)."""
    return monitoring_reports(scored_rows(spark, root), version)


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """Each model version's most recent monitoring result."""
    reports = monitoring_report(spark, root)
    latest = F.max_by(F.struct("prediction_snapshot", "label_snapshot", "breach_flag"), "prediction_snapshot")
    return reports.groupBy("model_version").agg(latest.alias("_r")).select(
        "model_version", "_r.prediction_snapshot", "_r.label_snapshot", "_r.breach_flag")


def champion_challenger(spark: SparkSession, root: str, a: str = CHAMPION, b: str = CHALLENGER) -> DataFrame:
    """AUC of two versions over the loans both scored in a month, and the better one.

    Each loan's two scores are gathered in one aggregate (no self-join), and
    only loans scored by both versions are unfolded back into scored rows. A
    month without known outcomes has no loans yet and null AUCs.
    """
    scored = scored_rows(spark, root).where(F.col("model_version").isin(a, b))
    paired = (scored.groupBy("snapshot_date", "loan_id")
                    .agg(F.max(F.when(F.col("model_version") == a, F.col("score"))).alias("_sa"),
                         F.max(F.when(F.col("model_version") == b, F.col("score"))).alias("_sb"),
                         F.max("label").alias("label"))
                    .where(F.col("_sa").isNotNull() & F.col("_sb").isNotNull()))
    both = paired.select("snapshot_date", "label", F.explode(F.array(
        F.struct(F.lit(a).alias("model_version"), F.col("_sa").alias("score")),
        F.struct(F.lit(b).alias("model_version"), F.col("_sb").alias("score")))).alias("_v")).select(
        "snapshot_date", "label", "_v.model_version", "_v.score")
    per = metrics.auc_ks(both, GROUP)
    pa = per.where(F.col("model_version") == a).select("snapshot_date", F.col("auc").alias("auc_a"),
                                                       (F.col("n_positive") + F.col("n_negative")).alias("n_loans"))
    pb = per.where(F.col("model_version") == b).select("snapshot_date", F.col("auc").alias("auc_b"))
    diff = F.col("auc_a") - F.col("auc_b")
    better = F.when(diff.isNull(), F.lit(None)).when(diff > 0, "a").when(diff < 0, "b").otherwise("tie")
    by_both = (raw(spark, root, "score_log").where(F.col("model_version").isin(a, b))
               .groupBy(parse_date("snapshot_date").alias("snapshot_date"))
               .agg(F.count_distinct("model_version").alias("_n")).where("_n = 2").select("snapshot_date"))
    months = by_both.join(pa, "snapshot_date", "left").join(pb, "snapshot_date", "left")
    return months.select(
        "snapshot_date", F.coalesce("n_loans", F.lit(0)).cast("long").alias("n_loans"), "auc_a", "auc_b", diff.alias("diff"), better.alias("better"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed default rates by score band of each model version."""
    return metrics.calibration(scored_rows(spark, root))


def _version_baselines(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model_version").agg(F.min("snapshot_date").alias("ref_snapshot"))


def score_psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each version's score distribution, each month against its first month."""
    scores = metrics.distinct_scores(raw(spark, root, "score_log"))
    scores = scores.join(_version_baselines(scores), "model_version", "inner")
    long = scores.select(F.col("model_version").alias("variable"), "snapshot_date", "ref_snapshot",
                         F.col("prediction_score").alias("value"))
    edges = drift.decile_edges(long.where(F.col("snapshot_date") == F.col("ref_snapshot")), ["variable"])
    counts = drift.binned_counts(long, edges, ["variable"], ["variable", "snapshot_date", "ref_snapshot"])
    base = counts.where(F.col("snapshot_date") == F.col("ref_snapshot")).select(
        "variable", F.col("counts").alias("_expected"))
    return (counts.where(F.col("snapshot_date") > F.col("ref_snapshot")).join(base, "variable", "inner")
                  .select(F.col("variable").alias("model_version"), F.col("snapshot_date").alias("curr_snapshot"),
                          "ref_snapshot", drift.psi_expr("_expected", "counts").alias("psi")))


def csi_score_bands(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Stability of mean loan amount across baseline score-decile bands.

    For each version (or the one given) the baseline is its first scored
    month and every later month is compared with it.
    """
    scores = metrics.distinct_scores(raw(spark, root, "score_log"))
    if version is not None:
        scores = scores.where(F.col("model_version") == version)
    amounts = (raw(spark, root, "lms_loan_daily").groupBy("loan_id")
               .agg(F.max("loan_amt").alias("amount")))
    rows = (scores.join(_version_baselines(scores), "model_version", "inner")
                  .join(amounts, "loan_id", "left"))
    base_long = rows.where(F.col("snapshot_date") == F.col("ref_snapshot")).select(
        F.col("model_version").alias("variable"), F.col("prediction_score").alias("value"))
    edges = drift.decile_edges(base_long, ["variable"]).withColumnRenamed("variable", "model_version")
    banded = (rows.join(edges, "model_version", "inner")
                  .withColumn("band", drift.bin_of("prediction_score", "edges")))
    means = banded.groupBy("model_version", "snapshot_date", "ref_snapshot", "band").agg(F.avg("amount").alias("m"))
    # At most ten bands per version and month, so this window is tiny.
    shares = means.withColumn("share", F.col("m") / F.sum("m").over(
        Window.partitionBy("model_version", "snapshot_date")))
    base = shares.where(F.col("snapshot_date") == F.col("ref_snapshot")).select(
        "model_version", "band", F.col("share").alias("e"))
    cur = shares.where(F.col("snapshot_date") > F.col("ref_snapshot"))
    eps = 1e-6
    term = (F.col("share") - F.col("e")) * F.ln((F.col("share") + eps) / (F.col("e") + eps))
    months = cur.select("model_version", "snapshot_date", "ref_snapshot").distinct()
    csi = (cur.join(base, ["model_version", "band"], "inner")
              .groupBy("model_version", "snapshot_date", "ref_snapshot").agg(F.sum(term).alias("csi")))
    return months.join(csi, ["model_version", "snapshot_date", "ref_snapshot"], "left").select(
        "model_version", F.col("snapshot_date").alias("curr_snapshot"), "ref_snapshot", "csi")


# ---------------------------------------------------------------- feature drift

def _drift_long(spark: SparkSession, root: str, variables, baseline: str, value_type: str = "double") -> DataFrame:
    store = feature_store(spark, root, variables, since=baseline).select("snapshot_date", *variables)
    return drift.to_long(store, variables, value_type=value_type)


def quantile_bins(spark: SparkSession, root: str, measure: str = "fe_8", baseline: str = DRIFT_BASELINE) -> DataFrame:
    """Rows per month in each decile bin of the baseline month's activity values."""
    clicks = silver_table(spark, root, "feature_clickstream").select("snapshot_date", measure)
    long = drift.to_long(clicks, [measure])
    base = long.where(F.col("snapshot_date") == F.to_date(F.lit(baseline)))
    edges = drift.decile_edges(base, ["variable"])
    # All rows share one variable: a join by it would bring them into one task.
    return (long.join(F.broadcast(edges), "variable", "inner")
                .withColumn("bin", drift.bin_of("value", "edges"))
                .groupBy("snapshot_date", "bin").agg(F.count("*").alias("n")))


def psi_numeric(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """PSI of the numeric monitoring features of each month's new loans."""
    return drift.psi_numeric(_drift_long(spark, root, DRIFT_NUMERIC, baseline), baseline)


def psi_numeric_approx(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """PSI with approximate baseline deciles (reported with the edges used)."""
    return drift.psi_numeric(_drift_long(spark, root, DRIFT_NUMERIC, baseline), baseline, approx=True,
                             with_edges=True).select("variable", "curr_snapshot", "ref_snapshot", "edges", "psi")


def psi_categorical(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """PSI of the categorical monitoring features of each month's new loans."""
    return drift.psi_categorical(_drift_long(spark, root, DRIFT_CATEGORICAL, baseline, "string"), baseline)


def mean_shift(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """Standardized mean shift (the reports' CSI) of each numeric monitoring feature."""
    return drift.mean_shift(_drift_long(spark, root, DRIFT_NUMERIC, baseline), baseline)


def drift_tier(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """Each numeric PSI with its drift tier."""
    psi = psi_numeric(spark, root, baseline)
    return psi.select("variable", "curr_snapshot", "psi", drift.drift_tier("psi").alias("tier"))


def stability_report(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE) -> DataFrame:
    """PSI, CSI and tiers per monitored variable and month."""
    store = feature_store(spark, root, [*DRIFT_NUMERIC, *DRIFT_CATEGORICAL], since=baseline).select(
        "snapshot_date", *DRIFT_NUMERIC, *DRIFT_CATEGORICAL)
    num_long = drift.to_long(store, DRIFT_NUMERIC)
    cat_long = drift.to_long(store, DRIFT_CATEGORICAL, value_type="string")
    keys = ["variable", "curr_snapshot", "ref_snapshot"]
    numeric = (drift.psi_numeric(num_long, baseline)
               .join(drift.mean_shift(num_long, baseline), keys, "left")
               .withColumn("type", F.lit("numeric")))
    categorical = (drift.psi_categorical(cat_long, baseline)
                   .withColumn("csi", F.abs("psi")).withColumn("type", F.lit("categorical")))
    both = numeric.unionByName(categorical)
    return both.select("variable", "type", "curr_snapshot", "ref_snapshot", "psi", "csi",
                       drift.drift_tier("psi").alias("psi_category"),
                       drift.drift_tier("csi").alias("csi_category"))


def distribution_compare(spark: SparkSession, root: str, baseline: str = DRIFT_BASELINE,
                         current: str | None = None) -> DataFrame:
    """Baseline and current histograms (numeric) or category shares (categorical).

    The current month defaults to the latest feature-store month.
    """
    if current is None:
        latest = store_months(spark, root)[0].agg(F.max("snapshot_date")).first()[0]
        current = str(latest) if latest is not None else baseline
    store = feature_store(spark, root, [*DRIFT_NUMERIC, *DRIFT_CATEGORICAL], {baseline, current})
    base_month = F.to_date(F.lit(baseline))
    cur_month = F.to_date(F.lit(current))
    tagged = store.where((F.col("snapshot_date") == base_month) | (F.col("snapshot_date") == cur_month))
    side = F.when(F.col("snapshot_date") == base_month, "baseline").otherwise("current")
    tagged = tagged.withColumn("side", side)
    num = drift.to_long(tagged, DRIFT_NUMERIC, keep=("side",))
    hist = drift.equal_width_histogram(num, "side").select(
        "variable", "side", "bucket", F.lit(None).cast("string").alias("category"), "share")
    cat = drift.to_long(tagged, DRIFT_CATEGORICAL, keep=("side",), value_type="string")
    shares = drift.category_shares(cat, ["variable", "side"])
    cats = shares.select("variable", "category").distinct()
    sides = cat.select("variable", "side").distinct()
    grid = sides.join(cats, "variable", "inner")
    cat_rows = grid.join(shares, ["variable", "side", "category"], "left").select(
        "variable", "side", F.lit(None).cast("int").alias("bucket"), "category",
        F.coalesce("share", F.lit(0.0)).alias("share"))
    return hist.unionByName(cat_rows)


def baseline_deciles(spark: SparkSession, root: str, start: str = BASELINE_WINDOW[0],
                     end: str = BASELINE_WINDOW[1]) -> DataFrame:
    """Nine interpolated deciles of each numeric monitoring feature over a month range."""
    store = feature_store(spark, root, DRIFT_NUMERIC, since=start).where(F.col("snapshot_date") <= F.to_date(F.lit(end)))
    long = drift.to_long(store.select("snapshot_date", *DRIFT_NUMERIC), DRIFT_NUMERIC)
    edges = drift.decile_edges(long, ["variable"])
    names = spark.createDataFrame([(v,) for v in DRIFT_NUMERIC], "variable string")
    return names.join(edges, "variable", "left").select("variable", F.col("edges").alias("quantiles"))


def deployed_drift(spark: SparkSession, root: str) -> DataFrame:
    """Feature drift of each month against the last training month of the models that scored it."""
    documents = governance.parse_documents(raw(spark, root, "model_metadata"))
    windows = governance.registry_rows(documents, None).select("model_version", F.col("window_end").alias("ref_snapshot"))
    scored = raw(spark, root, "score_log").select(
        "model_version", parse_date("snapshot_date").alias("curr_snapshot")).distinct()
    # One row per version and month: small enough to decide on the driver which months are needed.
    used = scored.join(windows.where("ref_snapshot is not null"), "model_version").where("curr_snapshot is not null").collect()
    used_rows = spark.createDataFrame(used, "model_version string, curr_snapshot date, ref_snapshot date")
    months = sorted({m for r in used for m in (r["curr_snapshot"], r["ref_snapshot"])})
    store = feature_store(spark, root, [*DRIFT_NUMERIC, *DRIFT_CATEGORICAL], months)
    found = drift.compare_months(store, DRIFT_NUMERIC, DRIFT_CATEGORICAL,
                                 used_rows.select("curr_snapshot", "ref_snapshot").distinct())
    return used_rows.join(found, ["curr_snapshot", "ref_snapshot"]).select(
        "model_version", "curr_snapshot", "variable", "type", "ref_snapshot", "psi", "csi",
        drift.drift_tier("psi").alias("psi_category"), drift.drift_tier("csi").alias("csi_category"))


def monitoring_documents(reports: DataFrame, drift_rows: DataFrame) -> DataFrame:
    """Report rows with the drift of their own prediction month as a sorted array of structs.

    Drift is that of the features which the version scored, against its own
    training window. A report without drift rows keeps a null ``psi_summary``.
    """
    summary = drift_rows.groupBy("model_version", F.col("curr_snapshot").alias("prediction_snapshot")).agg(
        F.sort_array(F.collect_list(F.struct("variable", "type", "ref_snapshot", "psi", "csi",
                                             "psi_category", "csi_category"))).alias("psi_summary"))
    return reports.join(summary, ["model_version", "prediction_snapshot"], "left")


def monitoring_document_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version's reports with drift rows attached, written as JSON per month and read back."""
    return write_monitoring_reports(spark, root, f"{fresh_work_dir(spark, 'reports')}/reports")


def write_monitoring_reports(spark: SparkSession, root: str, out_dir: str, version: str | None = None) -> DataFrame:
    """Write one JSON report per version and run (label) month, replacing only those months; return them."""
    docs = monitoring_documents(monitoring_report(spark, root, version), deployed_drift(spark, root))
    (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("label_snapshot").json(out_dir))
    return spark.read.schema(docs.schema).json(out_dir)
