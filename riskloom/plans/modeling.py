"""Training-data, preprocessing, training and scoring jobs."""

from __future__ import annotations

import datetime
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import (
    DEFAULT_AS_OF,
    DRIFT_NUMERIC,
    FIRST_DEPLOYMENT,
    HISTORY_ORIGINATION_CUTOFF,
    IMPUTE_CATEGORICAL,
    IMPUTE_NUMERIC,
    IMPUTE_RULES,
    MODEL_PREFIX,
    ONE_HOT_COLUMNS,
    SEARCH_DRAWS,
    TOP_FEATURES,
)
from riskloom.operators import drift, gold, ledger, metrics, preprocess, screening, splits, training
from riskloom.plans.inputs import feature_store, feature_store_plan, label_store, shift_month, silver_table, store_months
from riskloom.session import fresh_work_dir
from riskloom.sources.sinks import materialize, write_by_month, write_table

KEYS = ["Customer_ID", "loan_start_date"]
STORE_META = ("Customer_ID", "loan_start_date", "snapshot_date")
EVAL_METRICS = ("auc", "gini", "ks", "f1", "accuracy", "precision", "recall")


# ------------------------------------------------------------------ windows and splits

def _window(spark, root, as_of):
    """Features and labels of the nine window months only, and the months with their splits."""
    found = splits.ordinal_split(splits.aligned_months(*store_months(spark, root), as_of)).collect()
    win = spark.createDataFrame(found, "feature_month date, label_month date, split string")
    return (feature_store(spark, root, months=[r["feature_month"] for r in found]),
            label_store(spark, root, months=[r["label_month"] for r in found]), win)


def training_set(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feature rows of the nine window months joined to their labels, tagged with split.

    The joined rows are written once to the shared work folder and read
    back, so jobs that use them along several branches (folds, fits,
    statistics) scan a stored table.
    """
    feats, labels, win = _window(spark, root, as_of)
    rows = splits.training_rows(feats, labels, win)
    return materialize(rows, f"{fresh_work_dir(spark, 'training')}/rows")


def training_rows(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The joined training rows: keys, feature and label month, split and label."""
    return training_set(spark, root, as_of).select(
        "Customer_ID", "loan_start_date", "feature_month", "label_month", "split", "label")


def _train_rows(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    return training_set(spark, root, as_of).where(F.col("split") == "train")


def latest_aligned_months(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The nine latest feature months whose label month exists by the as-of date."""
    feats, labels = store_months(spark, root)
    return splits.aligned_months(feats, labels, as_of)


def ordinal_split(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Window months assigned six train, one val, one test, one oot."""
    feats, labels = store_months(spark, root)
    return splits.ordinal_split(splits.aligned_months(feats, labels, as_of)).select("feature_month", "split")


def split_stats(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows and label rate per training split."""
    return splits.split_stats(training_set(spark, root, as_of))


def stratified_folds(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Two seeded folds over train rows, balanced within every label and month."""
    return splits.stratified_folds(_train_rows(spark, root, as_of)).select(
        "Customer_ID", "loan_start_date", "feature_month", "label", "fold")


# ------------------------------------------------------------------ preprocessing fits

def impute_median_mode(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Exact medians and modes fitted on train rows."""
    return preprocess.fit_median_mode(_train_rows(spark, root, as_of), IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)


def one_hot_sorted(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sorted one-hot vocabulary of train values, nulls as their own category."""
    return preprocess.fit_one_hot_sorted(_train_rows(spark, root, as_of), ONE_HOT_COLUMNS)


def _filled_train(spark, root, as_of):
    train = _train_rows(spark, root, as_of)
    fills = preprocess.fit_median_mode(train, IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)
    pairs = [(r["column"], r["fill_number"] if r["fill_text"] is None else r["fill_text"])
             for r in fills.collect()]
    return preprocess.apply_fills(train, pairs)


def standard_scale(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean and population std of each numeric model input over filled train rows."""
    train = _filled_train(spark, root, as_of)
    store_cols = [c for c in feature_store_plan(spark, root).columns if c not in STORE_META]
    numeric = preprocess.numeric_columns(train.select(*store_cols))
    return preprocess.fit_scaler(train, numeric)


def assemble_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model input order: imputed numerics, one-hot columns, then every other feature."""
    store_cols = feature_store_plan(spark, root).columns
    vocab = one_hot_sorted(spark, root, as_of)
    order = {c: i for i, c in enumerate(ONE_HOT_COLUMNS)}
    hot = sorted(vocab.collect(), key=lambda r: (order[r["column"]], r["position"]))
    rest = [c for c in store_cols if c not in STORE_META and c not in ONE_HOT_COLUMNS
            and c not in IMPUTE_NUMERIC]
    names = [*IMPUTE_NUMERIC, *[r["output_column"] for r in hot], *rest]
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature_name string")


def null_profile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Train columns with nulls but no imputation rule."""
    train = _train_rows(spark, root, as_of)
    store_cols = feature_store_plan(spark, root).columns
    covered = set(IMPUTE_NUMERIC) | set(IMPUTE_CATEGORICAL)
    return preprocess.null_profile(train.select(*store_cols), covered)


def information_value(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How well each feature separates defaulting from paying loans on train rows."""
    train = _train_rows(spark, root, as_of)
    return screening.information_value(train, [c for c in feature_store_plan(spark, root).columns if c not in STORE_META])


# ------------------------------------------------------------------ whole-history build

def history_loans(spark: SparkSession, root: str, cutoff: str = HISTORY_ORIGINATION_CUTOFF) -> DataFrame:
    """Loans after the origination cutoff with the ever-overdue flag and a calendar split."""
    led = silver_table(spark, root, "lms_loan_daily")
    loans = ledger.ever_overdue(led.where(F.col("loan_start_date") > F.to_date(F.lit(cutoff))))
    return splits.history_splits(loans).select("Customer_ID", "loan_start_date", "split", "default_flag")


def history_train_rows(spark: SparkSession, root: str) -> DataFrame:
    """Train loans of the whole-history build with their feature-store columns (stored once)."""
    train = history_loans(spark, root).where(F.col("split") == "train").select(*KEYS)
    rows = feature_store(spark, root).join(train, KEYS, "left_semi")
    return materialize(rows, f"{fresh_work_dir(spark, 'history')}/train")


def impute_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based fills fitted on the whole-history train split."""
    return preprocess.fit_rules(history_train_rows(spark, root), IMPUTE_RULES)


def one_hot_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered one-hot vocabulary of the whole-history train split."""
    return preprocess.fit_one_hot_frequency(history_train_rows(spark, root), ONE_HOT_COLUMNS)


def build_history(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the whole-history features and labels, partitioned by split.

    Features are the static snapshot at the loan's start and the three-month
    activity lookback; nulls are filled by rules fitted on train rows and the
    categoricals are one-hot encoded with a train vocabulary.
    """
    loans = history_loans(spark, root)
    attrs = silver_table(spark, root, "features_attributes")
    fins = silver_table(spark, root, "features_financials")
    clicks = silver_table(spark, root, "feature_clickstream")
    static = gold.static_features(attrs, fins)
    keyed = loans.withColumn("snapshot_date", F.col("loan_start_date"))
    feats = keyed.join(static, ["Customer_ID", "snapshot_date"], "left")
    activity = gold.lookback_activity(clicks, keyed)
    feats = feats.join(activity, KEYS, "left").fillna(0, subset=[c for c in activity.columns if c not in KEYS])
    feats = gold.multi_hot_loan_types(feats)
    train = feats.where(F.col("split") == "train")
    rules = preprocess.fit_rules(train, IMPUTE_RULES).collect()
    fills = [(r["column"], r["fill_number"] if r["fill_text"] is None else r["fill_text"]) for r in rules]
    feats = preprocess.apply_fills(feats, fills)
    vocab = preprocess.fit_one_hot_frequency(feats.where(F.col("split") == "train"), ONE_HOT_COLUMNS).collect()
    encoded = feats.select(*[c for c in feats.columns if c not in ONE_HOT_COLUMNS],
                           *preprocess.one_hot_exprs(vocab))
    write_table(encoded.drop("default_flag"), f"{out_dir}/features", partition_col="split")
    write_table(loans, f"{out_dir}/labels", partition_col="split")


def history_training_splits(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history loans with calendar splits; features and labels are written per split."""
    out = fresh_work_dir(spark, "history")
    build_history(spark, root, out)
    labels = spark.read.parquet(f"{out}/labels")
    return labels.select("Customer_ID", "loan_start_date", "split", F.col("default_flag").cast("int"))


# ------------------------------------------------------------------ training

def _fit_inputs(spark, root, as_of):
    """Training rows (feature-store columns, feature month, label, split), stored once."""
    rows = training_set(spark, root, as_of)
    store_cols = feature_store_plan(spark, root).columns
    return rows.select(*store_cols, "feature_month", "label", "split")


def train_boosted_trees(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fixed-parameter boosted trees fitted on train rows; each train row's probability."""
    rows = _fit_inputs(spark, root, as_of)
    train = rows.where(F.col("split") == "train")
    prep = training.fit_preprocessing(train)
    model = training.build_pipeline(prep, training.gbt()).fit(train)
    scored = training.positive_probability(model.transform(train))
    return scored.select("Customer_ID", "loan_start_date", "label", "score")


def random_search(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Ten sampled combinations ranked by two-fold mean CV AUC (best refitted)."""
    ranked, _, _ = _search(spark, root, as_of)
    return spark.createDataFrame(
        [(json.dumps(p, sort_keys=True), auc, i + 1) for i, (p, auc) in enumerate(ranked)],
        "params string, mean_cv_auc double, rank int")


def _search(spark, root, as_of):
    return search(_fit_inputs(spark, root, as_of))


def search(rows: DataFrame, draws: int = SEARCH_DRAWS):
    """Search over the train rows. Returns (ranked parameters, best model, its preprocessing)."""
    train = materialize(splits.stratified_folds(rows.where(F.col("split") == "train")),
                        f"{fresh_work_dir(rows.sparkSession, 'training')}/folds")
    prep = training.fit_preprocessing(train.drop("fold"))
    ranked, model = training.random_search(train, prep, draws)
    return ranked, model, prep


def fit_candidate(rows: DataFrame, draws: int = SEARCH_DRAWS):
    """Search and score every split of the training rows. Returns (rows scored, model, prep, ranked)."""
    ranked, model, prep = search(rows, draws)
    scored = training.positive_probability(model.transform(rows)).select(
        "Customer_ID", "loan_start_date", "feature_month", "split", "label", "score")
    return scored, model, prep, ranked


def _split_metrics(scored: DataFrame) -> DataFrame:
    perf = metrics.performance(scored, ["split"])
    return perf


def evaluate_by_split(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      metric_names=EVAL_METRICS) -> DataFrame:
    """Requested metrics of the fitted candidate on each split (unknown names skipped)."""
    scored, _, _, _ = fit_candidate(_fit_inputs(spark, root, as_of))
    return evaluation_long(scored, metric_names)


def evaluation_long(scored: DataFrame, metric_names=EVAL_METRICS) -> DataFrame:
    known = [m for m in metric_names if m in EVAL_METRICS]
    perf = _split_metrics(scored)
    long = perf.unpivot([F.col("split"), F.col("n_loans").alias("n_rows")],
                        [F.col(m).cast("double").alias(m) for m in known], "metric", "value")
    return long.select("split", "metric", F.col("n_rows").cast("long"), "value")


def feature_importance(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gain of every input the fitted candidate splits on, largest first."""
    _, model, prep = _search(spark, root, as_of)
    pairs = training.importances(model, prep.input_order)
    return spark.createDataFrame(pairs, "feature string, gain double")


def top_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, k: int = TOP_FEATURES) -> DataFrame:
    """The inputs with the highest gain (twenty by default)."""
    _, model, prep = _search(spark, root, as_of)
    pairs = training.importances(model, prep.input_order)[:k]
    return spark.createDataFrame([(i + 1, f, g) for i, (f, g) in enumerate(pairs)],
                                 "rank int, feature string, gain double")


CANDIDATE_SCHEMA = (
    "model_version string, window_start date, window_end date, rows_train bigint, rows_val bigint, "
    "rows_test bigint, rows_oot bigint, y_rate_train double, y_rate_val double, y_rate_test double, "
    "y_rate_oot double, auc_train double, auc_val double, auc_test double, auc_oot double")


def train_candidate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    model_root: str | None = None) -> DataFrame:
    """Train a candidate, save the pipeline and a metadata row; return the summary row."""
    return candidate_from(_fit_inputs(spark, root, as_of), model_root or fresh_work_dir(spark, "models"))


def candidate_from(rows: DataFrame, model_root: str, draws: int = SEARCH_DRAWS) -> DataFrame:
    """Train and save a candidate on the given training rows; no rows give no candidate."""
    spark = rows.sparkSession
    window = rows.agg(F.min("feature_month").alias("s"), F.max("feature_month").alias("e")).first()
    if window["e"] is None:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    scored, model, prep, ranked = fit_candidate(rows, draws)
    scored = materialize(scored, f"{fresh_work_dir(spark, 'training')}/scored")
    version = MODEL_PREFIX + window["e"].isoformat()
    save_candidate(spark, model, prep, version, model_root, scored, ranked, rows)
    stats = {r["split"]: r for r in splits.split_stats(rows).collect()}
    aucs = {r["split"]: r["auc"] for r in metrics.auc_ks(scored, ["split"]).collect()}
    names = ("train", "val", "test", "oot")
    row = (version, window["s"], window["e"],
           *[int(stats[s]["n_rows"]) if s in stats else 0 for s in names],
           *[float(stats[s]["y_rate"]) if s in stats else None for s in names],
           *[aucs.get(s) for s in names])
    return spark.createDataFrame([row], CANDIDATE_SCHEMA)


def save_candidate(spark, model: PipelineModel, prep, version: str, model_root: str,
                   scored: DataFrame, ranked, rows: DataFrame) -> str:
    """Save the fitted pipeline and one metadata row (JSON) under ``model_root/<version>``."""
    path = f"{model_root}/{version}"
    model.write().overwrite().save(f"{path}/pipeline")
    perf = {r["split"]: r.asDict() for r in metrics.performance(scored, ["split"]).collect()}
    gains = training.importances(model, prep.input_order)
    top = [f for f, _ in gains[:TOP_FEATURES]]
    monitored = [f for f in top if f in rows.columns and f in set(DRIFT_NUMERIC) | set(top)]
    base = rows.where(F.col("split") == "train")
    long = drift.to_long(base.select("snapshot_date", *monitored), monitored) if monitored else None
    deciles = ({r["variable"]: r["edges"] for r in drift.decile_edges(long, ["variable"]).collect()}
               if long is not None else {})
    text = [c for c in prep.feature_columns if c not in prep.numeric_inputs]
    typical = {r["column"]: r["fill_number"] if r["fill_text"] is None else r["fill_text"]
               for r in preprocess.fit_median_mode(base, prep.numeric_inputs, text).collect()}
    doc = {
        "model_version": version,
        "timestamp": datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"),
        "training_window": [str(rows.agg(F.min("feature_month")).first()[0]).replace("-", "_"),
                            str(rows.agg(F.max("feature_month")).first()[0]).replace("-", "_")],
        "hp_params": ranked[0][0] if ranked else {},
        "cv_auc": ranked[0][1] if ranked else None,
        "results": {s: {m: perf[s].get(m) for m in EVAL_METRICS} for s in perf},
        "monitoring": {"top_features_for_PSI": top,
                       "feature_importance_gain": [{"feature": f, "gain": g} for f, g in gains],
                       "baseline_feature_stats": {v: {"quantiles": q} for v, q in deciles.items()}},
        "input_columns": prep.input_order,
        "typical_values": typical,
        "feature_schema": {f.name: f.dataType.simpleString() for f in rows.schema.fields
                           if f.name in prep.feature_columns},
    }
    meta = spark.createDataFrame([(version, f"{path}/metadata", datetime.datetime.now(), json.dumps(doc))],
                                 "model_version string, path string, written_at timestamp, body string")
    write_table(meta, f"{path}/metadata")
    return path


# ------------------------------------------------------------------ scoring

def scoring_cohort(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Feature-store rows of loans starting in the month (every month when None)."""
    store = feature_store(spark, root, [])
    if month is not None:
        store = store.where(F.col("loan_start_date") == F.to_date(F.lit(month)))
    return store.select("Customer_ID", "loan_start_date", "snapshot_date")


def load_deployed(spark: SparkSession, model_dir: str):
    """Load a saved pipeline and its metadata; a missing model is an error."""
    try:
        model = PipelineModel.load(f"{model_dir}/pipeline")
    except Exception as exc:
        raise FileNotFoundError(f"no deployed model under {model_dir}") from exc
    body = spark.read.parquet(f"{model_dir}/metadata").select("body").first()["body"]
    return model, json.loads(body)


def score_months(features: DataFrame, model: PipelineModel, meta: dict, deployed_from: str) -> DataFrame:
    """Score new loans of every month on or after ``deployed_from`` with the saved pipeline."""
    cohort = features.where((F.col("loan_start_date") == F.col("snapshot_date"))
                            & (F.col("snapshot_date") >= F.to_date(F.lit(deployed_from))))
    aligned = training.align_to_training(cohort, meta["feature_schema"], STORE_META)
    scored = training.positive_probability(model.transform(aligned))
    return scored.select("Customer_ID", "loan_start_date", F.col("score").alias("prediction_score"),
                         F.lit(meta["model_version"]).alias("model_version"), "snapshot_date")


def _deployed(spark, root, deployed_from, model_dir):
    """The saved candidate in ``model_dir``, or else the one that the month before the deployment trains."""
    if model_dir is None:
        model_root = fresh_work_dir(spark, "models")
        trained = train_candidate(spark, root, shift_month(deployed_from, -1), model_root).first()
        if trained is None:
            raise FileNotFoundError("no deployed model: too few aligned training months")
        model_dir = f"{model_root}/{trained['model_version']}"
    return load_deployed(spark, model_dir)


def batch_score(spark: SparkSession, root: str, deployed_from: str = FIRST_DEPLOYMENT,
                model_dir: str | None = None) -> DataFrame:
    """Score the new loans of every month from the deployment on with the deployed model.

    ``model_dir`` is the folder of a saved candidate. Without it, the candidate
    that the month before the deployment trains is saved and deployed.
    Predictions are written per month (replacing only the scored months) and
    read back.
    """
    model, meta = _deployed(spark, root, deployed_from, model_dir)
    preds = score_months(feature_store(spark, root, since=deployed_from), model, meta, deployed_from)
    out = f"{fresh_work_dir(spark, 'predictions')}/predictions"
    write_by_month(preds, out)
    return spark.read.schema(preds.schema).parquet(out).select(*preds.columns)


def score_reasons(spark: SparkSession, root: str, month: str = DEFAULT_AS_OF, deployed_from: str = FIRST_DEPLOYMENT,
                  model_dir: str | None = None, k: int = 4) -> DataFrame:
    """The features that raise the default score of each loan of a month most, for the model that ``batch_score`` uses."""
    model, meta = _deployed(spark, root, deployed_from, model_dir)
    return reasons(feature_store(spark, root, months=[month]), model, meta, k)


def reasons(features: DataFrame, model: PipelineModel, meta: dict, k: int = 4) -> DataFrame:
    """Up to ``k`` features per new loan with the greatest effects above 0 on its score.

    A feature's effect is the loan's score minus that with the feature set to
    its typical value, the median or most frequent value of the model's train rows.
    """
    cohort = features.where(F.col("loan_start_date") == F.col("snapshot_date"))
    loans = training.align_to_training(cohort, meta["feature_schema"], KEYS)
    scored = training.positive_probability(model.transform(training.with_typical_values(loans, meta["typical_values"])))
    # A loan has one row per feature, so its rows are few.
    loan = Window.partitionBy(*KEYS)
    effects = scored.select(*KEYS, training.REPLACED, "score").withColumn(
        "prediction_score", F.max(F.when(F.col(training.REPLACED).isNull(), F.col("score"))).over(loan)).withColumn(
        "effect", F.col("prediction_score") - F.col("score")).where("effect > 0")
    ranked = effects.withColumn("rank", F.row_number().over(loan.orderBy(F.desc("effect"), training.REPLACED)))
    return ranked.where(F.col("rank") <= k).select(
        *KEYS, "rank", F.col(training.REPLACED).alias("feature"), "effect", "prediction_score",
        F.lit(meta["model_version"]).alias("model_version"))
