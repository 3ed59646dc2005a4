"""Preprocessing fitted on training rows: imputation, one-hot vocabularies, scaling.

Fitting is a grouped aggregate over the training rows; the fitted result is
a small table with one row per column (or per category). Applying it is a
projection of native expressions, which a Spark ML ``SQLTransformer`` can
carry inside a saved pipeline.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.ranking import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def fit_median_mode(train: DataFrame, numerics, categoricals) -> DataFrame:
    """Exact interpolated median per numeric and most frequent value per categorical.

    Ties of the mode go to the smallest value in code-point order. Returns
    ``column``, ``fill_number``, ``fill_text``.
    """
    long_num = train.unpivot([], [F.col(c).cast("double").alias(c) for c in numerics], "column", "value")
    medians = exact_quantiles(long_num, ["column"], [0.5])
    names = train.sparkSession.createDataFrame([(c,) for c in numerics], "column string")
    num = names.join(medians, "column", "left").select(
        "column", F.col("quantiles")[0].alias("fill_number"), F.lit(None).cast("string").alias("fill_text"))
    frames = [num]
    if categoricals:
        long = train.unpivot([], [F.col(c).cast("string").alias(c) for c in categoricals], "column", "value")
        counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").count()
        best = counts.groupBy("column").agg(
            F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("fill_text"))
        frames.append(best.select("column", F.lit(None).cast("double").alias("fill_number"), "fill_text"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def fit_rules(train: DataFrame, rules, accuracy: int = 10000) -> DataFrame:
    """Rule-based fills: approximate medians (relative rank error 1/accuracy) or constants."""
    medians = [c for c, rule, _ in rules if rule == "median"]
    med = train.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in medians])
    frames = [med.unpivot([], [F.col(c) for c in medians], "column", "fill_number")
              .select("column", F.lit("median").alias("rule"), "fill_number",
                      F.lit(None).cast("string").alias("fill_text"))]
    consts = [(c, "constant", float(v) if not isinstance(v, str) else None, v if isinstance(v, str) else None)
              for c, rule, v in rules if rule != "median"]
    if consts:
        spark = train.sparkSession
        frames.append(spark.createDataFrame(
            consts, "column string, rule string, fill_number double, fill_text string"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def apply_fills(df: DataFrame, fills: list[tuple[str, object]]) -> DataFrame:
    """Replace nulls of each column with its fill, keeping column order and types."""
    lookup = dict(fills)
    out = []
    for f in df.schema.fields:
        if f.name in lookup and lookup[f.name] is not None:
            out.append(F.coalesce(F.col(f.name), F.lit(lookup[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def output_name(column: str, value: str | None, replace_chars: str = "") -> str:
    if value is None:
        return f"{column}_None"
    for ch in replace_chars:
        value = value.replace(ch, "_")
    return f"{column}_{value}"


def fit_one_hot_sorted(train: DataFrame, columns) -> DataFrame:
    """Vocabulary per column in code-point order of values, null as its own last category."""
    long = train.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "column", "value")
    vocab = long.distinct()
    order = Window.partitionBy("column").orderBy(F.asc_nulls_last("value"))
    name = F.when(F.col("value").isNull(), F.concat(F.col("column"), F.lit("_None"))) \
        .otherwise(F.concat_ws("_", F.col("column"), F.col("value")))
    return vocab.select("column", "value", F.row_number().over(order).cast("int").alias("position"),
                        name.alias("output_column"))


def fit_one_hot_frequency(train: DataFrame, columns) -> DataFrame:
    """Vocabulary per column, most frequent first (ties by value); nulls get no category."""
    long = train.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "column", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    cleaned = F.regexp_replace(F.col("value"), r"[ /\-]", "_")
    return counts.select("column", "value", F.row_number().over(order).cast("int").alias("position"),
                         F.concat_ws("_", F.col("column"), cleaned).alias("output_column"))


def one_hot_exprs(vocab_rows) -> list:
    """0/1 expressions for collected vocabulary rows (column, value, output_column).

    Column names ignore case, so a name that is taken gets an underscore more.
    """
    out, taken = [], set()
    for r in vocab_rows:
        name = r["output_column"]
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        c = F.col(r["column"])
        hit = c.isNull() if r["value"] is None else (c == F.lit(r["value"]))
        out.append(F.when(hit, 1).otherwise(0).alias(name))
    return out


def fit_scaler(train: DataFrame, columns) -> DataFrame:
    """Mean and population std of each column; divisor is the std, or 1 when it is 0."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    stats = train.agg(*aggs)
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
        for c in columns])).alias("_s")).select("_s.*")
    return long.withColumn("divisor", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def null_profile(train: DataFrame, covered, exclude=()) -> DataFrame:
    """Columns with nulls among training rows that no imputation rule covers."""
    cols = [f for f in train.schema.fields if f.name not in covered and f.name not in exclude]
    counts = train.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in cols])
    long = counts.unpivot([], [F.col(f.name) for f in cols], "column", "n_null")
    kinds = train.sparkSession.createDataFrame(
        [(f.name, "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "other") for f in cols],
        "column string, kind string")
    return long.where(F.col("n_null") > 0).join(kinds, "column", "inner").select(
        "column", "kind", F.col("n_null").cast("long"))
