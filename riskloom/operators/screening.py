"""Screening of features before training: how well each one separates the two labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import DRIFT_BINS, PSI_EPSILON
from riskloom.operators.drift import quantile_levels, to_long
from riskloom.operators.profile import union_all
from riskloom.operators.ranking import exact_quantiles
from riskloom.session import cut_lineage

FEW_VALUES = 10


def information_value(rows: DataFrame, features, label: str = "label", bins: int = DRIFT_BINS,
                      few: int = FEW_VALUES, eps: float = PSI_EPSILON) -> DataFrame:
    """Information value (``feature``, ``iv``) of each feature for a label of 0 or 1.

    Text and numbers with at most ``few`` different values are grouped by value,
    other numbers by quantile bins, nulls always on their own. Without rows of
    both labels every value is null.
    """
    spark = rows.sparkSession
    totals = rows.agg(F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad")).first()
    if not totals["good"] or not totals["bad"]:
        return spark.createDataFrame([(name, None) for name in features], "feature string, iv double")
    texts = [name for name in features if isinstance(rows.schema[name].dataType, T.StringType)]
    numbers = [name for name in features if name not in texts]
    # Rows are counted per value before anything else, so what follows no longer grows with repeated values.
    empty = spark.createDataFrame([], "text string, value double")
    longs = [to_long(rows, names, (label,), kind).withColumnRenamed("value", column)
             for names, kind, column in ((texts, "string", "text"), (numbers, "double", "value")) if names]
    points = cut_lineage(union_all([*longs, empty], fill_missing=True).groupBy("variable", "text", "value").agg(
        F.count_if(F.col(label) == 0).alias("good"), F.count_if(F.col(label) == 1).alias("bad")))
    many = [row["variable"] for row in points.where("value is not null").groupBy("variable").count().where(
        F.col("count") > few).collect()]
    if many:
        edges = exact_quantiles(to_long(rows, many, ()), ["variable"], quantile_levels(bins))
        # One short list of borders per feature.
        points = points.join(F.broadcast(edges), "variable", "left").withColumn("value", F.when(
            F.col("value").isNotNull() & F.col("quantiles").isNotNull(),
            F.size(F.filter("quantiles", lambda edge: edge < F.col("value"))).cast("double")).otherwise(F.col("value")))
    groups = points.groupBy("variable", "text", "value").agg(
        (F.sum("good") / totals["good"]).alias("g"), (F.sum("bad") / totals["bad"]).alias("b"))
    term = (F.col("g") - F.col("b")) * F.ln((F.col("g") + eps) / (F.col("b") + eps))
    return groups.groupBy(F.col("variable").alias("feature")).agg(F.sum(term).alias("iv"))
