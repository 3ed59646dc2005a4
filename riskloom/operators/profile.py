"""Landing and profiling checks over raw and cleaned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.cleaning import parse_date


def union_all(frames: list[DataFrame], fill_missing: bool = False) -> DataFrame:
    """All rows, columns matched by name; with ``fill_missing`` a column that a frame lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), frames)


def snapshot_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows per parsed snapshot date (unparsable text counted under a null date)."""
    return (raw.groupBy(parse_date("snapshot_date").alias("snapshot_date")).count()
               .select(F.lit(table_name).alias("table_name"), "snapshot_date",
                       F.col("count").alias("n_rows")))


def date_coverage(raw: DataFrame, table_name: str, column: str) -> DataFrame:
    """Earliest and latest parsable date of a text column, and how many values fail to parse."""
    parsed = parse_date(column)
    return raw.agg(F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date"),
                   F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias("n_unparsed")) \
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column"),
                "min_date", "max_date", "n_unparsed")


def duplicate_audit(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (null equal to null), repeats and rows without a customer.

    Distinct rows are counted by grouping on every column, which Spark
    combines map-side before the shuffle.
    """
    has_key = "Customer_ID" in raw.columns
    per_row = raw.groupBy(*raw.columns).agg(
        F.count("*").alias("_n"),
        (F.count_if(F.col("Customer_ID").isNull()) if has_key else F.lit(None).cast("long")).alias("_nk"))
    return per_row.agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct"),
                       F.sum("_nk").alias("n_null_key")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).cast("long").alias("n_repeats"),
        (F.coalesce(F.col("n_null_key"), F.lit(0)) if has_key else F.lit(None)).cast("long").alias("n_null_key"))


def value_counts(df: DataFrame, column: str, table_column_name: str | None = None) -> DataFrame:
    """Frequency, share and rank of each non-null value, most frequent first."""
    from pyspark.sql import Window
    name = table_column_name or column
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
                .withColumn("column", F.lit(name)))
    # The windows run over the grouped counts (one row per distinct value of
    # a categorical column), partitioned by column.
    total = Window.partitionBy("column")
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.select(
        "column", "value", F.col("count").alias("n"),
        (F.col("count") / F.sum("count").over(total)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"))


def late_rows(raw: DataFrame, table_name: str, lag_days: int = 7) -> DataFrame:
    """Per parsed snapshot month: rows, rows extracted after the month was processed, last extract."""
    d = parse_date("snapshot_date")
    # Compared as instants (microseconds since the epoch, midnight UTC), so
    # the session time zone never moves the boundary.
    late = F.unix_micros("extract_ts") > (F.unix_date(d) + F.lit(lag_days)) * F.lit(86_400_000_000)
    return (raw.where(d.isNotNull()).groupBy(d.alias("snapshot_date"))
               .agg(F.count("*").alias("n_rows"), F.count_if(late).alias("n_late"),
                    F.max("extract_ts").alias("last_extract"))
               .select(F.lit(table_name).alias("table_name"), "snapshot_date", "n_rows", "n_late",
                       "last_extract", (F.col("n_late") > 0).alias("needs_rerun")))
