"""Snapshot-partitioned Parquet sinks.

Tables are partitioned by month. Writes use dynamic partition overwrite, so
a job replaces exactly the months it produced and leaves every other month
as it was; rerunning a month is idempotent. A month with no rows writes
nothing and keeps any earlier landing of it, unless the job says that it made it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import file_names


def write_by_month(df: DataFrame, path: str, partition_col: str = "snapshot_date", months=(), rebalance: bool = True) -> None:
    """Replace the months present in ``df`` under ``path``, leaving other months.

    Those of ``months`` that ``df`` lacks are replaced with nothing.

    The rows are rebalanced by month first: adaptive execution then writes
    few, evenly sized files per month, splitting a very large month over
    several tasks instead of one. Rows read from such a table and only changed
    one by one lie that way already and need no ``rebalance``.
    """
    spark = df.sparkSession
    folders = [f"{path}/{partition_col}={month}" for month in months]
    before = {folder: names for folder in folders if (names := file_names(spark, folder))}
    rows = df.hint("rebalance", partition_col) if rebalance else df
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    for folder, names in before.items():
        if file_names(spark, folder) == names:
            # Still the old files: the new rows have none of this month.
            spark.createDataFrame([], df.drop(partition_col).schema).write.mode("overwrite").parquet(folder)


def read_by_month(spark: SparkSession, path: str, like: DataFrame | None = None,
                  partition_col: str = "snapshot_date") -> DataFrame:
    """Read a month-partitioned table, in the column order of ``like`` if given."""
    if like is None:
        return spark.read.parquet(path)
    df = spark.read.schema(like.schema).parquet(path)
    return df.select(*like.columns)


def write_table(df: DataFrame, path: str, partition_col: str | None = None, mode: str = "overwrite") -> None:
    """Write a table; ``overwrite`` replaces all of it, with partitions that ``df`` lacks."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting the lineage.

    Iterative consumers (tree boosting, cross-validation) then rescan a
    plain Parquet table instead of re-running the plan that built it, and a
    lost executor only costs a re-read of the shared folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
