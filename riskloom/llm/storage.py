"""Tables that a job writes for itself while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import fresh_work_dir

#: Texts are long: batches of so many rows as is usual would fill the memory of executors and their workers.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """A folder of intermediate tables in the cluster's shared checkpoint folder.

    A written table cuts the plan's lineage and survives lost executors, and
    Spark knows its size when it plans the next join. Unless the session has a
    limit of its own, Python tasks get rows in batches of about ``BATCH_BYTES``.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = fresh_work_dir(spark, purpose)
        self._written = 0
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))

    def save(self, table: DataFrame) -> DataFrame:
        """Write ``table`` and read it back."""
        return self.read(self.write(table), table)

    def write(self, table: DataFrame) -> str:
        self._written += 1
        path = f"{self.path}/{self._written}"
        table.write.parquet(path)
        return path

    def read(self, path: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(path)

    def delete(self, path: str) -> None:
        """Remove a table that this object wrote and that no later plan reads."""
        if not path.startswith(f"{self.path}/"):
            raise ValueError(f"{path} was not written by this run")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
