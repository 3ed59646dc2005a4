"""A key-bucketed, copy-on-write table that streaming micro-batches merge into.

Plain Parquet has no MERGE, and a job must not overwrite files it is reading.
Rows are therefore spread over ``buckets`` by a hash of the key; a batch
rewrites only the buckets it touches, into a folder named by its batch id,
and then appends (batch id, bucket) rows to a small manifest table. The
current table is, per bucket, the folder of the newest manifest entry.

A batch re-run after a failure reads the state as of the batches before it
and overwrites its own folders, so it produces the same result: together
with the streaming checkpoint this gives exactly-once merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import path_exists

MANIFEST_SCHEMA = "batch_id long, bucket int"


class BucketedUpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema,
                 merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.merge = merge
        self.buckets = buckets

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_manifest"

    def _manifest(self) -> DataFrame | None:
        """None only for a table that was never written; a failed read fails the batch."""
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def _locations(self, before: int | None = None, buckets: list[int] | None = None) -> list[str]:
        """Folder of each bucket's newest version (older than batch ``before`` if given)."""
        manifest = self._manifest()
        if manifest is None:
            return []
        if before is not None:
            manifest = manifest.where(F.col("batch_id") < before)
        if buckets is not None:
            manifest = manifest.where(F.col("bucket").isin(buckets))
        # One row per bucket: at most ``buckets`` small rows reach the driver.
        latest = manifest.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()
        return [f"{self.path}/data/batch_id={r['batch_id']}/bucket={r['bucket']}" for r in latest]

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The current table (or its state before batch ``before``; only ``buckets`` if given)."""
        paths = self._locations(before, buckets)
        empty = self.spark.createDataFrame([], self.schema)
        if not paths:
            return empty
        return self.spark.read.schema(self.schema).parquet(*paths)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch: rewrite only the buckets its keys fall into."""
        batch = batch.select(*[f.name for f in self.schema.fields]).withColumn("bucket", self.bucket_of())
        batch = batch.persist()
        # The touched buckets are at most ``buckets`` rows.
        touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
        if touched:
            # Only the files of the touched buckets are read and rewritten.
            state = self.read(before=batch_id, buckets=touched).withColumn("bucket", self.bucket_of())
            merged = self.merge(state.unionByName(batch))
            out = f"{self.path}/data/batch_id={batch_id}"
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
                   .partitionBy("bucket").parquet(out))
            rows = [(int(batch_id), int(b)) for b in touched]
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA).write.mode("append").parquet(self.manifest_path)
        batch.unpersist()
