"""Tables whose state switches as a whole.

Every write makes a new numbered folder below the table's path. Readers take
the newest folder that Spark has marked as complete, so a run that fails half
way leaves the state before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import file_names


class VersionedTable:
    """A Parquet table at ``path`` of which every version stays readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        numbers = sorted(int(name) for name in file_names(self.spark, self.path) if name.isdigit())
        return [n for n in numbers if "_SUCCESS" in file_names(self.spark, f"{self.path}/{n}")]

    def next_version(self) -> int:
        """A number that no write has used, not even a failed one."""
        return max((int(name) for name in file_names(self.spark, self.path) if name.isdigit()), default=0) + 1

    def write(self, table: DataFrame, version: int | None = None) -> int:
        """Make ``table`` the newest version. It may be derived from earlier ones."""
        version = version or self.next_version()
        table.write.parquet(f"{self.path}/{version}")
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version or the newest; None where there is none yet."""
        version = version or max(self.versions(), default=None)
        return None if version is None else self.spark.read.parquet(f"{self.path}/{version}")
