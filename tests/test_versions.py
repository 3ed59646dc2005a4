"""Tables whose state switches as a whole."""

import uuid

import pytest
from pyspark.sql import functions as F

from riskloom.session import checkpoint_root
from riskloom.sources.versions import VersionedTable


def test_a_failed_write_leaves_the_state_before_it(spark):
    table = VersionedTable(spark, f"{checkpoint_root(spark)}/versions-{uuid.uuid4().hex}")
    assert table.read() is None and table.versions() == []
    table.write(spark.range(3))
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.write(broken)
    assert table.read().count() == 3
    # The next state may be made from the current one.
    table.write(table.read().union(spark.range(2)))
    assert table.read().count() == 5 and len(table.versions()) == 2
