"""Python tasks get long texts in small batches."""

from __future__ import annotations

import pyarrow as pa

from riskloom.llm.storage import BATCH_BYTES, Scratch


def test_batches_of_long_texts_are_limited_by_bytes(spark):
    def sizes_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    Scratch(spark, "batches")
    # Made-up texts of 10 KB.
    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat('made up ', 1280) as text")
    sizes = [row["size"] for row in texts.mapInArrow(sizes_of, "size long").collect()]
    assert sum(sizes) >= 2000 * 10240
    assert max(sizes) < 2 * BATCH_BYTES
