"""All similar pairs within buckets of shingle sets.

Comparing each member of a bucket with one leader settles most buckets cheaply
and leaves one large cluster with a few members beside it. Only those that are
not in the bucket's largest cluster have to be compared with everything else.
Their rows are dealt to blocks, and each task compares a block of them with a
block of the whole bucket by a matrix product, so the pairs never become rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

BLOCK_ROWS = 400
BLOCK_BYTES = 2 << 20
_COLUMNS = 4096


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    both = np.zeros((len(left), len(right)), np.int64)
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    # Values that only one side holds are in no intersection.
    common = np.intersect1d(*[values for values, _ in sides])
    for start in range(0, len(common), _COLUMNS):
        part = common[start:start + _COLUMNS]
        held = []
        for (values, owner), sets in zip(sides, (left, right)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            found = part[place] == values
            held.append(np.zeros((len(sets), len(part)), np.float32))
            held[-1][owner[found], place[found]] = 1
        both += (held[0] @ held[1].T).astype(np.int64)
    return both


def _links(percent: int):
    def links(cell: pa.Table) -> pa.Table:
        minor = cell["minor"].to_numpy(zero_copy_only=False)
        names, cluster = np.unique(cell["cluster"].to_numpy(), return_inverse=True)
        left, right = np.flatnonzero(minor), np.flatnonzero(~minor)
        label = np.arange(len(names))
        if len(left) and len(right):
            sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            both = shared_counts([sets[i] for i in left], [sets[i] for i in right])
            one, two = np.nonzero(both * 100 >= percent * (sizes[left][:, None] + sizes[right] - both))
            one, two = cluster[left[one]], cluster[right[two]]
            # Each cluster takes the least label among those linked with it, until nothing changes.
            before = None
            while before is None or (label != before).any():
                before = label.copy()
                least = np.minimum(before[one], before[two])
                np.minimum.at(label, one, least)
                np.minimum.at(label, two, least)
        merged = label != np.arange(len(names))
        return pa.table({"a": names[merged], "b": names[label[merged]]})

    return links


def cluster_links(buckets: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between clusters that hold similar members of one bucket.

    ``buckets`` has distinct rows (key, id, cluster), ``sets`` the sorted
    ``shingles`` of each id. The links join whatever a comparison of all pairs
    in each bucket would join.
    """
    largest = (buckets.groupBy("key", "cluster").agg(F.count("*").alias("rows")).groupBy("key")
               .agg(F.max_by("cluster", F.struct("rows", "cluster")).alias("main"), F.count("*").alias("clusters"))
               .where("clusters > 1").select("key", "main"))
    rows = scratch.save(buckets.join(largest, "key").select("key", "id", "cluster", (F.col("cluster") != F.col("main")).alias("beside")))
    sets = scratch.save(sets.join(rows.select("id").distinct(), "id", "left_semi"))
    sized = rows.join(sets.select("id", F.octet_length("shingles").alias("bytes")), "id")

    def blocks(counted, size):
        return F.ceil(F.greatest(F.count(counted) / BLOCK_ROWS, F.sum(size) / BLOCK_BYTES, F.lit(1))).cast("int")

    beside = F.when(F.col("beside"), F.col("bytes"))
    blocked = sized.groupBy("key").agg(blocks("bytes", "bytes").alias("all_blocks"), blocks(beside, beside).alias("minor_blocks"))
    dealt = rows.join(blocked, "key").withColumn("hash", F.xxhash64("id"))

    def cells(minor: bool) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        own, other = ("minor_blocks", "all_blocks") if minor else ("all_blocks", "minor_blocks")
        spread = (dealt.where("beside") if minor else dealt).select(
            "id", "cluster", "key", F.lit(minor).alias("minor"), F.pmod("hash", own).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))
        return spread.withColumnsRenamed({"own": "one", "other": "two"} if minor else {"own": "two", "other": "one"})

    return (cells(True).unionByName(cells(False)).join(sets, "id").groupBy("key", "one", "two")
            .applyInArrow(_links(percent), "a long, b long").distinct())
