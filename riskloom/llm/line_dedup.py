"""Remove the lines that many documents share, reversibly.

Menus, licence lines and footers recur in thousands of documents. A
``LineIndex`` counts in how many documents each line occurs and takes the
lines at or above a threshold out of the texts. Documents can be added and
removed at any time; a line that falls below the threshold comes back.

The exact counts lie in a table to which every change appends its differences.
Cuckoo filters, one per shard of the keys, hold the lines at or above the
threshold and are all that a task needs to clean texts: no line is shuffled.
Since every line of the indexed documents is counted, those that a filter
accepts by mistake are known too. They are listed beside the filter, which makes
its answers exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskloom.llm.cuckoo import CuckooFilter
from riskloom.llm.storage import Scratch
from riskloom.llm.words import slices
from riskloom.sources.versions import VersionedTable

MIN_DOCUMENTS = 10
#: Keys of one filter, which one task builds.
SHARD_KEYS = 1 << 20
#: Filters that are sent to the tasks at once. More than these take another pass over the documents.
MOST_FILTER_BYTES = 128 << 20

_COUNTS = "high long, low long, n long"
_FILTERS = "shard int, cells binary"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return line.lower().strip()


def _digests(keys: list[bytes]) -> np.ndarray:
    """One row of two 64-bit numbers for each key."""
    joined = b"".join(blake2b(key, digest_size=16).digest() for key in keys)
    return np.frombuffer(joined, np.int64).reshape(-1, 2)


def _texts(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            found = Counter()
            for text in _texts(batch["text"].slice(start, stop - start)):
                found.update({line_key(line) for line in text.split(b"\n")} - {b""})
            digests = _digests(list(found))
            yield pa.RecordBatch.from_pydict({"high": digests[:, 0], "low": digests[:, 1],
                                              "n": pa.array(found.values(), pa.int64())})


def _keys(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _new_filter(rows: pa.Table) -> pa.Table:
    keys, room = _keys(rows), len(rows)
    while not (built := CuckooFilter.for_count(room)).add(keys):
        room *= 2
    return pa.table({"shard": rows["shard"][:1], "cells": pa.array([built.to_bytes()], pa.binary())})


def _changed_filter(rows: pa.Table, old: pa.Table) -> pa.Table:
    """The filter of a shard after some keys came and others went; null cells if it is full."""
    if not len(rows):
        return old
    grown = CuckooFilter.from_bytes(old["cells"][0].as_py()) if len(old) else CuckooFilter.for_count(len(rows))
    enters = rows["enters"].to_numpy(zero_copy_only=False)
    grown.remove(_keys(rows)[~enters])
    cells = grown.to_bytes() if grown.add(_keys(rows)[enters]) else None
    return pa.table({"shard": rows["shard"][:1], "cells": pa.array([cells], pa.binary())})


class _Frequent:
    """Filters of some shards and the keys that they accept by mistake."""

    def __init__(self, filters: dict[int, bytes], shards: int, mistaken: frozenset = frozenset()):
        self.filters, self.shards, self.mistaken = filters, shards, mistaken

    def contains(self, keys: np.ndarray) -> np.ndarray:
        held = np.zeros(len(keys), bool)
        shard = keys[:, 0] % self.shards
        for number in np.unique(shard):
            if int(number) in self.filters:
                own = shard == number
                cells = np.frombuffer(self.filters[int(number)], np.uint32).reshape(-1, 4)
                held[own] = CuckooFilter(cells).contains(keys[own])
        for place in np.flatnonzero(held) if self.mistaken else ():
            held[place] = tuple(keys[place].tolist()) not in self.mistaken
        return held


def _accepted(frequent):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(frequent.value.contains(_keys(batch))))

    return keep


def _drop_lines(frequent, text_column: str, columns: list[str]):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch[text_column]):
                part = batch.slice(start, stop - start)
                texts = [[(line, line_key(line)) for line in text.split(b"\n")] for text in _texts(part[text_column])]
                keys = list({key for lines in texts for _, key in lines} - {b""})
                dropped = {keys[i] for i in np.flatnonzero(frequent.value.contains(_digests(keys)))}
                kept = [[line for line, key in lines if key not in dropped] for lines in texts]
                new = {name: part[name] for name in part.schema.names}
                new[text_column] = pa.array([b"\n".join(lines) for lines in kept], pa.binary()).cast(pa.string())
                gone = np.array([len(a) - len(b) for a, b in zip(texts, kept)], np.int64)
                if "n_lines" not in new:
                    new |= {"n_lines": pa.array(map(len, texts), pa.int64()), "n_dropped": pa.array(gone)}
                else:
                    new["n_dropped"] = pa.array(new["n_dropped"].to_numpy() + gone)
                yield pa.RecordBatch.from_pydict({name: new[name] for name in columns})

    return clean


class LineIndex:
    """Counts of lines over all documents added so far, kept below ``path``.

    Null texts count as empty. An empty or blank line is never counted and stays
    in its text. Each row is a document, whatever its other columns hold. A new
    object with the same path goes on from the last change that was completed.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS,
                 shard_keys: int = SHARD_KEYS):
        self.spark, self.min_documents, self.shard_keys = spark, min_documents, shard_keys
        self._changes = VersionedTable(spark, f"{path}/changes")
        self._filters = VersionedTable(spark, f"{path}/filters")

    def counts(self) -> DataFrame:
        """(high, low, n): the number of documents with each line, by the halves of its key's digest."""
        changes = [self._changes.read(version) for version in self._filters.versions()]
        if len(changes) < 2:
            return changes[0] if changes else self.spark.createDataFrame([], _COUNTS)
        total = reduce(DataFrame.union, changes).groupBy("high", "low").agg(F.sum("n").alias("n"))
        return total.where("n <> 0")

    def add(self, documents: DataFrame, text_column: str = "text") -> None:
        """Count the lines of new documents."""
        self._change(documents, text_column, 1)

    def remove(self, documents: DataFrame, text_column: str = "text") -> None:
        """Take back documents that were added; an error if some never were."""
        self._change(documents, text_column, -1)

    def _change(self, documents: DataFrame, text_column: str, sign: int) -> None:
        before = self.counts()
        version = max(self._changes.next_version(), self._filters.next_version())
        self._changes.write(documents.select(F.col(text_column).alias("text"))
                            .mapInArrow(_count_lines, _COUNTS).groupBy("high", "low")
                            .agg((F.sum("n") * sign).alias("n")), version)
        change = self._changes.read(version)
        filters = self._filters.read()
        if filters is None or filters.isEmpty():
            after = before.union(change).groupBy("high", "low").agg(F.sum("n").alias("n"))
            self._refuse_negative(after)
            self._filters.write(self._built(after), version)
            return
        after = change.withColumnRenamed("n", "change").join(before, ["high", "low"], "left").select(
            "high", "low", F.coalesce("n", F.lit(0)).alias("old"), (F.coalesce("n", F.lit(0)) + F.col("change")).alias("n"))
        after = Scratch(self.spark, "line-changes").save(after)
        self._refuse_negative(after)
        shards = filters.count()
        crossing = after.where((F.col("old") >= self.min_documents) != (F.col("n") >= self.min_documents)).select(
            self._shard(shards), "high", "low", (F.col("n") >= self.min_documents).alias("enters"))
        changed = Scratch(self.spark, "line-filters").save(
            crossing.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_changed_filter, _FILTERS))
        if changed.where("cells is null").isEmpty():
            self._filters.write(changed, version)
        else:
            everything = before.union(change).groupBy("high", "low").agg(F.sum("n").alias("n"))
            self._filters.write(self._built(everything), version)

    @staticmethod
    def _refuse_negative(counts: DataFrame) -> None:
        if not counts.where("n < 0").isEmpty():
            raise ValueError("some of these documents were never added")

    @staticmethod
    def _shard(shards: int):
        return F.pmod("high", F.lit(shards)).cast("int").alias("shard")

    def _built(self, counts: DataFrame) -> DataFrame:
        """Filters of all lines at or above the threshold."""
        frequent = Scratch(self.spark, "frequent-lines").save(counts.where(F.col("n") >= self.min_documents))
        shards = -(-frequent.count() // self.shard_keys)
        if not shards:
            return self.spark.createDataFrame([], _FILTERS)
        built = frequent.select(self._shard(shards), "high", "low").groupBy("shard").applyInArrow(_new_filter, _FILTERS)
        # A shard without keys has a row too, since the number of rows is the number of shards.
        return self.spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(built, "shard", "left").select(
            "shard", F.coalesce("cells", F.lit(bytearray(CuckooFilter.for_count(0).to_bytes()))).alias("cells"))

    def clean(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Documents without the lines that at least ``min_documents`` indexed ones hold.

        The documents have to be in the index. All columns stay; ``n_lines``
        (lines before) and ``n_dropped`` are added or replaced.
        """
        documents = documents.drop(*[c for c in ("n_lines", "n_dropped") if c != text_column])
        schema = StructType([StructField(f.name, StringType()) if f.name == text_column else f for f in documents.schema]
                            + [StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
        scratch, filters = Scratch(self.spark, "clean-lines"), self._filters.read()
        if filters is None:
            raise ValueError("the index holds no documents")
        shards, largest = filters.agg(F.count("*"), F.max(F.octet_length("cells"))).first()
        step = max(1, MOST_FILTER_BYTES // (largest or 1))
        for first in range(0, max(1, shards), step):
            held = {row.shard: bytes(row.cells) for row in filters.where(F.col("shard").between(first, first + step - 1))
                    .toLocalIterator()}
            # Marks of 32 bits let through about one line in a billion, so this list is short at any size.
            rare = self.counts().where(F.col("n") < self.min_documents)
            sent = self.spark.sparkContext.broadcast(_Frequent(held, max(1, shards)))
            mistaken = frozenset((r.high, r.low) for r in rare.mapInArrow(_accepted(sent), _COUNTS).toLocalIterator())
            sent = self.spark.sparkContext.broadcast(_Frequent(held, max(1, shards), mistaken))
            documents = documents.mapInArrow(_drop_lines(sent, text_column, schema.names), schema)
            if first + step < shards:
                documents = scratch.save(documents)
        return documents
