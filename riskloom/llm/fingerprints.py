"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings,
modulo a prime. From two entries follows the hash of the span between them, so
any two spans of any two texts are compared in constant time, and the longest
common extension from two places is found by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import mix

#: Prime modulus and bases; equality asks for agreement under both bases.
MODULUS = (1 << 31) - 1
BASES = (1_000_003, 69_069_069)
#: A fingerprint samples the spans of so many code points.
SPAN = 12
SAMPLED_SPANS = 32


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """base ** i modulo the prime, for i below ``size`` (a power of two)."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        step = pow(base, len(powers), MODULUS)
        powers = np.concatenate([powers, powers * np.uint64(step) % np.uint64(MODULUS)])
    return powers


class PrefixHashes:
    """Prefix arrays of one text, over code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length, self._prime = len(codes), np.uint64(MODULUS)
        self._size = 1 << (self.length + 1).bit_length()
        self._prefixes = []
        for base in BASES:
            # hash(i) = sum of code[k] * base^(i-1-k), as base^i * sum of code[k] * base^-(k+1).
            falling = _powers(pow(base, -1, MODULUS), self._size)[1:self.length + 1]
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(codes * falling % self._prime, out=sums[1:])
            self._prefixes.append(sums % self._prime * _powers(base, self._size)[:self.length + 1] % self._prime)

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Hash of the span from ``start`` to ``stop``; equal spans have equal hashes."""
        return tuple((int(p[stop]) - int(p[start]) * pow(base, stop - start, MODULUS)) % MODULUS
                     for p, base in zip(self._prefixes, BASES))

    def spans(self, width: int) -> np.ndarray:
        """Hash of every span of ``width`` code points, in order."""
        hashes = np.zeros(max(self.length - width + 1, 0), np.uint64)
        for prefix, base in zip(self._prefixes, BASES):
            lead = prefix[:-width] * np.uint64(pow(base, width, MODULUS)) % self._prime
            hashes = (hashes << np.uint64(32)) | (prefix[width:] + self._prime - lead) % self._prime
        return hashes

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from ``start`` here and from ``other_start`` there on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Length and hash of the whole text, then the smallest scattered hashes of its spans.

        Equal texts have equal fingerprints; ``likeness`` compares the samples.
        """
        whole = self.span(0, self.length)
        spans = mix(self.spans(min(SPAN, self.length))) >> np.uint64(32) if self.length else np.zeros(0, np.uint64)
        if len(spans) > 8 * SAMPLED_SPANS:
            # Repeated spans crowd the smallest values, so more are taken until enough differ.
            take = 2 * SAMPLED_SPANS
            while take < len(spans) and len(sample := np.unique(np.partition(spans, take)[:take])) < SAMPLED_SPANS:
                take *= 4
            spans = sample if take < len(spans) else spans
        sample = np.unique(spans)[:SAMPLED_SPANS]
        return f"{self.length:x}-{whole[0]:08x}{whole[1]:08x}-" + "".join([f"{s:08x}" for s in sample.tolist()])


def likeness(left: str, right: str) -> float:
    """Share of their spans that two texts have in common, estimated from their fingerprints."""
    if left == right:
        return 1.0
    one, two = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (f.rsplit("-", 1)[1] for f in (left, right)))
    least = sorted(one | two)[:max(min(len(one), len(two)), 1) if max(len(one), len(two)) == SAMPLED_SPANS else None]
    similar = sum(s in one and s in two for s in least) / max(len(least), 1)
    return 2 * similar / (1 + similar)


def with_next(documents: DataFrame, process, schema: str) -> DataFrame:
    """Hand every document (id, text) with the next one by ascending id to ``process``.

    ``process`` gets an iterator of (id, text, next text) and yields tuples of
    ``schema``. The document after the last is the first. The ids alone are
    sorted into ranges first; then each range gets its texts and the first text
    of the range that follows, so texts are shuffled once and no task holds more
    than two of them. A null text counts as empty. Rows without an id come
    before all others.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("id").where("id is not null").repartitionByRange(parts, "id")
    firsts = np.array(sorted(row.first for row in ids.groupBy(F.spark_partition_id()).agg(
        F.min("id").alias("first")).collect()),
                      np.int64)
    ranges = max(len(firsts), 1)

    def ranges_of(column: pa.Array) -> pa.Array:
        """The id's own range; for the first id of a range also the one before, as -1 - range."""
        own = np.searchsorted(firsts, column.fill_null(np.iinfo(np.int64).min).to_numpy(False), side="right") - 1
        first = np.isin(column.fill_null(np.iinfo(np.int64).min).to_numpy(False), firsts)
        return pa.array([[max(i, 0), -1 - (i - 1) % ranges] if f else [max(i, 0)]
                         for i, f in zip(own.tolist(), first.tolist())], pa.list_(pa.int32()))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for name, text, follows in zip(*(batch[c].to_pylist() for c in ("id", "text", "follows"))):
                if held:
                    yield *held, text
                held = None if follows else (name, text)
        if held:
            yield *held, held[1]

    names = [part.split()[0] for part in schema.split(",")]
    kinds = spark.createDataFrame([], schema).toArrow().schema.types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in process(neighbours(batches)):
            rows.append(row)
            if len(rows) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    ranges_column = F.arrow_udf(ranges_of, "array<int>")("id")
    placed = documents.select("id", F.coalesce("text", F.lit("")).alias("text"), F.explode(ranges_column).alias("at"))
    placed = placed.select("id", "text", (F.col("at") < 0).alias("follows"),
                           F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")).alias("range"))
    return (placed.repartitionById(ranges, "range").sortWithinPartitions("follows", "id", "text")
            .select("id", "text", "follows").mapInArrow(run, schema))
