"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of at least 0.75, and linked
documents form groups.

1. One pass over the texts writes a sketch per document: for each of 112
   buckets the minimum of a hash over the set, stored as the number of leading
   zeros and ten mantissa bits (two bytes), and one key for each band of four
   buckets.
2. Documents with equal sets are collapsed to the one with the smallest id.
3. Documents that share a band key may be similar. Every bucket compares its
   members with one leader, so a bucket of a million copies gives a million
   comparisons. The sketches' similarity estimate, corrected for registers that
   agree by chance, drops hopeless pairs; the rest are verified on full sets.
4. Links merge groups. Where a band key is still shared by several groups, the
   documents outside its largest group are compared with all others of the key
   on full sets.

A pair at the threshold shares no band key with a probability of 0.00003;
more similar pairs are missed still less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import merge_clusters
from riskloom.llm.crowded_buckets import cluster_links
from riskloom.llm.storage import Scratch
from riskloom.llm.words import find_words, mix, shared, shingle_set, slices

BUCKETS = 112
BAND_BUCKETS = 4
BANDS = BUCKETS // BAND_BUCKETS
MANTISSA_BITS = 10
SIMILARITY_PERCENT = 75
#: Standard deviations that an estimate may lie below the threshold before a pair is dropped.
ESTIMATE_MARGIN = 4.0

_SEEDS = mix(np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64)) >> np.uint64(32)
_FACTORS = _SEEDS[:BUCKETS].astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS[BUCKETS:].astype(np.uint32)
_EMPTY = np.zeros(BUCKETS, np.uint16)


def registers(shingle_hashes: np.ndarray) -> np.ndarray:
    """Compressed minimum of each bucket: leading zeros, then the bits after the leading one."""
    if not len(shingle_hashes):
        return _EMPTY
    values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(BUCKETS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(least, (values[start:start + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    _, bits = np.frexp(least.astype(np.float64))
    mantissa = (least.astype(np.uint64) << (32 - bits).astype(np.uint64)) & np.uint64(0x7FFFFFFF)
    return ((32 - bits).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | (
        mantissa >> np.uint64(31 - MANTISSA_BITS)).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    parts = sketch.reshape(BANDS, BAND_BUCKETS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in parts.T:
        keys = mix(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def estimate(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the agreement expected by chance.

    Minima of two independent sets of n and m members fall into the same
    register value with probability 2^-r * nm / (n + m)^2 / (2 ln 2).
    """
    agree = (left == right).mean(axis=1)
    total = (left_size + right_size).astype(float)
    chance = 2.0 ** -MANTISSA_BITS * left_size * right_size / np.maximum(total, 1) ** 2 / (2 * np.log(2))
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            words = find_words(batch["text"].slice(start, stop - start))
            sets = [shingle_set(words.hashes[a:b]) for a, b in zip(words.offsets, words.offsets[1:])]
            sketches = [registers(s) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].slice(start, stop - start),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                "bands": pa.array([band_keys(s) if len(own) else [] for s, own in zip(sketches, sets)],
                                  pa.list_(pa.int64())),
            })


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            words = find_words(batch["text"].slice(start, stop - start))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].slice(start, stop - start),
                "shingles": pa.array([shingle_set(words.hashes[a:b]).tobytes()
                                      for a, b in zip(words.offsets, words.offsets[1:])], pa.binary())})


def _promising(percent: int):
    threshold = percent / 100
    least = threshold - ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / BUCKETS)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(-1, BUCKETS)
                     for name in ("a_sketch", "b_sketch")]
            sizes = [batch[name].to_numpy() for name in ("a_size", "b_size")]
            likely = estimate(*sides, *sizes) >= least
            likely &= np.minimum(*sizes) * 100 >= percent * np.maximum(*sizes)
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return keep


def _verified(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(len(batch), bool)
            for start, stop in slices(batch["a_text"]):
                left = find_words(batch["a_text"].slice(start, stop - start))
                for low, high in slices(batch["b_text"].slice(start, stop - start)):
                    right = find_words(batch["b_text"].slice(start + low, high - low))
                    for i in range(low, high):
                        one = shingle_set(left.hashes[left.offsets[i]:left.offsets[i + 1]])
                        two = shingle_set(right.hashes[right.offsets[i - low]:right.offsets[i - low + 1]])
                        both = shared(one, two)
                        similar[start + i] = both * 100 >= percent * (len(one) + len(two) - both)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return keep


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group near-duplicate documents; one row per input row.

    Returns the id column, ``n_shingles``, ``component_id`` (the smallest id of
    the document's group) and ``kept`` (whether the document is that one).
    Documents without words have no shingles and are alone. A text of fewer
    than five words is one shingle. Rows that repeat an id each give a row. A
    row without an id gets the group of its equals, or null, and isn't kept.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = scratch.save(texts.mapInArrow(
        _sketch, "id long, size long, digest binary, sketch binary, bands array<long>"))
    classes = scratch.save(sketches.where("size > 0 and id is not null")
                           .groupBy("size", "digest").agg(F.min("id").alias("least")))
    clusters = _cluster(texts, sketches, classes, percent, scratch)
    rows = (sketches.select("id", "size", "digest")
            .join(classes, ["size", "digest"], "left")
            .join(clusters, "least", "left"))
    component = F.coalesce("cluster", "least", "id")
    return rows.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                       component.alias("component_id"),
                       F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _cluster(texts: DataFrame, sketches: DataFrame, classes: DataFrame, percent: int,
             scratch: Scratch) -> DataFrame:
    """(least, cluster) of the class representatives that were linked with others."""
    representatives = sketches.join(classes.select(F.col("least").alias("id")), "id", "left_semi")
    keys = representatives.select("id", F.explode("bands").alias("key"))
    crowded = scratch.save(keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                           .where("first < last"))
    candidates = keys.join(crowded, "key", "left_semi").select("id").distinct()
    members = scratch.save(representatives.join(candidates, "id", "left_semi")
                           .select("id", "size", "sketch", "bands").dropDuplicates(["id"]))
    member_texts = scratch.save(texts.join(members.select("id"), "id", "left_semi"))
    shared_keys = (members.select("id", F.explode("bands").alias("key"))
                   .join(crowded.select("key", "first"), "key").where("id > first"))
    pairs = shared_keys.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = scratch.save(_links(pairs, members, member_texts, percent))
    clusters = merge_clusters(members.select("id", F.col("id").alias("cluster")), links, scratch)
    # Each band's least id has met all others; what is left are the pairs without it.
    rest = shared_keys.select("key", "id")
    several = rest.join(clusters, "id").groupBy("key").agg(
        F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high")
    rest = scratch.save(rest.join(several, "key", "left_semi"))
    sets = (member_texts.join(rest.select("id").distinct(), "id", "left_semi")
            .mapInArrow(_shingle_sets, "id long, shingles binary").dropDuplicates(["id"]))
    links = cluster_links(rest.join(clusters, "id"), sets, percent, scratch)
    return merge_clusters(clusters, links, scratch).select(F.col("id").alias("least"), "cluster")


def _links(pairs: DataFrame, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that are similar."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in table.columns])

    sketched = members.select("id", "size", "sketch")
    likely = pairs.join(side(sketched, "a"), "a").join(side(sketched, "b"), "b").mapInArrow(
        _promising(percent), "a long, b long")
    return likely.join(side(texts, "a"), "a").join(side(texts, "b"), "b").mapInArrow(
        _verified(percent), "a long, b long")
