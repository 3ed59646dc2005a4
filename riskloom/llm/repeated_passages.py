"""Passages that repeat across documents, by MinHash of paragraphs.

Texts rarely mark paragraphs in a way that survives copying, so a paragraph here
is a sentence of at least eight words, with any shorter ones before it; sentences
of over 40 words are cut at words chosen by their hash. Where short lines or
sentences add up to over 40 words, about every other one ends a paragraph, chosen
by its last words. The same passage is thus cut alike wherever it stands.

1. Each paragraph gets a few MinHash keys of its five-word shingles, as few as
   reach the wanted recall.
2. Paragraphs with equal shingle sets are copies. Of the different sets that share
   a key, each is compared with one of them, and where that leaves several
   clusters, all are compared with each other.
3. Of each cluster the copies in the first document stay. The others are removed
   where they make up a passage of at least 25 words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.components import merge_clusters
from riskloom.llm.crowded_buckets import cluster_links
from riskloom.llm.storage import Scratch
from riskloom.llm.words import SHINGLE_WORDS, find_words, mix, shared, shingle_set, shingles, slices, text_bytes

SIMILARITY_PERCENT = 75
RECALL = 0.98
SENTENCE_WORDS = 8
LONG_SENTENCE_WORDS = 40
PASSAGE_WORDS = 25
_SENTENCE_ENDS = np.frombuffer(b".!?;:", np.uint8)
_CUT_EVERY = 16


def tune_bands(similarity: float, recall: float) -> int:
    """Fewest single-value bands by which a pair of this similarity collides with this probability.

    Shingles of five words are rare enough that one value per band already
    keeps unrelated paragraphs apart.
    """
    return ceil(log(1 - recall) / log(1 - similarity) - 1e-9)


def _paragraphs(texts: pa.Array):
    """Words of a batch and, per paragraph, its text, first and last word + 1."""
    words, (data, offsets) = find_words(texts), text_bytes(texts)
    counts = np.diff(words.offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    end = offsets[text] + words.ends
    last = np.zeros(len(text), bool)
    last[words.offsets[1:][counts > 0] - 1] = True
    following = data[np.minimum(end, max(len(data) - 1, 0))]
    stops = np.isin(data[end - 1], _SENTENCE_ENDS) | (following == 0x0A) | last
    at = np.flatnonzero(stops)
    length = np.diff(at, prepend=-1)
    cut = last | ((mix(words.hashes) % np.uint64(_CUT_EVERY) == 0) & np.repeat(length > LONG_SENTENCE_WORDS, length))
    whole = last.copy()
    whole[at[length >= SENTENCE_WORDS]] = True
    size = np.diff(np.flatnonzero(whole), prepend=-1)
    ending = mix(words.hashes + mix(np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[:len(text)]))
    cut |= whole | (stops & np.repeat(size > LONG_SENTENCE_WORDS, size) & (ending % np.uint64(2) == 0))
    stop = np.flatnonzero(cut) + 1
    start = np.concatenate([[0], stop[:-1]]).astype(np.int64) if len(stop) else stop
    keep = stop - start >= SHINGLE_WORDS
    return words, text[start[keep]], start[keep], stop[keep]


def _keys(bands: int):
    seeds = mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                ids = batch["id"].slice(low, high - low)
                words, text, start, stop = _paragraphs(batch["text"].slice(low, high - low))
                if not len(start):
                    continue
                # Shingles of the whole batch in a row; those across a border are left out by the ranges.
                every = shingles(words.hashes)
                ranges = np.column_stack([start, stop - SHINGLE_WORDS + 1]).ravel()
                for band, seed in enumerate(seeds):
                    values = np.append(mix(every * seed), np.uint64(0xFFFFFFFFFFFFFFFF))
                    least = np.minimum.reduceat(values, ranges)[::2]
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array((least ^ np.uint64(band)).view(np.int64)), "id": ids.take(pa.array(text)),
                        "word": pa.array((start - words.offsets[text]).astype(np.int32))})

    return keys


def _wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets and places of the paragraphs named by their first words."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            part = batch.slice(low, high - low)
            words, text, start, stop = _paragraphs(part["text"])
            wanted = [set(w) for w in part["wanted"].to_pylist()]
            ids, rows = part["id"].to_pylist(), []
            for t, a, b in zip(text.tolist(), start.tolist(), stop.tolist()):
                word = a - int(words.offsets[t])
                if word in wanted[t]:
                    rows.append((ids[t], word, b - a, int(words.starts[a]), int(words.ends[b - 1]),
                                 shingle_set(words.hashes[a:b]).tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                ["id", "word", "n_words", "start", "stop", "shingles"])


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["a_shingles"].to_pylist(), batch["b_shingles"].to_pylist()):
                one, two = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
                both = shared(one, two)
                keep.append(both * 100 >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def repeated_passages(documents: DataFrame, percent: int = SIMILARITY_PERCENT, recall: float = RECALL,
                      passage_words: int = PASSAGE_WORDS, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Passages to remove because an earlier document holds them; one row per passage.

    Returns the id column, ``start`` and ``stop`` (bytes of the UTF-8 text),
    ``n_words`` and ``kept_in`` (the document, by smallest id, whose copy of the
    passage's beginning stays). Null and empty texts and rows without an id have
    none. Rows that repeat an id are one document.
    """
    scratch = Scratch(documents.sparkSession, "repeated-passages")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "id is not null and text is not null")
    keys = texts.mapInArrow(_keys(tune_bands(percent / 100, recall)), "key long, id long, word int")
    repeated = scratch.save(keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                            .where("first < last").select("key", "first"))
    places = scratch.save(keys.join(repeated, "key", "left_semi").select("key", "id", "word"))
    wanted = places.groupBy(F.col("id").alias("wanted_id")).agg(F.collect_set("word").alias("wanted"))
    described = (texts.join(scratch.save(wanted), F.col("id") == F.col("wanted_id"))
                 .select("id", "text", "wanted").mapInArrow(
        _wanted_sets, "id long, word int, n_words int, start long, stop long, shingles binary")
        .dropDuplicates(["id", "word"]))
    with_shingles = scratch.write(described)
    paragraphs = scratch.read(with_shingles, described)
    sets = scratch.save(paragraphs.groupBy("shingles").agg(F.min("id").alias("first"))
                        .withColumn("set", F.monotonically_increasing_id()))
    paragraphs = scratch.save(paragraphs.join(sets.select("shingles", "set"), "shingles").drop("shingles"))
    # Each different shingle set is in ``sets`` now; the copies of all paragraphs are the largest table here.
    scratch.delete(with_shingles)
    clusters = _cluster(places.join(paragraphs, ["id", "word"]).select("key", F.col("set").alias("id")).distinct(),
                        sets.select(F.col("set").alias("id"), "shingles"), percent, scratch)
    owned = sets.select(F.col("set").alias("id"), "first").join(clusters, "id")
    kept = owned.groupBy("cluster").agg(F.min("first").alias("kept_in"))
    copies = paragraphs.join(owned.join(kept, "cluster").select(F.col("id").alias("set"), "kept_in"), "set").where(
        "id > kept_in")
    # Neighbouring copies make up one passage, with the few words that a cut leaves between them.
    order = Window.partitionBy("id").orderBy("word")
    ends = F.lag(F.col("word") + F.col("n_words")).over(order)
    runs = (copies
            .withColumn("begins", F.coalesce((ends + SHINGLE_WORDS <= F.col("word")).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("begins").over(order)))
    return (runs.groupBy("id", "passage")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words"),
                 F.min_by("kept_in", "word").alias("kept_in"))
            .where(F.col("n_words") >= passage_words)
            .select(F.col("id").alias(id_column), "start", "stop", "n_words", "kept_in"))


def _cluster(buckets: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(id, cluster) of all sets, given the buckets (key, id) that they share."""
    buckets = scratch.save(buckets)
    leaders = scratch.save(buckets.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("members")))
    pairs = buckets.join(leaders, "key").where("id > b").select(F.col("id").alias("a"), "b").distinct()
    links = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_shingles")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_shingles")), "b")
             .mapInArrow(_similar(percent), "a long, b long"))
    clusters = merge_clusters(sets.select("id", F.col("id").alias("cluster")), links, scratch)
    # The leaders have met all others; what is left are the pairs without them.
    rest = buckets.join(leaders.where("members > 2"), "key").where("id > b").select("key", "id")
    return merge_clusters(clusters, cluster_links(rest.join(clusters, "id"), sets, percent, scratch), scratch)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        if own:
            data, at, parts = text.encode(), 0, []
            for span in sorted(own, key=lambda s: s["start"]):
                parts.append(data[at:span["start"]])
                at = span["stop"]
            text = b"".join([*parts, data[at:]]).decode()
        kept.append(text)
    return pa.array(kept, pa.string())


def remove_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Cut the passages found by ``repeated_passages`` out of the documents' texts."""
    spans = passages.groupBy(F.col(id_column).alias("_cut_id")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    cut = F.arrow_udf(_without, "string")(F.col(text_column), F.col("_spans"))
    text = F.when(F.col("_spans").isNotNull(), cut).otherwise(F.col(text_column))
    return (documents.join(spans, F.col(id_column) == F.col("_cut_id"), "left")
            .withColumn(text_column, text).select(*documents.columns))
