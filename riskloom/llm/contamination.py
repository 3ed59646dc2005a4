"""Benchmark passages in training documents, by a positional index.

The index lists the words of every document by position. Seen from a word, it tells
where that word occurs: in which documents, at which positions. Every window of ten
benchmark words is looked up from its four rarest words: two of them, moved by the
words' offsets in the item, must meet at one alignment of item and document. Two
other words in the window can't prevent that. Only these alignments are then
compared word by word, again from the index.

The index is dealt out by document, so that all places of a document's words meet in
one task. They stay lists: a row for each place would take many times their size.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch

WINDOW_WORDS = 10
#: A window is near if so many of its ten words stand in their places.
NEAR_WORDS = 8
#: Twice as many as must meet, so that as many other words as a near window has leave enough.
SEED_WORDS = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _terms(text: Column) -> Column:
    """Hashes of a text's words: runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z.

    ``lower`` is fast but changes letters beyond ASCII too.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    words = F.filter(F.split(folded, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def find_contamination(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Words of each document that belong to passages of ``items``; one row per input row.

    A passage is any ten consecutive words of an item, or a whole shorter item.
    Returns the id column, ``n_words``, ``n_hit`` (words inside passages),
    ``n_items`` and ``items_sha256`` (how many items have passages here, and the
    digest of their sorted ids, joined by commas), ``contaminated`` (whether any
    word is hit) and ``n_near_items`` (items of which a window is here with one
    or two words changed, or one added or left out). Null and empty texts have no words. Rows that repeat an
    id and text get equal results. Items without an id count by their hits only.
    """
    scratch = Scratch(documents.sparkSession, "contamination")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    index = scratch.save(texts.select("id", F.xxhash64("id", "text").alias("document"), _terms(F.col("text")).alias("terms")))
    items = items.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text")).distinct()
    items = scratch.save(items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", _terms(F.col("text")).alias("words"))
                         .withColumn("n_words", F.size("words")).where("n_words > 0"))

    met = _compared(index, items, _seeds(index, items, scratch))
    length = F.least(F.lit(WINDOW_WORDS), F.col("n_words"))
    ahead = (Window.partitionBy("document", "item", "shift").orderBy("place")
             .rangeBetween(Window.currentRow, WINDOW_WORDS - 1))
    windows = scratch.save(met.withColumns({
        "near": F.count("*").over(ahead), "in_place": F.sum("straight").over(ahead), "length": length})
        .where(F.col("near") * WINDOW_WORDS >= F.col("length") * NEAR_WORDS)
        .select("document", "item", "item_id", (F.col("shift") + F.col("place")).alias("position"), "length",
                (F.col("in_place") == F.col("length")).alias("exact")))

    exact = windows.where("exact")
    hits = (exact.select("document", F.explode(F.sequence("position", F.expr("position + length - 1"))).alias("at"))
            .distinct().groupBy("document").agg(F.count("*").alias("n_hit")))
    # An item's passages are few, so the ids of one document are a bounded list.
    found = exact.groupBy("document").agg(F.countDistinct("item").alias("n_items"),
                                          F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    near = windows.groupBy("document", "item").agg(F.bool_or("exact").alias("exact")).where("not exact")
    near = near.groupBy("document").agg(F.count("*").alias("n_near_items"))
    rows = index.select("id", "document", F.coalesce(F.size("terms"), F.lit(0)).alias("n_words"))
    matches = scratch.save(hits.join(found, "document").join(near, "document", "full"))
    count = (lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
    return rows.join(matches, "document", "left").select(
        F.col("id").alias(id_column), F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), count("n_hit"),
        count("n_items"), F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), count("n_near_items"))


def _seeds(index: DataFrame, items: DataFrame, scratch: Scratch) -> DataFrame:
    """(item, n_words, alone, place, term) of the rarest words of the items' windows."""
    words = items.select("item", "n_words", F.posexplode("words").alias("position", "term"))
    counts = (index.select(F.explode("terms").alias("term")).join(words.select("term").distinct(), "term")
              .groupBy("term").agg(F.count("*").alias("occurrences")))
    ranked = words.join(counts, "term", "left").fillna(0, ["occurrences"])
    last = F.greatest(F.col("n_words") - WINDOW_WORDS, F.lit(0))
    # Of a window with three words that no document has, too little can be found.
    absent = F.size(F.filter("words", lambda word: word["occurrences"] == 0))
    windows = (ranked.withColumn("window", F.explode(F.sequence(
                   F.greatest(F.col("position") - (WINDOW_WORDS - 1), F.lit(0)), F.least("position", last))))
               .groupBy("item", "n_words", "window").agg(F.sort_array(F.collect_list(
                   F.struct("occurrences", "position", "term"))).alias("words"))
               .where(absent <= WINDOW_WORDS - NEAR_WORDS))
    seeds = windows.select("item", "n_words", F.explode(F.slice("words", 1, SEED_WORDS)).alias("word"))
    return scratch.save(seeds.select("item", "n_words", (F.col("n_words") == 1).alias("alone"),
                                     F.col("word.position").alias("place"), F.col("word.term").alias("term")).distinct())


def _compared(index: DataFrame, items: DataFrame, seeds: DataFrame) -> DataFrame:
    """Places of items whose words stand in a document, for each alignment (document, item, shift) of the two.

    At an alignment, two of the rarest words of the item's windows stand at their
    offsets. ``straight`` is 1 for a word in its own place and 0 for one next to it,
    behind an added or missing word. Alignments with too few words for a window are left out.
    """
    # What is grouped by document needs no other exchange. Both uses read this one, as neither adds a filter that isn't here.
    dealt = index.where("document is not null and terms is not null and size(terms) > 0").select(
        "document", "terms").repartition("document")
    places = dealt.select("document", F.posexplode("terms").alias("position", "term")).join(seeds, "term")
    alignments = places.groupBy("document", "item", "n_words", (F.col("position") - F.col("place")).alias("shift")).agg(
        F.bool_or("alone").alias("alone"), (F.max("place") - F.min("place")).alias("spread")).where("alone or spread > 0")
    aligned = alignments.groupBy("document").agg(F.collect_list(F.struct("item", "n_words", "shift")).alias("aligned"))

    # Of each document only the words around an alignment go on: those of the item's length and one more at each end.
    def begin(shift: Column) -> Column:
        return F.greatest(shift - 1, F.lit(0))

    around = F.transform("aligned", lambda at: F.struct(
        at["item"].alias("item"), at["shift"].alias("shift"),
        F.slice("terms", begin(at["shift"]) + 1, at["n_words"] + 2).alias("around")))
    pairs = dealt.join(aligned, "document").select("document", F.explode(around).alias("at")).select("document", "at.*")

    def word(term: Column, place: Column) -> Column:
        own, before, after = [F.coalesce(F.get("around", F.col("shift") - begin(F.col("shift")) + place + step) == term, F.lit(False))
                              for step in (0, -1, 1)]
        return F.when(own | before | after, F.struct(place.alias("place"), own.cast("int").alias("straight")))

    met = pairs.join(items, "item").withColumn("met", F.array_compact(F.transform("words", word)))
    enough = F.size("met") * WINDOW_WORDS >= F.least(F.lit(WINDOW_WORDS), F.col("n_words")) * NEAR_WORDS
    # Rows that repeat an id and text are one document.
    return (met.where(enough).select("document", "item", "item_id", "n_words", "shift", F.explode("met").alias("word"))
            .select("document", "item", "item_id", "n_words", "shift", "word.*").distinct())
