"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, tables_dir) and returns the documents
that it keeps, with all their columns; the last returns their places in training
sequences. ``run`` applies the stages in order and writes each result to the
cluster's shared folder, so a failure costs one stage at most.

Every row is judged by its own text: rows that lack a doc_id or share one are told
apart by numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.contamination import find_contamination
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.queries import table, tokenizer_file
from riskloom.llm.repeated_passages import remove_passages, repeated_passages
from riskloom.llm.storage import Scratch
from riskloom.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity model scores below 0.5."""
    model = train(docs, table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, which names each row and rises with doc_id; rows without one come last.

    Where doc_ids name the rows already, they are the numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = (docs.withColumn("_row", F.monotonically_increasing_id())
               .orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "_row"))
    return Scratch(spark, "numbered-rows").save(ordered.withColumn("_row", F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near duplicates."""
    rows = number_rows(spark, docs)
    groups = near_duplicates(rows, id_column="_row")
    dropped = Scratch(spark, "near-copies").save(groups.where("not kept").select("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts."""
    rows = number_rows(spark, docs)
    passages = Scratch(spark, "passages").save(repeated_passages(rows, id_column="_row"))
    return (remove_passages(rows, passages, id_column="_row").select(docs.columns)
            .withColumn("n_chars", F.char_length("text").cast("long")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    rows = number_rows(spark, docs)
    found = find_contamination(rows, table(spark, tables_dir, "benchmark"), id_column="_row")
    leaked = Scratch(spark, "contaminated").save(found.where("contaminated").select("_row"))
    return rows.join(leaked, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
