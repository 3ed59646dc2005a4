"""Jobs over a folder of corpus tables: ``job(spark, tables_dir) -> DataFrame``.

Jobs that need a tokenizer take the file ``byte_bpe_50k.json`` of the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.contamination import find_contamination
from riskloom.llm.conversation_trie import prefix_trie
from riskloom.llm.fingerprints import PrefixHashes, likeness, with_next
from riskloom.llm.line_dedup import LineIndex
from riskloom.llm.near_duplicates import near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.pseudo_likelihood import score_documents
from riskloom.llm.repeated_passages import repeated_passages
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import is_held_out, toxicity, train
from riskloom.llm.url_filter import judge_urls
from riskloom.llm.whitening import whitened_components
from riskloom.llm.zip_archives import read_archives, write_archives
from riskloom.session import fresh_work_dir

#: Which sites a crawl may use: the longest fitting rule decides.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    rules = spark.createDataFrame(SITE_RULES, "action string, rule string")
    return judge_urls(table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def _edited(documents: Iterator[tuple[int, str, str]]) -> Iterator[tuple]:
    following = None
    for name, text, after in documents:
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own, changed = following or PrefixHashes(text), PrefixHashes(edited)
        following = PrefixHashes(after)
        mark, edited_mark = own.fingerprint(), changed.fingerprint()
        yield (name, len(text), sha256(edited.encode()).hexdigest(), mark, edited_mark,
               likeness(mark, edited_mark), likeness(mark, following.fingerprint()),
               own.common_extension(0, changed, 0))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version of it and with the next document.

    The edited text has its second half replaced by the beginning of the next
    document; ``common_start`` is how many code points it still shares with the
    original from the start.
    """
    documents = table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return with_next(documents, _edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                     "edited_fingerprint string, near_edited double, near_next double, common_start long")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of every fifth one."""
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train(documents, labels.where(~is_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                              toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file())


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that an earlier document already holds."""
    return repeated_passages(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Records of all pages, after they were written to archives and read back."""
    packages = write_archives(table(spark, root, "pages"), f"{fresh_work_dir(spark, 'page-archives')}/packages")
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words fit the corpus."""
    return score_documents(table(spark, root, "documents"))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents hold."""
    documents, index = table(spark, root, "documents"), LineIndex(spark, fresh_work_dir(spark, "line-index"))
    index.add(documents)
    return index.clean(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the sixteen main components of all embeddings, each scaled to variance one."""
    return whitened_components(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct beginning of the conversations, where each hundred branches off from its first one.

    A conversation takes up to five turns from that one; how many follows from its id.
    """
    conv = F.col("conv_id")
    return prefix_trie(table(spark, root, "conversations"), conv - conv % 100, F.crc32(conv.cast("string")) % 6)
