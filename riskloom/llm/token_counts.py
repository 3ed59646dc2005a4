"""Token counts of documents through a cache of content digests.

A count depends only on a text and a tokenizer. Counts are stored under the
digests of both, so a text is encoded once, however many documents hold it and
however many jobs ask for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.tokenizing import TextEncoder, read_tokenizer, tokenizer_version
from riskloom.session import path_exists


def _count(tokenizer_json: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(TextEncoder(tokenizer_json)) as encoder:
            for batch in batches:
                yield pa.RecordBatch.from_pydict({
                    "digest": batch["digest"],
                    "n_tokens": pa.array([len(ids) for ids in encoder.encode(batch["text"])], pa.int64())})

    return count


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str | None = None,
                 token_limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of every text; one row per input row.

    Returns the id column, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more
    than ``token_limit`` tokens). A null text counts as an empty one. Texts are
    compared as they are: any change of theirs could change the count.
    ``cache_path`` names the stored counts, which the job reads and extends; a
    folder of its own is used if it is None.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "token-counts")
    cache_path = cache_path or f"{scratch.path}/cache"
    tokenizer_json = read_tokenizer(tokenizer_path)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text"),
                             F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = scratch.save(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))

    version = tokenizer_version(tokenizer_json)
    schema = "digest binary, n_tokens long, tokenizer string"

    def stored() -> DataFrame:
        return (spark.read.schema(schema).parquet(cache_path)
                .where(F.col("tokenizer") == version).select("digest", "n_tokens"))

    # One document stands for each text that is not stored yet.
    wanted = rows.groupBy("digest").agg(F.min("id").alias("id"))
    if path_exists(spark, cache_path):
        wanted = wanted.join(stored(), "digest", "left_anti")
    wanted = scratch.save(wanted).select(F.col("id").alias("wanted_id"), F.col("digest").alias("wanted_digest"))
    misses = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id"))
                        & (F.col("digest") == F.col("wanted_digest")), "left_semi")
    counted = misses.select("digest", "text").mapInArrow(_count(tokenizer_json), "digest binary, n_tokens long")
    (counted.dropDuplicates(["digest"]).withColumn("tokenizer", F.lit(version))
     .write.mode("append").parquet(cache_path))
    # Two jobs that ran at once may both have stored a text.
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "digest").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))
