"""Toxicity scores on documents that the model never saw."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from riskloom.llm.toxicity import fit, is_held_out, toxicity, train


def test_pairs_are_learned():
    # Label 1 only where terms 1 and 2 meet, which no sum of single weights can tell.
    documents = [np.array(t, np.int32) for t in ([1, 2, 9], [1, 9], [2, 9], [9]) for _ in range(60)]
    model = fit(documents, np.repeat([1, 0, 0, 0], 60), rounds=300)
    assert [model.score(d) >= 0.5 for d in documents[::60]] == [True, False, False, False]


def test_held_out_accuracy(spark):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    model = train(documents, labels.where(~is_held_out(F.col("doc_id"))))
    rows = (documents.join(labels, "doc_id").where(is_held_out(F.col("doc_id")))
            .select("toxic", toxicity(F.col("text"), model).alias("score")).collect())
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    assert sum(right) / len(right) > 0.97


def test_odd_rows(spark, documents, odd_texts):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    table = documents([*enumerate(odd_texts), (None, "no id"), (1, "again")])
    model = train(table, labels)
    scores = [r[0] for r in table.select(toxicity(F.col("text"), model)).collect()]
    assert len(scores) == len(odd_texts) + 2 and all(0 <= s < 0.5 for s in scores)
    assert train(table.limit(0), labels.limit(0)).score(np.zeros(0, np.int32)) < 0.5
