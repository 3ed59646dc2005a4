"""Toxicity scores by a factorization machine over hashed terms.

A document's terms are its distinct words and the first five bytes of longer
words, which join the forms of one stem. Besides a weight for each term, the
model learns a small vector for each, whose products weigh pairs of terms: an
insult beside the mention of a group counts more than either alone.

The terms that tell the classes apart best are chosen first, on the same
bounded sample of labelled documents that trains the model; the many neutral
words of a long text then add nothing to its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.words import LETTERS_AND_DIGITS, find_words, fold_case, mix, slices, text_bytes

#: At most about so many labelled documents train the model.
TRAINING_DOCUMENTS = 12_000
TERM_BITS = 22
MODEL_TERMS = 512
FACTORS = 4
STEM_BYTES = 5


def hashed_terms(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct terms of each text, as numbers below 2 ** TERM_BITS."""
    words = find_words(texts, LETTERS_AND_DIGITS)
    data, offsets = text_bytes(texts)
    start = np.repeat(offsets[:-1], np.diff(words.offsets)) + words.starts
    length = words.ends - words.starts
    stems = np.zeros(len(start), np.uint64)
    for i in range(STEM_BYTES):
        letter = fold_case(data[np.minimum(start + i, max(len(data) - 1, 0))]).astype(np.uint64)
        stems = (stems << np.uint64(8)) | letter
    shift = np.uint64(64 - TERM_BITS)
    whole, stems = (words.hashes >> shift).astype(np.int32), (mix(stems) >> shift).astype(np.int32)
    terms = []
    for a, b in zip(words.offsets, words.offsets[1:]):
        terms.append(np.unique(np.concatenate([whole[a:b], stems[a:b][length[a:b] > STEM_BYTES]])))
    return terms


@dataclass
class FactorizationMachine:
    """``terms`` are sorted; row i of ``weights`` and ``factors`` belongs to terms[i]."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability of label 1 for a document with these terms."""
        known = np.flatnonzero(np.isin(self.terms, terms, assume_unique=True))
        own = self.factors[known]
        pairs = 0.5 * float((own.sum(axis=0) ** 2 - (own ** 2).sum(axis=0)).sum())
        margin = self.bias + float(self.weights[known].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _telling_terms(documents: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """Terms whose presence says most about the label (by the likelihood-ratio statistic)."""
    size = 1 << TERM_BITS
    held = [np.bincount(np.concatenate([d for d, y in zip(documents, labels) if y == label] or [[]]).astype(int),
                        minlength=size) for label in (0, 1)]
    seen = np.flatnonzero(held[0] + held[1] >= 3)
    totals, gain = [int((labels == 0).sum()), int((labels == 1).sum())], np.zeros(len(seen))
    share = (held[0] + held[1])[seen] / len(labels)
    for count, total in zip(held, totals):
        for part, expected in ((count[seen], total * share), (total - count[seen], total * (1 - share))):
            gain += np.where(part > 0, part * np.log(np.maximum(part, 1) / np.maximum(expected, 1e-9)), 0)
    # 2 * gain is about chi-squared with one degree of freedom; 15 leaves out what chance would choose.
    order = np.argsort(-gain, kind="stable")[:most]
    return np.sort(seen[order[gain[order] > 15]]).astype(np.int32)


def fit(documents: list[np.ndarray], labels: np.ndarray, most_terms: int = MODEL_TERMS, factors: int = FACTORS,
        rounds: int = 60, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Train on the terms and 0/1 labels of documents, by Adam on the logistic loss."""
    labels = np.asarray(labels)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(prior / (1 - prior))) if len(set(labels.tolist())) == 2 else (-3.0 if prior <= 0.5 else 3.0)
    terms = _telling_terms(documents, labels, most_terms) if len(set(labels.tolist())) == 2 else np.zeros(0, np.int32)
    random = np.random.default_rng(seed)
    parameters = np.concatenate([np.zeros((len(terms), 1)), random.normal(0, 0.05, (len(terms), factors))], axis=1)
    if len(terms):
        present = np.zeros((len(documents), len(terms)), np.float32)
        for row, own in enumerate(documents):
            present[row, np.isin(terms, own, assume_unique=True)] = 1
        slope, scale, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
        for _ in range(rounds):
            for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 512)):
                x, y = present[batch], labels[batch]
                total = x @ parameters[:, 1:]
                margin = bias + x @ parameters[:, 0] + 0.5 * (total ** 2 - x @ parameters[:, 1:] ** 2).sum(axis=1)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(batch)
                gradient = np.concatenate([(error @ x)[:, None], x.T @ (error[:, None] * total)
                                           - (error @ x)[:, None] * parameters[:, 1:]], axis=1) + decay * parameters
                step += 1
                slope = 0.9 * slope + 0.1 * gradient
                scale = 0.999 * scale + 0.001 * gradient ** 2
                parameters -= rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.999 ** step)) + 1e-8)
                bias -= rate * float(error.sum())
    return FactorizationMachine(bias, terms, parameters[:, 0], parameters[:, 1:])


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch["text"]):
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_pydict({
                "terms": pa.array(hashed_terms(part["text"]), pa.list_(pa.int32())), "label": part["label"]})


def train(documents: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS,
          id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> FactorizationMachine:
    """Fit the model to labelled documents, or to an even sample of about ``most_documents`` of them."""
    scratch = Scratch(documents.sparkSession, "toxicity")
    labelled = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
                .groupBy(F.col(id_column).alias("labelled_id")).agg(F.max(label_column).cast("int").alias("label")))
    share = min(1.0, most_documents / max(labelled.count(), 1))
    chosen = scratch.save(labelled.where(
        F.pmod(F.xxhash64("labelled_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = texts.join(chosen, F.col("id") == F.col("labelled_id")).select("text", "label").mapInArrow(
        _terms_of, "terms array<int>, label int").toArrow()
    terms = rows["terms"].combine_chunks()
    return fit([np.asarray(t.values) for t in terms], rows["label"].to_numpy())


def _score(model: FactorizationMachine):
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            scores = []
            for start, stop in slices(column):
                scores += [model.score(terms) for terms in hashed_terms(column.slice(start, stop - start))]
            yield pa.array(scores, pa.float64())

    return score


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score of a text column between 0 and 1; null and empty texts get the score of no terms."""
    return F.arrow_udf(_score(model), "double")(text)


def is_held_out(id_column: Column) -> Column:
    """Every fifth document, by the checksum of its id, is kept from training to measure the model."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0
