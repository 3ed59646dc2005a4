"""Document scores by a masked language model.

A small network predicts every word from the two words on either side of it. The
sum of the log-probabilities it gives to a document's words, each with the word
itself hidden, is the document's pseudo-log-likelihood: low where the text is
unlike the corpus.

The network knows the most frequent words by themselves and all others as one.
Which of these others a word is costs extra, by how often the other documents use
it, from a table of every word of the corpus. Words that no other document has are
spelled: pairs of letters are counted over all documents too. So the model grows
with the corpus, and no text scores well for being made of unknown strings.

The vocabulary is counted over all documents. Every task trains the network on
all of its documents, starting from the same weights; the results are averaged
by Spark, weighted by their words. Words are predicted in two steps, first their
class and then the word within it, so the cost of a word grows with the square
root of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.words import Words, find_words, fold_case, slices, text_bytes

CLASSES = 48
CLASS_WORDS = 48
WIDTH = 12
SIDES = (-2, -1, 1, 2)
BATCH_WORDS = 8192
_SLICE = 4096
#: What each word's count lends to the words that no other document has.
DISCOUNT = 0.75
_BORDER = 0x20
_TEXT_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class WindowNetwork:
    """Id 0 stands for all rarer words and, in a context, also for the text's border."""

    context: np.ndarray  # side, word, width
    classes: np.ndarray  # class, width + bias
    words: np.ndarray  # class, word in class, width + bias

    @classmethod
    def initial(cls, seed: int = 3) -> WindowNetwork:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.1, (len(SIDES), CLASSES * CLASS_WORDS, WIDTH)).astype(np.float32),
                   np.zeros((CLASSES, WIDTH + 1), np.float32),
                   np.zeros((CLASSES, CLASS_WORDS, WIDTH + 1), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.classes.ravel(), self.words.ravel()])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> WindowNetwork:
        own = cls.initial()
        cuts = np.cumsum([own.context.size, own.classes.size])
        parts = np.split(values.astype(np.float32), [*cuts, cuts[-1] + own.words.size])
        return cls(*(part.reshape(like.shape) for part, like in zip(parts, (own.context, own.classes, own.words))))

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = sum(self.context[side][around[:, side]] for side in range(len(SIDES)))
        return np.concatenate([np.tanh(total), np.ones((len(around), 1), np.float32)], axis=1)

    def run(self, targets: np.ndarray, around: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each target given the words around it; a ``rate`` also takes one step."""
        hidden = self._hidden(around)
        group, member = np.divmod(targets, CLASS_WORDS)
        rows = np.arange(len(targets))
        chance = _softmax(hidden @ self.classes.T)
        scores = np.log(chance[rows, group])
        back = np.zeros_like(hidden)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for number, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            if start == stop:
                continue
            own = order[start:stop]
            inside = _softmax(hidden[own] @ self.words[number].T)
            place = (np.arange(len(own)), member[own])
            scores[own] += np.log(inside[place])
            if rate:
                inside[place] -= 1
                back[own] = inside @ self.words[number]
                self.words[number] -= rate * (inside.T @ hidden[own]) / len(own) ** 0.5
        if rate:
            chance[rows, group] -= 1
            back += chance @ self.classes
            self.classes -= rate * (chance.T @ hidden) / len(targets) ** 0.5
            back = (back * (1 - hidden ** 2))[:, :-1]
            for side in range(len(SIDES)):
                ids = around[:, side]
                seen = np.sqrt(np.maximum(np.bincount(ids, minlength=self.context.shape[1]), 1))
                for column in range(WIDTH):
                    self.context[side][:, column] -= rate * np.bincount(
                        ids, back[:, column], self.context.shape[1]) / seen
        return scores


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return np.maximum(values / values.sum(axis=1, keepdims=True), 1e-12)


def _masked(words: Words, vocabulary: tuple[np.ndarray, np.ndarray]):
    """Word ids of a batch and the ids around each."""
    hashes, numbers = vocabulary
    ids = np.zeros(len(words.hashes), np.int64)
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
        ids = np.where(hashes[at] == words.hashes, numbers[at], 0)
    text = _owners(words)
    around = np.zeros((len(ids), len(SIDES)), np.int64)
    for side, step in enumerate(SIDES):
        here = slice(max(-step, 0), len(ids) - max(step, 0))
        there = slice(max(step, 0), len(ids) - max(-step, 0))
        if here.start < here.stop:
            around[here, side] = np.where(text[here] == text[there], ids[there], 0)
    return ids, around


def _owners(words: Words) -> np.ndarray:
    """Number of the text that each word is in."""
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))


def _letter_pairs(texts: pa.Array, words: Words):
    """For each byte its pair with the one before it in the word, and for each word its first byte, end and last pair."""
    data, offsets = text_bytes(texts)
    data, origin = fold_case(data).astype(np.int32), offsets[_owners(words)]
    start, end = words.starts + origin, words.ends + origin
    before = np.concatenate([[_BORDER], data[:-1]]).astype(np.int32)[:len(data)]
    before[start] = _BORDER
    return before * 256 + data, start, end, data[end - 1] * 256 + _BORDER


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and each pair of letters in the different words."""
    for batch in batches:
        for low, high in slices(batch["text"]):
            texts = batch["text"].slice(low, high - low)
            words = find_words(texts)
            if not len(words.hashes):
                continue
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            pairs, start, end, last = _letter_pairs(texts, words)
            inside = np.zeros(len(pairs) + 1, np.int8)
            inside[start[first]] += 1
            inside[end[first]] -= 1
            seen = np.bincount(np.concatenate([pairs[np.cumsum(inside[:-1], dtype=np.int8) > 0], last[first]]), minlength=1 << 16)
            found = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({
                "letters": pa.array(np.repeat([False, True], [len(hashes), len(found)])),
                "word": pa.array(np.concatenate([hashes.view(np.int64), found])),
                "count": pa.array(np.concatenate([counts, seen[found]]))})


def _train(vocabulary: tuple[np.ndarray, np.ndarray], rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen, random = WindowNetwork.initial(), 0, np.random.default_rng(11)
        for batch in batches:
            for start, stop in slices(batch["text"]):
                ids, around = _masked(find_words(batch["text"].slice(start, stop - start)), vocabulary)
                order = random.permutation(len(ids))
                for low in range(0, len(ids), BATCH_WORDS):
                    chosen = order[low:low + BATCH_WORDS]
                    network.run(ids[chosen], around[chosen], rate / (1 + seen / 2_000_000) ** 0.5)
                    seen += len(chosen)
        if seen:
            values = network.flat().astype(np.float64)
            parts = np.split(values, range(_SLICE, len(values), _SLICE))
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "weight": [float(seen)] * len(parts),
                                              "values": pa.array(parts, pa.list_(pa.float64()))})

    return train


def _score(network: WindowNetwork, vocabulary: tuple[np.ndarray, np.ndarray], spelling: np.ndarray):
    """Per text one row with the network's score, and one row for each different word that it doesn't know."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch["text"]):
                part = batch.slice(start, stop - start)
                words = find_words(part["text"])
                ids, around = _masked(words, vocabulary)
                scores = [network.run(ids[low:low + BATCH_WORDS], around[low:low + BATCH_WORDS])
                          for low in range(0, len(ids), BATCH_WORDS)]
                sums = np.concatenate([[0.0], np.cumsum(np.concatenate(scores, dtype=np.float64))]) if scores else np.zeros(1)
                # These rows take their document for a word, which spreads them over the tasks of the join.
                yield pa.RecordBatch.from_pydict({
                    "document": part["document"], "id": part["id"], "word": part["document"],
                    "n_words": pa.array(np.diff(words.offsets).astype(np.int64)), "times": pa.nulls(len(part), pa.int32()),
                    "score": pa.array(np.diff(sums[words.offsets]))})
                rare = np.flatnonzero(ids == 0)
                if not len(rare):
                    continue
                pairs, first, end, last = _letter_pairs(part["text"], words)
                spelled = np.concatenate([[0.0], np.cumsum(spelling[pairs])])
                text = _owners(words)[rare]
                # One sort brings the occurrences of a word in a text together.
                key = words.hashes[rare] ^ (text.astype(np.uint64) * _TEXT_STEP)
                order = np.argsort(key)
                key, rare, text = key[order], rare[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                one = rare[new]
                yield pa.RecordBatch.from_pydict({
                    "document": part["document"].take(pa.array(text[new])), "id": pa.nulls(len(one), pa.int64()),
                    "word": pa.array(words.hashes[one].view(np.int64)), "n_words": pa.nulls(len(one), pa.int64()),
                    "times": pa.array(np.diff(new, append=len(rare)).astype(np.int32)),
                    "score": pa.array(spelled[end[one]] - spelled[first[one]] + spelling[last[one]])})

    return score


def _spelling(pairs) -> np.ndarray:
    """Log-probability of each byte after another one, from counted pairs."""
    seen = np.full((256, 256), 0.1)
    for row in pairs:
        seen[divmod(row["word"], 256)] += row["count"]
    return np.log(seen / seen.sum(axis=1, keepdims=True)).ravel()


def score_documents(documents: DataFrame, rate: float = 0.02, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them.

    Returns the id column, ``n_words``, ``log_likelihood`` (0 for texts without
    words, null or not) and ``mean_log_likelihood`` (per word; null without
    words), by which documents of different lengths compare. There is one row per
    input row, and rows that repeat an id and text get equal scores.
    """
    scratch = Scratch(documents.sparkSession, "pseudo-likelihood")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = scratch.save(texts.select("text").mapInArrow(_count, "letters boolean, word long, count long")
                          .groupBy("letters", "word").agg(F.sum("count").alias("count")))
    # There are at most 65536 pairs of bytes.
    spelling = _spelling(counts.where("letters").collect())
    counts = counts.where("not letters").select("word", "count")
    common = counts.orderBy(F.desc("count"), "word").limit(CLASSES * CLASS_WORDS - 1).collect()
    hashes = np.array([row["word"] for row in common], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = (hashes[order], order + 1)

    trained = texts.select("text").mapInArrow(_train(vocabulary, rate), "part int, weight double, values array<double>")
    mean = Summarizer.mean(F.col("vector"), F.col("weight"))
    parts = scratch.save(trained.withColumn("vector", array_to_vector("values")).groupBy("part")
                         .agg(vector_to_array(mean).alias("values"))).orderBy("part").collect()
    network = (WindowNetwork.from_flat(np.concatenate([row["values"] for row in parts])) if parts
               else WindowNetwork.initial())

    scored = texts.withColumn("document", F.xxhash64("id", "text")).mapInArrow(
        _score(network, vocabulary, spelling), "document long, id long, word long, n_words long, times int, score double")
    every = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("words"), F.count("*").alias("different")).first()
    rare = max(every["words"] - sum(row["count"] for row in common), 1)
    lent = DISCOUNT * max(every["different"] - len(common), 1) / rare
    elsewhere = F.col("count") - F.col("times") - DISCOUNT
    word = F.when(elsewhere > 0, F.log(elsewhere / rare + lent * F.exp("score"))).otherwise(F.log(F.lit(lent)) + F.col("score"))
    sums = (scored.join(counts, "word", "left")
            .withColumn("score", F.when(F.col("times").isNull(), F.col("score")).otherwise(F.col("times") * word))
            .groupBy("document").agg(F.max("id").alias("id"), F.max("n_words").alias("n_words"), F.sum("score").alias("score"),
                                     F.count("n_words").alias("rows")))
    return sums.select(F.col("id").alias(id_column), "n_words", (F.col("score") / F.col("rows")).alias("log_likelihood"),
                       F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row")).select(
        id_column, "n_words", "log_likelihood",
        F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
