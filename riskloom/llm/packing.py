"""Packing of tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its
smallest piece is replaced by two unpacked ones if together they fill the
enlarged gap more tightly.

Pieces of one length are interchangeable, so the plan needs only how many
there are of each length: at most as many numbers as a sequence has tokens,
however large the corpus. It is made once, for all documents together, as a list
of fillings and how often each is used. The tasks then look up where the n-th
piece of a length goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import Scratch
from riskloom.llm.tokenizing import TextEncoder, read_tokenizer

SEQUENCE_TOKENS = 2048


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings (lengths, times used) that hold ``counts[length]`` pieces of each length.

    The last index of ``counts`` is the capacity of a sequence.
    """
    capacity = len(counts) - 1
    left = np.array(counts, np.int64)
    left[0] = 0
    lengths = np.arange(capacity + 1)
    fillings = []
    while left.any():
        free = left.copy()
        filling, gap = [], capacity
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            length = int(fits[-1])
            copies = min(gap // length, int(free[length]))
            filling += [length] * copies
            free[length] -= copies
            gap -= length * copies
        if gap:
            smallest = filling[-1]
            room = gap + smallest
            # Largest free length up to each number; 0 where there is none.
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:room] > 0)
            second = longest[np.minimum(room - first, first)]
            second = np.where((second == first) & (free[first] < 2), longest[np.maximum(first - 1, 0)], second)
            total = np.where(second > 0, first + second, 0)
            if total.size and total.max() > smallest:
                best = int(total.argmax())
                filling[-1:] = [int(first[best]), int(second[best])]
        used = np.bincount(filling, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        fillings.append((sorted(filling, reverse=True), times))
    return fillings


def _places(fillings: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (length, first rank, copies, first sequence, offset), by length and rank."""
    rows, taken, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length in dict.fromkeys(filling):
            copies = filling.count(length)
            rank = taken.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            taken[length] = rank + copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cut(tokenizer_json: str, capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch], encode) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for name, ids in zip(batch["id"].to_pylist(), encode(batch["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    stop = start + ((len(ids) - 1) % capacity + 1 if piece == 0 else capacity)
                    length = stop - start
                    rows.append((name, piece, start, length, crc32(ids[start:stop]), block, int(seen[length])))
                    seen[length] += 1
                    start = stop
            names = ("id", "piece", "start", "length", "ids_crc32", "block", "rank")
            kinds = (batch["id"].type, pa.int32(), *[pa.int64()] * 5)
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(TextEncoder(tokenizer_json)) as encoder:
            yield from pieces(batches, encoder.encode)

    return cut


def _place(places: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            _, first, copies, sequence, offset = places[
                np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            turn, copy = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "piece", "start", "length", "ids_crc32"]).columns,
                 pa.array(sequence + turn), pa.array(offset + copy * length)],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and ``end_id``; a null text counts as empty, so
    it is one token. Only documents longer than a sequence are cut, into full
    sequences after a first piece that may be shorter. Returns the id column,
    ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they
    occur.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    pieces = scratch.save(texts.mapInArrow(
        _cut(read_tokenizer(tokenizer_path), capacity, end_id),
        "id long, piece int, start long, length long, ids_crc32 long, block long, rank long"))
    # A piece's rank among all of its length: those of earlier blocks come first.
    blocks = scratch.save(pieces.groupBy("length", "block").agg(F.count("*").alias("pieces")))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, total in blocks.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = total
    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.mapInArrow(
        _place(_places(best_two_fit(counts))),
        "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)
