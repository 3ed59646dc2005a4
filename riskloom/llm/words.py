"""Vectorised words and word shingles of text batches.

Tasks receive texts in Arrow batches. Instead of splitting every text into
Python strings, the UTF-8 bytes of a whole batch are scanned once with numpy:
a lookup table says which bytes belong to words, and prefix sums of a
polynomial give each word's 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Hashing takes about fifty bytes of memory for each byte of a block, and a worker keeps them.
_BLOCK_BITS = 17
_BLOCK_BYTES = 1 << _BLOCK_BITS
_AHEAD_BYTES = 1 << 12
_U64 = np.uint64

SHINGLE_WORDS = 5


def byte_table(separators: bytes) -> np.ndarray:
    """Which of the 256 byte values belong to words, given the separating bytes."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACE_SEPARATED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41),
                                       *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=_U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """Words of a batch: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text i.

    ``starts`` and ``ends`` are byte positions within the text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = 1 << 20):
    """Split a column into ranges (start, stop) of about ``size`` bytes; a longer text is alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        stop = min(stop, len(texts))
        yield start, stop
        start = stop


def _blocks(data: np.ndarray, first_of_text: np.ndarray, in_word: np.ndarray):
    """Byte ranges of about ``_BLOCK_BYTES`` that never cut a word, so that memory stays
    bounded for texts of any length."""
    start = 0
    while start < len(data):
        end = min(start + _BLOCK_BYTES, len(data))
        while end < len(data):
            ahead = slice(end, min(end + _AHEAD_BYTES, len(data)))
            cuts = np.flatnonzero(~in_word[ahead] | first_of_text[ahead])
            if len(cuts):
                end += int(cuts[0])
                break
            end = ahead.stop
        yield start, end
        start = end


def find_words(texts: pa.Array, table: np.ndarray = SPACE_SEPARATED, ignore_case: bool = True) -> Words:
    """All words of a batch of texts, in order; ``ignore_case`` counts A-Z as a-z."""
    data, offsets = text_bytes(texts)
    in_word = table[data]
    first_of_text = np.zeros(len(data) + 1, dtype=bool)
    first_of_text[offsets] = True
    hashes, starts, ends = [], [], []
    for low, high in _blocks(data, first_of_text, in_word):
        inside = in_word[low:high]
        edge = first_of_text[low:high + 1]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        size = 1 << max(_BLOCK_BITS + 1, int(high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=_U64)
        letters = fold_case(data[low:high]) if ignore_case else data[low:high]
        np.cumsum((letters.astype(_U64) + _U64(1)) * _powers(_BASE, size)[:high - low],
                  out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * _powers(_BASE_INVERSE, size)[begin]))
        starts.append(begin + low)
        ends.append(stop + low)
    if not hashes:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U64), empty, empty, np.zeros(len(offsets), np.int64))
    start, end = np.concatenate(starts), np.concatenate(ends)
    bounds = np.searchsorted(start, offsets)
    origin = np.repeat(offsets[:-1], np.diff(bounds))
    return Words(np.concatenate(hashes), start - origin, end - origin, bounds)


_PLACE = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=_U64)) | _U64(1)


def shingles(word_hashes: np.ndarray) -> np.ndarray:
    """Hashes of one text's runs of five words, in order; a shorter text is one run."""
    count = len(word_hashes)
    if not count:
        return word_hashes
    length = min(SHINGLE_WORDS, count)
    total = np.full(count - length + 1, length, dtype=_U64)
    for place in range(length):
        total += word_hashes[place:count - length + 1 + place] * _PLACE[place]
    return mix(total)


def shingle_set(word_hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of one text."""
    return np.unique(shingles(word_hashes))


def shared(left: np.ndarray, right: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return 0
    at = np.searchsorted(right, left)
    at[at == len(right)] = 0
    return int((right[at] == left).sum())
