"""Token ids of whole texts by a tokenizer file, fast enough for a corpus.

The ``tokenizers`` library encodes about a megabyte per second and core. Texts
repeat their words, so each task remembers the ids of the pieces
between spaces and encodes only new ones. In a byte-level tokenizer that splits
text before merging, a space that follows a non-space character always starts a
token, so the ids of a text are those of its pieces. New pieces are merged by
``tiktoken`` with the ranks of the same file. Texts that hold special tokens or
spaces after white space, and tokenizers of other kinds, go to ``tokenizers``.
"""

from __future__ import annotations

import ctypes
import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.words import byte_table, find_words, slices, text_bytes

#: Pieces remembered per task, about 15 MB; the memory is then started anew.
REMEMBERED_PIECES = 300_000

_NOT_SPACE = byte_table(b" ")

#: How byte-level tokenizers split text before merging.
_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte: visible ones for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """Ranks of a byte-level vocabulary whose ids follow the order of its merges, else None."""
    split, model = settings.get("pre_tokenizer") or {}, settings["model"]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space", True) and not settings.get("normalizer")
             and model.get("type") == "BPE" and not model.get("ignore_merges") and not model.get("dropout")
             and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix"))
    if not plain:
        return None
    merged = [model["vocab"][m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    symbols, special = _byte_symbols(), {t["content"] for t in settings.get("added_tokens", [])}
    return {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class TextEncoder:
    """Token ids of texts, without special tokens added."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._special = [t["content"] for t in settings.get("added_tokens", [])]
        ranks = None if any(" " in token for token in self._special) else _merge_ranks(settings)
        self._merger = ranks and tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks,
                                                   special_tokens={})
        if ranks:
            self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def close(self) -> None:
        """Give the memory back to the system: the worker lives on for tasks of other kinds."""
        self._tokenizer = self._merger = None
        self._forget()
        # The C library keeps small freed blocks unless it is asked; not every one can be.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    def _forget(self) -> None:
        # Piece i, by ascending hash, has ids pool[start[i]:start[i] + count[i]]; a count of -1 says
        # that the ids may depend on what follows.
        self._hashes, self._start, self._count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Remember pieces, each with the space before it."""
        ids = np.array(self._merger.encode_ordinary("".join(pieces)), np.uint32)
        cuts = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(piece.encode()) for piece in pieces]))
        count = np.diff(cuts + 1, prepend=0)
        start = len(self._pool) + np.cumsum(count) - count
        for i, piece in enumerate(pieces):
            if piece[-1].isspace() or any(token in piece for token in self._special):
                count[i] = -1
        self._pool = np.concatenate([self._pool, ids])
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._start = np.concatenate([self._start, start])[order]
        self._count = np.concatenate([self._count, count])[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of an Arrow column; null counts as empty."""
        encoded: list[np.ndarray] = []
        for begin, end in slices(texts):
            part = texts.slice(begin, end - begin).fill_null("")
            encoded += self._by_piece(part) if self._merger else [self._whole(text) for text in part.to_pylist()]
        return encoded

    def _by_piece(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        found = find_words(texts, _NOT_SPACE, ignore_case=False)
        bounds = found.offsets
        origin = np.repeat(offsets[:-1], np.diff(bounds))
        leads = found.starts == 0
        distinct, at, piece = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > REMEMBERED_PIECES:
            self._forget()
        # A piece that starts its text has no space before it and is encoded by itself below.
        inner = np.zeros(len(distinct), bool)
        inner[piece[~leads]] = True
        new = np.flatnonzero(inner & ~np.isin(distinct, self._hashes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            first = (origin + found.starts)[at[new]].tolist()
            last = (origin + found.ends)[at[new]].tolist()
            self._learn(distinct[new], [" " + raw[a:b].decode() for a, b in zip(first, last)])
        place = np.minimum(np.searchsorted(self._hashes, distinct), max(len(self._hashes) - 1, 0))
        start = self._start[place][piece] if len(self._hashes) else np.zeros(len(piece), np.int64)
        count = self._count[place][piece] if len(self._hashes) else np.zeros(len(piece), np.int64)
        count[leads] = 0
        # Spaces in a row and at the end of a text belong to tokens that pieces don't show.
        spaces = np.diff(np.concatenate([[0], np.cumsum(data == 0x20)])[offsets])
        odd = spaces != np.diff(np.concatenate([[0], np.cumsum(~leads)])[bounds])
        odd |= np.diff(np.concatenate([[0], np.cumsum(count < 0)])[bounds]) > 0
        count[count < 0] = 0
        ends = np.cumsum(count)
        ids = self._pool[np.repeat(start - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[bounds]
        encoded = []
        for i, text in enumerate(texts.to_pylist()):
            if odd[i] or any(token in text for token in self._special):
                encoded.append(self._whole(text))
                continue
            lead = text.partition(" ")[0]
            rest = ids[cuts[i]:cuts[i + 1]]
            encoded.append(np.concatenate([np.array(self._merger.encode_ordinary(lead), np.uint32), rest])
                           if lead else rest)
        return encoded


def read_tokenizer(path: str) -> str:
    """Contents of a tokenizer file; a few megabytes, sent to the tasks with the plan."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_version(tokenizer_json: str) -> str:
    return sha256(tokenizer_json.encode()).hexdigest()
