"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import best_two_fit, pack_documents
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenizing import TextEncoder, read_tokenizer


@pytest.fixture(scope="module")
def ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_library_ids(tokenizer_path, odd_texts, name):
    path = tokenizer_path.replace("byte_bpe_50k.json", name)
    library, texts = Tokenizer.from_file(path), [t or "" for t in odd_texts]
    for _ in range(2):
        for text, found in zip(texts, TextEncoder(read_tokenizer(path)).encode(pa.array(texts))):
            assert found.tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_and_cache(spark, documents, odd_texts, tokenizer_path, ids, tmp_path):
    rows = [*enumerate(odd_texts), (0, "again"), (None, "no id"), (3, odd_texts[9])]
    cache = str(tmp_path / "cache")
    expected = sorted((str(i), len((t or "").encode()), len(ids(t)), len(ids(t)) > 512) for i, t in rows)
    for _ in range(2):
        found = count_tokens(documents(rows), tokenizer_path, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for _, t in rows})
    stored.limit(0).write.parquet(str(tmp_path / "other"))
    assert count_tokens(documents([]), tokenizer_path, str(tmp_path / "other")).count() == 0


def test_packing_holds_every_token_once(documents, odd_texts, tokenizer_path, ids):
    rows = [*enumerate(odd_texts), (3, odd_texts[3]), (None, "no id")]
    found = pack_documents(documents(rows), tokenizer_path).collect()
    texts, pieces, sequences = dict(rows), defaultdict(list), defaultdict(list)
    for r in found:
        whole = np.array([*ids(texts[r.doc_id]), 0], "<u4")
        assert r.ids_crc32 == crc32(whole[r.start:r.start + r.length])
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for name, text in texts.items():
        if name == 3:
            continue
        own = sorted(pieces[name])
        assert [p[0] for p in own] == list(range(len(own)))
        assert sum(p[2] for p in own) == len(ids(text)) + 1
        assert all(p[2] == 2048 for p in own[1:])
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(r.length for r in found) // 2048)
    assert pack_documents(documents([]), tokenizer_path).count() == 0


def test_two_pieces_replace_the_smallest():
    counts = np.zeros(101, np.int64)
    counts[[60, 30, 25, 14]] = [1, 1, 1, 1]
    # Greedy filling gives 60 + 30; 25 + 14 fill what 30 left better.
    assert best_two_fit(counts)[0] == ([60, 25, 14], 1)


def test_fillings_use_every_piece():
    random = np.random.default_rng(1)
    counts = np.concatenate([[0], random.integers(0, 50, 300)])
    fillings = best_two_fit(counts)
    used = sum(np.bincount(filling, minlength=301) * times for filling, times in fillings)
    assert (used == counts).all()
    assert sum(times for _, times in fillings) <= 1.01 * (counts * np.arange(301)).sum() / 300 + 1
