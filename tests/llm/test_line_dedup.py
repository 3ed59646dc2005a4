"""Line index against plain counting, and cuckoo filters against sets."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.cuckoo import CuckooFilter
from riskloom.llm.line_dedup import LineIndex
from riskloom.session import checkpoint_root

BLANK = "[\x20\x09-\x0d]"
# Made-up lines: one that all texts share, one in several spellings, one below the threshold.
TEXTS = ([f"Home\nstory {i}\n  READ more\t\n\n{'rare' if i < 2 else 'x' + str(i)}" for i in range(5)]
         + ["home", "read more\nread MORE \nhome\r", None, "", "\n", "É\né\nHOME", " home\n home"])


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(f"^{BLANK}+|{BLANK}+$", "", line))


def _expected(texts, minimum, indexed=None):
    lines = [(t or "").split("\n") for t in texts]
    counted = lines if indexed is None else [(t or "").split("\n") for t in indexed]
    found = Counter(key for text in counted for key in {_key(line) for line in text} if key)
    kept = [[line for line in text if found[_key(line)] < minimum] for text in lines]
    return [(len(text), len(text) - len(left), "\n".join(left)) for text, left in zip(lines, kept)]


def _index(spark, **options):
    return LineIndex(spark, f"{checkpoint_root(spark)}/lines-{uuid.uuid4().hex}", **options)


def _cleaned(index, docs):
    rows = index.clean(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    return [tuple(r)[1:] for r in sorted(rows)]


@pytest.mark.parametrize("options", [{}, {"shard_keys": 1}])
def test_lines_of_several_documents_go(spark, documents, odd_texts, options):
    texts = TEXTS + odd_texts
    docs = documents(enumerate(texts))
    index = _index(spark, min_documents=3, **options)
    index.add(docs)
    assert _cleaned(index, docs) == _expected(texts, 3)
    assert index.clean(docs).columns[:len(docs.columns)] == docs.columns


def test_several_passes_give_the_same(spark, documents, monkeypatch):
    monkeypatch.setattr("riskloom.llm.line_dedup.MOST_FILTER_BYTES", 1)
    index, docs = _index(spark, min_documents=2, shard_keys=1), documents(enumerate(TEXTS))
    index.add(docs)
    assert _cleaned(index, docs) == _expected(TEXTS, 2)


def test_documents_can_be_taken_back(spark, documents):
    index, first, second = _index(spark, min_documents=3), documents(enumerate(TEXTS)), documents(enumerate(TEXTS * 2))
    index.add(first)
    index.add(second)
    again = LineIndex(spark, index._filters.path.rsplit("/", 1)[0], min_documents=3)
    assert _cleaned(again, first) == _expected(TEXTS, 3, TEXTS * 3)
    again.remove(second)
    assert _cleaned(again, first) == _expected(TEXTS, 3)
    with pytest.raises(ValueError, match="never added"):
        again.remove(documents([(1, "unknown")]))
    assert _cleaned(again, first) == _expected(TEXTS, 3)


def test_no_documents(spark, documents):
    index, none = _index(spark), documents([]).limit(0)
    index.add(none)
    assert index.clean(none).count() == 0


def test_cuckoo_filter_holds_what_was_added():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, (50_000, 2))
    held = CuckooFilter.for_count(20_000)
    assert held.add(keys[:20_000]) and held.add(keys[:50])
    assert held.contains(keys[:20_000]).all() and not held.contains(keys[20_000:]).any()
    held.remove(keys[:10_000])
    assert held.contains(keys[10_000:20_000]).all() and held.contains(keys[:50]).all()
    assert not held.contains(keys[50:10_000]).any()
    with pytest.raises(ValueError):
        held.remove(keys[20_000:20_001])
    assert not CuckooFilter.for_count(4).add(keys[:100])
