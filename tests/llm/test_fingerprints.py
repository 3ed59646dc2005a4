"""Fingerprints and neighbours against plain string operations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.llm.fingerprints import PrefixHashes, likeness, with_next


def test_spans_and_common_extensions():
    chosen = random.Random(2)
    for _ in range(60):
        one, two = ("".join(chosen.choice("abé") for _ in range(chosen.randint(0, 40))) for _ in range(2))
        left, right = PrefixHashes(one), PrefixHashes(two)
        for _ in range(20):
            i, j = chosen.randint(0, len(one)), chosen.randint(0, len(two))
            width = chosen.randint(0, min(len(one) - i, len(two) - j))
            assert (left.span(i, i + width) == right.span(j, j + width)) == (one[i:i + width] == two[j:j + width])
            same = 0
            while i + same < len(one) and j + same < len(two) and one[i + same] == two[j + same]:
                same += 1
            assert left.common_extension(i, right, j) == same


def test_likeness_follows_shared_text(sentence, odd_texts):
    text, other = sentence(1, 400), sentence(2, 400)
    half = text[:len(text) // 2] + other[:len(text) // 2]
    marks = [PrefixHashes(t).fingerprint() for t in (text, half, other)]
    assert likeness(marks[0], marks[0]) == 1
    assert 0.25 < likeness(marks[0], marks[1]) < 0.75
    assert likeness(marks[0], marks[2]) < 0.25
    texts = {t or "" for t in odd_texts}
    assert len({PrefixHashes(t).fingerprint() for t in texts}) == len(texts)


def test_every_document_meets_the_next(documents, odd_texts):
    rows = [(7 * i % 101 - 20, t) for i, t in enumerate([*odd_texts, *map(str, range(60))])]
    table = documents(rows).select(F.col("doc_id").alias("id"), "text").repartition(5)
    found = {r.doc_id: (r.text, r.after) for r in with_next(
        table, lambda trios: trios, "doc_id long, text string, after string").collect()}
    ordered = sorted(rows)
    assert found == {i: (t or "", ordered[(n + 1) % len(rows)][1] or "") for n, (i, t) in enumerate(ordered)}
    assert with_next(table.limit(0), lambda trios: trios, "doc_id long, text string, after string").count() == 0
    one = with_next(table.where("id = -20"), lambda trios: trios, "doc_id long, text string, after string").first()
    assert one.text == one.after
