"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from riskloom.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _groups(rows):
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and sets[a] and sets[b] and (
                        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(documents, sentence, odd_texts):
    chosen, rows = random.Random(5), []
    for base in range(12):
        words = sentence(100 + base, 90).split()
        for _ in range(7):
            copy = list(words)
            for _ in range(chosen.randint(0, 4)):
                copy[chosen.randrange(len(copy))] = "edit"
            rows.append(" ".join(copy))
    rows = list(enumerate([*odd_texts, *rows]))
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _groups(rows)


def test_pairs_inside_a_crowd_below_the_threshold(documents, sentence):
    chosen, base, rows = random.Random(8), sentence(900, 404).split(), []

    def edited(words, places):
        words = list(words)
        for place in places:
            words[5 * place + 4] = f"edit{chosen.random()}"
        return words

    for _ in range(250):
        rows.append(edited(base, chosen.sample(range(80), 9)))
    for words in rows[:40]:
        rows.append(edited(words, chosen.sample(range(80), 10)))
    rows = list(enumerate(" ".join(words) for words in rows))
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _groups(rows)


def test_repeated_and_unnamed_rows(documents, sentence):
    text = sentence(3, 40)
    found = near_duplicates(documents([(5, text), (5, text), (None, text), (None, None), (7, text.replace("l", "L"))])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, False), (0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
