"""Repeated passages and benchmark contamination against plain searches."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from riskloom.llm import contamination
from riskloom.llm.contamination import find_contamination
from riskloom.llm.repeated_passages import remove_passages, repeated_passages


def test_repeated_passages_are_cut_once(documents, sentence, odd_texts):
    prose = (lambda seed: " ".join(sentence(seed * 100 + i, 9 + i % 5).capitalize() + "." for i in range(12)))
    passage = " ".join(sentence(9000 + i, 11).capitalize() + "." for i in range(6))
    clean = [prose(seed) for seed in range(20, 40)]
    holders = [f"{prose(seed)} {passage} {prose(seed + 100)}" for seed in range(40, 60)]
    rows = [*enumerate([*odd_texts, *clean]), *enumerate(holders, 100), (None, passage), (100, holders[0])]
    table = documents(rows)
    passages = repeated_passages(table)
    found = {r.doc_id: r for r in passages.collect()}
    assert {i for i in found if i >= 100} == set(range(101, 120))
    assert not {i for i in found if len(odd_texts) <= i < 100}
    assert {found[i].kept_in for i in range(101, 120)} == {100}
    texts = {}
    for r in remove_passages(table, passages).collect():
        texts.setdefault(r.doc_id, r.text)
    assert texts[100] == holders[0] and texts[None] == passage
    for i, holder in enumerate(holders[1:], 101):
        # The whole passage goes; the rest of the document stays as it was.
        assert texts[i] == holder.replace(passage, "")
    assert all(texts[i] == t for i, t in enumerate([*odd_texts, *clean]) if i not in found)
    assert repeated_passages(table.limit(0)).count() == 0


def test_copies_are_found_behind_a_reworded_version(documents, sentence):
    rows = []
    for i in range(40):
        words = sentence(3000 + i, 30).split()
        reworded = [*words[:12], "reworded", *words[13:]]
        copy = words if i % 2 else [*words[:-1], "end"]
        rows += [(i, " ".join(reworded)), (100 + i, " ".join(words)), (200 + i, " ".join(copy))]
    found = {r.doc_id: r.kept_in for r in repeated_passages(documents(rows)).collect()}
    assert found == {200 + i: 100 + i for i in range(40)}


def test_passages_of_short_lines_are_found(documents, sentence):
    chosen = random.Random(6)

    def lines(seed, words):
        own, made = sentence(seed, words).split(), []
        while own:
            size = chosen.randint(2, 7)
            made.append(" ".join(own[:size]))
            own = own[size:]
        return "\n".join(made)

    passages = [lines(5000 + i, chosen.randint(55, 150)) for i in range(100)]
    rows = [(side * 1000 + i, "\n".join([lines(6000 + side * 500 + i, 200), passage, lines(8000 + side * 500 + i, 200)]))
            for i, passage in enumerate(passages) for side in (0, 1)]
    found = repeated_passages(documents([*rows, *[(3000 + i, lines(9000 + i, 300)) for i in range(50)]])).collect()
    assert len({r.doc_id for r in found if r.kept_in == r.doc_id - 1000}) >= 90
    assert {r.doc_id for r in found} <= {1000 + i for i in range(100)}


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        length = min(10, len(item))
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(str(name))
    return len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_a_plain_search(spark, documents, sentence, odd_texts):
    items = [(i, sentence(500 + i, 15 + i)) for i in range(15)]
    items += [(20, "Rare ÉTÉ words"), (21, ""), (22, None), (3, "moTE"), (23, "to be, to be, to be, to be, to be, to be")]
    text = (lambda i: _words(items[i][1]))
    rows = [*odd_texts, items[4][1].upper(), "x " + "-".join(text(5)[2:13]) + " y", " ".join(text(6)[:9]),
            " ".join([*text(7), *text(7), *text(8)[5:]]), "a rare ÉTÉ words b", "rare été words", "to be " * 30,
            " ".join([*text(9)[:5], "other", *text(9)[6:10]]), *[sentence(700 + i, 200) for i in range(10)]]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_contamination(documents([*enumerate(rows), (0, None)]), benchmark).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == _search(rows[r.doc_id], items), r
    assert {r.doc_id for r in found if r.n_near_items} >= {len(odd_texts) + 7}
    assert find_contamination(documents([]), benchmark).count() == 0
    assert find_contamination(documents([(1, "a b")]), benchmark.limit(0)).first().n_hit == 0


def test_words_of_documents_are_dealt_out_once(spark, documents, sentence, monkeypatch):
    compared, plans = contamination._compared, []

    def watched(*tables):
        met = compared(*tables)
        met.collect()
        plans.append(met._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
        return met

    monkeypatch.setattr(contamination, "_compared", watched)
    benchmark = spark.createDataFrame([(1, sentence(90, 20))], "item_id int, text string")
    assert find_contamination(documents([(i, sentence(90 + i, 40)) for i in range(5)]), benchmark).where("contaminated").count() == 1
    dealt = [line for line in plans[0].splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1 and len(dealt) == 2


def test_items_with_any_word_changed_added_or_left_out_are_near(spark, documents, sentence):
    words = [f"{w}{i}" for i, w in enumerate(sentence(77, 10).split())]
    near = [[*words[:i], *middle, *words[i + skip:]] for i in range(10) for middle, skip in ((["other"], 1), (["other"], 0), ([], 1))]
    near += [["x" if place in (i, j) else word for place, word in enumerate(words)] for i in range(10) for j in range(i)]
    far = [["x" if place % 3 == 0 else word for place, word in enumerate(words)], words[::-1]]
    around = sentence(78, 30)
    texts = [f"{around} {' '.join(own)} {around}" for own in [*near, *far]]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    # Alone in the corpus, each text lacks the words that it changed.
    for rows in ([*enumerate(texts)], [(4, texts[4])], [(0, texts[0])]):
        for r in find_contamination(documents(rows), benchmark).collect():
            assert r.n_near_items + r.contaminated == (r.doc_id < len(near)), texts[r.doc_id]
