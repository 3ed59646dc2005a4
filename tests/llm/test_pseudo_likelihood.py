"""Likelihood scores tell ordinary word order from shuffled words."""

from __future__ import annotations

import random

from riskloom.llm.pseudo_likelihood import score_documents


def test_shuffled_documents_score_lower(documents, odd_texts):
    # Made-up language: each word has few successors.
    chosen, rows = random.Random(4), []
    successors = {w: [(w * 7 + k) % 200 for k in range(3)] for w in range(200)}
    for _ in range(600):
        word, text = chosen.randrange(200), []
        for _ in range(300):
            word = chosen.choice(successors[word])
            text.append(f"w{word}")
        rows.append(" ".join(text))
    shuffled = [" ".join(chosen.sample(text.split(), 300)) for text in rows[:20]]
    found = {r.doc_id: r for r in score_documents(documents([*enumerate([*rows, *shuffled])])).collect()}
    better = sum(found[i].log_likelihood > found[600 + i].log_likelihood for i in range(20))
    assert better >= 19

    odd = {r.doc_id: r for r in score_documents(documents([*enumerate(odd_texts), (None, "x")])).collect()}
    assert len(odd) == len(odd_texts) + 1
    assert (odd[0].n_words, odd[0].log_likelihood, odd[0].mean_log_likelihood) == (0, 0.0, None)
    assert all(r.log_likelihood < 0 for r in odd.values() if r.n_words)
    assert score_documents(documents([])).count() == 0


def test_random_strings_score_below_nearly_all_documents(documents, sentence):
    chosen, letters = random.Random(8), "abcdefghijklmnopqrstuvwxyz"
    # Made-up prose with many words that only few documents use, and texts of random letters.
    prose = [sentence(seed, 80) for seed in range(400)]
    noise = [" ".join("".join(chosen.choices(letters, k=chosen.randint(3, 9))) for _ in range(80)) for _ in range(20)]
    rows = [*enumerate([*prose, *noise]), (0, prose[0]), (0, prose[0] + " mo")]
    found = score_documents(documents(rows)).collect()
    assert len(found) == len(rows)
    means = {r.doc_id: r.mean_log_likelihood for r in found}
    assert max(means[400 + i] for i in range(20)) < sorted(means[i] for i in range(400))[4]
    repeated = [r for r in found if r.doc_id == 0 and r.n_words == 80]
    assert len(repeated) == 2 and repeated[0] == repeated[1]
