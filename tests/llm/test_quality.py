"""Quality verdicts: counts against brute force, verdicts on texts made for the test."""

import random
import re
from collections import Counter

import numpy as np

from cometlens.llm.quality import RULES, estimate_accuracies, measure, quality_verdicts, repeated_words


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force():
    draw = random.Random(7)
    for _ in range(600):
        text = "".join(draw.choices(["a", "b", "é", "#", "|", " ", " ", "\n", "\t", " ", "\x1c", "\x0b"], k=draw.choice((3, 30, 90))))
        assert measure(text)[:5] == counts(text), ascii(text)
    words = [draw.choice([b"a", b"b"]) for _ in range(300)]
    assert repeated_words(words) == counts(b" ".join(words).decode())[4]


def test_accuracies_are_recovered():
    draw = np.random.default_rng(8)
    good = draw.random(60_000) < 0.8
    right = np.array([[0.99, 0.95, 0.97, 0.99], [0.6, 0.5, 0.4, 0.7]])
    votes = np.where(good[:, None], np.where(draw.random((len(good), 4)) < right[0], 1, -1), np.where(draw.random((len(good), 4)) < right[1], -1, 1))
    kinds, documents = np.unique(votes, axis=0, return_counts=True)
    found, share = estimate_accuracies(kinds.astype(float), documents.astype(float))
    assert np.abs(found - right).max() < 0.05 and abs(share - 0.8) < 0.03


def test_clean_texts_stay_and_junk_goes(documents):
    draw = random.Random(9)
    prose = lambda n: ". ".join(" ".join(draw.choices(["the", "river", "found", "letters", "among", "stones", "und", "été", "quietly"], k=9)).capitalize() for _ in range(n)) + "."
    clean = [prose(n % 20 + 2) for n in range(60)]
    junk = [" ".join(f"{w}{draw.choice(['***', '%%%', '$$$'])}" for w in prose(9).upper().split()) for _ in range(10)]
    docs = documents(clean + junk + [None, "", " \n", "too short", "again and again we say " * 40])
    rows = {r.doc_id: r for r in quality_verdicts(docs.repartition(3)).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 75))
    assert rows[60].quality < 0.5 and not rows[60].base_failed and set(rows[60].votes) == set(RULES)
    assert rows[70].base_failed and rows[70].n_words == 0 and rows[74].base_failed
    assert quality_verdicts(docs.limit(0)).count() == 0
