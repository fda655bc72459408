"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from cometlens.llm.spelling import one_edit_apart, spelling_variants


def edits(word, letters):
    """All words one edit away."""
    for i in range(len(word) + 1):
        for c in letters:
            yield word[:i] + c + word[i:]
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            for c in letters:
                yield word[:i] + c + word[i + 1 :]


def expected(texts):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    letters = set("".join(words))
    near = {w: sorted({e for e in edits(w, letters) if e != w and e in words}, key=lambda e: (-words[e], e)) for w in words}
    form = {w: near[w][0] if near[w] and words[near[w][0]] >= 2 * n else None for w, n in words.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_brute_force(documents):
    draw = random.Random(11)
    stems = ["".join(draw.choices("abcdéß", k=draw.choice((4, 5, 6, 9)))) for _ in range(60)] + ["a" * 300]
    texts = [None, "", "12 ... !", "x" * 50_000]
    for _ in range(400):
        words = []
        for _ in range(20):
            w = stems[int(len(stems) * draw.random() ** 3)]
            words.append(draw.choice(list(edits(w, "abÉ"))) if draw.random() < 0.3 and len(w) < 20 else w)
        texts.append(draw.choice((" ", "-", "一")).join(words).upper() if draw.random() < 0.1 else ", ".join(words))
    texts.append("chain " * 3 + "chains " * 7 + "chainss " * 20)
    want = expected(texts)
    docs = documents(texts)
    for branch_words in (20_000, 3):  # the second deals crowded branches into pieces
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, branch_words=branch_words).collect()}
        assert got == want
    assert any(v[0] != v[1] != w for w, v in want.items())
    assert spelling_variants(docs.limit(0)).count() == 0


def test_one_edit():
    for a, b, want in (("house", "houses", True), ("house", "hose", True), ("house", "mouse", True), ("house", "mouses", False), ("abab", "baba", False), ("ab", "ba", False), ("aab", "ab", True), ("x" * 40, "x" * 41, True), ("x" * 40, "y" * 40, False)):
        assert one_edit_apart([a, b], [a, b], np.array([0, 1]), np.array([1, 0])).tolist() == [want, want]
