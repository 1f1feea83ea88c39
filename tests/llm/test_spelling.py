"""Spelling variants against a comparison of all pairs.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from clickflow.llm.spelling import minimal_acceptor, one_edit_pairs, spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def _expected(texts, least_count=2, dominance=10):
    counts = Counter()
    for text in texts:
        folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", folded) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _one_edit(word, o))
        form = near[0][1] if near and -near[0][0] >= dominance * n else None
        forms[word], rows[word] = form, (n, len(near), form and counts[form])
    found = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, n_near, form_n))
    return sorted(found)


def _texts(seed):
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("abÉé"), random.integers(6, 15))) for _ in range(60)]
    texts = [None, "", "short", "x" * 3000 + " " + "x" * 3001 + " " + "x" * 2999 + "y", "aaaaaaa aaaaaaaa aaaaaaaaa"] * 2
    for _ in range(300):
        held = []
        for word in random.choice(words, 20, p=np.arange(1, 61) ** 3 / (np.arange(1, 61) ** 3).sum()):
            at, kind = random.integers(len(word)), random.random()
            if kind < 0.1:
                word = word[:at] + word[at + 1:]
            elif kind < 0.2:
                word = word[:at] + random.choice(list("abÉé")) + word[at:]
            held.append(str(word).upper() if kind > 0.9 else str(word))
        texts.append(random.choice([" ", "-", "1"]).join(held))
    return texts + ["abcdefgh"] * 500 + ["abcdefg"] * 40 + ["abcdeg bcdefgh"] * 2 + ["abcdefx"] * 3


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_match_all_pairs(spark, seed):
    texts = _texts(seed)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    got = sorted(tuple(r) for r in spelling_variants(docs).collect())
    want = _expected(texts)
    assert got == want
    assert any(root not in (word, form) for word, form, root, *_ in want)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_acceptor_shares_equal_ends():
    words = sorted(["tap", "taps", "top", "tops"])
    start = minimal_acceptor(words)
    assert start["t"]["a"] is start["t"]["o"]
    assert sorted(one_edit_pairs(start)) == [("tap", "taps"), ("tap", "top"), ("taps", "tops"), ("top", "tops")]
