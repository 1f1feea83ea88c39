"""Collocations against plain counts.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from clickflow.llm.collocations import collocations


def _expected(rows, support, most):
    words_of, counts = Counter(), {}
    for language, text in rows:
        folded = "".join(c.lower() if c < "\x80" else c for c in text or "")
        held = counts.setdefault(language or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[language or "und"] += len(words)
            held.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for language, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = Counter()
        for p, a in candidates.items():
            for inner in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                covered[inner] = max(covered[inner], a)
        rows = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(language, i, p.decode(), -a, l, r, words_of[language], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


def _rows(seed):
    random = np.random.default_rng(seed)
    words = ["a", "B", "the", "é", "É", "字", "x" * 700, "new", "York", "city", "😀", "#"]
    ends = [" "] * 12 + ["\t", ". ", ",", "\n", "!\r\n", " ", " "]
    chance = np.arange(len(words), 0, -1.0) ** 2
    rows = [(None, None), ("en", ""), ("en", " \n"), (None, "new York city " * 40), ("und", "new york")]
    for i in range(300):
        text = "".join(random.choice(words, p=chance / chance.sum()) + random.choice(ends) for _ in range(random.integers(1, 60)))
        rows.append((["en", "de", None][i % 3 if i % 2 else 0], text + "in New York city " * (i % 4)))
    return rows + rows[-20:]


@pytest.mark.parametrize("seed, shard_words, most", [(1, 500, 2000), (2, 50, 25), (3, 10**6, 40)])
def test_collocations_match_plain_counts(spark, seed, shard_words, most):
    rows = _rows(seed)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, word string").repartition(5)
    got = collocations(docs, support=12, most=most, shard_words=shard_words).collect()
    want = _expected(rows, 12, most)
    assert sorted(tuple(r) for r in got) == want and len(want) > 50
    assert collocations(docs.limit(0)).count() == 0
