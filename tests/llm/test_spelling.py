"""Spelling variants against comparing every pair of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import spelling


def _near(a, b):
    """Whether one edit separates ``a`` and ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def _expected(texts):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def _variants(rng, word):
    k = rng.randrange(len(word) + 1)
    letter = rng.choice("abcéÉ")
    return rng.choice([word[:k] + letter + word[k:], word[:k] + word[k + 1 :], word[:k] + letter + word[k + 1 :]])


def test_variants_match_brute_force(corpus):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(4, 13))) for _ in range(50)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "aaaaab", "baaaaa", "Étude", "étude", "abcdefgh" * 30]
    for _ in range(4):
        words += [_variants(rng, w) for w in words[-150:]]
    texts = [" ".join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in rng.choices(words, [2 ** (i % 9) for i in range(len(words))], k=60)) for _ in range(150)]
    texts += ["aaaaa, aaaaaa-aaaaaaa's aaaaab1baaaaa×" * 4, None, "", "1234 --", texts[0], texts[0]]
    expected = _expected(texts)
    got = spelling.spelling_variants(corpus(texts)).collect()
    assert len(expected) > 200 and any(r[2] != r[1] for r in expected if r[1])
    assert sorted(tuple(r) for r in got) == expected


def test_without_words_there_are_no_variants(corpus):
    assert spelling.spelling_variants(corpus([None, "", "a b c"])).count() == 0
    assert spelling.spelling_variants(corpus(["x"]).where(F.lit(False))).count() == 0
