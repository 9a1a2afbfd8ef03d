"""Periodic runs against a search through every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tessera.llm import periodic_runs
from tessera.llm.hashing import hashed_words


def _runs(words, min_repeats=4, min_length=6):
    """Every maximal stretch for every period, each with its smallest period."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(min_length, min_repeats * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _texts(seed=5):
    rng = random.Random(seed)
    texts = []
    for size in (0, 1, 5, 6, 7, 24, 60, 200, 900):
        for letters in ("a", "ab", "abcde", "abcdefghijklmnopqrstuvwxyz"):
            words = rng.choices(letters, k=size)
            # Some texts get stretches that repeat, also one inside another.
            for _ in range(size // 30):
                at, period = rng.randrange(size), rng.randint(1, 9)
                block = words[at : at + period] * rng.randint(3, 12)
                words[at : at + len(block)] = block
            texts.append(" ".join(words))
    return [*texts, None, " \t\n", ("x y\n" * 40 + "z ") * 9, "w " * 3000, "a b c " * 2 + "a b c"]


def test_runs_match_brute_force_over_every_period():
    texts = _texts()
    got = []
    for words in hashed_words(pa.array(texts)):
        runs = periodic_runs.find_runs(words)
        got += zip(runs["row"] + words.first_row, runs["start"], runs["length"], runs["period"])
    expected = [(i, *run) for i, t in enumerate(texts) for run in _runs((t or "").split())]
    assert len(expected) > 50
    assert [tuple(map(int, g)) for g in got] == expected


def test_common_stretches_match_symbol_by_symbol_comparison():
    rng = np.random.default_rng(2)
    names = np.concatenate([[0], 2 + rng.integers(0, 2, 400), 2 + np.tile([0, 0, 1], 100), [1]])
    grammar = periodic_runs.Grammar(names, 4, 2)
    a, b = rng.integers(1, len(names) - 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    for step in (1, -1):
        expected = []
        for i, j in zip(a, b):
            n = 0
            while names[i + n * step] == names[j + n * step]:
                n += 1
            expected.append(n)
        assert grammar.common(a, b, forward=step > 0).tolist() == expected


def test_digests_and_collapsed_texts(corpus):
    texts = _texts(8)
    got = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(corpus(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(got[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest(),
        )


def test_repeated_rows_and_empty_table(corpus):
    docs = corpus(["a b " * 8, "a b " * 8, None], [7, 7, None])
    got = periodic_runs.periodic_runs(docs)
    assert sorted(((r.doc_id or 0), len(r.runs), bytes(r.collapsed)) for r in got.collect()) == [(0, 0, b""), (7, 1, b"a b"), (7, 1, b"a b")]
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
