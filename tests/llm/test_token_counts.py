"""Prefix counts against encoding every prefix anew with the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
# Made-up texts with what splits oddly: contractions, gaps, rare signs, special tokens written out.
TEXTS = [
    "We're sure they'll say it's  fine,\n\n  don't you'd've 'rest' 'l 'v",
    "Größe naïve señor   Ελλάδα Привет 世界 한국어   x² ½ ᮀ \x1c \x85 end ",
    "price: $1,000.50!!! ???   \t\t_under_score__ a1b2 ",
    "<|endoftext|>one<|endoftext|> two  <|endoftext|><|endoftext|>  x<|endofte",
    "antidisestablishmentarianism supercalifragilistic xqzjvkw AAAAAAaaaa----------======",
    "😀👍🏽 é zero​width ﻿", "", None, " ", "  ", "\n",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(PATH)


def _random_texts():
    rng = random.Random(6)
    signs = "etaoin srhldcumfpgwybvk'.,  \n\n19-é<|>"
    return ["".join(rng.choices(signs, k=rng.randint(1, 120))) for _ in range(60)]


def test_every_prefix_has_the_count_of_its_own_encoding(tokenizer, counter):
    texts = [t or "" for t in TEXTS] + _random_texts()
    for text, counts in zip(texts, counter.counts(texts), strict=True):
        expected = [len(tokenizer.encode(text[: i + 1], add_special_tokens=False)) for i in range(len(text))]
        assert counts.tolist() == expected, text


def test_familiar_characters_split_as_the_tokenizer_splits_them(tokenizer):
    signs = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    familiar = [c for c in signs if not token_counts._UNFAMILIAR.search(c)]
    assert len(familiar) > 30_000
    for lead in "a1!":
        text = "".join(f"{lead}{c}\n" for c in familiar)
        expected = [end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert [m.end() for m in token_counts._PIECE.finditer(text)] == expected


def test_budgets_and_stored_counts(corpus, tokenizer):
    texts = [*TEXTS, "word " * 900, "x" * 9000, "word " * 900]
    docs = corpus(texts)
    stored = {r.doc_id: r.counts for r in token_counts.prefix_counts(docs, PATH).collect()}
    for row in token_counts.token_budget(docs, PATH, 12).collect():
        text = texts[row.doc_id] or ""
        counts = [0, *stored[row.doc_id]]
        assert len(counts) == len(text) + 1
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        assert row.n_chars_within == max(np.flatnonzero(np.array(counts) <= 12))
    assert token_counts.token_budget(docs.limit(0), PATH).count() == 0
