"""Exact token counts at every prefix of a text, for a byte-level BPE vocabulary.

Whoever cuts texts to a budget asks again and again how many tokens a part of them has. Here
dynamic programming answers that for all prefixes at once. Dropping the last token of an
encoded string leaves the encoding of a shorter prefix. So the last token of a prefix is the one
vocabulary entry at its end that may follow the last token of what precedes it, and its count
is one more than there. Two tokens may follow each other if encoding both together gives them back.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# Distinct pieces and pairs of tokens that a task remembers.
_REMEMBERED = 1_000_000
# Characters handled at once; a longer text is handled alone.
_CHARS_AT_ONCE = 1 << 20

# How byte-level vocabularies split a text: a contraction, letters, digits or other signs with
# the space before them, or white space.
_PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters that this pattern may class otherwise than the tokenizer, mainly rare signs for numbers.
_UNFAMILIAR = re.compile("[^\x00-\x1b -±´-¸º»¿-৳ -⁯₠-⅏぀-㆑一-鿿가-힣]")
_GAP = re.compile("[\t-\r \x85\xa0  -     　]{2,}")


def _byte_signs() -> dict[str, int]:
    """The byte behind each sign in which byte-level vocabularies are written.

    Printable bytes stand for themselves, the others for the signs from 256 on in turn.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounter:
    """Counts the tokens of all prefixes of texts and remembers those of the pieces that texts are split into."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._split = Tokenizer.from_file(vocabulary).pre_tokenizer.pre_tokenize_str
        with open(vocabulary, encoding="utf-8") as file:
            described = json.load(file)
        signs = _byte_signs()
        tokens = {token: bytes(signs[c] for c in token) for token in described["model"]["vocab"] if all(c in signs for c in token)}
        self._tokens = set(tokens.values())
        self._endings = {token[i:] for token in self._tokens for i in range(len(token))}
        merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self._ranks = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        special = [re.escape(t["content"]) for t in described["added_tokens"]]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        # What a token may follow, and each known piece's counts as 32-bit numbers.
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, bytes] = {}

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether encoding both together gives them back; nothing goes before a first token."""
        parts = [bytes([b]) for b in before + token]
        none = len(self._ranks)
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, none) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if before and len(parts[0]) > len(before):
                return False
        return parts == ([before, token] if before else [token])

    def _learn(self, pieces: set[str]) -> None:
        """Count the prefixes of ``pieces``, in order, so that a beginning they share is counted once."""
        tokens, endings, follows = self._tokens, self._endings, self._follows
        last, counts, previous = [b""], [0], b""
        for data, piece in sorted((p.encode(), p) for p in pieces):
            shared = 0
            for x, y in zip(previous, data):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(data) + 1):
                for start in range(end - 1, -1, -1):
                    token = data[start:end]
                    if token in tokens:
                        pair = (last[start], token)
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self._may_follow(*pair)
                        if fits:
                            last.append(token)
                            counts.append(counts[start] + 1)
                            break
                    elif token not in endings:
                        raise ValueError(f"The vocabulary cannot encode {data!r}.")
            previous = data
            found = array("i", counts[1:])
            if len(data) > len(piece):
                # Only whole characters count: those whose next byte begins another one.
                found = array("i", [n for n, after in zip(found, data[1:] + b" ") if after & 0xC0 != 0x80])
            if piece in ("'re", "'ve", "'ll"):
                # Half a contraction is a sign and a letter.
                found[1] = 2
            self._known[piece] = found.tobytes()

    def _pieces(self, text: str) -> list[str]:
        if _UNFAMILIAR.search(text):
            return [text[a:b] for _, (a, b) in self._split(text)]
        return _PIECE.findall(text)

    def _joined(self, text: str, pieces: list[str]) -> np.ndarray:
        """The counts of all prefixes of ``text``, from those of its ``pieces``."""
        inner = np.frombuffer(b"".join([self._known[p] for p in pieces]), dtype=np.int32)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        totals = inner[np.cumsum(sizes) - 1]
        counts = inner + np.repeat(np.cumsum(totals) - totals, sizes).astype(np.int32)
        # The last space before a word belongs to the word, but a prefix that ends there does not know.
        for gap in _GAP.finditer(text):
            start, end = gap.span()
            counts[start:end] = np.frombuffer(self._known[gap.group()], dtype=np.int32) + (counts[start - 1] if start else 0)
        return counts

    def counts(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """For each text the number of tokens of ``text[:i + 1]`` for every i.

        Special tokens written out in a text are one token each once they are complete.
        """
        texts = iter(texts)
        while True:
            some, size = [], 0
            for text in texts:
                # Each special token ends a part, which holds it up to its last character.
                ends = [m.span() for m in self._special.finditer(text)]
                parts = [text[a : b - 1] for a, b in zip([0, *(e for _, e in ends)], [*(e for _, e in ends), len(text) + 1])]
                some.append((ends, [(part, self._pieces(part)) for part in parts]))
                size += len(text)
                if size > _CHARS_AT_ONCE:
                    break
            if not some:
                return
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            if len(self._follows) > _REMEMBERED:
                self._follows.clear()
            wanted = {p for _, parts in some for part, pieces in parts for p in (*pieces, *_GAP.findall(part))}
            self._learn(wanted.difference(self._known))
            for ends, parts in some:
                before, start, found = 0, 0, []
                for (special, end), (part, pieces) in zip(ends, parts):
                    found.append(self._joined(part, pieces) + before)
                    before = (int(found[-1][special - start - 1]) if special > start else before) + 1
                    found.append(np.array([before], dtype=np.int32))
                    start = end
                yield np.concatenate([*found, self._joined(*parts[-1]) + before]).astype(np.int32)


def prefix_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The token counts of all prefixes of every row of ``docs`` (doc_id, text).

    Returns doc_id and ``counts``, whose i-th number is the count of the first i characters.
    Null and empty texts have no prefixes, repeated rows are counted each time, and further
    columns are ignored. ``vocabulary`` is the file of a byte-level BPE tokenizer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)

        def as_batch(ids: list, counts: list[np.ndarray]) -> pa.RecordBatch:
            limits = np.cumsum([0, *map(len, counts)])
            values = pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *counts]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), values)], ["doc_id", "counts"]
            )

        for batch in batches:
            ids, counts, waiting = [], [], 0
            texts = (text.as_py() or "" for text in batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id"), counter.counts(texts)):
                ids.append(doc_id.as_py())
                counts.append(found)
                waiting += len(counts[-1])
                if waiting > _CHARS_AT_ONCE:
                    yield as_batch(ids, counts)
                    ids, counts, waiting = [], [], 0
            yield as_batch(ids, counts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id bigint, counts array<int>")


def token_budget(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """How many tokens every row of ``docs`` (doc_id, text) has, and where to cut it to ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and ``n_chars_within``, the length of the longest prefix
    with at most ``limit`` tokens. All are 0 for null and empty texts; otherwise as ``prefix_counts``.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary)
        for batch in batches:
            totals, within = [], []
            for counts in counter.counts(text.as_py() or "" for text in batch.column("text")):
                totals.append(int(counts[-1]) if len(counts) else 0)
                # Counts can fall again where a longer token fits, so the last prefix that fits is sought.
                fits = len(counts) if totals[-1] <= limit else int(np.flatnonzero(np.append(0, counts) <= limit)[-1])
                within.append(fits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(within, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "n_chars_within"],
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    sized = docs.select(F.col("doc_id").cast("long"), "text", n_bytes)
    return sized.mapInArrow(answer, "doc_id bigint, n_bytes bigint, n_tokens bigint, n_chars_within bigint")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, whether it exceeds 512 tokens, and where it would be cut.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    found = token_budget(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "n_chars_within")
