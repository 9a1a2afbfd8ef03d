"""Toxicity scores from a subsequence string kernel.

Words are compared by the subsequences of letters they share, gaps allowed at a discount, so an
insult keeps most of its likeness to itself when letters, marks or spaces are put in between. Landmark
words from the labelled texts span the kernel's space (Nyström approximation): each
text is described by how closely its words come to every landmark, and a linear support vector
machine on that description tells toxic texts from others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, saved
from tessera.llm.hashing import Words, hashed_words

HELD_OUT_EVERY = 5
# Labelled texts of each class that the model is fitted to, at most.
SAMPLE = 5000
# A landmark stands in toxic texts this many times as often as in others, and in so many of them
# that among all words of the sample fewer than this number would do so by chance.
MIN_RATIO = 8.0
BY_CHANCE = 0.05

SUBSEQUENCE = 3
GAP_DISCOUNT = 0.8
# The kernel is raised to this power, which keeps chance likeness small.
POWER = 3
# A word that shares less than this part of a landmark's own weight counts as unlike it.
MIN_LIKENESS = 0.6
# Landmarks are less alike than this, so that forms of one word do not each become one.
UNLIKE = 0.5**POWER
# Longer words are compared in parts that overlap by half.
LONGEST = 24
SUBSEQUENCES_AT_ONCE = 1 << 18
_REMEMBERED = 1_000_000


@lru_cache(maxsize=LONGEST + 1)
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter positions of all subsequences of a word of ``length`` letters, and their weights: less for wider ones."""
    places = np.array(list(combinations(range(length), SUBSEQUENCE)), dtype=np.int64).reshape(-1, SUBSEQUENCE)
    return places.T, (GAP_DISCOUNT ** (places[:, -1] - places[:, 0] + 1)).astype(np.float32)


def _in_blocks(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length, a bounded number of subsequences at once: their numbers and a matrix of code points."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths[lengths >= SUBSEQUENCE]).tolist():
        chosen = np.flatnonzero(lengths == length)
        step = SUBSEQUENCES_AT_ONCE // max(len(_subsequences(length)[1]), 64)
        for start in range(0, len(chosen), step):
            some = chosen[start : start + step]
            joined = "".join([words[i] for i in some.tolist()])
            yield some, np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).reshape(len(some), length).astype(np.int64)


def _by_subsequence(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of equal length, each distinct subsequence with its word's number and its whole weight there."""
    places, weights = _subsequences(letters.shape[1])
    keys = letters[:, places[0]]
    for place in places[1:]:
        keys = keys << 21 | letters[:, place]
    order = np.argsort(keys, axis=1)
    keys, weights = np.take_along_axis(keys, order, axis=1), weights[order]
    first = np.ones(keys.shape, dtype=bool)
    first[:, 1:] = keys[:, 1:] != keys[:, :-1]
    starts = np.flatnonzero(first)
    return starts // keys.shape[1], keys.ravel()[starts], np.add.reduceat(weights.ravel(), starts)


class Landmarks:
    """Landmark words by the subsequences they hold, for comparing many words with them at once."""

    def __init__(self, words: list[str]):
        self.words = words
        owners, keys, weights = [], [], []
        for some, letters in _in_blocks(words):
            owner, key, weight = _by_subsequence(letters)
            owners.append(some[owner])
            keys.append(key)
            weights.append(weight)
        none = np.zeros(0, dtype=np.int64)
        owner, weight = np.concatenate([none, *owners]), np.concatenate([np.zeros(0, dtype=np.float32), *weights])
        known, place = np.unique(np.concatenate([none, *keys]), return_inverse=True)
        self.own = np.bincount(owner, weight**2, minlength=len(words)).astype(np.float32)
        # Subsequence i, counted from 1, has the entries from bounds[i] up to bounds[i + 1].
        order = np.argsort(place, kind="stable")
        self.owners, self.weights = owner[order], weight[order]
        self.bounds = np.searchsorted(place[order], np.arange(-1, len(known) + 1))
        # A subsequence is looked up by the numbers of its letters among those that landmarks have.
        split = [known >> 21 * (SUBSEQUENCE - 1 - i) & (1 << 21) - 1 for i in range(SUBSEQUENCE)]
        self.alphabet = np.unique(np.concatenate(split))
        self.rows = np.zeros((len(self.alphabet) + 1) ** SUBSEQUENCE, dtype=np.int32)
        self.rows[self._numbered([self._letters(part) for part in split])] = np.arange(1, len(known) + 1)

    def _letters(self, letters: np.ndarray) -> np.ndarray:
        """Numbers of code points, from 1; 0 for those in no landmark."""
        if not len(self.alphabet):
            return np.zeros_like(letters)
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at + 1, 0)

    def _numbered(self, letters: list[np.ndarray]) -> np.ndarray:
        number = letters[0]
        for other in letters[1:]:
            number = number * (len(self.alphabet) + 1) + other
        return number

    def likeness(self, words: list[str]) -> np.ndarray:
        """Kernel between every word and every landmark, between 0 and 1."""
        result = np.zeros((len(words), len(self.words)), dtype=np.float32)
        for some, letters in _in_blocks(words):
            places, weights = _subsequences(letters.shape[1])
            numbers = self._letters(letters)
            rows = self.rows[self._numbered([numbers[:, place] for place in places])]
            word, at = np.nonzero(rows)
            if not len(word):
                continue
            # Each subsequence found counts for all landmarks that have it.
            found = rows[word, at]
            times = self.bounds[found + 1] - self.bounds[found]
            entry = np.repeat(self.bounds[found + 1] - np.cumsum(times), times) + np.arange(times.sum())
            pair = np.repeat(word * len(self.words), times) + self.owners[entry]
            shared = np.bincount(pair, np.repeat(weights[at], times) * self.weights[entry], minlength=len(some) * len(self.words))
            shared = shared.reshape(len(some), len(self.words))
            close = shared >= MIN_LIKENESS * self.own
            near = np.flatnonzero(close.any(axis=1))
            if not len(near):
                continue
            shared = np.where(close, shared, 0)[near]
            owner, _, weight = _by_subsequence(letters[near])
            own = np.bincount(owner, weight**2, minlength=len(near))
            result[some[near]] = (shared / np.sqrt(own[:, None] * self.own)) ** POWER
        return result


class TextFeatures:
    """For each text, how closely its words come to every landmark. Remembers words it has seen."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = Landmarks(landmarks)
        self._known: dict[int, int] = {}
        self._rows = [np.zeros((1, len(landmarks)), dtype=np.float32)]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        parts, owner = [], []
        for i, word in enumerate(words):
            word = word if word.isalnum() else "".join([c for c in word if c.isalnum()])
            for start in range(0, max(len(word) - LONGEST // 2, 1), LONGEST // 2):
                parts.append(word[start : start + LONGEST])
                owner.append(i)
        found = self.landmarks.likeness(parts)
        for i in np.flatnonzero(found.any(axis=1)).tolist():
            key = hashes[owner[i]]
            if self._known.get(key):
                found[i] = np.maximum(found[i], self._rows[self._known[key]][0])
            self._known[key] = len(self._rows)
            self._rows.append(found[i : i + 1])
        for key in hashes:
            self._known.setdefault(key, 0)

    @staticmethod
    def _spaced_out(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First and last word of every run of at least ``SUBSEQUENCE`` words of one or two bytes in a text."""
        short = np.concatenate([[False], words.stops - words.starts <= 2, [False]])
        begins, ends = short[1:-1] & ~short[:-2], short[1:-1] & ~short[2:]
        new_text = np.flatnonzero(np.diff(words.rows)) + 1
        begins[new_text] = short[1:-1][new_text]
        ends[new_text - 1] = short[1:-1][new_text - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        long = last - first + 1 >= SUBSEQUENCE
        return first[long], last[long]

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Feature rows of neighbouring texts."""
        for words in hashed_words(texts, lower=True):
            if len(self._known) > _REMEMBERED:
                self._known, self._rows = {}, self._rows[:1]
            data = words.data.tobytes()
            first, last = self._spaced_out(words)
            # Letters set apart by spaces are also read as one word.
            joined = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.stops[last].tolist())]
            unique, spots, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            keys = [*unique.tolist(), *map(hash, joined)]
            starts, stops = words.starts[spots].tolist(), words.stops[spots].tolist()
            new = {key: i for i, key in enumerate(keys) if key not in self._known}
            if new:
                found = [data[starts[i] : stops[i]] if i < len(starts) else joined[i - len(starts)] for i in new.values()]
                self._learn(list(new), [word.decode().lower() for word in found])
            place = np.array([self._known[key] for key in keys], dtype=np.int64)
            place = np.concatenate([place[inverse], place[len(unique) :]]) if keys else place
            rows = np.concatenate([words.rows, words.rows[first]])
            telling = np.flatnonzero(place)
            telling = telling[np.argsort(rows[telling], kind="stable")]
            result = np.zeros((len(words.bounds) - 1, len(self.landmarks.words)), dtype=np.float32)
            if len(telling):
                used, at = np.unique(place[telling], return_inverse=True)
                starts = np.flatnonzero(np.diff(rows[telling], prepend=-1))
                values = np.concatenate([self._rows[i] for i in used.tolist()])[at]
                result[rows[telling][starts]] = np.maximum.reduceat(values, starts, axis=0)
            yield result


def choose_landmarks(sample: DataFrame) -> list[str]:
    """Words of ``sample`` (text, toxic) that stand in toxic texts far more often than chance explains.

    Of words that are much alike only the most frequent is chosen. A word counts once in a text, and texts where it stands between the same neighbours count
    once, since copies of a passage say no more than the passage.
    """
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}\s]", "")
    words = F.split(plain, r"\s+")
    texts = sample.select("toxic", F.xxhash64("text").alias("id"), words.alias("words")).distinct()
    around = F.transform("words", lambda word, i: F.struct(word.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("between")))
    words = texts.select("toxic", "id", F.inline(around)).where(F.length("word").between(SUBSEQUENCE, LONGEST))
    words = words.groupBy("toxic", "id", "word").agg(F.min("between").alias("between")).select("toxic", "word", "between").distinct()
    counts = saved(words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")))
    toxic, other = (max(n or 0, 1) for n in texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    # Chernoff's bound for the chance that so many of a word's texts are toxic: exp(-surprise) at most.
    n, t, o = F.col("t") + F.col("o"), F.col("t"), F.col("o")
    surprise = t * F.log(t / n * (toxic + other) / toxic) + F.when(o > 0, o * F.log(o / n * (toxic + other) / other)).otherwise(0.0)
    chosen = counts.where((t > 0) & (t / toxic >= MIN_RATIO * o / other) & (surprise >= math.log(max(counts.count(), 1) / BY_CHANCE)))
    words = [r["word"] for r in chosen.orderBy(F.desc("t"), "word").collect()]
    landmarks: list[str] = []
    while words:
        landmarks.append(words[0])
        unlike = Landmarks(words[:1]).likeness(words)[:, 0] < UNLIKE
        words = [word for word, other in zip(words[1:], unlike[1:]) if other]
    return landmarks


@dataclass
class ToxicityModel:
    """A linear support vector machine over the Nyström features, with its margin turned into a probability."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _fit(landmarks: list[str], features: np.ndarray, toxic: np.ndarray, steps: int = 2000, penalty: float = 1e-3) -> ToxicityModel:
    if not landmarks or toxic.all() or not toxic.any():
        rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(landmarks, np.zeros(len(landmarks)), float(np.log(rate / (1 - rate))))
    among = Landmarks(landmarks).likeness(landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    whiten = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    x, y = features @ whiten, np.where(toxic, 1.0, -1.0)
    weights, bias = np.zeros(x.shape[1]), 0.0
    for step in range(1, steps + 1):
        inside = y * (x @ weights + bias) < 1
        rate = 1 / (penalty * (step + 1000))
        weights -= rate * (penalty * weights - (y[inside] @ x[inside]) / len(y))
        bias += rate * y[inside].sum() / len(y)
    # Margins become probabilities by a logistic fit.
    margin, scale, shift = x @ weights + bias, 1.0, 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -30, 30)))
        curve = p * (1 - p) + 1e-6
        design = np.stack([margin, np.ones_like(margin)])
        step_by = np.linalg.solve((design * curve) @ design.T + 1e-3 * np.eye(2), design @ (toxic - p) - 1e-3 * np.array([scale, shift]))
        scale, shift = scale + 0.5 * step_by[0], shift + 0.5 * step_by[1]
    return ToxicityModel(landmarks, whiten @ weights * scale, float(bias * scale + shift))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``SAMPLE`` texts of each class: doc_id, text and toxic.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Rows are chosen by hash, before
    any text is moved. Copies of a row count once; rows without a label of 0 or 1 do not count.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select("doc_id", key.alias("_key")).join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").distinct()
    chosen = [rows.where(F.col("toxic") == k).orderBy("_key", "doc_id").limit(SAMPLE) for k in (0, 1)]
    chosen = saved(chosen[0].unionByName(chosen[1]))
    found = docs.select("doc_id", "text", key.alias("_key")).join(F.broadcast(chosen), ["doc_id", "_key"])
    return found.dropDuplicates(["doc_id", "_key", "toxic"]).select("doc_id", "text", "toxic")


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit the model to all of ``labelled`` (text, toxic), a sample that one machine can hold."""
    sample = saved(labelled.where("toxic in (0, 1)").select("text", "toxic").repartition(16, F.xxhash64("text")))
    landmarks = choose_landmarks(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(landmarks)
        for batch in batches:
            rows = np.concatenate([np.zeros((0, len(landmarks))), *features.of(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))], ["toxic", "features"])

    table = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(describe, "toxic int, features array<double>").toArrow()
    features = np.array(table.column("features").to_pylist(), dtype=np.float64).reshape(table.num_rows, len(landmarks))
    return _fit(landmarks, features, table.column("toxic").to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null texts are scored as empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures(model.landmarks)
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(model.score(rows) for rows in features.of(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id bigint, score double")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learnt from four fifths of the labels, chosen by a checksum of doc_id."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_EVERY == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = train(labelled_sample(docs.where(~held_out), labels))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
