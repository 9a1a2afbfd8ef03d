"""Finding and collapsing stretches of text that repeat periodically, by recompression.

A crawl often holds pages that say the same few words over and over. Such a stretch, a run, has
a period: words that far apart are identical. The words of many texts are recompressed together
into one run-length grammar: stretches of one symbol become one symbol, then pairs of
neighbouring symbols do, in turns, until each text is a single symbol. Equal stretches of words
get equal symbols wherever they stand, so the grammar tells how far two places go on alike in
steps that grow with the logarithm of the text.

A run of period q that repeats often enough always crosses a grid of places a few q apart, so
only those places are tried for each q, and all grids together hold n log n places for n words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import Words, hashed_words

# A run holds its period at least this often, and at least this many words.
MIN_REPEATS = 4
MIN_LENGTH = 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass
class _Level:
    """The symbols at one height of the grammar.

    ``ahead`` and ``behind`` count the equal symbols from each one to the end and from the start
    of its stretch. ``parent`` is each symbol's place one level up, ``first`` and ``last`` the
    ends of the symbols that stand for several; the top level has no parents.
    """

    names: np.ndarray
    ahead: np.ndarray | None = None
    behind: np.ndarray | None = None
    parent: np.ndarray | None = None
    first: np.ndarray | None = None
    last: np.ndarray | None = None


class Grammar:
    """A run-length grammar over ``names`` (numbers below ``n_names``).

    Numbers below ``n_barriers`` mark the ends of texts; each occurs once and joins no other symbol.
    """

    def __init__(self, names: np.ndarray, n_names: int, n_barriers: int):
        self._levels: list[_Level] = []
        salt = 0
        while True:
            names, n_names = self._join_stretches(names, n_names)
            joinable = (names[:-1] >= n_barriers) & (names[1:] >= n_barriers)
            if not joinable.any():
                break
            salt += 1
            names, n_names = self._join_pairs(names, n_names, joinable, salt)
        self._levels.append(_Level(names))

    def _close_level(self, level: _Level, starts: np.ndarray) -> None:
        """``starts`` tells which symbols of ``level`` begin a symbol of the next one."""
        level.parent = (np.cumsum(starts) - 1).astype(np.int32)
        level.first = starts
        level.last = np.append(starts[1:], True)
        self._levels.append(level)

    def _join_stretches(self, names: np.ndarray, n_names: int) -> tuple[np.ndarray, int]:
        starts = np.append(True, names[1:] != names[:-1])
        if starts.all():
            return names, n_names
        places = np.flatnonzero(starts)
        sizes = np.diff(np.append(places, len(names)))
        offset = np.arange(len(names)) - np.repeat(places, sizes)
        level = _Level(names, ahead=np.repeat(sizes, sizes) - offset, behind=offset + 1)
        joined = names[places]
        several = sizes > 1
        codes, found = pd.factorize(joined[several] * (sizes.max() + 1) + sizes[several])
        joined[several] = n_names + codes
        self._close_level(level, starts)
        return joined, n_names + len(found)

    def _join_pairs(self, names: np.ndarray, n_names: int, joinable: np.ndarray, salt: int) -> tuple[np.ndarray, int]:
        # Every name is a left or a right one by chance, so equal pairs join everywhere or nowhere.
        side = (names.astype(np.uint64) + np.uint64(salt << 32)) * np.uint64(0x9E3779B97F4A7C15)
        side = ((side ^ (side >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63) == 1
        forth = joinable & ~side[:-1] & side[1:]
        back = joinable & side[:-1] & ~side[1:]
        pairs = np.flatnonzero(forth if forth.sum() >= back.sum() else back)
        codes, found = pd.factorize(names[pairs] * n_names + names[pairs + 1])
        starts = np.ones(len(names), dtype=bool)
        starts[pairs + 1] = False
        joined = names.copy()
        joined[pairs] = n_names + codes
        self._close_level(_Level(names), starts)
        return joined[starts], n_names + len(found)

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from places ``a`` and ``b`` on agree, going ``forward`` or backward.

        A barrier has to lie behind the last and before the first text.
        """
        step = 1 if forward else -1
        start, query = a, np.arange(len(a))
        stuck = []
        # Upwards: pass single symbols until both places begin symbols of the next level.
        for level in self._levels:
            moved = []
            while len(query):
                same = level.names[a] == level.names[b]
                if not same.all():
                    stuck.append((level, query[~same], a[~same], b[~same]))
                    query, a, b = query[same], a[same], b[same]
                if level.parent is not None:
                    edge = level.first if forward else level.last
                    up = edge[a] & edge[b]
                    moved.append((query[up], level.parent[a[up]], level.parent[b[up]]))
                    query, a, b = query[~up], a[~up], b[~up]
                a, b = self._pass(level, a, b, step)
            if moved:
                query, a, b = (np.concatenate(part) for part in zip(*moved))
            if not len(query):
                break
        # Downwards: where two symbols differ, go on among the symbols that they stand for.
        none = np.zeros(0, dtype=np.int64)
        query, a, b = none, none, none
        result = np.zeros(len(start), dtype=np.int64)
        top = max((i for i, level in enumerate(self._levels) if any(s[0] is level for s in stuck)), default=-1)
        for i in range(top, -1, -1):
            level = self._levels[i]
            done = [(s[1], s[2], s[3]) for s in stuck if s[0] is level]
            while len(query):
                same = level.names[a] == level.names[b]
                done.append((query[~same], a[~same], b[~same]))
                query = query[same]
                a, b = self._pass(level, a[same], b[same], step)
            query, a, b = (np.concatenate(part) for part in zip(*done)) if done else (none, none, none)
            if i:
                edge = np.flatnonzero(self._levels[i - 1].first if forward else self._levels[i - 1].last)
                a, b = edge[a], edge[b]
        result[query] = np.abs(a - start[query])
        return result

    @staticmethod
    def _pass(level: _Level, a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Go past equal symbols, whole stretches of one symbol at once."""
        left = level.ahead if step > 0 else level.behind
        by = step if left is None else step * np.minimum(left[a], left[b])
        return a + by, b + by


def _candidates(names: np.ndarray, sizes: np.ndarray, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the grid of each period where the same word stands one period later.

    ``sizes`` are the texts' numbers of words, the longest first; each text ends with a barrier.
    """
    ends = np.cumsum(sizes + 1) + 1
    places, periods = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    longest = int(sizes[0]) if len(sizes) else 0
    rising = -sizes
    for q in range(1, longest // min_repeats + 1):
        # Shorter texts have no room for this period.
        end = ends[np.searchsorted(rising, -q * min_repeats, side="right") - 1]
        grid = q * (min_repeats - 1)
        found = np.flatnonzero(names[: end - q : grid] == names[q:end:grid])
        if len(found):
            places.append(found * grid)
            periods.append(np.full(len(found), q))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: Words, min_repeats: int = MIN_REPEATS, min_length: int = MIN_LENGTH) -> pd.DataFrame:
    """All maximal runs in the texts of ``words``: row, start, length and smallest period, in order."""
    sizes = np.diff(words.bounds)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    order, sizes = order[sizes >= max(min_length, min_repeats)], sizes[sizes >= max(min_length, min_repeats)]
    n_barriers = len(sizes) + 1
    # The long texts in turn, between barriers.
    begins = np.cumsum(sizes + 1) - sizes
    names = np.zeros(int(sizes.sum()) + n_barriers, dtype=np.int64)
    spread = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes, found = pd.factorize(words.hashes[np.repeat(words.bounds[order], sizes) + spread])
    names[np.append(0, begins + sizes)] = np.arange(n_barriers)
    names[np.repeat(begins, sizes) + spread] = n_barriers + codes
    places, periods = _candidates(names, sizes, min_repeats)
    grammar = Grammar(names, n_barriers + len(found), n_barriers) if len(places) else None
    if grammar is None:
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("row", "start", "length", "period")})
    after = grammar.common(places, places + periods, forward=True)
    before = grammar.common(places, places + periods, forward=False) - 1
    runs = pd.DataFrame({"start": places - before, "length": before + after + periods, "period": periods})
    runs = runs[runs["length"] >= np.maximum(min_length, min_repeats * runs["period"])]
    # Multiples of a run's period find the same run.
    runs = runs.sort_values(["start", "length", "period"]).drop_duplicates(["start", "length"])
    text = np.searchsorted(begins, runs["start"].to_numpy(), side="right") - 1
    runs["start"] -= begins[text]
    runs.insert(0, "row", order[text])
    return runs.sort_values(["row", "start", "period"], ignore_index=True)


def _collapsed(text: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> bytes:
    # Splitting bytes takes exactly the space and 0x09 to 0x0D as white space.
    words = text.split()
    if len(starts):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_length: int = MIN_LENGTH) -> DataFrame:
    """The periodic runs of every row of ``docs`` (doc_id, text), and its text without the repeats.

    Returns doc_id, ``runs`` by start and period, each a struct of start, length and period in
    words, and ``collapsed``: the words left when each run keeps only its first period, joined
    by single spaces. Null, empty and blank texts have no runs and collapse to nothing. Each row
    is judged alone, so repeated rows give repeated results; further columns are ignored.
    Words are told apart by 64-bit hashes.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for words in hashed_words(texts):
                found = find_runs(words, min_repeats, min_length)
                n = len(words.bounds) - 1
                limits = np.searchsorted(found["row"].to_numpy(), np.arange(n + 1))
                starts, lengths, periods = (found[c].to_numpy() for c in ("start", "length", "period"))
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (starts, lengths, periods)], ["start", "length", "period"])
                kept = [
                    _collapsed((text.as_py() or "").encode(), starts[a:b], lengths[a:b], periods[a:b])
                    for text, a, b in zip(texts.slice(words.first_row, n), limits[:-1], limits[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(words.first_row, n), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), runs), pa.array(kept, pa.binary())],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id bigint, runs {RUNS}, collapsed binary")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per row of ``found`` (as from ``periodic_runs``): its most repetitive run and digests.

    The run with the greatest length per period counts, the earliest one among equals.
    """
    best = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
