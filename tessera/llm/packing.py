"""Packing tokenised documents into sequences of fixed length by bulk-synchronous best fit.

Documents longer than a sequence are cut into pieces. Pieces and the gaps left in open
sequences are kept in order of length, and each step matches all remaining pieces at once:
every length looks up the smallest gap that holds it, longer pieces go first where several
want the same gap, the gaps shrink, and the next step begins. Pieces of equal length are
interchangeable, so the steps run on the number of pieces of each length, a table no longer
than a sequence; every single piece then finds its place from its rank among its equals.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, saved
from tessera.llm.hashing import hashed_words

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_LENGTH = 4096
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Marks the ends of words while many are encoded in one call; it never crosses white space.
_MARK, _MARK_ID = "<|startoftext|>", 49406
_WORDS_PER_CALL = 512
# Distinct words whose ids a task remembers.
_REMEMBERED = 1_500_000
# Counts of pieces per task and length that are sent to every task (16 bytes each); more are joined.
MAX_SENT_COUNTS = 2_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str, modified: int) -> Tokenizer:
    """The tokenizer of a file as it was ``modified``, kept for later tasks: loading it for each one takes ever more memory."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(vocabulary)


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    The vocabulary's tokens never span white space, so a text's ids are its words' ids in turn.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = _tokenizer(vocabulary, os.stat(vocabulary).st_mtime_ns)
        self._forget()

    def _forget(self) -> None:
        self._place: dict[int, int] = {}
        self._ids = [np.zeros(0, dtype=np.uint32)]
        self._sizes: list[np.ndarray] = []

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        """One array of ids for each word."""
        plain = [w for w in words if _MARK not in w]
        calls = [_MARK.join(plain[i : i + _WORDS_PER_CALL]) for i in range(0, len(plain), _WORDS_PER_CALL)]
        found: list[np.ndarray] = []
        for call in calls:
            # One at a time: what the tokenizer returns is many times larger than the ids.
            ids = np.array(self._tokenizer.encode_batch_fast([call], add_special_tokens=False)[0].ids, dtype=np.uint32)
            marks = np.flatnonzero(ids == _MARK_ID).tolist()
            found += [ids[a + 1 : b] for a, b in zip([-1, *marks], [*marks, len(ids)])]
        if len(plain) == len(words):
            return found
        rest = iter(found)
        alone = self._tokenizer.encode
        return [
            np.array(alone(w, add_special_tokens=False).ids, dtype=np.uint32) if _MARK in w else next(rest) for w in words
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, closed by the end id."""
        # The vocabulary splits a closing comma or stop from its word too, so all that end a word share an entry.
        for words in hashed_words(texts, lower=True, stops=True):
            unique, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self._place) > _REMEMBERED:
                self._forget()
            keys = unique.tolist()
            new = [i for i, key in enumerate(keys) if key not in self._place]
            if new:
                spots = first[new]
                data = words.data.tobytes()
                strings = [data[a:b].decode() for a, b in zip(words.starts[spots].tolist(), words.stops[spots].tolist())]
                encoded = self._encode(strings)
                self._place.update(zip((keys[i] for i in new), range(len(self._place), len(self._place) + len(new))))
                self._ids.append(np.concatenate(encoded))
                self._sizes.append(np.array([len(e) for e in encoded], dtype=np.int64))
                self._ids, self._sizes = [np.concatenate(self._ids)], [np.concatenate(self._sizes)]
                self._starts = np.cumsum(self._sizes[0]) - self._sizes[0]
            if keys:
                place = np.array([self._place[key] for key in keys], dtype=np.int64)[inverse]
                sizes = self._sizes[0][place]
                ends = np.cumsum(sizes)
                ids = self._ids[0][np.repeat(self._starts[place] - ends + sizes, sizes) + np.arange(ends[-1])]
                ends = np.concatenate([[0], ends])
            else:
                ids, ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)
            limits = ends[words.bounds]
            for a, b in zip(limits[:-1], limits[1:]):
                yield np.append(ids[a:b], np.uint32(END_ID))


def pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Cut every row of ``docs`` (doc_id, text) into pieces of at most ``length`` tokens.

    Null and blank texts give one piece that holds only the end id. With ``with_ids`` the token
    ids come along as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length].astype("<u4").tobytes()
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part), part if with_ids else None))
                if len(rows) >= 1000:
                    yield as_batch(rows)
                    rows = []
            yield as_batch(rows)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * len(names)
        width = len(names) if with_ids else len(names) - 1
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:width], types)], names[:width])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + (", ids binary" if with_ids else ""))


def best_fit(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Place ``counts[size]`` pieces of each size into sequences of ``length`` tokens.

    Returns rows (size, first rank, number, first sequence, offset): the pieces of that size
    with these ranks lie at ``offset`` in as many consecutive sequences. The number of rows
    depends on the sizes, not on the number of pieces.
    """
    waiting = np.zeros(length + 1, dtype=np.int64)
    for size, n in counts.items():
        waiting[size] = n
    ranks = np.zeros(length + 1, dtype=np.int64)
    # Open sequences by the size of their gap, as runs (first sequence, number).
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]
    is_open = np.zeros(length + 1, dtype=bool)
    places: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def place(size: int, gap: int, first: int, number: int) -> None:
        places.append((size, int(ranks[size]), number, first, length - gap))
        ranks[size] += number
        waiting[size] -= number
        if gap > size:
            gaps[gap - size].append((first, number))
            is_open[gap - size] = True

    while waiting.any():
        open_gaps = np.flatnonzero(is_open)
        sizes = np.flatnonzero(waiting)[::-1]
        at = np.searchsorted(open_gaps, sizes)
        fitting = at < len(open_gaps)
        if not fitting.any():
            # The longest pieces open sequences; those beyond half a sequence cannot share one.
            for size in sizes:
                if size == sizes[0] or 2 * size > length:
                    number = int(waiting[size])
                    if 2 * size <= length:
                        number = -(-number // (length // int(size)))
                    place(int(size), length, opened, number)
                    opened += number
            continue
        # All sizes choose from the gaps as they stood; what this step leaves opens in the next.
        chosen = [(int(s), int(open_gaps[a])) for s, a in zip(sizes[fitting], at[fitting])]
        supply = {gap: gaps[gap] for _, gap in chosen}
        for gap in supply:
            gaps[gap] = []
            is_open[gap] = False
        for size, gap in chosen:
            runs = supply[gap]
            while waiting[size] and runs:
                first, number = runs.pop()
                used = min(number, int(waiting[size]))
                if used < number:
                    runs.append((first + used, number - used))
                place(size, gap, first, used)
        for gap, runs in supply.items():
            gaps[gap] += runs
            is_open[gap] = bool(gaps[gap])
    return np.array(places, dtype=np.int64).reshape(-1, 5)


def _ranked(cut: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Save the pieces ``cut`` once with ``_rank``, each one's place among those of its length; and how many each length has.

    Pieces of equal length are interchangeable, so none has to move: each task saves its own
    pieces in order of length, where their positions number them, and numbers go on from task to
    task. No Python runs here beside what makes the pieces, so a task needs one Python worker at a time.
    """
    rows = saved(cut.sortWithinPartitions("length").withColumn("_at", F.monotonically_increasing_id()))
    # The id holds the partition above bit 33 and the position in it below.
    rows = rows.withColumn("_task", F.shiftright("_at", 33))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("length", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    counts = saved(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    totals = {size: n for size, n in counts.groupBy("length").agg(F.sum("_n")).collect()}
    before = counts.select("length", "_task", (F.col("_before") - F.col("_first")).alias("_shift"))
    if counts.count() <= MAX_SENT_COUNTS:
        before = F.broadcast(before)
    return rows.join(before, ["length", "_task"]).withColumn("_rank", F.col("_at") + F.col("_shift")), totals


def pack(cut: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces ``cut`` (at least a length).

    Repeated rows are pieces of their own. An empty table gives no rows.
    """
    ranked, counts = _ranked(cut)
    plan = best_fit(counts, length)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = cut.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        # Ranks and sizes in one number, so that one search finds the row of each piece.
        wide = np.int64(1) << 48
        row = rows[np.searchsorted(rows[:, 0] * wide + rows[:, 1], size.to_numpy() * wide + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + rank.to_numpy() - row[:, 1], "offset": row[:, 4]})

    found = ranked.withColumn("_place", placed("length", "_rank"))
    return found.select(*cut.columns, "_place.sequence_id", "_place.offset")


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack(pieces(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
