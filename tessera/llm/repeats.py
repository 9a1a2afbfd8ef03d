"""Removing passages that repeat word for word, found by fixed-block anchors.

A passage of ``PASSAGE`` words always holds one whole block of ``BLOCK`` words from the grid of
non-overlapping blocks of its document. The index therefore holds only the grid's blocks; every
rolling window of that length probes it. Around each hit the passage is extended, and the
extended passages are compared in full across the corpus, so what is removed are exactly the
words of maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bits import BitTable, build_tables
from tessera.llm.common import documents
from tessera.llm.hashing import Words, hashed_words

PASSAGE = 35
# The longest block that any passage is sure to contain in whole.
BLOCK = (PASSAGE + 1) // 2
# The index is a bit table of this size. As it fills up more windows are compared in full; the result stays the same.
INDEX_LOG2_BITS = 28
INDEX_PROBES = 2
# Texts whose passages are in memory at once.
ROWS_AT_ONCE = 1000


def _on_grid(words: Words, starts: np.ndarray) -> np.ndarray:
    return (starts - words.bounds[:-1][words.rows[starts]]) % BLOCK == 0


def _grid_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for words in hashed_words(batch.column("text")):
            starts, hashes = words.windows(BLOCK)
            found.append(hashes[_on_grid(words, starts)])
        hashes, n = np.unique(np.concatenate(found or [np.zeros(0, dtype=np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])


def _extended(texts: pa.Array, index: dict[str, BitTable]) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Starts and hashes of all passages around a hit of the index."""
    for words in hashed_words(texts):
        starts, hashes = words.windows(BLOCK)
        grid = _on_grid(words, starts)
        # A window on the grid always finds itself, so there only a second block counts.
        hit = np.zeros(len(starts), dtype=bool)
        hit[grid] = index["twice"].holds(hashes[grid])
        hit[~grid] = index["any"].holds(hashes[~grid])
        hits = np.zeros(len(words.hashes) + PASSAGE, dtype=np.int32)
        hits[starts[hit] + 1] = 1
        hits = np.cumsum(hits)
        starts, hashes = words.windows(PASSAGE)
        near = hits[starts + PASSAGE - BLOCK + 1] > hits[starts]
        yield words, starts[near], hashes[near]


def repeated_passages(docs: DataFrame, use: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``use`` makes of the rows of ``docs`` (_id, text) with ``_starts``: where repeated passages start in the text.

    A passage counts as repeated if it starts anywhere else, in the same text too.
    """
    blocks = docs.select("text").mapInArrow(_grid_blocks, "hash bigint, n bigint")
    index = build_tables(
        blocks, INDEX_LOG2_BITS, INDEX_PROBES, {"any": lambda h, n: h, "twice": lambda h, n: h[n > 1]}
    )
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, starts, hashes in _extended(batch.column("text"), shared.value):
                hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
                ids = batch.column("_id").take(pa.array(words.rows[starts[first]] + words.first_row))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n), ids], ["hash", "n", "_id"])

    def with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, ROWS_AT_ONCE) for b in batches for start in range(0, len(b), ROWS_AT_ONCE)):
            once = pc.list_flatten(batch.column("_once"))
            places, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
            for words, starts, hashes in _extended(batch.column("text"), shared.value):
                # Looked up in a hash table; numpy would sort all of them for each portion.
                starts = starts[~pc.is_in(pa.array(hashes.view(np.int64)), value_set=once).to_numpy(zero_copy_only=False)]
                rows = words.rows[starts]
                places.append(starts - words.bounds[:-1][rows])
                counts.append(np.bincount(rows, minlength=len(words.bounds) - 1))
            limits = np.cumsum(np.concatenate(counts))
            yield batch.append_column("_starts", pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.concatenate(places))))

    # Most passages around a hit do repeat, so only those that do not are sent back to their texts.
    passages = docs.select("_id", "text").mapInArrow(locate, "hash bigint, n bigint, _id bigint")
    counted = passages.groupBy("hash").agg(F.sum("n").alias("n"), F.min("_id").alias("_id"))
    once = counted.where("n = 1").groupBy("_id").agg(F.collect_list("hash").alias("_once"))
    return docs.join(once, "_id", "left").mapInArrow(lambda batches: use(with_starts(batches)), schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) without the words of repeated passages.

    Returns doc_id, n_words, n_removed and ``kept``, the remaining words joined by single
    spaces. Every occurrence of a repeated passage goes, the first too. Null texts count as empty;
    repeated rows are repeats of each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("_id"))
    return repeated_passages(keyed, _kept, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        starts = batch.column("_starts")
        for i, text in enumerate(batch.column("text")):
            # Splitting bytes takes exactly the space and 0x09 to 0x0D as white space.
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            places = starts[i].values.to_numpy()
            if len(places):
                change = np.zeros(len(words) + 1, dtype=np.int64)
                change[places] += 1
                change[places + PASSAGE] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeated passages take away and a digest of what stays."""
    kept = without_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
