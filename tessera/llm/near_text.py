"""Near-duplicate texts: a set-similarity join on word shingles with prefix filtering.

Texts are compared as sets of five-word shingles by Jaccard similarity. In a common order with
rare shingles first, two similar sets must share one of the first few shingles of each (their
prefixes), so only texts that meet there are candidates. Set sizes, the place of the shared
shingle and a coarse count of the rest rule most candidates out before the full sets of the
others are compared, once for each pair.

Only the groups that links form are asked for, not every link, so candidates come in two steps.
First each text is compared with one text per shared shingle; that joins most copies. Then
shingles that still connect different groups give the remaining pairs. Groups of thousands of
copies therefore cost a few comparisons per text, and no link between groups is missed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bits import BitTable, build_shared_table, build_tables, packed_hashes, shortened
from tessera.llm.common import documents, saved
from tessera.llm.components import components
from tessera.llm.hashing import Words, hashed_words, mixed

SHINGLE = 5
SIMILAR_PERCENT = 80
# Shingle frequencies are counted in this many shared counters; that only affects the order.
COUNTERS_LOG2 = 22
SLICE_LOG2 = 10
# Size of the tables that say which texts and shingles are still of interest. As they fill up
# more rows are compared in full; the result stays the same.
TABLE_LOG2_BITS = 26
TABLE_PROBES = 3
# Texts whose sets are in memory at once, however many come in one batch.
ROWS_AT_ONCE = 1000
# Logarithm of the width of a class of set sizes, a little more than similar sets can differ by.
SIZE_CLASS = 1.01 * math.log(100 / SIMILAR_PERCENT)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, one without words none."""
    starts, hashes = words.windows(SHINGLE)
    counts = np.diff(words.bounds)
    limits = np.searchsorted(starts, words.bounds)
    for i, n in enumerate(counts.tolist()):
        if n >= SHINGLE:
            yield np.unique(hashes[limits[i] : limits[i + 1]])
        elif n:
            value = np.full(1, n, dtype=np.uint64)
            for word in words.hashes[words.bounds[i] : words.bounds[i + 1]]:
                value = mixed(value ^ word)
            yield value
        else:
            yield hashes[:0]


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur in all texts, as a power of two, in ``2**COUNTERS_LOG2`` counters chosen by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << COUNTERS_LOG2, dtype=np.uint32)
        for batch in batches:
            for words in hashed_words(batch.column("text"), lower=True):
                _, hashes = words.windows(SHINGLE)
                at, n = np.unique(hashes >> np.uint64(64 - COUNTERS_LOG2), return_counts=True)
                totals[at] += n.astype(np.uint32)
        rows = totals.reshape(-1, 1 << SLICE_LOG2)
        # Each slice travels in the narrowest numbers that hold its counts.
        packed = [r.astype(np.min_scalar_type(r.max())).tobytes() for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(packed, pa.binary())], ["slice", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << SLICE_LOG2, dtype=np.uint64)
        for part in table.column("n"):
            data = part.as_py()
            total += np.frombuffer(data, dtype=f"u{len(data) >> SLICE_LOG2}")
        # Frequencies are needed to a power of two only.
        powers = np.frexp(total.astype(np.float64))[1].astype(np.uint8)
        return pa.table({"slice": table.column("slice").slice(0, 1), "n": pa.array([powers.tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "slice int, n binary").groupBy("slice").applyInArrow(add, "slice int, n binary")
    powers = np.zeros((1 << (COUNTERS_LOG2 - SLICE_LOG2), 1 << SLICE_LOG2), dtype=np.uint8)
    for row in counted.collect():
        powers[row["slice"]] = np.frombuffer(row["n"], dtype=np.uint8)
    return powers.ravel()


def _size_and_signature(shingles: np.ndarray) -> tuple[int, int]:
    """Equal sets have equal signatures."""
    return len(shingles), int(np.add.reduce(mixed(shingles)).view(np.int64))


def odd_parts(shingles: np.ndarray) -> np.ndarray:
    """Deal ``shingles`` out to parts by hash and say in one bit for each part whether their number is odd.

    There are more parts than shingles, so that long texts are told apart as well as short ones.
    """
    parts = 64 << (len(shingles) // 64).bit_length()
    counts = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def least_apart(a: Column, b: Column) -> Column:
    """At least so many shingles are in only one of two sets of like size, whose ``odd_parts`` are given.

    A part that is odd in one set only holds such a shingle.
    """
    parts = F.least(F.size(a), F.size(b))

    def differing(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def as_few(odd: Column) -> Column:
        """The larger set may have twice as many parts; two of them make one of the smaller set's."""
        halves = F.zip_with(F.slice(odd, 1, parts), F.slice(odd, parts + 1, parts), differing)
        return F.when(F.size(odd) > parts, halves).otherwise(odd)

    return F.aggregate(F.zip_with(as_few(a), as_few(b), differing), F.lit(0), lambda total, bits: total + F.bit_count(bits))


def described(docs: DataFrame) -> DataFrame:
    """Set size ``n`` and ``signature`` of each row of ``docs`` (_key, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_size_and_signature(s) for words in hashed_words(batch.column("text"), lower=True) for s in shingle_sets(words)]
            sizes, signatures = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(sizes, pa.int32()), pa.array(signatures, pa.int64())], ["_key", "n", "signature"]
            )

    return docs.select("_key", "text").mapInArrow(describe, "_key struct<doc_id:bigint,text:bigint>, n int, signature bigint")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("_key").alias("_id"), "text")


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield batch.slice(start, ROWS_AT_ONCE)


def _chosen_sets(batch: pa.RecordBatch, chosen: BitTable) -> Iterator[tuple[int, np.ndarray]]:
    """The id and the set of each text with words in ``batch`` (_id, text) whose id the table holds."""
    wanted = pa.array(np.flatnonzero(chosen.holds(batch.column("_id").to_numpy().view(np.uint64))))
    ids = iter(batch.column("_id").take(wanted).to_pylist())
    for words in hashed_words(batch.column("text").take(wanted), lower=True):
        for shingles in shingle_sets(words):
            key = next(ids)
            if len(shingles):
                yield key, shingles


def _meeting_points(prefixes: list[np.ndarray], sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes under which sets of such ``sizes`` meet similar ones that share a shingle of their ``prefixes``.

    Similar sets are of the same class of size or of neighbouring ones, and the smaller of them has
    the shingle in the first part of its prefix. So all shingles count in the set's own class, and those of
    the first part also in the next. Returns both hashes of every shingle and whether it is in a first part.
    """
    lengths = np.array([len(p) for p in prefixes], dtype=np.int64)
    n = np.array(sizes, dtype=np.int64)
    shingles = np.concatenate([np.zeros(0, dtype=np.uint64), *prefixes])
    size = np.repeat((np.log(n) / SIZE_CLASS).astype(np.uint64), lengths)
    place = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    leads = (100 + SIMILAR_PERCENT) * place <= np.repeat((100 - SIMILAR_PERCENT) * n, lengths)
    return mixed(shingles + size), mixed(shingles + size + np.uint64(1)), leads


def candidates(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Texts whose prefix holds a shingle of the prefix of another text of like size, one text for each distinct set.

    ``sets`` is the result of ``described``. Returns signature, the text's ``id``, n, ``odd`` (see
    ``odd_parts``) and the shared shingles with their places. The sets themselves are made anew for
    the few texts that are compared in full.
    """
    context = docs.sparkSession.sparkContext
    texts = _identified(docs)
    first = sets.where("n > 0").groupBy("signature").agg(F.min("_key").alias("_key"))
    first = first.select(F.xxhash64("_key").alias("hash"), F.lit(1).cast("long").alias("n"))
    chosen = context.broadcast(build_tables(first, TABLE_LOG2_BITS, TABLE_PROBES, {"ids": lambda h, n: h})["ids"])
    frequency = context.broadcast(shingle_counts(docs))

    def ordered(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The id, the set and the prefix, rare shingles first, of each chosen text."""
        for key, shingles in _chosen_sets(batch, chosen.value):
            n = len(shingles)
            order = np.argsort(frequency.value[shingles >> np.uint64(64 - COUNTERS_LOG2)], kind="stable")
            yield key, shingles, shingles[order[: n - -(-SIMILAR_PERCENT * n // 100) + 1]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, marked = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=bool)]
            for portion in _portions(batch):
                found = [(prefix, len(shingles)) for _, shingles, prefix in ordered(portion)]
                own, above, leads = _meeting_points([p for p, _ in found], [n for _, n in found])
                above = above[leads]
                hashes += [own, above]
                marked += [leads, np.ones(len(above), dtype=bool)]
            # Hashes of the whole batch travel together, so that equal ones go only once.
            yield packed_hashes(np.concatenate(hashes), np.concatenate(marked), TABLE_LOG2_BITS)

    counted = texts.mapInArrow(count, "segment int, hashes binary")
    shared = context.broadcast(build_shared_table(counted, TABLE_LOG2_BITS, TABLE_PROBES))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in (portion for batch in batches for portion in _portions(batch)):
            prefixes, described = [], []
            for key, shingles, prefix in ordered(portion):
                prefixes.append(prefix)
                described.append((key, *_size_and_signature(shingles), odd_parts(shingles)))
            own, above, leads = _meeting_points(prefixes, [n for _, n, _, _ in described])
            held = shared.value.holds(shortened(own, TABLE_LOG2_BITS))
            held[leads] |= shared.value.holds(shortened(above[leads], TABLE_LOG2_BITS))
            rows, end = [], 0
            for prefix, (key, n, signature, odd) in zip(prefixes, described):
                places = np.flatnonzero(held[end : end + len(prefix)])
                end += len(prefix)
                if len(places):
                    rows.append((signature, key, n, odd, places, prefix[places].view(np.int64)))
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["signature", "id", "n", "odd", "places", "met"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
    schema = "signature bigint, id bigint, n int, odd array<bigint>, places array<int>, met array<bigint>"
    # Repeated rows come more than once, and so may a copy now and then.
    return texts.mapInArrow(meet, schema).dropDuplicates(["signature"])


def _enough(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share so many shingles are similar."""
    return 100 * shared >= SIMILAR_PERCENT * (a + b - shared)


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``_id`` and the packed ``text`` of the texts in ``pairs`` (id_a, id_b), once each; other texts never move."""
    needed = pairs.select(F.explode(F.array("id_a", "id_b")).alias("hash")).distinct().withColumn("n", F.lit(1).cast("long"))
    table = build_tables(needed, TABLE_LOG2_BITS, TABLE_PROBES, {"needed": lambda h, n: h})["needed"]
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(shared.value.holds(batch.column("_id").to_numpy().view(np.uint64))))
            texts = wanted.column("text").cast(pa.large_binary()).fill_null(b"")
            packed = pa.array([zlib.compress(text.as_buffer(), 1) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([wanted.column("_id"), packed], ["_id", "text"])

    return _identified(docs).mapInArrow(choose, "_id bigint, text binary").dropDuplicates(["_id"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of those in ``batches`` whose texts have similar sets."""

    def sets(packed: pa.Array) -> Iterator[np.ndarray]:
        texts = pa.array([zlib.decompress(text.as_buffer()) for text in packed], pa.large_binary())
        for words in hashed_words(texts.view(pa.large_string()), lower=True):
            yield from shingle_sets(words)

    for batch in batches:
        found = []
        for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * shared >= SIMILAR_PERCENT * (len(one) + len(other) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def _verified(pairs: DataFrame, items: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of signatures whose sets are similar.

    Texts travel instead of their sets, which are several times larger. Those of ``b`` come
    first: where one text is compared with many, its repetitions compress well and the pairs are
    then spread by ``a``.
    """
    a = items.select(F.col("signature").alias("a"), F.col("id").alias("id_a"), F.col("n").alias("n_a"), F.col("odd").alias("odd_a"))
    b = items.select(F.col("signature").alias("b"), F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("odd").alias("odd_b"))
    most = (F.col("n_a") + F.col("n_b") - least_apart(F.col("odd_a"), F.col("odd_b"))) / 2
    likely = pairs.join(a, "a").join(b, "b").where(_enough(most, F.col("n_a"), F.col("n_b")))
    likely = saved(likely.select("a", "b", "id_a", "id_b"))
    texts = _texts_of(likely, docs)
    full = likely.join(texts.select(F.col("_id").alias("id_b"), F.col("text").alias("text_b")), "id_b").join(
        texts.select(F.col("_id").alias("id_a"), F.col("text").alias("text_a")), "id_a"
    )
    return full.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a bigint, b bigint")


def _may_match(a: str, b: str) -> Column:
    """Size and place filters: at the first shingle that two sets share, only what follows can be shared too."""
    after = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return _enough(after, F.col(f"{a}.n"), F.col(f"{b}.n"))


def _by_shingle(items: DataFrame, column: str) -> DataFrame:
    """A row for each shared ``shingle`` of each text: the text with the shingle's place as ``x``, and ``column``.

    The smaller set of a similar pair has the shingle in the first part of its prefix (``leads``). Shingles
    of a common passage get there only in texts that hold little else, and those are similar.
    """
    met = items.select("signature", "n", column, F.inline(F.arrays_zip("places", "met")).alias("place", "shingle"))
    leads = _enough(F.col("n") - F.col("place"), F.col("n"), F.col("n"))
    return met.select("shingle", leads.alias("leads"), F.struct("n", "signature", "place").alias("x"), column)


def counted_by_shingle(items: DataFrame) -> DataFrame:
    """The rows of ``_by_shingle`` with the number of shared shingles in the first part of the text's prefix as ``common``.

    They are counted before the shingles get rows of their own, so once for each text.
    """
    # Only shingles of the first part are known alike for texts on both sides of a limit between classes of size.
    common = F.size(F.filter("places", lambda place: _enough(F.col("n") - place, F.col("n"), F.col("n"))))
    return _by_shingle(items.withColumn("common", common), "common")


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of signatures of similar sets: enough to connect every group."""
    items = saved(candidates(docs, sets))
    met = counted_by_shingle(items)
    # Among edited copies the original shares the most shingles, and it is similar to all of them.
    rank = F.struct(-F.col("common"), "x.n", "x.signature")
    centre = F.min_by("x", F.when(F.col("leads"), rank))
    centres = met.groupBy("shingle").agg(centre.alias("y"), F.count(F.lit(1)).alias("_n"))
    centres = centres.where("_n > 1 and y is not null").drop("_n")

    stars = met.join(centres, "shingle").where((F.col("x.signature") != F.col("y.signature")) & _may_match("x", "y"))
    stars = stars.select(F.col("x.signature").alias("a"), F.col("y.signature").alias("b")).distinct()
    linked = saved(_verified(stars, items, docs))

    # What is left are pairs in different groups that share a shingle of their prefixes.
    groups = components(linked).withColumnRenamed("node", "signature")
    grouped = items.join(groups, "signature", "left").withColumn("group", F.coalesce("component", "signature"))
    grouped = _by_shingle(grouped, "group")
    bridging = grouped.groupBy("shingle").agg(F.min("group").alias("_l"), F.max("group").alias("_h"), F.max("leads").alias("_leads"))
    bridging = bridging.where("_l < _h and _leads").select("shingle")
    grouped = saved(grouped.join(bridging, "shingle"))
    # Similar sets differ by at most one class of size.
    size = F.floor(F.log(F.col("x.n")) / SIZE_CLASS)
    smaller = grouped.where("leads").select("shingle", F.explode(F.array(size, size + 1)).alias("size"), F.col("group").alias("g"), "x")
    larger = grouped.select("shingle", size.alias("size"), F.col("group").alias("h"), F.col("x").alias("y"))
    # Groups meet only if the best that their members offer would do.
    g = smaller.groupBy("shingle", "size", "g").agg(F.max(F.col("x.n") - F.col("x.place")).alias("after_g"), F.min("x.n").alias("n_g"))
    h = larger.groupBy("shingle", "size", "h").agg(F.max(F.col("y.n") - F.col("y.place")).alias("after_h"), F.min("y.n").alias("n_h"))
    promising = _enough(F.least("after_g", "after_h"), F.col("n_g"), F.col("n_h"))
    apart = g.join(h, ["shingle", "size"]).where((F.col("g") != F.col("h")) & promising).select("shingle", "size", "g", "h")
    pairs = apart.join(smaller, ["shingle", "size", "g"]).join(larger, ["shingle", "size", "h"])
    pairs = pairs.where((F.col("x.n") <= F.col("y.n")) & _may_match("x", "y"))
    rest = pairs.select(F.least("x.signature", "y.signature").alias("a"), F.greatest("x.signature", "y.signature").alias("b"))
    return linked.unionByName(_verified(rest.distinct(), items, docs))


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (_key, text): set size ``n`` and the signature that stands for its group."""
    sets = saved(described(docs))
    groups = components(_links(docs, sets)).withColumnRenamed("node", "signature")
    found = sets.join(groups, "signature", "left")
    return saved(found.select("_key", "n", F.when(F.col("n") > 0, F.coalesce("component", "signature")).alias("group")))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    The component is the smallest doc_id that links reach. Texts without words, null ones
    included, link with nothing and stay alone. Repeated rows and texts with equal sets are linked.
    """
    found = _grouped(_keyed(docs.select("doc_id", "text")).select("_key", "text"))
    least = found.where("group is not null").groupBy("group").agg(F.min("_key.doc_id").alias("component_id"))
    return found.join(least, "group", "left").select(
        "_key.doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "_key.doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, for each group of similar texts.

    Only rows that may have to go are moved and compared by key; the others stay where they are.
    """
    keyed = _keyed(docs)
    found = _grouped(keyed.select("_key", "text")).where("group is not null")
    rank = F.struct(F.col("_key.doc_id").isNull(), "_key")
    first = found.groupBy("group").agg(F.min_by("_key", rank).alias("_key")).select("_key", F.lit(True).alias("_first"))
    counted = found.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).join(first, "_key", "left")
    copies = saved(counted.where("_n > 1 or _first is null").select("_key", F.coalesce("_first", F.lit(False)).alias("_first")))
    ids = copies.select(F.xxhash64("_key").alias("hash"), F.lit(1).cast("long").alias("n"))
    table = docs.sparkSession.sparkContext.broadcast(build_tables(ids, TABLE_LOG2_BITS, TABLE_PROBES, {"ids": lambda h, n: h})["ids"])

    @F.pandas_udf("boolean")
    def may_go(ids: pd.Series) -> pd.Series:
        return pd.Series(table.value.holds(ids.to_numpy().view(np.uint64)))

    marked = keyed.withColumn("_may_go", may_go(F.xxhash64("_key")))
    judged = marked.where("_may_go").join(copies, "_key", "left")
    kept = [marked.where("not _may_go"), judged.where("_first is null"), judged.where("_first").dropDuplicates(["_key"])]
    return reduce(DataFrame.unionAll, [part.select(*docs.columns) for part in kept])


def near_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of similar texts for every document."""
    return similar_groups(documents(spark, folder))
