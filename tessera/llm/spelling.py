"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter separates them. Each word is cut
into two disjoint chunks, its halves: one edit leaves at least one of them whole, and moves it by
at most one place. So the shorter word of a pair gives its chunks, the other one the grams of
its own that start within one place of them, and a join brings the two together. The edit then
lies in the other half, where the same holds once more: one half of that half is whole too.
Both wholes together are the join key, which keeps common beginnings and endings from pairing
everything that shares them. Each joined pair is verified once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved

# Words are runs of these letters.
LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Shorter words have too many neighbours by chance, rarer ones say too little about spelling.
MIN_LETTERS = 5
MIN_COUNT = 3
# A word's usual form is at least this many times as frequent.
FORM_RATIO = 2


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs: Counter[str] = Counter()
        for text in batch.column("text"):
            if text.is_valid:
                runs.update(_RUN.findall(text.as_py()))
        words: Counter[str] = Counter()
        for run, n in runs.items():
            words[run.translate(_LOWER)] += n
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts of ``docs`` (text) with how often each occurs, A to Z in lower case."""
    found = docs.select("text").mapInArrow(_count_runs, "word string, n bigint").where(F.char_length("word") >= min_letters)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _keys(length: str, shift: int) -> str:
    """SQL for the four join keys of ``word`` as the partner of words of ``length`` letters.

    Key k leaves out the k-th quarter. What follows it stands ``shift`` places later than in the partner.
    """
    keys = []
    for k in range(4):
        before, after = f"({length} * {k} div 4)", f"({length} * {k + 1} div 4)"
        keys.append(f"xxhash64({length}, {k}, left(word, int{before}), substring(word, int({after} + {shift + 1})))")
    return f"array({', '.join(keys)})"


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that one edit separates, as (a, n_a, b, n_b).

    ``a`` is the shorter word, or the first one among words of equal length.
    """
    sized = words.withColumn("size", F.char_length("word"))
    chunks = sized.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.posexplode(F.expr(_keys("size", 0))).alias("quarter", "key"))
    grams = F.flatten(F.array(F.expr(_keys("size", 0)), F.expr(_keys("(size - 1)", 1))))
    grams = sized.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(grams).alias("key"))
    size = F.char_length("a")
    ordered = (size < F.char_length("b")) | (F.col("a") < F.col("b"))
    # An edit within equal letters fits several quarters; the one with the first difference counts.
    upto = F.expr("int(char_length(a) * (quarter + 1) div 4)")
    here = (F.col("quarter") == 3) | (F.left("a", upto) != F.left("b", upto))
    verified = F.levenshtein("a", "b", 1) == 1
    return chunks.join(grams, "key").where(ordered & here & verified).select("a", "n_a", "b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms`` (word, form) ends up when forms are followed to the last.

    Every pass doubles the steps taken. A form is at least twice as frequent as its word, so
    passes grow only with the logarithm of the logarithm of the largest count.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = saved(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.isnotnull("_next").alias("_moved")))
        roots = longer.select("word", "root")
        if longer.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of ``docs`` (text) with its usual form.

    Returns word; form, the most frequent near word if it is at least twice as frequent, the
    first in code-point order among equals, else null; root, where following forms ends, the word
    itself if it has none; n, n_near and form_n. Null and empty texts have no words, repeated
    rows count each time, and an empty table gives no rows. Further columns are ignored.
    """
    words = saved(word_counts(docs, min_letters, min_count))
    pairs = near_pairs(words)
    near = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("other_n")),
    )).alias("p")).select("p.*")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form"))).alias("_best")
    )
    found = words.join(best, "word", "left")
    usual = -F.col("_best.minus_n") >= FORM_RATIO * F.col("n")
    found = saved(found.select(
        "word",
        F.when(usual, F.col("_best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("_best.minus_n")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
