"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Within a source every document has the same
expected number of copies; these are summed along the documents in order of size, one random
offset is added, and a document is taken once for every whole number its stretch crosses. So
the copies of a document differ from its expectation by less than one, and long and short
documents are taken in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, rank_within, words_of

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
SEED = 17

# Expected copies are whole numbers of this fraction, so running sums are exact.
UNIT = 1_000_000_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources take the weights in turn, by name with null last. Together they get ``share`` of
    all words, by weight, but none more than ``MAX_REPEATS`` times its own size; what a source
    cannot use goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights))
    limits = sizes.withColumns({"_weight": weight, "_limit": MAX_REPEATS * F.col("source_size")})
    # Sources meet their limits in order of limit per weight. The level is what each unit of
    # weight gets once those below it stop at their limits.
    reached = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    below = F.coalesce(F.sum("_limit").over(reached.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights_left = F.sum("_weight").over(reached.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(Window.partitionBy())
    levels = limits.withColumn("_level", (total - below) / weights_left)
    free = F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.col("_level"))
    levels = levels.withColumn("_level", F.max(free).over(Window.partitionBy()))
    target = F.least(F.col("_limit").cast("double"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit").cast("double")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def copies(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source): ``copies``.

    Returns doc_id, source, size, source_size, target, copies and ``_text``, a hash of the text. Texts
    without words weigh nothing but are taken as often as others. Repeated rows count as
    documents of their own. The same rows and seed give the same result.
    """
    sized = docs.select(
        "doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("_text")
    )
    sized = sized.withColumn("_order", F.xxhash64("doc_id", "_text", F.lit(seed)))
    ranked = rank_within(sized, ["source"], ["size", "_order", "doc_id"])
    targets = source_targets(ranked.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumn("_expected", F.coalesce(F.round(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT), F.lit(0)).cast("long"))
    mixed = ranked.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))

    def crossed(rank: Column) -> Column:
        along = rank * F.col("_expected") + offset
        return (along - F.pmod(along, F.lit(UNIT))) / UNIT

    taken = crossed(F.col("rank") + 1) - crossed(F.col("rank"))
    return mixed.select("doc_id", "source", "_text", "size", "source_size", "target", taken.cast("long").alias("copies"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs``, unchanged, each as often as the mix takes it."""
    key = ["doc_id", "source", "_text"]
    taken = copies(docs).select(F.struct(*key).alias("_row"), "copies")
    taken = taken.groupBy("_row").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where(F.col("_copies") > 0)
    keyed = docs.withColumn("_row", F.struct("doc_id", "source", F.xxhash64("text").alias("_text")))
    found = keyed.join(taken, "_row")
    # Rows that are equal in the key are interchangeable: one of them stands for all.
    alone = found.where(F.col("_rows") == 1)
    shared = found.where(F.col("_rows") > 1).dropDuplicates(["_row"])
    repeated = alone.unionByName(shared).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words that the mix takes from it, beside its source's size and target."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies(documents(spark, folder)).select("doc_id", "size", "source_size", "target", taken)
