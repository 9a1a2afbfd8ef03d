"""Pieces that the corpus operations share: word splitting, saved results and ranks in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

# White space that separates words: the space and the control characters 0x09 to 0x0D.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[ \x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_PATTERN)).otherwise(F.array().cast("array<string>"))


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so later steps survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add each row's place (from 0) among the rows of its group, in the given order.

    Rows are range-sorted over all tasks, so a group of any size spreads over as many tasks as
    it needs. A row's place is its position in its own range plus the group's rows in earlier
    ranges. The ranks are saved, so they stay the same however often the result is read.
    """
    keys = [*group, *order]
    # Finding the ranges reads the rows once before they are sorted, so they are computed first.
    spread = saved(df).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(spread.withColumn("_at", F.monotonically_increasing_id()))
    # The id holds the partition above bit 33 and the position in it below.
    placed = placed.withColumn("_run", F.struct(F.shiftright("_at", 33).alias("part"), *group))
    runs = placed.groupBy("_run").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*[f"_run.{c}" for c in group]).orderBy("_run.part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.select("_run", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = placed.join(runs, "_run").withColumn(name, F.col("_before") + F.col("_at") - F.col("_first"))
    return ranked.drop("_run", "_at", "_first", "_before")
