"""The municipal register over time: from when to when each of its entries was valid.

The history holds every edition without repeating what stayed the same, so any earlier state of
the register can be read from it. It is stored, and a later edition extends it: only entries that
are still valid are compared with the new edition, in one grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.census import CENSUS_SCHEMA, clean_census
from tessera.plans.editions import CENSUS_EDITIONS
from tessera.session import table_path
from tessera.sources.files import read_table, write_parquet
from tessera.sources.stored import current_runs, replace_table

ENTRY = [field.name for field in CENSUS_SCHEMA.fields]
HISTORY_COLUMNS = [*ENTRY, "copies", "valid_from", "valid_to"]


def build_history(editions: DataFrame) -> DataFrame:
    """Each entry of ``editions`` and each unbroken run of dates on which it has the same number of copies.

    ``valid_to`` is the first register date after the run, null while the run lasts. Entries are
    compared as cleaned, with nulls equal to each other.
    """
    in_order = Window.partitionBy().orderBy("register_date")
    # One row per edition, so numbering them takes no more than one small task.
    dates = editions.select("register_date").distinct().select(
        "register_date", F.row_number().over(in_order).alias("_i"), F.lead("register_date").over(in_order).alias("_next")
    )
    counted = clean_census(editions).groupBy(*ENTRY, "register_date").agg(F.count(F.lit(1)).alias("copies")).join(dates, "register_date")
    same = Window.partitionBy(*ENTRY, "copies").orderBy("_i")
    runs = counted.withColumn("_run", F.col("_i") - F.row_number().over(same)).groupBy(*ENTRY, "copies", "_run")
    return runs.agg(
        F.min("register_date").alias("valid_from"), F.max_by("_next", "_i").alias("valid_to")
    ).select(HISTORY_COLUMNS)


def extend_history(history: DataFrame, edition: DataFrame, date: dt.date) -> DataFrame:
    """``history`` with the ``edition`` of ``date``, which no edition in it is later than.

    Taking the latest edition in again changes nothing.
    """
    still_valid = history.where("valid_to IS NULL").select(*ENTRY, "copies", "valid_from", F.lit(False).alias("_new"))
    entries = clean_census(edition).groupBy(*ENTRY).agg(F.count(F.lit(1)).alias("copies"))
    entries = entries.select(*ENTRY, "copies", F.lit(date).cast("date").alias("valid_from"), F.lit(True).alias("_new"))
    merged = still_valid.unionByName(entries).groupBy(*ENTRY, "copies").agg(
        F.min("valid_from").alias("valid_from"), F.when(~F.bool_or("_new"), F.lit(date).cast("date")).alias("valid_to")
    )
    return history.where("valid_to IS NOT NULL").select(HISTORY_COLUMNS).unionByName(merged)


def register_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The cleaned register as it was on ``date``, repeated rows included."""
    day = F.lit(date).cast("date")
    valid = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return valid.select(*ENTRY, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(ENTRY)


def _versions(editions: DataFrame) -> dict[str, str]:
    """Each register date with what tells its rows from others: their number and a sum over their hashes."""
    row = F.pmod(F.xxhash64(*ENTRY), F.lit(1 << 31))
    found = editions.groupBy("register_date").agg(F.count(F.lit(1)), F.sum(row)).collect()
    return {date.isoformat(): f"{rows} {hashes}" for date, rows, hashes in found}


def update_history(spark: SparkSession, table: str, editions: DataFrame) -> DataFrame:
    """The stored history at ``table`` after taking in those of ``editions`` that it lacks.

    Later editions extend it. It is built anew if an edition that it holds was corrected or an earlier one came in.
    """
    present = _versions(editions)
    runs = current_runs(spark, table)
    run, taken = next(iter(runs.items()), ("", {}))
    if taken == present and run:
        return spark.read.parquet(f"{table}/{run}")
    new = sorted(present.keys() - taken.keys())
    if taken and taken.items() <= present.items() and new[0] > max(taken):
        history = spark.read.parquet(f"{table}/{run}")
        for date in map(dt.date.fromisoformat, new):
            history = extend_history(history, editions.where(F.col("register_date") == F.lit(date)), date)
    else:
        history = build_history(editions)
    return spark.read.parquet(replace_table(spark, table, lambda path: write_parquet(history, path), present))


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    """The register's history, brought up to date with the editions in ``folder``."""
    return update_history(spark, table_path(spark, folder, "census_history"), read_table(spark, folder, CENSUS_EDITIONS))
