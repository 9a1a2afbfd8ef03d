"""The register's history: extended edition by edition, it equals the one built from all, and gives each edition back."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, rows_of
from tessera.plans import history
from tessera.plans.census import clean_census
from tessera.sources.stored import current_runs, superseded_runs

SCHEMA = "register_date date, " + ", ".join(f"{c} {'string' if c in ('district', 'hood') else 'int'}" for c in history.ENTRY)
DATES = [dt.date(2020 + i, 1, 1) for i in range(4)]


def _row(date, age, district="A"):
    return (date, 1, district, 11, "H", 1, 1000001, 1, age, 5, None, 0, 0)


@pytest.fixture(scope="module")
def editions(spark):
    # Made-up register: age 30 stays, 40 is doubled for one year, 50 leaves and returns, a null name is an entry too.
    rows = [_row(d, 30) for d in DATES] + [_row(d, 40) for d in DATES] + [_row(DATES[1], 40)]
    rows += [_row(DATES[0], 50), _row(DATES[2], 50), _row(DATES[3], 60, None), _row(DATES[2], 60, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_runs_of_unchanged_entries(editions):
    found = history.build_history(editions).select("age", "copies", "valid_from", "valid_to").collect()
    a, b, c, d = DATES
    assert sorted(map(tuple, found), key=str) == sorted([
        (30, 1, a, None), (40, 1, a, b), (40, 2, b, c), (40, 1, c, None), (50, 1, a, b), (50, 1, c, d), (60, 1, c, None),
    ], key=str)


def test_later_editions_extend_the_stored_history(spark, editions, tmp_path):
    table, upto = f"{tmp_path}/history", lambda n: editions.where(F.col("register_date") <= DATES[n])
    for n in (0, 1, 3):
        rows = rows_of(history.update_history(spark, table, upto(n)))
        assert_same_rows(rows, rows_of(history.build_history(upto(n))))
        # Taking the same editions in again writes nothing.
        runs = current_runs(spark, table)
        assert_same_rows(rows_of(history.update_history(spark, table, upto(n))), rows)
        assert current_runs(spark, table) == runs
    again = history.extend_history(history.update_history(spark, table, editions), editions.where(F.col("register_date") == DATES[3]), DATES[3])
    assert_same_rows(rows_of(again), rows)
    corrected = editions.where((F.col("register_date") != DATES[0]) | (F.col("age") != 50))
    assert_same_rows(rows_of(history.update_history(spark, table, corrected)), rows_of(history.build_history(corrected)))
    assert len(superseded_runs(spark, table)) == 3


def test_every_edition_can_be_read_back(spark):
    editions = spark.read.parquet(os.path.join(data_root(), "odd", "census_editions.parquet"))
    built = history.build_history(editions)
    for (date,) in editions.select("register_date").distinct().collect():
        expected = clean_census(editions.where(F.col("register_date") == date)).select(history.ENTRY)
        assert_same_rows(rows_of(history.register_on(built, date)), rows_of(expected))
