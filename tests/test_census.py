"""Register jobs: equivalent routes agree, and validation names the first failing check."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from support import data_root
from tessera.operators import cached
from tessera.plans.census import (
    CENSUS_SCHEMA,
    clean_census,
    hood_totals,
    national_men_by_join,
    national_men_by_window,
    read_census,
    validate_census,
    with_name_length,
)


def test_join_and_window_give_the_same_totals_on_known_keys(spark):
    clean = clean_census(read_census(spark, os.path.join(data_root(), "odd")))
    joined = national_men_by_join(with_name_length(clean)).select("hood", "district", "total_national_men").distinct()
    windowed = national_men_by_window(clean)
    known = windowed.where(F.col("district").isNotNull() & F.col("hood").isNotNull())
    assert sorted(joined.collect()) == sorted(known.collect())
    assert windowed.count() > known.count()  # the window keeps NULL keys as groups


def test_cached_and_uncached_reports_agree(spark):
    clean = clean_census(read_census(spark, os.path.join(data_root(), "sf0.01")))
    plain = hood_totals(clean).collect()
    with cached(clean.repartition("district", "hood")) as laid_out:
        again = hood_totals(laid_out).collect()
    assert plain == again


def test_validation_names_the_first_failing_check(spark):
    # Made-up register rows, each failing the checks from a given point on.
    rows = [
        (1, "CENTRO", 11, "SOL", 1, 1000001, 1, 30, 1, 1, 1, 1),
        (None, " ", 11, "SOL", 1, 1000001, 1, 30, 1, 1, 1, 1),
        (1, ' "" ', 11, "SOL", 1, 1000001, 1, 200, 1, 1, 1, 1),
        (1, "CENTRO", 11, None, 1, 1000001, 1, 30, 1, 1, 1, 1),
        (1, "CENTRO", 11, "SOL", 1, 1000001, 1, None, 1, 1, 1, 1),
        (1, "CENTRO", 11, "SOL", 1, 1000001, 1, 111, 1, 1, 1, 1),
        (1, "CENTRO", 21, "SOL", 1, 1000001, 1, 30, 1, 1, 1, 1),
        (1, "CENTRO", 12, "SOL", 1, 1000001, 1, 30, 1, 1, 1, 1),
        (1, "CENTRO", 11, "SOL", 1, 2000001, 1, 0, None, None, None, None),
        (1, "CENTRO\t", 11, "SOL", 1, 1000001, 1, 110, None, 1, 1, 1),
    ]
    raw = spark.createDataFrame(rows, CENSUS_SCHEMA)
    passing, failing = validate_census(raw)
    problems = [r.problem for r in failing.collect()]
    assert problems == [
        "missing_code", "missing_name", "missing_name", "bad_age", "bad_age", "code_mismatch",
        "code_mismatch", "code_mismatch",
    ]
    assert passing.count() == 2 and passing.columns == raw.columns


def test_bad_rows_job_passes_the_rest_on_to_cleaning(spark):
    from tessera.plans.census import bad_rows_job

    folder = os.path.join(data_root(), "odd")
    failing = bad_rows_job(spark, folder).count()
    passing = spark.table("census_valid")
    assert failing + passing.count() == read_census(spark, folder).count()
    assert passing.where(F.col("age").isNull()).count() == 0
