"""Municipal register: cleaning, validation, resident totals, a pivot with shares, and layout.

The register has one row per section, age and neighbourhood. Rows grow with sections while
districts and neighbourhoods stay the same, so every per-district or per-neighbourhood
result is small; totals are grouped aggregates with map-side combining, and the join back to
detail rows broadcasts the per-neighbourhood totals only after counting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.functions.text import strip_quotes_and_spaces
from tessera.operators.aggregate import group_total_on_rows, percent_of_total, pivot_sum, rank_within
from tessera.operators.layout import cached, cluster_by, partition_spread
from tessera.operators.quality import split_by_problem
from tessera.session import ensure_checkpoint_dir, table_path
from tessera.sources.files import read_csv_declared, read_parquet, read_table, write_parquet
from tessera.sources.stored import replace_table

CENSUS_ROWS = "census_rows"

# The register's twelve columns, in file order.
CENSUS_SCHEMA = StructType(
    [
        StructField("district_code", IntegerType()),
        StructField("district", StringType()),
        StructField("district_hood_code", IntegerType()),
        StructField("hood", StringType()),
        StructField("hood_code", IntegerType()),
        StructField("district_section_code", IntegerType()),
        StructField("section_code", IntegerType()),
        StructField("age", IntegerType()),
        StructField("national_men", IntegerType()),
        StructField("national_women", IntegerType()),
        StructField("foreign_men", IntegerType()),
        StructField("foreign_women", IntegerType()),
    ]
)
NAME_COLUMNS = ("district", "hood")
INTEGER_COLUMNS = tuple(f.name for f in CENSUS_SCHEMA.fields if f.name not in NAME_COLUMNS)
COUNT_COLUMNS = ("national_men", "national_women", "foreign_men", "foreign_women")
CODE_COLUMNS = ("district_code", "district_hood_code", "hood_code", "district_section_code", "section_code")

# Districts of the age pivot, in column order.
PIVOT_DISTRICTS = ("BARAJAS", "CENTRO", "RETIRO")
MAX_AGE = 110


def _added(*columns: str):
    """Row-wise sum of count columns, widened to 64 bits first."""
    total = None
    for c in columns:
        total = F.col(c).cast("bigint") if total is None else total + F.col(c).cast("bigint")
    return total


def read_census_file(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the headerless register file by position with the declared twelve-column schema."""
    return read_csv_declared(spark, path, CENSUS_SCHEMA, sep=sep)


def read_census(spark: SparkSession, folder: str) -> DataFrame:
    """The raw register table of ``folder``."""
    return read_table(spark, folder, CENSUS_ROWS)


# ---------------------------------------------------------------------------- cleaning


def clean_census(raw: DataFrame) -> DataFrame:
    """Zero-fill the ten integer columns and strip quotes, then outer spaces, from the names.

    One projection; unknown age becomes 0 like every other missing number. Cleaning twice
    gives the same rows.
    """
    fixes = {c: F.coalesce(F.col(c), F.lit(0)) for c in INTEGER_COLUMNS}
    fixes.update({c: strip_quotes_and_spaces(c) for c in NAME_COLUMNS})
    return raw.withColumns(fixes)


def with_name_length(clean: DataFrame) -> DataFrame:
    """Add the district name's length in characters (NULL for a NULL name)."""
    return clean.withColumn("name_length", F.length("district"))


def validate_census(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(passing, failing)``; failing rows carry the first failed check.

    Checks, in order: a code is missing; a name is missing or empty once cleaned; the age is
    missing or outside 0..110; the neighbourhood or section code disagrees with the district.
    """
    name_missing = None
    for c in NAME_COLUMNS:
        cleaned = strip_quotes_and_spaces(c)
        test = cleaned.isNull() | (cleaned == "")
        name_missing = test if name_missing is None else name_missing | test
    code_missing = None
    for c in CODE_COLUMNS:
        code_missing = F.col(c).isNull() if code_missing is None else code_missing | F.col(c).isNull()
    age = F.col("age")
    mismatch = (
        (F.expr("district_hood_code div 10") != F.col("district_code"))
        | (F.col("district_hood_code") % 10 != F.col("hood_code"))
        | (F.expr("district_section_code div 1000000") != F.col("district_code"))
    )
    checks = [
        ("missing_code", code_missing),
        ("missing_name", name_missing),
        ("bad_age", age.isNull() | (age < 0) | (age > MAX_AGE)),
        ("code_mismatch", mismatch),
    ]
    return split_by_problem(raw, checks)


# ---------------------------------------------------------------------------- reports


def distinct_hoods(clean: DataFrame) -> DataFrame:
    """Distinct neighbourhood names, NULL kept as one row."""
    return clean.select("hood").distinct()


def hood_counts(clean: DataFrame) -> DataFrame:
    """Distinct neighbourhood names with and without NULL, and distinct district/name pairs.

    The pairs are found first by one small grouped aggregate; the three counts then run over
    those few rows.
    """
    pairs = clean.select("district", "hood").distinct()
    return pairs.agg(
        F.count_distinct(F.struct("hood")).alias("hoods"),
        F.count_distinct("hood").alias("named_hoods"),
        F.count(F.lit(1)).alias("pairs"),
    )


def hood_totals(clean: DataFrame) -> DataFrame:
    """Four resident totals per district and neighbourhood, by foreign women then foreign men."""
    totals = clean.groupBy("district", "hood").agg(
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c in COUNT_COLUMNS]
    )
    return totals.orderBy(
        F.col("total_foreign_women").desc(),
        F.col("total_foreign_men").desc(),
        F.col("district").asc_nulls_first(),
        F.col("hood").asc_nulls_first(),
    )


def national_men_by_join(detail: DataFrame) -> DataFrame:
    """Every row with a known district and neighbourhood, plus that pair's national men total.

    The totals hold one row per pair; adaptive execution picks the join's strategy by their size.
    """
    keyed = detail.where(F.col("district").isNotNull() & F.col("hood").isNotNull())
    totals = keyed.groupBy("district", "hood").agg(F.sum("national_men").alias("total_national_men"))
    joined = keyed.join(totals, ["district", "hood"])
    rest = [c for c in detail.columns if c not in ("district", "hood")]
    return joined.select("district", "hood", *rest, "total_national_men")


def national_men_by_window(clean: DataFrame) -> DataFrame:
    """The national men total per pair as a group total on every row, reduced to one row per pair.

    NULL keys form their own groups. Each pair's rows are first summed within each input
    split, on the map side, so the window's shuffle carries at most one row per pair and
    split even when one pair holds a large share of the register; the window then puts the
    pair's total on each of those rows.
    """
    partial = clean.groupBy("district", "hood", F.spark_partition_id().alias("_split")).agg(
        F.sum("national_men").alias("national_men")
    )
    on_rows = group_total_on_rows(partial, ["district", "hood"], "national_men", "total_national_men")
    return on_rows.select("hood", "district", "total_national_men").distinct()


def age_pivot(clean: DataFrame, districts=PIVOT_DISTRICTS) -> DataFrame:
    """National women by age, one column per listed district, by age ascending."""
    pivot = pivot_sum(clean, "age", "district", districts, "national_women")
    return pivot.select("age", *[F.col(d).cast("bigint").alias(d) for d in districts]).orderBy("age")


def age_shares(pivot: DataFrame, districts=PIVOT_DISTRICTS) -> DataFrame:
    """Each district's percentage of the listed districts' total per age, to two decimals."""
    return percent_of_total(pivot, list(districts)).orderBy("age")


def district_totals(clean: DataFrame) -> DataFrame:
    """Residents, foreign residents and the foreign share per district, most residents first."""
    totals = clean.groupBy("district").agg(
        F.sum(_added(*COUNT_COLUMNS)).alias("residents"),
        F.sum(_added("foreign_men", "foreign_women")).alias("foreign"),
    )
    shared = totals.withColumn("foreign_share", F.try_divide(F.col("foreign"), F.col("residents")).cast("double"))
    return shared.orderBy(F.col("residents").desc(), F.col("district").asc())


def age_bands(clean: DataFrame, width: int = 5) -> DataFrame:
    """Men, women and foreign residents per ``width``-year age band, youngest first."""
    band = (F.expr(f"age div {width}") * width).cast("int").alias("band_start")
    return (
        clean.groupBy(band)
        .agg(
            F.sum(_added("national_men", "foreign_men")).alias("men"),
            F.sum(_added("national_women", "foreign_women")).alias("women"),
            F.sum(_added("foreign_men", "foreign_women")).alias("foreign"),
        )
        .orderBy("band_start")
    )


def foreign_share_ranking(clean: DataFrame) -> DataFrame:
    """Foreign share per neighbourhood, ranked within its district (ties share a rank)."""
    named = clean.where(F.col("district").isNotNull() & F.col("hood").isNotNull())
    totals = named.groupBy("district", "hood").agg(
        F.sum(_added(*COUNT_COLUMNS)).alias("residents"),
        F.sum(_added("foreign_men", "foreign_women")).alias("foreign"),
    )
    shared = totals.withColumn("foreign_share", F.try_divide(F.col("foreign"), F.col("residents")).cast("double"))
    return rank_within(shared, ["district"], [F.col("foreign_share").desc_nulls_last()], "rank_in_district")


def median_age_by_hood(clean: DataFrame) -> DataFrame:
    """Exact median age of the residents of each district and neighbourhood.

    The median is the youngest age at which the running count of residents, from age 0 up,
    reaches half of the pair's residents; NULL for a pair without residents. Rows are first
    reduced to one per pair and age, so the window sees at most a few hundred rows per pair.
    """
    per_age = clean.groupBy("district", "hood", "age").agg(F.sum(_added(*COUNT_COLUMNS)).alias("n"))
    pair = Window.partitionBy("district", "hood")
    running = per_age.select(
        "district",
        "hood",
        "age",
        F.sum("n").over(pair.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("below"),
        F.sum("n").over(pair).alias("total"),
    )
    reached = (F.col("total") > 0) & (F.col("below") * 2 >= F.col("total"))
    return running.groupBy("district", "hood").agg(
        F.max("total").alias("residents"), F.min(F.when(reached, F.col("age"))).alias("median_age")
    )


def layout_report(detail: DataFrame, totals_view: str = "census_hood_totals") -> DataFrame:
    """Redistribute rows by district and neighbourhood, cache them, and run reports on them.

    Returns one row per pair with its row count and the number of partitions holding it,
    which is 1 for every pair. The neighbourhood totals come from the same cached rows and are
    registered as the session view ``totals_view``. Both are checkpointed before the cache is released.
    """
    ensure_checkpoint_dir(detail.sparkSession)
    with cached(cluster_by(detail, ["district", "hood"])) as laid_out:
        spread = partition_spread(laid_out, ["district", "hood"]).checkpoint(eager=True)
        hood_totals(laid_out).checkpoint(eager=True).createOrReplaceTempView(totals_view)
        return spread


# ---------------------------------------------------------------------------- jobs


def clean_job(spark: SparkSession, folder: str, view: str = "census") -> DataFrame:
    """Clean the register and register it as a session view for SQL."""
    clean = clean_census(read_census(spark, folder))
    clean.createOrReplaceTempView(view)
    return clean


def hoods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct neighbourhood names."""
    return distinct_hoods(clean_census(read_census(spark, folder)))


def hood_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of neighbourhood names and pairs."""
    return hood_counts(clean_census(read_census(spark, folder)))


def name_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned register with the district name's length."""
    return with_name_length(clean_census(read_census(spark, folder)))


def hood_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resident totals per district and neighbourhood."""
    return hood_totals(clean_census(read_census(spark, folder)))


def total_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows with their pair's national men total, by join."""
    return national_men_by_join(name_length_job(spark, folder))


def total_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """National men totals per pair, by window."""
    return national_men_by_window(clean_census(read_census(spark, folder)))


def age_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """National women by age for the three pivot districts."""
    return age_pivot(clean_census(read_census(spark, folder)))


def age_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    """District shares of national women per age."""
    return age_shares(age_pivot_job(spark, folder))


def layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partition spread of the register redistributed by pair."""
    return layout_report(name_length_job(spark, folder))


def bad_rows_job(spark: SparkSession, folder: str, clean_view: str = "census_valid") -> DataFrame:
    """Quarantine of raw rows that fail validation, written as a table and read back.

    The rows that pass go on to cleaning: their cleaned form is registered as the session
    view ``clean_view`` for the reports that follow.
    """
    passing, failing = validate_census(read_census(spark, folder))
    path = replace_table(spark, table_path(spark, folder, "census_quarantine"), lambda path: write_parquet(failing, path))
    clean_census(passing).createOrReplaceTempView(clean_view)
    return read_parquet(spark, path)


def district_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Residents and foreign share per district."""
    return district_totals(clean_census(read_census(spark, folder)))


def age_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population pyramid by five-year band."""
    return age_bands(clean_census(read_census(spark, folder)))


def median_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median resident age per district and neighbourhood."""
    # Cleaning fills missing ages with 0, which would count residents of unknown age as newborn.
    return median_age_by_hood(clean_census(read_census(spark, folder).where(F.col("age").isNotNull())))


def foreign_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign share per neighbourhood, ranked within its district."""
    return foreign_share_ranking(clean_census(read_census(spark, folder)))
