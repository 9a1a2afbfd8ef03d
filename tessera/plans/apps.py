"""App store catalogue: cleaning hand-written values, filters, per-category figures, sampling.

The catalogue is read with every column as text. Cleaning is one projection of built-in
expressions; per-category and per-app results are grouped aggregates, and deduplication picks
each app's row with ``max_by`` so that an app listed many times is combined map-side instead
of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.catalog_values import (
    TOP_TIER,
    UNKNOWN,
    download_tier,
    parse_installs,
    parse_price,
    valid_rating,
)
from tessera.functions.text import flag, hash_fraction_below, to_double, to_long
from tessera.operators.aggregate import count_where, sum_or_zero, top_k_per_group
from tessera.operators.rows import bernoulli_sample
from tessera.session import table_path
from tessera.sources.files import read_csv_text, read_parquet, read_table, write_parquet
from tessera.sources.stored import replace_table

APP_CATALOG = "app_catalog"

# The one catalogue row whose fields are shifted by a column; it is dropped by name.
BROKEN_APP = "Pixel Frame Touch Wi-Fi Deluxe"
VARIES = "Varies with device"


def read_catalog_file(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the catalogue CSV with its header, every column as text.

    Pass ``escape='"'`` when quotes inside fields are doubled rather than backslash-escaped.
    """
    return read_csv_text(spark, path, **options)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw catalogue table of ``folder`` (all text)."""
    return read_table(spark, folder, APP_CATALOG)


# ---------------------------------------------------------------------------- cleaning


def clean_catalog(raw: DataFrame, exclude: str = BROKEN_APP, parse_prices: bool = True) -> DataFrame:
    """Clean the catalogue.

    Drops the app named ``exclude`` (exact, case-sensitive) and apps with no name; fills a
    missing rating or type with ``Unknown`` (the text ``NaN`` stays); flags apps whose Android
    version varies with the device; reads installs as an integer and adds the download tier;
    reads the price as a double unless ``parse_prices`` is false. Other columns are unchanged.
    """
    kept = raw.where(F.col("app") != F.lit(exclude)).fillna(UNKNOWN, subset=["rating", "type"])
    installs = parse_installs("installs")
    fixes = {
        "installs": installs,
        "varies_by_device": flag(F.col("android_ver") == VARIES),
        "download_tier": download_tier(installs),
    }
    if parse_prices:
        fixes["price"] = parse_price("price")
    return kept.withColumns(fixes)


# ---------------------------------------------------------------------------- reports


def top_rated(clean: DataFrame, above: float = 4.5) -> DataFrame:
    """Top-tier apps whose rating reads as a number above ``above``; the text NaN counts as above."""
    return clean.where((F.col("download_tier") == TOP_TIER) & (to_double("rating") > above))


def top_free(clean: DataFrame) -> DataFrame:
    """Top-tier apps of type exactly ``Free``."""
    return clean.where((F.col("download_tier") == TOP_TIER) & (F.col("type") == "Free"))


def price_band(clean: DataFrame, lo: float = 0.0, hi: float = 13.0) -> DataFrame:
    """Apps priced strictly between ``lo`` and ``hi``; unknown prices are dropped."""
    return clean.where((F.col("price") > lo) & (F.col("price") < hi))


def price_band_text(clean_text_price: DataFrame, lo: float = 0.0, hi: float = 13.0) -> DataFrame:
    """The same band over rows whose price is still text, accepting prices without cents.

    The price is parsed only inside the filter, so the rows keep their original text.
    """
    value = parse_price("price", optional_cents=True)
    return clean_text_price.where((value > lo) & (value < hi))


def sample_apps(clean: DataFrame, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """A repeatable share of apps chosen by a hash of the app name.

    All rows of an app are kept or dropped together, and the result does not depend on how
    the rows are partitioned or ordered.
    """
    return clean.where(hash_fraction_below("app", fraction, seed))


def category_summary(clean: DataFrame) -> DataFrame:
    """Per category: rows, distinct apps, valid ratings and their mean, free share, installs."""
    rating = valid_rating("rating")
    return clean.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("app").alias("apps"),
        F.count(rating).alias("rated"),
        F.avg(rating).alias("mean_rating"),
        (count_where(F.col("type") == "Free") / F.count(F.lit(1))).alias("free_share"),
        sum_or_zero(F.col("installs").cast("bigint")).alias("total_installs"),
    )


def dedup_by_reviews(clean: DataFrame) -> DataFrame:
    """One row per app: the row with the most reviews (text that is not digits ranks lowest)."""
    reviews = F.coalesce(to_long("reviews"), F.lit(-1))
    best = clean.groupBy("app").agg(F.max_by(F.struct(*clean.columns), reviews).alias("_best"))
    return best.select("_best.*")


def tier_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct apps per download tier and type."""
    return clean.groupBy("download_tier", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("app").alias("apps")
    )


def paid_price_stats(clean: DataFrame) -> DataFrame:
    """Number, mean and maximum price of paid rows per category."""
    paid = clean.where(F.col("price") > 0)
    return paid.groupBy("category").agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )


def approx_median_rating(clean: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate median of the valid ratings per category, with the exact count of them."""
    rated = clean.select("category", valid_rating("rating").alias("r")).where(F.col("r").isNotNull())
    accuracy = int(round(1.0 / rank_error))
    return rated.groupBy("category").agg(
        F.count(F.lit(1)).alias("rated"), F.percentile_approx("r", 0.5, accuracy).alias("median_rating")
    )


def category_leaders(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best apps of each category: by best valid rating, then most reviews, then name.

    Apps listed several times count once, with their best rating and largest review count;
    apps without a valid rating are left out.
    """
    per_app = clean.groupBy("category", "app").agg(
        F.max(valid_rating("rating")).alias("rating"), F.max(to_long("reviews")).alias("reviews")
    )
    rated = per_app.where(F.col("rating").isNotNull())
    order = [F.col("rating").desc(), F.col("reviews").desc_nulls_last(), F.col("app").asc()]
    ranked = top_k_per_group(rated, ["category"], order, k)
    return ranked.select("category", "rank", "app", "rating", "reviews")


# ---------------------------------------------------------------------------- jobs


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned catalogue."""
    return clean_catalog(read_catalog(spark, folder))


def top_rated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top-tier apps rated above 4.5."""
    return top_rated(clean_job(spark, folder))


def top_free_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top-tier free apps."""
    return top_free(clean_job(spark, folder))


def price_band_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apps priced strictly between 0 and 13."""
    return price_band(clean_job(spark, folder))


def price_band_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price band keeping the price text."""
    return price_band_text(clean_catalog(read_catalog(spark, folder), parse_prices=False))


def sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable tenth of the cleaned catalogue."""
    return sample_apps(clean_job(spark, folder))


def row_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """A random tenth of the cleaned catalogue's rows, each drawn by itself with a fixed seed."""
    return bernoulli_sample(clean_job(spark, folder), 0.1, 123)


def category_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category figures."""
    return category_summary(clean_job(spark, folder))


def dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated catalogue, written as a table and read back."""
    best = dedup_by_reviews(clean_job(spark, folder))
    path = replace_table(spark, table_path(spark, folder, "app_catalog_dedup"), lambda path: write_parquet(best, path))
    return read_parquet(spark, path)


def tier_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and apps per tier and type."""
    return tier_counts(clean_job(spark, folder))


def price_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paid-price figures per category."""
    return paid_price_stats(clean_job(spark, folder))


def category_leaders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five best apps per category."""
    return category_leaders(clean_job(spark, folder), 5)


def median_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median rating per category."""
    return approx_median_rating(clean_job(spark, folder))
