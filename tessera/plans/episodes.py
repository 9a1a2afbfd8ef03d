"""TV episode ratings: season means, chart series, season statistics, top episodes and a trend line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import top_k_per_group
from tessera.sources.files import read_csv_inferred, read_table

EPISODES = "episodes"

# Mean rating per integer season, in SQL over a registered view of the episodes.
SEASON_MEAN_QUERY = """
SELECT CAST(season AS INT) AS season, MEAN(imdb_rating) AS mean_rating
FROM IDENTIFIER(:view)
GROUP BY CAST(season AS INT)
ORDER BY season ASC
"""


def read_episode_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the episode CSV with a header, letting Spark infer the column types."""
    return read_csv_inferred(spark, path)


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The episode table of ``folder``."""
    return read_table(spark, folder, EPISODES)


def _rated(c: str = "imdb_rating"):
    """The rating when it is a number: neither NULL nor NaN."""
    return F.when(~F.isnan(c), F.col(c))


def season_means(episodes: DataFrame, view: str = "episodes") -> DataFrame:
    """Mean rating per season, seasons ascending with NULL first, asked in SQL over a view.

    A NaN rating makes its season's mean NaN, as a plain mean does.
    """
    episodes.createOrReplaceTempView(view)
    return episodes.sparkSession.sql(SEASON_MEAN_QUERY, args={"view": view})


def chart_series(means: DataFrame) -> DataFrame:
    """One row with aligned arrays: ``xs`` the seasons and ``ys`` the means, NULL season first.

    Both arrays come from one sorted array of (season, mean) pairs, so element i of each
    belongs to the same season. The input has one row per season, so the array is small.
    """
    pair = F.struct(
        F.col("season").isNotNull().alias("k"), F.col("season").alias("s"), F.col("mean_rating").alias("m")
    )
    pairs = F.sort_array(F.collect_list(pair))
    ordered = means.agg(pairs.alias("_p"))
    return ordered.select(
        F.transform("_p", lambda p: p["s"]).alias("xs"), F.transform("_p", lambda p: p["m"]).alias("ys")
    )


def season_stats(episodes: DataFrame) -> DataFrame:
    """Per season: episodes, rated episodes, lowest, highest, mean and sample deviation of ratings.

    Missing and NaN ratings are ignored.
    """
    r = _rated()
    stats = episodes.groupBy("season").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count(r).alias("rated"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("sd_rating"),
    )
    return stats.orderBy(F.col("season").asc_nulls_first())


def top_episodes(episodes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-rated episodes of each season (ties by episode id)."""
    rated = episodes.where(F.col("season").isNotNull() & _rated().isNotNull())
    ranked = top_k_per_group(rated, ["season"], [F.col("imdb_rating").desc(), F.col("episode_id").asc()], k)
    return ranked.select("season", "rank", "episode_id", "title", "imdb_rating")


def rating_trend(stats: DataFrame) -> DataFrame:
    """Least-squares line of mean rating against season: one point per season, unweighted."""
    points = stats.where(F.col("season").isNotNull() & F.col("mean_rating").isNotNull())
    x = F.col("season").cast("double")
    y = F.col("mean_rating")
    fitted = points.agg(
        F.count(F.lit(1)).alias("seasons"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.var_pop(x).alias("_vx"),
    )
    ok = (F.col("seasons") >= 2) & (F.col("_vx") > 0)
    return fitted.select(
        "seasons",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
    )


# ---------------------------------------------------------------------------- jobs


def season_mean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per season."""
    return season_means(read_episodes(spark, folder))


def series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of season means."""
    return chart_series(season_mean_job(spark, folder))


def season_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rating statistics per season."""
    return season_stats(read_episodes(spark, folder))


def top_per_season_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three best episodes per season."""
    return top_episodes(read_episodes(spark, folder), 3)


def rating_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of season mean rating."""
    return rating_trend(season_stats(read_episodes(spark, folder)))
