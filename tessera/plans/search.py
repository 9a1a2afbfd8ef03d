"""Finding apps by search text: an inverted index of the catalogue and relevance scores over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.apps import clean_job

# Runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
SEARCHES = ("game for kids", "EDUCATION lite", "ñandú")
# How soon repeating a word stops to help, and how much long texts count less.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def app_texts(catalog: DataFrame) -> DataFrame:
    """Each app of ``catalog`` (app, genres) with the words of its name and of all its different genres, each genre once."""
    genres = catalog.select("app", "genres").distinct().groupBy("app").agg(F.collect_list("genres").alias("genres"))
    return genres.select("app", F.flatten(F.transform(F.concat(F.array("app"), "genres"), _words)).alias("words"))


def search_apps(catalog: DataFrame, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """For every search text, all apps that hold one of its words, the most relevant first.

    A word counts more the fewer apps hold it, the more often the app repeats it and the shorter the
    app's text is. Letter case and word order of a search make no difference.
    """
    spark = catalog.sparkSession
    texts = app_texts(catalog).withColumn("size", F.size("words"))
    totals = texts.agg(F.count(F.lit(1)).alias("apps"), F.avg("size").alias("mean_size"))
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(_words(F.col("search")))).alias("word"))
    # The searches are few, so apps without any of their words are left out before anything moves.
    postings = texts.select("app", "size", F.explode("words").alias("word")).join(F.broadcast(asked.select("word").distinct()), "word")
    postings = postings.groupBy("word", "app", "size").agg(F.count(F.lit(1)).alias("times"))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("apps") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weighed = holding.crossJoin(totals).select("word", rarity.alias("rarity"), "mean_size")
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("size") / F.col("mean_size")
    weight = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scored = postings.join(weighed, "word").join(asked, "word").groupBy("search", "app").agg(F.sum(weight).alias("score"))
    return scored.orderBy("search", F.col("score").desc(), "app")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apps for three example searches."""
    return search_apps(clean_job(spark, folder))
