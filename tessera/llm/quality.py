"""Quality rules: fixed limits plus robust outlier detection per language and source.

Every text is described by a few counts, from which a vector of transformed statistics is
taken. For each language and source the minimum covariance determinant estimate (the centre
and covariance of the most concentrated part of the documents) says what is usual there;
documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, documents, saved, words_of
from tessera.operators.rows import with_columns_once

SYMBOLS = "#*$%&|<>"
# Marks that ordinary sentences rarely hold; commas, stops, dashes and quotes are not among them.
MARKS = SYMBOLS + r"!?=~^_@{}\[\]\\/"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Share of a group's documents that the estimate is fitted to, and refinement steps.
CORE_SHARE = 0.75
STEPS = 3
# Groups with fewer documents are judged together with the others of their language.
MIN_GROUP = 50
# Squared Mahalanobis distance beyond which a document is rejected.
MAX_DISTANCE = 25.0

# Statistics and the smallest standard deviation that counts as real spread in each.
STATISTICS = {"_marks": 0.05, "_capitals": 0.05, "_repeated": 0.15, "_word_length": 0.1}


def _count(text: Column, characters: str) -> Column:
    """How many characters of the regular-expression class body ``characters`` the text holds."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted positions ``starts``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        start,
        lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).cast("long").alias("n"), at.alias("last")
        ),
        lambda acc: acc["n"],
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and helper columns.

    A null text counts as one without words. ``n_repeat_words`` counts the words inside
    five-word windows that occur at least twice in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    df = with_columns_once(docs, {"_words": words_of(text), "_lines": lines})
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    df = with_columns_once(df, {"_windows": windows})
    # Only texts in which some window recurs need the positions in order of their hashes.
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = with_columns_once(df, {"_by_hash": F.when(recurs, by_hash)})
    twice = F.filter(
        "_by_hash",
        lambda x, k: (x["h"] == F.get("_by_hash", k + 1)["h"]) | (x["h"] == F.get("_by_hash", k - 1)["h"]),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words(starts), F.lit(0)).cast("long"),
        "_n_marks": _count(text, MARKS),
        "_n_capitals": _count(text, r"\p{Lu}"),
    }
    return with_columns_once(df, counts).drop("_words", "_lines", "_windows", "_by_hash")


def text_statistics() -> dict[str, Column]:
    """The transformed statistic vector, from the columns of ``text_counts``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "_marks": F.log1p(F.col("_n_marks") / words),
        "_capitals": F.sqrt(F.col("_n_capitals") / chars),
        "_repeated": F.sqrt(F.col("n_repeat_words") / words),
        "_word_length": F.log(chars / words),
    }


def _distance(features: Sequence[str]) -> Column:
    """Squared Mahalanobis distance from the columns ``m_i`` (centre) and ``l_i_j`` (Cholesky factor)."""
    scaled: list[Column] = []
    for i, name in enumerate(features):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * scaled[j]
        scaled.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in scaled[1:]), scaled[0] * scaled[0])


def _factor(estimates: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Cholesky factor of each group's covariance ``c_i_j``, with a floor under every variance."""
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.lit(floor * floor) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            root = F.sqrt(F.greatest(rest, F.lit(floor * floor))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", root)
    return estimates.drop(*[f"c_{i}_{j}" for i in range(len(floors)) for j in range(i + 1)])


def robust_estimates(df: DataFrame, group: str, spread_floor: dict[str, float]) -> DataFrame:
    """Minimum-covariance-determinant centre and Cholesky factor of each group.

    Starts from medians and median deviations, then repeatedly refits to the
    ``CORE_SHARE`` of documents closest to the current estimate.
    """
    features, floors = list(spread_floor), list(spread_floor.values())
    size = range(len(features))
    centres = df.groupBy(group).agg(*[F.percentile_approx(c, 0.5).alias(f"m_{i}") for i, c in enumerate(features)])
    spread = [F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{i}")), 0.5) for i, c in enumerate(features)]
    start = df.join(centres, group).groupBy(group).agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in size],
        *[F.pow(1.4826 * s, 2).alias(f"c_{i}_{i}") for i, s in enumerate(spread)],
    )
    start = start.withColumns({f"c_{i}_{j}": F.lit(0.0) for i in size for j in range(i)})
    estimates = _factor(start, floors)
    for _ in range(STEPS):
        measured = df.join(estimates, group).select(group, *features, _distance(features).alias("_d"))
        limits = measured.groupBy(group).agg(F.percentile_approx("_d", CORE_SHARE).alias("_limit"))
        core = measured.join(limits, group).where(F.col("_d") <= F.col("_limit"))
        moments = core.groupBy(group).agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
            *[F.covar_pop(features[i], features[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)],
        )
        estimates = saved(_factor(moments, floors))
    return estimates


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (text, lang, source): its counts, ``base_failed`` and ``kept``.

    All columns of ``docs`` but the text are returned. A text fails the fixed limits with fewer
    than ten words or more than a fifth of its words in repeated windows. The others are kept
    unless they are outliers in their language and source; small sources are pooled within
    their language, and where even that pool is small only the fixed limits decide. Null
    languages and sources form groups of their own. Repeated rows are judged alike.
    """
    counted = with_columns_once(text_counts(docs).drop("text"), text_statistics())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = saved(
        counted.withColumns({"base_failed": failed, "_origin": F.struct("lang", "source")}).drop("_n_marks", "_n_capitals")
    )
    sound = counted.where(~F.col("base_failed"))
    sizes = sound.groupBy("_origin").agg(F.count(F.lit(1)).alias("_n"))
    own = F.col("_n") >= MIN_GROUP
    pool = F.struct(F.col("_origin.lang").alias("lang"), F.when(own, F.col("_origin.source")).alias("source"), own.alias("own"))
    pools = saved(sizes.select("_origin", pool.alias("_pool")))
    estimates = robust_estimates(sound.join(pools, "_origin").select("_pool", *STATISTICS), "_pool", STATISTICS)
    large = sizes.join(pools, "_origin").groupBy("_pool").agg(F.sum("_n").alias("_n")).where(F.col("_n") >= MIN_GROUP)
    usable = pools.join(estimates.join(large.drop("_n"), "_pool"), "_pool").drop("_pool")
    judged = counted.join(usable, "_origin", "left")
    usual = F.coalesce(_distance(list(STATISTICS)) <= MAX_DISTANCE, F.lit(True))
    helpers = [c for c in usable.columns] + list(STATISTICS)
    return judged.withColumns({"distance": _distance(list(STATISTICS)), "kept": ~F.col("base_failed") & usual}).drop(*helpers)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_quality(documents(spark, folder).select("doc_id", "text", "lang", "source"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    verdicts = judge_quality(keyed.select("_key", "text", "lang", "source"))
    good = verdicts.where("kept").select("_key", F.struct("lang", "source").alias("_from")).distinct()
    keyed = keyed.withColumn("_from", F.struct("lang", "source"))
    return keyed.join(good, ["_key", "_from"], "left_semi").select(*docs.columns)
