"""Grouping, ranking and pivoting operators.

Every aggregate here is a built-in Spark aggregate, so Spark combines partial results on the
map side before the shuffle: a key holding a third of all rows costs one partial row per
input partition, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, keys: Sequence[str], name: str = "requests", ordered: bool = True) -> DataFrame:
    """Rows per distinct key, most frequent first, ties by the keys ascending."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    if not ordered:
        return counts
    return counts.orderBy(F.col(name).desc(), *[F.col(k).asc() for k in keys])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without gaps or ties.

    Spark keeps only the leading ``k`` rows per group within each partition before the
    shuffle, so a group with many rows never moves in full.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_name: str) -> DataFrame:
    """Competition rank within each group: 1 + number of rows strictly ahead, ties sharing."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.rank().over(w))


def group_total_on_rows(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Put the sum of ``measure`` over each key group on every row of the group.

    NULL keys form their own groups. The frame is the whole group, so every row of a group
    is held by one task; prefer a grouped aggregate when one row per group is enough.
    """
    return df.withColumn(name, F.sum(measure).over(Window.partitionBy(*keys)))


def pivot_sum(df: DataFrame, key: str, pivot: str, values: Sequence[str], measure: str) -> DataFrame:
    """One row per ``key`` and one column per listed ``pivot`` value, holding the sum of ``measure``.

    Listing the values up front saves the job that would otherwise find them. A value with
    no row for a key gives NULL.
    """
    return df.where(F.col(pivot).isin(list(values))).groupBy(key).pivot(pivot, list(values)).agg(F.sum(measure))


def percent_of_total(
    df: DataFrame, parts: Sequence[str], prefix: str = "pct_", scale: str = "decimal(10,2)"
) -> DataFrame:
    """Add each part's percentage of the parts' sum, rounded half up to two decimals.

    Divides and multiplies in double precision before rounding; NULL when any part is NULL
    or the sum is 0.
    """
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    shares = {f"{prefix}{p}": (F.try_divide(F.col(p), total) * 100).cast(scale) for p in parts}
    return df.withColumns(shares)


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` holds; 0, never NULL, when none do."""
    return F.count(F.when(predicate, F.lit(1)))


def sum_or_zero(c: Column) -> Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0))
