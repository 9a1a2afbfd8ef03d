"""Approximate aggregates with bounded memory.

Spark has built-in sketches for distinct counts (HyperLogLog) and quantiles (``percentile_approx``)
but none for frequent items, so the heavy-hitter summary below
runs as a per-partition pandas step over Arrow batches and merges the small summaries in
Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def approx_distinct(c: Column | str, relative_error: float = 0.01) -> Column:
    """Approximate distinct count, as a double, from a DataSketches HLL sketch.

    The sketch has 2^lgK registers with lgK chosen so that the relative standard error,
    about 1.04 / sqrt(2^lgK), is at most ``relative_error``. It stays in a compact sparse form
    while a group has few distinct values, which keeps per-group state small.
    """
    lg_k = min(21, max(4, math.ceil(math.log2((1.04 / relative_error) ** 2))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


@contextmanager
def unsorted_sketches(spark: SparkSession, groups: int = 10_000) -> Iterator[None]:
    """Let each task keep the sketches of so many groups while an aggregate is computed.

    Otherwise Spark sorts the rows of a task once it meets more than 128 groups, in memory that
    grows with the rows.
    """
    name = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, groups)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def approx_quantiles(c: Column | str, quantiles: list[float], rank_error: float = 0.001) -> Column:
    """Array of values from the group whose ranks lie within ``rank_error`` * n of each quantile."""
    accuracy = max(1, math.ceil(1.0 / rank_error))
    return F.percentile_approx(c, quantiles, accuracy)


def approx_top_items(df: DataFrame, key: str, k: int, error: float = 0.0005) -> DataFrame:
    """The ``k`` most frequent values of the string column ``key``, in one pass over the rows.

    ``estimate`` undercounts a value's true number of rows by at most ``error`` times the row
    count. Each partition sends at most 1/``error`` values to the merge, whatever the number
    of distinct values, so the shuffle stays small.
    """
    capacity = max(k, math.ceil(1.0 / error))

    # Defined here so that the function travels to the Python workers by value.
    def frequent_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Misra-Gries summary of one partition, fed one Arrow batch at a time.

        Each batch's exact counts are merged into the running summary; whenever it holds more
        than ``capacity`` items, the (capacity + 1)-th largest count is subtracted from all and
        items that reach zero are dropped. Every estimate undercounts by at most
        rows / (capacity + 1), and memory stays at ``capacity`` items plus one batch.
        """
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch[key].value_counts(dropna=False), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({key: summary.index.astype(object), "estimate": summary.to_numpy(dtype="int64")})

    summaries = df.select(key).mapInPandas(frequent_items, schema=f"`{key}` string, estimate bigint")
    merged = summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))
    return merged.orderBy(F.col("estimate").desc(), F.col(key).asc()).limit(k)
