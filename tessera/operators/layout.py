"""Physical layout: co-locating rows by key, and caching a table while it is queried."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-redistribute rows so that all rows of a key land in one partition.

    Without ``partitions`` the width follows ``spark.sql.shuffle.partitions`` and adaptive
    execution may coalesce it; a key never spans partitions either way.
    """
    if partitions is None:
        return df.repartition(*keys)
    return df.repartition(partitions, *keys)


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread ``df`` over at least ``min_partitions`` tasks before CPU-heavy row work.

    A large input already arrives in many splits and is returned as it is. An input that
    Spark reads as a few splits (one big row group, say) would leave most cores idle during
    parsing, so it is hash-partitioned on each row's position id: the spread is even even when
    many rows are identical copies, it needs no sort, and a retried task sees the same rows
    because the id depends only on the input split and the row's place in it.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.monotonically_increasing_id())


def partition_spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: its row count and the number of distinct partitions holding its rows."""
    tagged = df.select(*keys, F.spark_partition_id().alias("_partition"))
    per_partition = tagged.groupBy(*keys, "_partition").agg(F.count(F.lit(1)).alias("_rows"))
    return per_partition.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("partitions")
    )


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` in executor storage for the queries inside the block, then release it.

    Caching is lazy; the first action inside the block fills the cache.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
