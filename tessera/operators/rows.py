"""Row-level hooks: applying a caller's Python function to columns, and random sampling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_python(df: DataFrame, fn: Callable, columns: Sequence[str], return_type: DataType | str) -> DataFrame:
    """Replace each of ``columns`` with ``fn(value)``, for logic Spark's functions cannot express.

    Values travel to Python in Arrow batches rather than one row at a time. Prefer built-in
    expressions where they exist: they stay in generated code on the executors.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumns({c: udf(F.col(c)) for c in columns})


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is computed exactly once per row.

    The optimizer pushes a filter below the projection that defines a column by copying the
    column's expression into the filter, so an expensive expression that is later filtered
    on runs twice. Passing the row through a one-element ``inline`` stops that: filters on the
    new columns stay above it and read the computed values.
    """
    row = F.struct(*[F.col(c) for c in df.columns], *[expr.alias(name) for name, expr in columns.items()])
    return df.select(F.inline(F.array(row)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    The same seed gives the same rows only for the same partitioning of the input; use a
    key hash (``functions.hash_fraction_below``) when the choice must not depend on layout.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
