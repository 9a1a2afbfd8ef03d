"""Validation: name the first failing check of a row and split rows into passing and failing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_problem(checks: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure predicate holds, or NULL when all pass.

    A predicate that evaluates to NULL counts as passing.
    """
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def split_by_problem(
    df: DataFrame, checks: Sequence[tuple[str, Column]], name: str = "problem"
) -> tuple[DataFrame, DataFrame]:
    """Return ``(passing, failing)``: passing rows unchanged, failing rows with their problem."""
    flagged = df.withColumn(name, first_problem(checks))
    passing = flagged.where(F.col(name).isNull()).drop(name)
    failing = flagged.where(F.col(name).isNotNull())
    return passing, failing
