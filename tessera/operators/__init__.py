"""Reusable DataFrame operators: aggregation, ranking, joins, layout, validation, sketches."""

from tessera.operators.aggregate import (
    count_where,
    frequency,
    group_total_on_rows,
    percent_of_total,
    pivot_sum,
    rank_within,
    sum_or_zero,
    top_k,
    top_k_per_group,
)
from tessera.operators.layout import cached, cluster_by, partition_spread, spread_for_cpu
from tessera.operators.quality import first_problem, split_by_problem
from tessera.operators.rows import apply_python, bernoulli_sample, with_columns_once
from tessera.operators.sketches import approx_distinct, approx_quantiles, approx_top_items

__all__ = [
    "apply_python",
    "bernoulli_sample",
    "approx_distinct",
    "approx_quantiles",
    "approx_top_items",
    "cached",
    "cluster_by",
    "count_where",
    "first_problem",
    "frequency",
    "group_total_on_rows",
    "partition_spread",
    "percent_of_total",
    "pivot_sum",
    "rank_within",
    "split_by_problem",
    "spread_for_cpu",
    "sum_or_zero",
    "top_k",
    "top_k_per_group",
    "with_columns_once",
]
