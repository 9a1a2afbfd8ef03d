"""Approximate jobs hold their error bounds against exact answers computed by brute force."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from support import data_root
from tessera.operators.sketches import approx_distinct, unsorted_sketches
from tessera.plans import apps, logs

FOLDERS = ("sf0.01", "odd")


def _parsed(spark, folder):
    rows = logs.parsed_only(logs.parsed_log(spark, folder)).select("host", "log_date", "path", "status_code", "size")
    return rows.collect()


def _rank_ok(values, value, q, slack):
    """Whether ``value`` occurs in ``values`` at a rank within q*n +- slack*n."""
    ordered = sorted(values)
    n = len(ordered)
    lo = sum(v < value for v in ordered)
    hi = sum(v <= value for v in ordered)
    return value in ordered and lo <= q * n + slack * n and hi >= q * n - slack * n


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_hosts_within_five_percent(spark, name):
    folder = os.path.join(data_root(), name)
    exact = defaultdict(set)
    for r in _parsed(spark, folder):
        exact[r.log_date].add(r.host)
    got = {r.log_date: r.approx_hosts for r in logs.approx_hosts_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, hosts in exact.items():
        assert abs(got[day] - len(hosts)) <= 0.05 * len(hosts)


def _sort_fallbacks(plan):
    """Tasks of the aggregates in an executed ``plan`` that went over to sorting their rows."""
    own = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    below = sum(_sort_fallbacks(children.apply(i)) for i in range(children.size()))
    return below + (own.get().value() if own.isDefined() else 0)


def test_distinct_hosts_of_many_days_need_no_sort(spark):
    days = spark.range(3000).selectExpr("concat('h', id) AS host", "cast(id % 300 AS string) AS log_date")
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        limit = spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold")
        with unsorted_sketches(spark):
            counted = days.groupBy("log_date").agg(approx_distinct("host").alias("n"))
            assert len(counted.collect()) == 300
        assert _sort_fallbacks(counted._jdf.queryExecution().executedPlan()) == 0
        assert spark.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold") == limit
    finally:
        spark.conf.set(name, before)
    assert {round(r.approx_hosts) for r in logs.approx_hosts_per_day(days).collect()} == {10}


@pytest.mark.parametrize("name", FOLDERS)
def test_size_percentiles_within_rank_bound(spark, name):
    folder = os.path.join(data_root(), name)
    sizes = defaultdict(list)
    for r in _parsed(spark, folder):
        if r.size.isdigit():
            sizes[r.status_code].append(int(r.size))
    got = {r.status_code: r for r in logs.size_percentiles_job(spark, folder).collect()}
    assert set(got) == set(sizes)
    for status, values in sizes.items():
        assert got[status].responses == len(values)
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(values, got[status][field], q, 0.01)


@pytest.mark.parametrize("name", FOLDERS)
def test_median_rating_within_rank_bound(spark, name):
    folder = os.path.join(data_root(), name)
    ratings = defaultdict(list)
    for r in apps.clean_job(spark, folder).select("category", "rating").collect():
        try:
            value = float(r.rating)
        except (TypeError, ValueError):
            continue
        if 1.0 <= value <= 5.0:
            ratings[r.category].append(value)
    got = {r.category: r for r in apps.median_rating_job(spark, folder).collect()}
    assert set(got) == set(ratings)
    for category, values in ratings.items():
        assert got[category].rated == len(values)
        assert _rank_ok(values, got[category].median_rating, 0.5, 0.01)


@pytest.mark.parametrize("name", FOLDERS)
def test_heavy_paths_within_bounds(spark, name):
    folder = os.path.join(data_root(), name)
    counts = Counter(r.path for r in _parsed(spark, folder))
    n = sum(counts.values())
    got = {r.path: r.approx_requests for r in logs.heavy_paths_job(spark, folder).collect()}
    assert len(got) == min(20, len(counts))
    for path, estimate in got.items():
        assert abs(estimate - counts[path]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert {p for p, c in counts.items() if c > kth + 0.002 * n} <= set(got)


def test_row_sample_is_a_repeatable_tenth(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = Counter(map(tuple, apps.clean_job(spark, folder).collect()))
    sample = Counter(map(tuple, apps.row_sample_job(spark, folder).collect()))
    assert sample == Counter(map(tuple, apps.row_sample_job(spark, folder).collect()))
    assert not sample - rows
    assert abs(sample.total() - rows.total() / 10) <= 5 * (rows.total() * 0.09) ** 0.5
