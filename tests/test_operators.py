"""Reusable operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.operators import (
    approx_top_items,
    cluster_by,
    first_problem,
    partition_spread,
    percent_of_total,
    pivot_sum,
    spread_for_cpu,
    top_k_per_group,
)
from tessera.operators.sessions import sessionize
from tessera.plans import logs


def test_heavy_hitters_within_bound(spark):
    rng = random.Random(7)
    # A made-up skewed key distribution: one key holds a third of the rows, then a long tail.
    keys = ["hot"] * 20000 + [f"k{int(rng.paretovariate(1.2))}" for _ in range(40000)] + [f"u{i}" for i in range(5000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "path string").repartition(6)
    error = 0.001
    got = {r["path"]: r["estimate"] for r in approx_top_items(df, "path", 10, error).collect()}
    exact = Counter(keys)
    n = len(keys)
    assert len(got) == 10
    for key, estimate in got.items():
        assert exact[key] - error * n <= estimate <= exact[key]
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, c in exact.items() if c > tenth + 2 * error * n}
    assert must <= set(got)


def _sessions_by_hand(rows, gap):
    out = []
    by_host = {}
    for host, t, size in rows:
        by_host.setdefault(host, []).append((t, size))
    for host, events in by_host.items():
        events.sort()
        start = prev = events[0][0]
        count, total = 0, 0
        for t, size in events:
            if t - prev >= gap:
                out.append((host, start, prev, count, total))
                start, count, total = t, 0, 0
            count += 1
            total += size
            prev = t
        out.append((host, start, prev, count, total))
    return sorted(out)


def test_sessions_match_a_sequential_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 7, 1)
    # Made-up request times for three hosts, with gaps on both sides of thirty minutes.
    rows = []
    for host in ["busy", "quiet", "h3"]:
        t = base
        for _ in range(400 if host == "busy" else 40):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 90, 600]), seconds=rng.randint(0, 59))
            rows.append((host, t, rng.randint(0, 100)))
    rows += rows[:5]  # repeated rows count each time
    df = spark.createDataFrame(rows, "host string, event_time timestamp_ntz, size long")
    expected = _sessions_by_hand(rows, dt.timedelta(minutes=30))
    for bucket in (None, 5, 30):
        got = sessionize(df, "host", "event_time", {"bytes": F.col("size")}, gap_minutes=30, bucket_minutes=bucket)
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_pivot_and_shares(spark):
    rows = [(0, "A", 23), (0, "B", 100), (0, "C", 37), (1, "A", 5), (2, "A", 0), (2, "B", 0), (2, "C", 0)]
    df = spark.createDataFrame(rows, "age int, d string, n int")
    pivot = pivot_sum(df, "age", "d", ["A", "B", "C"], "n")
    shares = {r["age"]: r for r in percent_of_total(pivot, ["A", "B", "C"]).collect()}
    assert str(shares[0]["pct_A"]) == "14.37"
    assert shares[1]["B"] is None and shares[1]["pct_A"] is None
    assert shares[2]["pct_A"] is None


def test_top_k_per_group_numbers_without_gaps(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 2)], "g string, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("a", 3, 1), ("a", 3, 2), ("b", 2, 1)]


def test_first_problem_takes_the_first_failing_check(spark):
    df = spark.createDataFrame([(None, -1), (1, -1), (1, 5), (None, 5)], "a int, b int")
    problem = first_problem([("no_a", F.col("a").isNull()), ("neg_b", F.col("b") < 0)])
    assert [r[0] for r in df.select(problem).collect()] == ["no_a", "neg_b", None, "no_a"]


def test_clustered_keys_live_in_one_partition(spark):
    df = spark.range(5000).select((F.col("id") % 37).alias("k"), F.lit(None).cast("string").alias("n"))
    spread = partition_spread(cluster_by(df, ["k", "n"]), ["k", "n"])
    assert {r["partitions"] for r in spread.collect()} == {1}
    assert spread.agg(F.sum("rows")).collect()[0][0] == 5000


def test_spread_for_cpu_keeps_rows_and_splits_copies(spark):
    df = spark.range(100).coalesce(1)
    spread = spread_for_cpu(df, 4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in spread.collect()) == list(range(100))
    copies = spark.range(4000).select(F.lit("same line").alias("value")).coalesce(1)
    sizes = spread_for_cpu(copies, 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and max(r["count"] for r in sizes) < 2000
    wide = spark.range(100).repartition(8)
    assert spread_for_cpu(wide, 4) is wide


def test_python_hook_matches_the_built_in_zero_fill(spark):
    from pyspark.sql.types import IntegerType

    from tessera.operators import apply_python

    def empty_to_zero(value):
        return int(value) if value else 0

    rows = [(None, 5, None), (3, None, 0)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    by_python = apply_python(df, empty_to_zero, ["a", "b", "c"], IntegerType()).collect()
    by_spark = df.select(*[F.coalesce(c, F.lit(0)).alias(c) for c in ["a", "b", "c"]]).collect()
    assert by_python == by_spark


def test_bernoulli_sample_is_a_repeatable_subset(spark):
    from tessera.operators import bernoulli_sample

    df = spark.range(20000).repartition(4, "id")
    first = {r.id for r in bernoulli_sample(df, 0.1, 123).collect()}
    again = {r.id for r in bernoulli_sample(df, 0.1, 123).collect()}
    assert first == again and first <= set(range(20000))
    assert 1600 < len(first) < 2400


def test_traffic_rollup_tells_hosts_apart_once(spark):
    rng = random.Random(4)
    # Made-up requests of a few hosts.
    rows = [(f"h{rng.randrange(9)}", f"d{rng.randrange(3)}", rng.choice(["200", "404"]), rng.choice(["GET", "PUT"])) for _ in range(60)]
    rollup = logs.traffic_rollup(spark.createDataFrame(rows, "host string, log_date string, status_code string, method string"))
    hosts, requests = defaultdict(set), Counter()
    for host, day, status, method in rows:
        for kind in itertools.product((day, None), (f"{status[0]}xx", None), (method, None)):
            hosts[kind].add(host)
            requests[kind] += 1
    assert sorted(map(str, map(tuple, rollup.collect()))) == sorted(str((*k, requests[k], len(hosts[k]))) for k in hosts)
    # Rows of hosts are not multiplied by the kinds of total and then compared again.
    assert "Expand" not in rollup._jdf.queryExecution().executedPlan().toString()
