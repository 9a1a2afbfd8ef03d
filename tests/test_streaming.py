"""Continuous jobs: exactly-once results across stops and restarts on the same checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.sessions import sessionize
from tessera.plans.logs import parse_access_log, with_event_time
from tessera.streaming.logs import (
    RAW_SCHEMA,
    latest_rows,
    read_file_stream,
    run_available,
    start_closed_sessions,
    start_dedup_store,
    start_hourly_windows,
    start_parsed_store,
    start_status_counts,
    summed_windows,
)

T0 = dt.datetime(2025, 7, 13, 14, 0, 5)


def _line(host, hour, status, size="100"):
    return f'{host} - - [13/Jul/2025:{hour:02d}:00:01 -0400] "GET /p HTTP/1.0" {status} {size}'


# Made-up raw batches: each list becomes one file of the incoming folder.
BATCHES = [
    [(_line("a", 10, 200), T0), (_line("b", 10, 404), T0 + dt.timedelta(seconds=1)), ("junk line", T0)],
    [(_line("a", 10, 200), T0), (_line("c", 11, 500, "-"), T0 + dt.timedelta(hours=1))],
    [(_line("d", 10, 200), T0 + dt.timedelta(hours=8)), (_line("e", 11, 200), T0 + dt.timedelta(hours=2))],
]


def _drop(spark, folder, i):
    spark.createDataFrame(BATCHES[i], RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")


def _run_twice(spark, tmp_path, start, **kwargs):
    """Feed two files, stop, feed the third, restart on the same checkpoint; run once more."""
    incoming = str(tmp_path / "incoming")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i in range(2):
        _drop(spark, incoming, i)

    def lines():
        return read_file_stream(spark, incoming, max_files_per_trigger=1)

    run_available(start(lines(), out, checkpoint, **kwargs))
    _drop(spark, incoming, 2)
    run_available(start(lines(), out, checkpoint, **kwargs))
    run_available(start(lines(), out, checkpoint, **kwargs))
    return out


def test_parsed_store_keeps_every_row_once(spark, tmp_path):
    out = _run_twice(spark, tmp_path, start_parsed_store)
    stored = spark.read.parquet(out)
    assert stored.count() == sum(len(b) for b in BATCHES)
    hosts = sorted(r.host for r in stored.collect())
    assert hosts == ["", "a", "a", "b", "c", "d", "e"]


def test_status_counts_continue_after_restart(spark, tmp_path):
    out = _run_twice(spark, tmp_path, start_status_counts)
    counts = {r.status_code: r.requests for r in latest_rows(spark, out, ["status_code"], ["requests"]).collect()}
    assert counts == {"200": 4, "404": 1, "500": 1, "": 1}


def test_dedup_drops_copies_that_arrive_after_a_restart(spark, tmp_path):
    out = _run_twice(spark, tmp_path, start_dedup_store)
    rows = sorted((r.value, r.received_at) for r in spark.read.parquet(out).collect())
    expected = sorted({row for batch in BATCHES for row in batch})
    assert rows == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hourly_windows_drop_late_rows(spark, tmp_path, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = _run_twice(spark, tmp_path, start_hourly_windows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = summed_windows(spark, out).collect()
    got = sorted((r.window_start, r.status_class, r.requests) for r in got)
    two_pm, three_pm = dt.datetime(2025, 7, 13, 14), dt.datetime(2025, 7, 13, 15)
    # Line d arrives 8 hours after its window opened (window end + 7 h) and is dropped.
    assert got == [(two_pm, "2xx", 2), (two_pm, "4xx", 1), (three_pm, "2xx", 1), (three_pm, "5xx", 1)]


def test_closed_sessions_are_written_once_and_match_the_batch_sessions(spark, tmp_path):
    base = dt.datetime(2025, 7, 13, 10, 0, 0)

    def line(host, t):
        return f'{host} - - [{t:%d}/Jul/2025:{t:%H:%M:%S} +0000] "GET /p HTTP/1.0" 200 10'

    # Made-up requests: two hosts with gaps below and above thirty minutes.
    early = [(line(h, base + dt.timedelta(minutes=m)), base) for h, ms in [("a", [0, 10, 39, 80]), ("b", [5, 50])] for m in ms]
    late = [(line("c", base + dt.timedelta(hours=12)), base + dt.timedelta(hours=12))]
    incoming, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(early, RAW_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch=0")
    run_available(start_closed_sessions(read_file_stream(spark, incoming), out, checkpoint))
    spark.createDataFrame(late, RAW_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch=1")
    run_available(start_closed_sessions(read_file_stream(spark, incoming), out, checkpoint))
    run_available(start_closed_sessions(read_file_stream(spark, incoming), out, checkpoint))
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).where("host <> 'c'").collect())
    events = with_event_time(parse_access_log(spark.createDataFrame(early, RAW_SCHEMA), keep=["received_at"]))
    batch = sessionize(events, "host", "event_time", {"bytes": F.col("size").cast("bigint")})
    assert streamed == sorted(tuple(r) for r in batch.collect())
    assert len(streamed) == 4


def test_stream_jobs_on_an_empty_log_return_empty_tables(spark, tmp_path):
    from tessera.streaming import logs as streaming_logs

    folder = str(tmp_path / "empty")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{folder}/access_lines.parquet")
    jobs = (
        streaming_logs.store_job,
        streaming_logs.status_counts_job,
        streaming_logs.hourly_windows_job,
        streaming_logs.dedup_job,
    )
    for job in jobs:
        assert job(spark, folder).count() == 0


def test_late_new_rows_are_stored_and_a_future_clock_closes_nothing(spark, tmp_path):
    # Made-up batches: the first holds a line dated ten years ahead, the second new rows received earlier.
    ahead = 'z - - [13/Jul/2035:10:00:01 -0400] "GET /p HTTP/1.0" 200 1'
    first = [(_line("a", 10, 200), T0), (ahead, T0)]
    second = [(_line("b", 10, 200), T0 - dt.timedelta(hours=3)), (_line("a", 10, 200), T0), (_line("c", 10, 200), T0), (None, None)]
    incoming = str(tmp_path / "in")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{incoming}/batch={i}")
        run_available(start_dedup_store(read_file_stream(spark, incoming), str(tmp_path / "t"), str(tmp_path / "c1")))
        run_available(start_hourly_windows(read_file_stream(spark, incoming), str(tmp_path / "w"), str(tmp_path / "c2")))
    stored = [(r.value, r.received_at) for r in spark.read.parquet(str(tmp_path / "t")).collect()]
    assert len(stored) == 5 and set(stored) == set(first + second)
    windows = {r.window_start.year: r.requests for r in summed_windows(spark, str(tmp_path / "w")).collect()}
    assert windows == {2025: 4, 2035: 1}
