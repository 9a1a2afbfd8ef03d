"""Alerts while the log streams in: exactly once, whatever the batches, with late lines and copies."""

from __future__ import annotations

import datetime as dt
import random

from tessera.streaming.alerts import ALERTS, start_host_alerts
from tessera.streaming.logs import RAW_SCHEMA, read_file_stream, run_available, stored_rows

START = dt.datetime(2025, 7, 13, 12, 0, 0)


def _line(host, minute, status, path="/p"):
    # Made-up request in the format with referrer and agent.
    at = (START + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{at} +0000] "GET {path} HTTP/1.0" {status} 5 "-" "browser"'


def _log(seed=1):
    """Rows (value, received_at) in order of receipt, some of them late or delivered twice."""
    rng, rows = random.Random(seed), []
    for host, n in (("busy", 300), ("calm", 9), ("twice", 12), ("late", 8), *((f"h{i}", 12) for i in range(25))):
        for _ in range(n):
            minute, status = rng.uniform(0, 120), rng.choice([200, 404, 500, 304])
            received = START + dt.timedelta(minutes=minute + rng.choice([0, 0, 1, 200]))
            rows += [(_line(host, minute, status, f"/{rng.random()}"), received)] * rng.choice([1, 1, 2])
    rows += [(_line("wrong-clock", -9_000_000, 404), START), ("junk", START)]
    return sorted(rows, key=lambda r: r[1])


def _expected(rows):
    found, seen = {}, {}
    for value, received in dict.fromkeys(rows):
        host = value.split(" ")[0]
        if value == "junk" or int(value.split('" ')[1].split(" ")[0]) < 400:
            continue
        times = seen.setdefault(host, [])
        times.append(dt.datetime.strptime(value.split("[")[1][:20], "%d/%b/%Y:%H:%M:%S"))
        times.sort()
        if any(c - a < dt.timedelta(minutes=10) for a, c in zip(times, times[2:])):
            found.setdefault(host, received)
    return found


def test_each_host_is_reported_once_however_the_stream_is_cut(spark, tmp_path):
    rows = _log()
    expected = _expected(rows)
    assert 5 < len(expected) < 29
    for cuts in ([len(rows)], [90, 91, 400, len(rows)]):
        base, start = f"{tmp_path}/{len(cuts)}", 0
        for i, end in enumerate(cuts):
            spark.createDataFrame(rows[start:end], RAW_SCHEMA).write.parquet(f"{base}/incoming/batch={i}")
            start = end
            # Each part is followed by a stop and a restart from the checkpoint.
            run_available(start_host_alerts(read_file_stream(spark, f"{base}/incoming"), f"{base}/table", f"{base}/checkpoint"))
        got = stored_rows(spark, f"{base}/table", ALERTS).collect()
        assert len(got) == len(expected) and {r.host: r.alerted_at for r in got} == expected
