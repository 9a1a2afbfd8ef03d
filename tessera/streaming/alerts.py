"""Alerts from the access log while it streams in: hosts with many failed requests in a short time.

Spark keeps one state per host: the failures seen so far or, once the host is reported, only that
it was. State and progress live in the checkpoint, and the file sink commits each micro-batch
once, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.referrals import AGENT_LINES, typed_requests
from tessera.streaming.logs import raw_stream, run_available, state_folder, stored_rows

SPAN_MINUTES = 10
MIN_FAILURES = 3
ALERTS = "host string, alerted_at timestamp_ntz"
_FAILURES = "host string, failed_at bigint, received_at bigint, line bigint"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def earliest_alert(known: np.ndarray, arriving: np.ndarray, span: int, min_failures: int) -> int | None:
    """When the ``arriving`` failures first complete ``min_failures`` less than ``span`` apart.

    Rows hold when a request failed, when its line was received and a hash of the line; times are
    in microseconds. Returns the time of receipt, or None.
    """
    times = sorted(known[:, 0].tolist())
    for failed_at, received_at in arriving[np.argsort(arriving[:, 1], kind="stable"), :2].tolist():
        at = bisect_left(times, failed_at)
        times.insert(at, failed_at)
        for first in range(max(0, at - min_failures + 1), at + 1):
            last = first + min_failures - 1
            if last < len(times) and times[last] - times[first] < span:
                return received_at
    return None


def _without_later_failures(span: int, min_failures: int):
    """Drops failures that some lines of the same chunk make needless, before rows move.

    Once enough of a host's failures lie close together it is reported, so what was received
    later tells nothing new. Even a host with most of all failures then sends few rows.
    """

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = frame.drop_duplicates().sort_values(["host", "failed_at"], ignore_index=True)
            ends = rows.shift(1 - min_failures)
            close = (ends["host"] == rows["host"]) & (ends["failed_at"] - rows["failed_at"] < span)
            received = rows["received_at"][::-1].rolling(min_failures).max()[::-1]
            reported = received[close].groupby(rows["host"][close]).min()
            yield rows[~(rows["received_at"] > rows["host"].map(reported))]

    return reduce


def host_alerts(lines: DataFrame, span_minutes: int = SPAN_MINUTES, min_failures: int = MIN_FAILURES) -> DataFrame:
    """One row per host of the streamed ``lines`` as soon as enough of its requests failed in a short time.

    Copies of a line count once, and late lines count whenever they come, so a host's failures
    are kept until it is reported; fewer than ``min_failures`` of them fall into any such span.
    A line with a wrong clock affects no other. ``alerted_at`` is when the line that completed the
    alert was received, given that lines arrive in order of receipt.
    """
    span = span_minutes * 60_000_000

    def micros(column: str) -> Column:
        return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {column})")

    def update(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, reported = state.get if state.exists else (b"", False)
        if reported:
            return
        known = np.frombuffer(known, dtype=np.int64).reshape(-1, 3)
        arriving = np.concatenate([f[["failed_at", "received_at", "line"]].to_numpy(dtype=np.int64) for f in frames])
        both, first = np.unique(np.concatenate([known, arriving]), axis=0, return_index=True)
        alerted_at = earliest_alert(known, both[first >= len(known)], span, min_failures)
        state.update((b"", True) if alerted_at is not None else (both.tobytes(), False))
        if alerted_at is not None:
            yield pd.DataFrame({"host": [key[0]], "alerted_at": [alerted_at]})

    good = typed_requests(lines.withColumn("line", F.xxhash64("value")), ["line"])
    failures = good.where((F.col("outcome") == "good") & F.col("status").between(400, 599)).select(
        "host", micros("event_time").alias("failed_at"), micros("received_at").alias("received_at"), "line"
    )
    fewer = failures.mapInPandas(_without_later_failures(span, min_failures), _FAILURES)
    alerts = fewer.groupBy("host").applyInPandasWithState(
        update, "host string, alerted_at bigint", "failures binary, reported boolean", "append", GroupStateTimeout.NoTimeout
    )
    return alerts.select("host", F.expr(f"timestampadd(MICROSECOND, alerted_at, {_EPOCH})").alias("alerted_at"))


def start_host_alerts(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    span_minutes: int = SPAN_MINUTES,
    min_failures: int = MIN_FAILURES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every host's alert once to a Parquet table."""
    alerts = host_alerts(lines, span_minutes, min_failures)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def host_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far, after catching up with the stream."""
    base = state_folder(spark, folder, "stream_host_alerts", AGENT_LINES)
    run_available(start_host_alerts(raw_stream(spark, folder, AGENT_LINES), f"{base}/table", f"{base}/checkpoint"))
    return stored_rows(spark, f"{base}/table", ALERTS)
