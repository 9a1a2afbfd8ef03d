"""Sessionization: bursts of events per key separated by an idle gap, without hot-key tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(c))


def _wall(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def _split_by_gap(df: DataFrame, partition: list[str], start: str, end: str, gap: int, name: str) -> DataFrame:
    """Number runs within each partition: a run breaks where ``start`` is ``gap`` or more past the previous ``end``.

    Rows of a partition must not overlap in time, which holds for bucket summaries.
    """
    w = Window.partitionBy(*partition).orderBy(start)
    breaks = F.coalesce(F.col(start) - F.lag(end).over(w) >= gap, F.lit(True))
    running = Window.partitionBy(*partition).orderBy(start).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_break", breaks.cast("int")).withColumn(name, F.sum("_break").over(running))


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    measures: dict[str, Column],
    gap_minutes: int = 30,
    bucket_minutes: int | None = None,
    first_last: dict[str, str] | None = None,
) -> DataFrame:
    """One row per session of each ``key``: start, end, row count and summed ``measures``.

    Events of a key are ordered by ``time`` (a ``timestamp_ntz``); a session starts at the
    first event and at every event ``gap_minutes`` or more after the previous one.

    ``first_last`` maps a column to report to its name; the session then also carries
    ``first_<name>`` and ``last_<name>``, the column's value on its earliest and latest event
    (ties broken by the value itself, smallest first and largest last).

    Events are first summarised per key and time bucket. A bucket is at most ``gap_minutes``
    wide (the gap by default), so the events of one bucket always belong to one session and
    the summary is a plain grouped aggregate, combined on the map side. Sessions are then
    the runs of consecutive bucket summaries of a key less than a gap apart: the only window
    sees one row per active bucket of a key, however many rows a busy key has.
    """
    bucket_minutes = bucket_minutes or gap_minutes
    if bucket_minutes > gap_minutes:
        raise ValueError("bucket_minutes must not exceed gap_minutes")
    gap = gap_minutes * 60 * 1_000_000
    width = bucket_minutes * 60 * 1_000_000
    first_last = first_last or {}
    timed = events.select(
        key,
        _micros(time).alias("_t"),
        *[m.alias(n) for n, m in measures.items()],
        *[F.col(c).alias(f"_v_{n}") for c, n in first_last.items()],
    )
    # Earliest and latest (time, value) pairs; structs compare field by field, so these merge
    # across buckets exactly like the times do.
    pieces = timed.groupBy(key, F.floor(F.col("_t") / width).alias("_bucket")).agg(
        F.min("_t").alias("_start"),
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("requests"),
        *[F.sum(n).alias(n) for n in measures],
        *[F.min(F.struct("_t", f"_v_{n}")).alias(f"_first_{n}") for n in first_last.values()],
        *[F.max(F.struct("_t", f"_v_{n}")).alias(f"_last_{n}") for n in first_last.values()],
    )
    joined = _split_by_gap(pieces, [key], "_start", "_end", gap, "_session")
    sessions = joined.groupBy(key, "_session").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("requests").alias("requests"),
        *[F.sum(n).alias(n) for n in measures],
        *[F.min(f"_first_{n}").alias(f"_first_{n}") for n in first_last.values()],
        *[F.max(f"_last_{n}").alias(f"_last_{n}") for n in first_last.values()],
    )
    return sessions.select(
        key,
        _wall(F.col("_start")).alias("session_start"),
        _wall(F.col("_end")).alias("session_end"),
        "requests",
        *measures,
        *[
            col
            for n in first_last.values()
            for col in (
                F.col(f"_first_{n}").getField(f"_v_{n}").alias(f"first_{n}"),
                F.col(f"_last_{n}").getField(f"_v_{n}").alias(f"last_{n}"),
            )
        ],
    )
