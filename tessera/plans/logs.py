"""Web server access logs: parse raw lines once, then traffic reports over the parsed table.

Parsing is a single projection of built-in regex functions, so it runs in generated code on
the executors and never shuffles. The jobs parse each version of the raw log once into a
stored Parquet table (good lines and quarantined lines as two partitions) and read only the
columns they need from it. Every report is one grouped aggregate (partial aggregation before
the shuffle, so a relay host sending a tenth of all lines costs one partial row per
partition) or a bounded top-k. Reports take a parsed DataFrame, so they run the same over the
stored table or over lines parsed on the fly with ``parse_access_log``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.access_log import (
    ACCESS_LOG_FIELDS,
    access_log_field,
    access_log_fields,
    event_time_utc,
    log_day,
    status_class,
)
from tessera.functions.text import digits_only, to_long
from tessera.operators.aggregate import count_where, frequency, sum_or_zero, top_k, top_k_per_group
from tessera.operators.layout import cluster_by, spread_for_cpu
from tessera.operators.rows import with_columns_once
from tessera.operators.sessions import sessionize
from tessera.operators.sketches import approx_distinct, approx_quantiles, approx_top_items, unsorted_sketches
from tessera.session import ensure_checkpoint_dir, table_path
from tessera.sources.files import open_writers, read_table, write_partitioned
from tessera.sources.stored import input_files, read_files, refresh_table, replace_table

ACCESS_LINES = "access_lines"
log = logging.getLogger(__name__)
PARSED_SCHEMA = ", ".join(f"{name} string" for name in ACCESS_LOG_FIELDS)
# Layout of the stored parse; a new layout gets a new folder instead of reading an old one.
PARSED_LAYOUT = "outcome-partitioned-1"


# ---------------------------------------------------------------------------- parsing


def parse_access_log(
    lines: DataFrame, fields: Sequence[str] = ACCESS_LOG_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Turn a ``value`` column of raw lines into the requested text fields, plus ``keep`` columns.

    One output row per input row; a line that does not follow the grammar gives ``''`` in
    every field. Up to two fields are extracted directly; more come from one pass that splits
    the whole line at once.

    The fields leave through a one-row ``inline``, which the optimizer does not look through:
    filters and derived columns downstream then read the parsed values instead of repeating
    the regular expression once per reference.
    """
    fields = list(fields)
    lines = spread_for_cpu(lines)
    if len(fields) <= 2:
        staged = lines.select(*[access_log_field("value", name).alias(name) for name in fields], *keep)
        parsed = [F.col(name) for name in fields]
    else:
        staged = lines.select(access_log_fields("value").alias("_fields"), *keep)
        parsed = [F.col("_fields")[ACCESS_LOG_FIELDS.index(name)].alias(name) for name in fields]
    row = F.struct(*parsed, *[F.col(k) for k in keep])
    return staged.select(F.inline(F.array(row)))


def parsed_only(parsed: DataFrame) -> DataFrame:
    """Keep the lines that followed the grammar; a parsed line always has a host."""
    return parsed.where(F.col("host") != "")


def read_access_lines(spark: SparkSession, folder: str, columns: Sequence[str] = ("value",)) -> DataFrame:
    """The raw log table of ``folder``: one row per received line."""
    return read_table(spark, folder, ACCESS_LINES, list(columns))


def parsed_log(
    spark: SparkSession, folder: str, fields: Sequence[str] = ACCESS_LOG_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """The parsed log of ``folder``: ``fields`` (plus ``keep`` raw columns) of every raw line.

    Every file of the raw table is parsed once and stored as Parquet below the shared checkpoint
    folder; every report then reads just the columns it needs from that table instead of
    running the regular expression over the raw lines again.
    """
    return read_parsed_table(spark, ensure_parsed_table(spark, folder))["all"].select(*fields, *keep)


def parsed_table_path(spark: SparkSession, folder: str) -> str:
    """Where the parsed log of ``folder`` is stored."""
    return table_path(spark, folder, f"access_log_parsed/{PARSED_LAYOUT}")


def ensure_parsed_table(spark: SparkSession, folder: str) -> list[str]:
    """Parse and store the raw files that are new since the last time; return the paths of the whole parse."""
    source = f"{folder.rstrip('/')}/{ACCESS_LINES}.parquet"

    def write(files: Sequence[str], path: str) -> None:
        log.info("parsing %d new files of the access log", len(files))
        write_parsed_table(read_files(spark, source, files, ["value", "received_at"]), path)

    return refresh_table(spark, parsed_table_path(spark, folder), source, write)


def write_parsed_table(lines: DataFrame, path: str) -> None:
    """Parse raw lines once into a table with two partitions, replacing earlier output.

    ``outcome=parsed`` holds the lines that follow the grammar as nine fields with
    ``received_at``; ``outcome=quarantine`` holds the other lines unchanged in ``value``, with
    nine empty fields. Every input row lands in exactly one of the two.
    """
    parsed = parse_access_log(lines, keep=["value", "received_at"])
    good = F.col("host") != ""
    out = parsed.select(
        *ACCESS_LOG_FIELDS,
        "received_at",
        F.when(~good, F.col("value")).alias("value"),
        F.when(good, F.lit("parsed")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    # Two outcomes only: each task writes its share of both, so no redistribution is needed.
    # Static overwrite replaces the whole table, both outcomes included.
    with open_writers(lines.sparkSession, 2):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("outcome")
            .parquet(path)
        )


def read_parsed_table(spark: SparkSession, paths: Sequence[str]) -> dict[str, DataFrame]:
    """The stored parse: ``all`` rows, the ``parsed`` and ``quarantine`` tables, and their ``counts``."""
    schema = f"{PARSED_SCHEMA}, received_at timestamp_ntz, value string, outcome string"
    # Each path is the root of its own partition folders.
    stored = reduce(DataFrame.unionAll, [spark.read.schema(schema).parquet(path) for path in paths])
    return {
        "all": stored,
        "parsed": stored.where(F.col("outcome") == "parsed").select(*ACCESS_LOG_FIELDS, "received_at"),
        "quarantine": stored.where(F.col("outcome") == "quarantine").select("value", "received_at"),
        "counts": stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")),
    }


# ---------------------------------------------------------------------------- reports


def requests_by(parsed: DataFrame, field: str, ordered: bool = True) -> DataFrame:
    """Requests per distinct value of ``field``, most first, ties by value."""
    return frequency(parsed, [field], "requests", ordered)


def requests_by_time(parsed: DataFrame, grain: str = "second") -> DataFrame:
    """Busiest times of day over all days: ``second`` ranks ``HH:mm:ss``, ``hour`` ranks ``HH``."""
    if grain == "second":
        return requests_by(parsed, "log_time")
    if grain == "hour":
        return frequency(parsed.select(F.substring("log_time", 1, 2).alias("log_time")), ["log_time"])
    raise ValueError(f"unknown grain {grain!r}")


def bytes_by_path(parsed: DataFrame) -> DataFrame:
    """Bytes per path, largest first, skipping responses whose size is ``-``."""
    kept = parsed.where(F.col("size") != "-")
    totals = kept.groupBy("path").agg(F.sum(to_long("size")).alias("total_size"))
    return totals.orderBy(F.col("total_size").desc_nulls_last(), F.col("path").asc())


def status_by_day(parsed: DataFrame, status: str = "404") -> DataFrame:
    """Responses with one status per log day, most first; the status is compared as text."""
    hits = parsed.where(F.col("status_code") == F.lit(status))
    counts = hits.groupBy("log_date", "status_code").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col("log_date").asc())


def first_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in arrival order (``received_at``, then ``value``)."""
    return top_k(lines.select("value", "received_at"), n, [F.col("received_at").asc(), F.col("value").asc()])


def redelivered(lines: DataFrame) -> DataFrame:
    """Raw rows that arrived more than once: same ``value`` and same ``received_at``."""
    copies = lines.groupBy("value", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


def with_event_time(
    parsed: DataFrame, columns: Sequence[str] = ("host", "path", "status_code", "size", "received_at")
) -> DataFrame:
    """Parsed lines with the request's UTC time; ``columns`` are carried along unchanged.

    Only the carried columns and the three the time is built from pass the point where the
    time is computed, so the scan below still reads just those.
    """
    carried = [c for c in columns if c != "received_at"]
    inputs = parsed_only(parsed).select(*dict.fromkeys([*columns, "log_date", "log_time", "tz"]))
    timed = with_columns_once(inputs, {"event_time": event_time_utc("log_date", "log_time", "tz")})
    return timed.select(*carried, "event_time", *(["received_at"] if "received_at" in columns else []))


def visit_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per host, bursts of requests separated by ``gap_minutes`` or more of silence.

    Works on the rows of ``with_event_time``; rows without a request time are left out.
    """
    timed = events.where(F.col("event_time").isNotNull())
    sessions = sessionize(timed, "host", "event_time", {"bytes": F.coalesce(to_long("size"), F.lit(0))}, gap_minutes)
    return sessions.withColumn("bytes", F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint"))


def entry_and_exit_pages(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per path: visit sessions that start on it and sessions that end on it.

    A session's entry page is the path of its earliest request and its exit page that of its
    latest (ties at the same second go to the smallest and the largest path).
    """
    timed = events.where(F.col("event_time").isNotNull())
    sessions = sessionize(timed, "host", "event_time", {}, gap_minutes, first_last={"path": "path"})
    # Each session counts once as an entry of its first path and once as an exit of its last.
    ends = F.array(
        F.struct(F.col("first_path").alias("path"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
        F.struct(F.col("last_path").alias("path"), F.lit(0).alias("entry"), F.lit(1).alias("exit")),
    )
    return sessions.select(F.inline(ends)).groupBy("path").agg(
        F.sum("entry").cast("bigint").alias("entries"), F.sum("exit").cast("bigint").alias("exits")
    )


def daily_summary(parsed: DataFrame) -> DataFrame:
    """Per log day: requests, distinct hosts, bytes, not-found and server-error responses."""
    return (
        parsed_only(parsed)
        .groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("host").alias("hosts"),
            sum_or_zero(to_long("size")).alias("bytes"),
            count_where(F.col("status_code") == "404").alias("not_found"),
            count_where(F.col("status_code").startswith("5")).alias("server_errors"),
        )
    )


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """Requests per log day and local hour, busiest first."""
    hours = parsed_only(parsed).select("log_date", F.substring("log_time", 1, 2).try_cast("int").alias("hour"))
    return frequency(hours, ["log_date", "hour"])


def top_paths_per_day(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths of each log day, ranked 1..k (ties by path)."""
    counts = parsed_only(parsed).groupBy("log_date", "path").agg(F.count(F.lit(1)).alias("requests"))
    ranked = top_k_per_group(counts, ["log_date"], [F.col("requests").desc(), F.col("path").asc()], k)
    return ranked.select("log_date", "rank", "path", "requests")


def status_by_method(parsed: DataFrame) -> DataFrame:
    """Methods against status classes: one count column per class, and the method's total."""
    status = F.col("status_code")
    return (
        parsed_only(parsed)
        .groupBy("method")
        .agg(
            *[count_where(status.startswith(d)).alias(f"s{d}xx") for d in "2345"],
            F.count(F.lit(1)).alias("total"),
        )
    )


def traffic_rollup(parsed: DataFrame) -> DataFrame:
    """Requests and hosts per day, status class and method, with the subtotals of every choice of these.

    A null stands for all values. Requests are counted per host first, so the eight kinds of total are
    made from far fewer rows than the log has. A host counts in a total with the first of its rows
    there, found by sorting each host's rows in three ways; hosts need not be told apart again for every total.
    """
    keys = ["log_date", "status_class", "method"]
    classed = parsed_only(parsed).withColumn("status_class", status_class("status_code"))
    per_host = classed.groupBy(*keys, "host").agg(F.count(F.lit(1)).alias("n"))
    # An explicit width keeps small partitions from being merged, which bounds what a task sorts.
    per_host = cluster_by(per_host, ["host"], int(parsed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kinds = [(keys, F.lit(True))]
    for i in range(len(keys)):
        # Rows of one total stand together where its columns come first in the order.
        order = keys[i:] + keys[:i]
        before = F.lag(F.struct(*order)).over(Window.partitionBy("host").orderBy(*order))
        per_host = per_host.withColumn("_before", before)
        for kind in [order[:1], order[:2]] + ([[]] if i == 0 else []):
            same = reduce(Column.__and__, [F.col("_before")[c].eqNullSafe(F.col(c)) for c in kind], F.col("_before").isNotNull())
            name = f"_first_{len(kinds)}"
            per_host = per_host.withColumn(name, ~same)
            kinds.append((kind, F.col(name)))
        per_host = per_host.drop("_before")
    totals = [
        F.struct(
            F.lit(i).alias("_kind"),
            *[(F.col(c) if c in kind else F.lit(None).cast("string")).alias(c) for c in keys],
            "n",
            first.cast("bigint").alias("first"),
        )
        for i, (kind, first) in enumerate(kinds)
    ]
    totals = per_host.select(F.inline(F.array(*totals))).groupBy("_kind", *keys)
    return totals.agg(F.sum("n").alias("requests"), F.sum("first").alias("hosts")).drop("_kind")


def host_activity(events: DataFrame) -> DataFrame:
    """Per host: requests, bytes, distinct paths, first and last request time (UTC)."""
    return events.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        sum_or_zero(to_long("size")).alias("bytes"),
        F.count_distinct("path").alias("paths"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def error_rate_by_path(parsed: DataFrame, min_requests: int = 100) -> DataFrame:
    """Share of 4xx and 5xx responses per path with at least ``min_requests`` requests."""
    status = F.col("status_code")
    per_path = (
        parsed_only(parsed)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            count_where(status.startswith("4") | status.startswith("5")).alias("errors"),
        )
        .where(F.col("requests") >= min_requests)
    )
    rated = per_path.withColumn("error_rate", F.col("errors") / F.col("requests"))
    return rated.orderBy(F.col("error_rate").desc(), F.col("requests").desc(), F.col("path").asc())


def _dated(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose log date is a real calendar day, with it as ``log_day``."""
    dated = with_columns_once(parsed_only(parsed), {"log_day": log_day("log_date")})
    return dated.where(F.col("log_day").isNotNull())


def weekday_traffic(parsed: DataFrame) -> DataFrame:
    """Requests per ISO weekday (1 = Monday) of the local log date, with the mean per day."""
    per_day = _dated(parsed).groupBy("log_date", "log_day").agg(F.count(F.lit(1)).alias("n"))
    per_weekday = per_day.groupBy((F.weekday("log_day") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("requests")
    )
    return per_weekday.withColumn("mean_per_day", F.col("requests") / F.col("days"))


def daily_anomalies(parsed: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Days whose request count lies more than ``threshold`` population deviations from the mean.

    The statistics run over one row per calendar day, so the global window holds at most a
    few thousand rows whatever the log volume.
    """
    per_day = _dated(parsed).groupBy("log_day").agg(F.count(F.lit(1)).alias("requests"))
    everything = Window.partitionBy()
    scored = per_day.select(
        "log_day",
        "requests",
        F.avg("requests").over(everything).alias("_mean"),
        F.stddev_pop("requests").over(everything).alias("_sd"),
    )
    scored = scored.where(F.col("_sd") > 0).withColumn("z", (F.col("requests") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > threshold).select("log_day", "requests", "z")


def status_trend(parsed: DataFrame) -> DataFrame:
    """Per calendar day and status class: requests, share of the day, and the change in share
    against the same weekday a week earlier (NULL when that day has no such requests).

    Works on one row per day and class, so the windows stay small whatever the log volume.
    """
    per_class = (
        _dated(parsed)
        .groupBy("log_day", F.concat(F.substring("status_code", 1, 1), F.lit("xx")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    day = Window.partitionBy("log_day")
    shared = per_class.withColumn("share", F.col("requests") / F.sum("requests").over(day))
    week_before = (
        Window.partitionBy("status_class")
        .orderBy(F.unix_date("log_day"))
        .rangeBetween(-7, -7)
    )
    return shared.withColumn("share_change", F.col("share") - F.first("share").over(week_before))


def new_hosts_per_day(parsed: DataFrame) -> DataFrame:
    """Number of hosts whose first calendar day in the log is each day."""
    first = _dated(parsed).groupBy("host").agg(F.min("log_day").alias("log_day"))
    return first.groupBy("log_day").agg(F.count(F.lit(1)).alias("new_hosts"))


def host_retention(parsed: DataFrame) -> DataFrame:
    """How many of the hosts first seen in a week return a given number of weeks later.

    Weeks begin on Monday. The windows run over one row per host and active week, then over the result.
    """
    week = F.date_sub("log_day", F.weekday("log_day"))
    active = _dated(parsed).select("host", week.alias("week")).distinct()
    since = active.withColumn("first_week", F.min("week").over(Window.partitionBy("host")))
    later = F.expr("datediff(week, first_week) div 7").cast("int")
    returned = since.groupBy("first_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("hosts"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("hosts"))).over(Window.partitionBy("first_week"))
    return returned.withColumn("share", F.col("hosts") / everyone)


def approx_hosts_per_day(parsed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct hosts per log day (HyperLogLog sketch, under 1% standard error).

    The few rows are computed at once and saved, with one sketch for each day in memory.
    """
    spark = parsed.sparkSession
    ensure_checkpoint_dir(spark)
    days = parsed_only(parsed).groupBy("log_date").agg(approx_distinct("host", relative_error).alias("approx_hosts"))
    with unsorted_sketches(spark):
        return days.checkpoint()


def size_percentiles(parsed: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric response sizes per status."""
    sized = parsed_only(parsed).where(digits_only("size")).select("status_code", to_long("size").alias("size"))
    stats = sized.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("responses"),
        approx_quantiles("size", [0.5, 0.9, 0.99], rank_error).alias("_q"),
    )
    return stats.select(
        "status_code",
        "responses",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def size_by_status(parsed: DataFrame) -> DataFrame:
    """Per status: responses, responses with a numeric size, their total and mean size."""
    stats = (
        parsed_only(parsed)
        .groupBy("status_code")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            count_where(digits_only("size")).alias("sized"),
            F.sum(to_long("size")).alias("total_size"),
        )
    )
    return stats.withColumn("mean_size", F.try_divide(F.col("total_size"), F.col("sized")).cast("double"))


def heavy_paths(parsed: DataFrame, k: int = 20, error: float = 0.0005) -> DataFrame:
    """Approximately the ``k`` most requested paths, from one pass with bounded memory."""
    top = approx_top_items(parsed_only(parsed).select("path"), "path", k, error)
    return top.select("path", F.col("estimate").cast("double").alias("approx_requests"))


# ---------------------------------------------------------------------------- jobs


def parse_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the whole raw log anew, store it in place of the earlier parse and read it back.

    The stored table is the one the reports read; it also keeps ``received_at`` and, for
    lines that do not follow the grammar, the raw line.
    """
    files = input_files(spark, f"{folder.rstrip('/')}/{ACCESS_LINES}.parquet")
    lines = read_access_lines(spark, folder, ["value", "received_at"])
    path = replace_table(spark, parsed_table_path(spark, folder), lambda path: write_parsed_table(lines, path), files)
    return read_parsed_table(spark, [path])["all"].select(*ACCESS_LOG_FIELDS)


def protocol_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per protocol, in no particular order."""
    return requests_by(parsed_log(spark, folder, ["protocol"]), "protocol", ordered=False)


def status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes, most frequent first."""
    return requests_by(parsed_log(spark, folder, ["status_code"]), "status_code")


def method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Request methods, most frequent first."""
    return requests_by(parsed_log(spark, folder, ["method"]), "method")


def path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most requested paths."""
    return requests_by(parsed_log(spark, folder, ["path"]), "path")


def date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest log days."""
    return requests_by(parsed_log(spark, folder, ["log_date"]), "log_date")


def host_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent client hosts."""
    return requests_by(parsed_log(spark, folder, ["host"]), "host")


def time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest times of day, to the second."""
    return requests_by_time(parsed_log(spark, folder, ["log_time"]), "second")


def bytes_by_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served per path, largest first."""
    return bytes_by_path(parsed_log(spark, folder, ["path", "size"]))


def not_found_job(spark: SparkSession, folder: str) -> DataFrame:
    """404 responses per day, most first."""
    return status_by_day(parsed_log(spark, folder, ["log_date", "status_code"]), "404")


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw lines in arrival order."""
    return first_lines(read_access_lines(spark, folder, ["value", "received_at"]), 5)


def redelivered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows received more than once."""
    return redelivered(read_access_lines(spark, folder, ["value", "received_at"]))


def event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines with their UTC request time."""
    return with_event_time(parsed_log(spark, folder, keep=["received_at"]))


def sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visit sessions per host with a thirty-minute idle gap."""
    fields = ["host", "size", "log_date", "log_time", "tz"]
    return visit_sessions(with_event_time(parsed_log(spark, folder, fields), ["host", "size"]), 30)


def entry_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each path opens and closes a visit session."""
    fields = ["host", "path", "log_date", "log_time", "tz"]
    return entry_and_exit_pages(with_event_time(parsed_log(spark, folder, fields), ["host", "path"]), 30)


def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic figures per log day."""
    return daily_summary(parsed_log(spark, folder, ["host", "log_date", "status_code", "size"]))


def hourly_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per log day and hour."""
    return hourly_traffic(parsed_log(spark, folder, ["host", "log_date", "log_time"]))


def top_paths_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most requested paths of each log day."""
    return top_paths_per_day(parsed_log(spark, folder, ["host", "log_date", "path"]), 10)


def status_by_method_job(spark: SparkSession, folder: str) -> DataFrame:
    """Methods against status classes."""
    return status_by_method(parsed_log(spark, folder, ["host", "method", "status_code"]))


def traffic_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by day, status class and method with all subtotals."""
    return traffic_rollup(parsed_log(spark, folder, ["host", "log_date", "status_code", "method"]))


def host_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host activity over parsed lines."""
    fields = ["host", "path", "size", "log_date", "log_time", "tz"]
    return host_activity(with_event_time(parsed_log(spark, folder, fields), ["host", "path", "size"]))


def error_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failure share of paths with at least 100 requests."""
    return error_rate_by_path(parsed_log(spark, folder, ["host", "path", "status_code"]), 100)


def weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per weekday."""
    return weekday_traffic(parsed_log(spark, folder, ["host", "log_date"]))


def anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days with unusual request volume."""
    return daily_anomalies(parsed_log(spark, folder, ["host", "log_date"]))


def status_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily status-class shares and their week-on-week change."""
    return status_trend(parsed_log(spark, folder, ["host", "log_date", "status_code"]))


def new_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts seen for the first time per day."""
    return new_hosts_per_day(parsed_log(spark, folder, ["host", "log_date"]))


def host_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that come back in later weeks."""
    return host_retention(parsed_log(spark, folder, ["host", "log_date"]))


def approx_hosts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct hosts per day."""
    return approx_hosts_per_day(parsed_log(spark, folder, ["host", "log_date"]))


def size_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate size percentiles per status."""
    return size_percentiles(parsed_log(spark, folder, ["host", "status_code", "size"]))


def size_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served per status."""
    return size_by_status(parsed_log(spark, folder, ["host", "status_code", "size"]))


def heavy_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate twenty most requested paths."""
    return heavy_paths(parsed_log(spark, folder, ["host", "path"]), 20)


def partitioned_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store parsed lines partitioned by calendar day, replacing only the days in the input."""
    path = table_path(spark, folder, "access_log_by_day")
    store_by_day(parsed_log(spark, folder), path)
    return read_by_day(spark, path)


def store_by_day(parsed: DataFrame, path: str) -> None:
    """Write parsed lines with a real calendar date into ``path``, one partition per day.

    Only the days present in ``parsed`` are replaced, so a rerun or a late batch for one day
    leaves the other days untouched and never doubles a day.
    """
    write_partitioned(_dated(parsed).select(*ACCESS_LOG_FIELDS, "log_day"), path, ["log_day"])


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned log table with its declared schema."""
    return spark.read.schema(f"{PARSED_SCHEMA}, log_day date").parquet(path)


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not follow the log grammar, unchanged, from the stored parse of the raw log.

    The same pass stored the good lines, parsed, in the table's other partition. How many rows each
    of the two holds is logged, as a warning so that it shows without further settings.
    """
    tables = read_parsed_table(spark, ensure_parsed_table(spark, folder))
    rows = dict(tables["counts"].collect())
    log.warning("access log: %d rows parsed, %d in quarantine", rows.get("parsed", 0), rows.get("quarantine", 0))
    return tables["quarantine"]
