"""Continuous access-log jobs with Structured Streaming.

Each job reads log files as a stream, keeps its progress and state in a checkpoint folder,
and writes to a table that survives restarts: stopping a job and starting it again on the
same checkpoint continues where it stopped, without losing or repeating rows.

Sinks:

* parsed lines use the Parquet file sink, whose commit log makes every micro-batch land exactly once;
* the other results are written per micro-batch into a ``batch_id`` partition of its own,
  which a retried batch rewrites whole. Readers take the latest row per key of running
  counts and add up hourly counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.access_log import ACCESS_LOG_FIELDS, event_time_utc, status_class
from tessera.functions.text import to_long
from tessera.operators.rows import with_columns_once
from tessera.plans.logs import ACCESS_LINES, parse_access_log, parsed_only
from tessera.session import is_folder, path_exists, table_path
from tessera.sources.stored import file_signature

RAW_SCHEMA = "value string, received_at timestamp_ntz"
DEDUP_SCHEMA = f"{RAW_SCHEMA}, day string, batch_id bigint"
# Input files that one micro-batch takes at most, so that a backlog is worked off in parts.
FILES_PER_BATCH = 200


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# ---------------------------------------------------------------------------- helpers


def to_instant(wall_utc: Column | str) -> Column:
    """A UTC wall time (``timestamp_ntz``) as an instant, which watermarks and windows need.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    c = F.col(wall_utc) if isinstance(wall_utc, str) else wall_utc
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def to_wall(instant: Column | str) -> Column:
    """An instant back as its UTC wall time (``timestamp_ntz``)."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def read_file_stream(
    spark: SparkSession, path: str, schema: str = RAW_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the rows of Parquet files under ``path`` (a folder or a glob) as new files arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_files(folder: str, name: str) -> str:
    """A path that streams the single file ``<folder>/<name>.parquet``.

    The file source takes folders or globs; the one-character class turns the file name into
    a glob that matches only that file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has consumed all input present at start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_changes(changes_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changes_path)
        )

    return write


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a stream wrote at ``path``; empty when no micro-batch has written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_rows(
    spark: SparkSession, changes_path: str, keys: Sequence[str], values: Sequence[str], schema: str | None = None
) -> DataFrame:
    """The current result of an update log: per key, the values written by the latest batch.

    ``schema`` (of the key and value columns) gives an empty result before the first batch.
    """
    if schema is None:
        changes = spark.read.parquet(changes_path)
    elif not path_exists(spark, changes_path):
        return spark.createDataFrame([], schema)
    else:
        changes = spark.read.schema(f"{schema}, batch_id bigint").parquet(changes_path)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------------------- queries


def start_parsed_store(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed lines and append them, with ``received_at``, to a Parquet table."""
    parsed = parse_access_log(lines, keep=["received_at"])
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def start_status_counts(lines: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a running request count per status code ('' for unparsed lines)."""
    counts = parse_access_log(lines, ["status_code"]).groupBy("status_code").agg(F.count(F.lit(1)).alias("requests"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(changes))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_window_counts(events: DataFrame) -> DataFrame:
    """Requests per UTC hour window and status class."""
    start = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start")
    counted = events.select(start, status_class("status_code").alias("status_class")).groupBy("window_start", "status_class")
    counts = counted.agg(F.count(F.lit(1)).alias("requests"))
    end = F.timestamp_add("HOUR", F.lit(1), F.col("window_start"))
    return counts.select("window_start", end.alias("window_end"), "status_class", "requests")


def in_time(events: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Keep rows whose ``received_at`` is at most their hour window's end plus the lateness."""
    window_end = F.timestamp_add("HOUR", F.lit(1), F.date_trunc("hour", "event_time"))
    deadline = F.timestamp_add("HOUR", F.lit(lateness_hours), window_end)
    return events.where(F.col("received_at") <= deadline)


def start_hourly_windows(
    lines: DataFrame, counts: str, checkpoint: str, lateness_hours: int = 6, available_now: bool = True
) -> StreamingQuery:
    """Stream per-hour, per-status-class request counts with the fixed lateness rule.

    Whether a row is in time depends on that row alone, so each micro-batch is counted by itself
    and ``summed_windows`` adds the batches up. No state is kept that a wrong clock could close early.
    """
    parsed = parsed_only(parse_access_log(lines, keep=["received_at"]))
    timed = with_columns_once(parsed, {"event_time": event_time_utc("log_date", "log_time", "tz")})
    timely = in_time(timed.where(F.col("event_time").isNotNull()), lateness_hours)
    write = _write_changes(counts)
    writer = (
        timely.select("status_code", "event_time")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write(hourly_window_counts(batch), batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def summed_windows(spark: SparkSession, counts: str) -> DataFrame:
    """The hourly counts of all micro-batches written so far."""
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, status_class string, requests bigint, batch_id bigint"
    stored = stored_rows(spark, counts, schema)
    return stored.groupBy("window_start", "window_end", "status_class").agg(F.sum("requests").alias("requests"))


def start_dedup_store(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each distinct (value, received_at) once, dropping re-delivered copies however late they come.

    Copies share ``received_at``, so each micro-batch is compared only with the stored rows of the
    days it holds. A retried batch replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format("received_at", "yyyy-MM-dd"), F.lit("none"))
        fresh = batch.select("value", "received_at", day.alias("day")).distinct()
        spark = batch.sparkSession
        if path_exists(spark, table):
            days = [r["day"] for r in fresh.select("day").distinct().collect()]
            stored = stored_rows(spark, table, DEDUP_SCHEMA).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
            same = [fresh[c].eqNullSafe(stored[c]) for c in ("day", "value", "received_at")]
            fresh = fresh.join(stored, same, "left_anti")
        (
            fresh.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(table)
        )

    writer = lines.select("value", "received_at").writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_closed_sessions(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    gap_minutes: int = 30,
    lateness_hours: int = 6,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each host's visit session to a Parquet table once it can no longer change.

    Sessions are Spark session windows over the request time: a request ``gap_minutes`` or
    more after the previous one of its host opens a new session. A session is final, and
    written exactly once, when the event-time watermark (latest request time seen minus
    ``lateness_hours``) passes its end; requests later than that are dropped. Sessions still
    open when the input pauses are written when later requests move the watermark on.
    """
    parsed = parsed_only(parse_access_log(lines))
    events = parsed.select(
        "host",
        to_instant(event_time_utc("log_date", "log_time", "tz")).alias("_t"),
        F.coalesce(to_long("size"), F.lit(0)).alias("_bytes"),
    ).where(F.col("_t").isNotNull())
    sessions = (
        events.withWatermark("_t", f"{lateness_hours} hours")
        .groupBy("host", F.session_window("_t", f"{gap_minutes} minutes").alias("_s"))
        .agg(
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.count(F.lit(1)).alias("requests"),
            F.sum("_bytes").alias("bytes"),
        )
    )
    out = sessions.select(
        "host", to_wall("_first").alias("session_start"), to_wall("_last").alias("session_end"), "requests", "bytes"
    )
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


# ---------------------------------------------------------------------------- jobs


def raw_stream(spark: SparkSession, folder: str, table: str = ACCESS_LINES) -> DataFrame:
    """The raw lines of ``table`` as a stream."""
    return read_file_stream(spark, table_files(folder, table), max_files_per_trigger=FILES_PER_BATCH)


def state_folder(spark: SparkSession, folder: str, name: str, table: str = ACCESS_LINES) -> str:
    """Output and checkpoint folder of a job over the log ``table`` of ``folder``.

    A log that is a folder of files keeps one state as files arrive; a log that is a single
    file starts anew when the file is replaced.
    """
    source = f"{folder.rstrip('/')}/{table}.parquet"
    version = "files" if is_folder(spark, source) else file_signature(spark, source)
    return table_path(spark, folder, f"stream/{name}/{version}")


def store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw log into the parsed table and return the table after catching up."""
    base = state_folder(spark, folder, "stream_parsed_log")
    run_available(start_parsed_store(raw_stream(spark, folder), f"{base}/table", f"{base}/checkpoint"))
    schema = ", ".join(f"{name} string" for name in ACCESS_LOG_FIELDS) + ", received_at timestamp_ntz"
    return stored_rows(spark, f"{base}/table", schema)


def status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running request counts per status code after catching up with the stream."""
    base = state_folder(spark, folder, "stream_status_counts")
    run_available(start_status_counts(raw_stream(spark, folder), f"{base}/changes", f"{base}/checkpoint"))
    return latest_rows(spark, f"{base}/changes", ["status_code"], ["requests"], "status_code string, requests bigint")


def hourly_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly request windows per status class after catching up with the stream."""
    base = state_folder(spark, folder, "stream_hourly_windows")
    run_available(start_hourly_windows(raw_stream(spark, folder), f"{base}/counts", f"{base}/checkpoint"))
    return summed_windows(spark, f"{base}/counts").select("window_start", "window_end", "status_class", "requests")


def dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated raw log after catching up with the stream."""
    base = state_folder(spark, folder, "stream_dedup_log")
    run_available(start_dedup_store(raw_stream(spark, folder), f"{base}/table", f"{base}/checkpoint"))
    return stored_rows(spark, f"{base}/table", DEDUP_SCHEMA).select("value", "received_at")
