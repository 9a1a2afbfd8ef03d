"""Web logs in the longer format, with referrer and user agent: intake, crawlers, broken links, sources.

Lines are taken in once per version of the raw table: copies of a delivery go, good lines are stored
typed and timed, and bad ones unchanged in a quarantine. The reports read the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.access_log import ACCESS_LOG_FIELDS, ACCESS_LOG_GRAMMAR, event_time_utc
from tessera.functions.text import to_long
from tessera.operators.rows import with_columns_once
from tessera.operators.sessions import sessionize
from tessera.session import table_path
from tessera.sources.files import read_table
from tessera.sources.stored import input_files, refresh_table, replace_table

AGENT_LINES = "agent_lines"
REQUESTS = (
    "host string, event_time timestamp_ntz, method string, path string, protocol string, status int, "
    "bytes bigint, referrer string, agent string, received_at timestamp_ntz"
)
# The line, then referrer and agent in quotes. Any other line is taken whole by the second alternative.
_WHOLE_LINE = r"^(?:" + ACCESS_LOG_GRAMMAR + r' "([^"]*)" "([^"]*)"|[\s\S]*)\z'
# The first nine fields hold no space and the last two no quote.
_REWRITE = " ".join(f"${i}" for i in range(1, 11)) + '"$11'
# What the agents of crawlers that declare themselves contain.
CRAWLER_NAMES = "(?i)bot|crawler|spider"


# ---------------------------------------------------------------------------- intake


def take_in(lines: DataFrame) -> DataFrame:
    """Each distinct row of ``lines`` (value, received_at) as a typed request; see ``typed_requests``."""
    return typed_requests(lines.select("value", "received_at").distinct())


def typed_requests(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every row of ``lines`` (value, received_at) as a typed request, with its ``keep`` columns.

    ``outcome`` is ``good``, or ``quarantine`` for a line that breaks the format or names a date or
    time that does not exist; only such rows keep the raw line in ``value``.
    """
    parts = F.split(F.regexp_replace(F.coalesce("value", F.lit("")), _WHOLE_LINE, _REWRITE), " ", 10)
    parsed = with_columns_once(lines.select("value", "received_at", *keep), {"_parts": parts})
    field = {name: F.col("_parts")[i] for i, name in enumerate(ACCESS_LOG_FIELDS)}
    timed = with_columns_once(parsed, {"event_time": event_time_utc(field["log_date"], field["log_time"], field["tz"])})
    good = F.col("event_time").isNotNull()
    last = F.split(F.col("_parts")[9], '"')
    return timed.select(
        field["host"].alias("host"),
        "event_time",
        *[field[name].alias(name) for name in ("method", "path", "protocol")],
        field["status_code"].try_cast("int").alias("status"),
        to_long(field["size"]).alias("bytes"),
        last[0].alias("referrer"),
        last[1].alias("agent"),
        "received_at",
        F.when(~good, F.col("value")).alias("value"),
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
        *keep,
    )


def _store(spark: SparkSession, folder: str, path: str) -> None:
    take_in(read_table(spark, folder, AGENT_LINES, ["value", "received_at"])).write.partitionBy("outcome").parquet(path)


def _stored(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    stored = spark.read.schema(f"{REQUESTS}, value string, outcome string").parquet(path)
    return stored.where(F.col("outcome") == outcome).drop("outcome")


def _taken_in(spark: SparkSession, folder: str) -> str:
    """Where the current lines of ``folder`` are stored; copies may lie in several files, so any new one renews the table."""
    source = f"{folder.rstrip('/')}/{AGENT_LINES}.parquet"
    table = table_path(spark, folder, "agent_log_requests")
    return refresh_table(spark, table, source, lambda files, path: _store(spark, folder, path), by_file=False)[0]


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """The good requests of ``folder``, taken in before or now."""
    return _stored(spark, _taken_in(spark, folder), "good").drop("value")


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``folder`` that are no good requests, as they were received."""
    return _stored(spark, _taken_in(spark, folder), "quarantine").select("value", "received_at")


# ---------------------------------------------------------------------------- reports


def crawlers(requests: DataFrame, min_rate: float = 60, min_variety: float = 0.5) -> DataFrame:
    """Hosts that ask for many different paths at a high rate per active hour.

    ``declared`` says whether an agent of the host calls itself a crawler. Paths and hours are
    each made distinct by a grouping of their own, so a busy host is combined before it moves.
    """
    per_path = requests.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("agent").rlike(CRAWLER_NAMES)).alias("declared")
    )
    per_host = per_path.groupBy("host").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("paths"), F.max("declared").alias("declared")
    )
    hour = F.substring(F.col("event_time").cast("string"), 1, 13)
    hours = requests.select("host", hour.alias("hour")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("active_hours"))
    rated = per_host.join(hours, "host").select(
        "host",
        "requests",
        "active_hours",
        (F.col("requests") / F.col("active_hours")).alias("rate"),
        "paths",
        (F.col("paths") / F.col("requests")).alias("variety"),
        (F.col("requests") / requests.agg(F.count(F.lit(1))).scalar()).alias("share"),
        "declared",
    )
    return rated.where((F.col("rate") >= min_rate) & (F.col("variety") >= min_variety))


def broken_links(requests: DataFrame) -> DataFrame:
    """Pages that link to missing paths: failed requests, hosts that met them, and when."""
    failed = requests.where((F.col("status") == 404) & F.contains("referrer", F.lit("://")))
    return failed.groupBy("referrer", "path").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("host").alias("hosts"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def referring_site(referrer: Column) -> Column:
    """The site's name in lower case, ``direct`` where the referrer names none."""
    site = F.lower(F.regexp_extract(referrer, "://([^/:?#]*)", 1))
    return F.when(site != "", site).otherwise("direct")


def site_visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits with their start, end, number of requests and first arrival (received_at, referrer).

    A visitor is a host with one agent, and a visit ends with ``gap_minutes`` of silence. Among
    requests of the same second the one received first counts as first.
    """
    events = requests.select(
        F.struct("host", "agent").alias("visitor"), "event_time", F.struct("received_at", "referrer").alias("arrival")
    )
    return sessionize(events, "visitor", "event_time", {}, gap_minutes, first_last={"arrival": "arrival"})


def traffic_sources(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits and requests per referring site; a visit belongs to the site that its first request came from."""
    visits = site_visits(requests, gap_minutes)
    sources = visits.groupBy(referring_site(F.col("first_arrival.referrer")).alias("source")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("requests").alias("requests")
    )
    return sources.withColumn("share", F.col("visits") / sources.agg(F.sum("visits")).scalar())


# ---------------------------------------------------------------------------- jobs


def intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the raw lines anew, in place of what was stored before, and return the good requests."""
    files = input_files(spark, f"{folder.rstrip('/')}/{AGENT_LINES}.parquet")
    path = replace_table(spark, table_path(spark, folder, "agent_log_requests"), lambda path: _store(spark, folder, path), files)
    return _stored(spark, path, "good").drop("value")


def crawlers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that behave like crawlers and their share of all requests."""
    return crawlers(requests(spark, folder))


def broken_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links to missing paths."""
    return broken_links(requests(spark, folder))


def traffic_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where visits come from."""
    return traffic_sources(requests(spark, folder))
