"""How people move through the site: what broke a page, which pages matter, busy hours and common ways.

All reports read the stored requests of ``referrals``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.referrals import referring_site, requests, site_visits
from tessera.session import ensure_checkpoint_dir

# The site whose log this is, as its own pages' addresses name it.
SITE = "www.portal.example.org"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _seconds(column: str) -> Column:
    return F.expr(f"timestampdiff(SECOND, {_EPOCH}, {column})")


def _wall(seconds: str) -> Column:
    return F.expr(f"timestampadd(SECOND, {seconds}, {_EPOCH})")


def _saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` into the shared folder, so that the next step does not repeat the ones before."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def last_working(requests: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """For each request of a missing page, when anyone last got that page before; null if never.

    Every path's time is cut into buckets, so a busy path is spread over many tasks. A bucket gets
    one mark for each second in which the page worked, and one from before it: the latest success of all
    earlier buckets, found among one row per bucket.
    """
    works = F.col("status").between(200, 399)
    timed = requests.where(works | (F.col("status") == 404)).select(
        "host", "path", "event_time", "received_at", works.alias("works"), _seconds("event_time").alias("at")
    )
    timed = timed.withColumn("bucket", F.floor(F.col("at") / (60 * bucket_minutes)))
    worked = timed.where("works").groupBy("path", "bucket", "at").agg(F.lit(True).alias("_mark")).drop("_mark")
    earlier = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = timed.groupBy("path", "bucket").agg(F.max(F.when(F.col("works"), F.col("at"))).alias("_last"))
    before = before.select("path", "bucket", F.max("_last").over(earlier).alias("at")).where("at IS NOT NULL")
    marks = worked.unionByName(before).withColumn("worked_at", F.col("at"))
    failed = timed.where(~F.col("works")).drop("works").withColumn("failed", F.lit(True))
    rows = failed.unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy("path", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("worked_at", F.max("worked_at").over(so_far)).where("failed")
    return found.select("host", "path", "event_time", "received_at", _wall("worked_at").alias("last_worked"))


def followed_links(requests: DataFrame, site: str = SITE) -> DataFrame:
    """Every followed link from a page of ``site`` to another, as (page, to, share) with its share of all that leave the page."""
    page = F.regexp_extract("referrer", r"://[^/]*(/[\s\S]*)?", 1)
    own = requests.where(referring_site(F.col("referrer")) == site).select(page.alias("page"), F.col("path").alias("to"))
    links = own.groupBy("page", "to").agg(F.count(F.lit(1)).alias("n"))
    leaving = links.groupBy("page").agg(F.sum("n").alias("_all"))
    return links.join(leaving, "page").select("page", "to", (F.col("n") / F.col("_all")).alias("share"))


def page_rank(links: DataFrame, follow: float = 0.85, error: float = 0.005, steps: int = 8) -> DataFrame:
    """How often someone is on each page who mostly follows ``links`` (page, to, share) and sometimes jumps anywhere.

    ``follow`` is the chance of following a link; from pages without links people jump. A page's rank
    counts the walks that end on it, and each step takes in walks one link longer. A few ``steps``
    are planned at a time and saved. Longer walks add less and less: once what a page gains
    shrinks by some factor each time, that factor bounds all that is still to come, and the
    ranks are done when this is below ``error`` of each of them. Importances add up to 1.
    """
    # Addresses can be long, so the steps run on short numbers for them.
    paths = links.select("page").union(links.select("to")).distinct()
    paths = _saved(paths.select(F.col("page").alias("path"), F.monotonically_increasing_id().alias("id")))
    links = links.join(paths.select(F.col("path").alias("page"), F.col("id").alias("_from")), "page")
    links = links.join(paths.select(F.col("path").alias("to"), F.col("id").alias("_to")), "to")
    links = _saved(links.select(F.col("_from").alias("page"), F.col("_to").alias("to"), "share").repartition("page"))
    reached = links.select(F.col("to").alias("page")).distinct()
    ranks = _saved(reached.select("page", F.lit(1.0).alias("rank"), F.lit(None).cast("double").alias("gain")))
    while True:
        longer = ranks.select("page", "rank")
        for _ in range(steps):
            # A page that no link leads to keeps the rank 1.
            arriving = F.sum(follow * F.col("share") * F.coalesce("rank", F.lit(1.0)))
            longer = links.join(longer, "page", "left").groupBy(F.col("to").alias("page")).agg((1 + arriving).alias("rank"))
        before = ranks.select("page", F.col("rank").alias("_rank"), F.col("gain").alias("_gain"))
        gain = F.col("rank") - F.col("_rank")
        ranks = _saved(longer.join(before, "page").select("page", "rank", gain.alias("gain"), (gain / F.nullif("_gain", F.lit(0.0))).alias("_factor")))
        factor, gained = ranks.agg(F.max("_factor"), F.max(F.col("gain") / F.col("rank"))).first()
        if not gained or (factor is not None and factor < 1 and gained * factor / (1 - factor) <= error):
            break
    ranked = paths.join(ranks, F.col("id") == F.col("page"), "left").select("path", F.coalesce("rank", F.lit(1.0)).alias("rank"))
    return ranked.select("path", (F.col("rank") / ranked.agg(F.sum("rank")).scalar()).alias("importance"))


def peak_visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The most visits open in the same second of each hour, and when that was first so.

    A visit is open from its first to its last request. Starts and ends are added up per second
    and per hour; how many visits an hour takes over from the one before needs one row per hour,
    and the seconds of each hour are then summed by themselves.
    """
    visits = site_visits(requests, gap_minutes)
    changes = visits.select(F.inline(F.array(
        F.struct(_seconds("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct((_seconds("session_end") + 1).alias("at"), F.lit(-1).alias("change")),
    ))).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.expr("floor(at / 3600)"))
    by_hour = Window.partitionBy().orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour",
        F.sum("change").over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("open"),
        F.lead("hour").over(by_hour).alias("next"),
    )
    # Visits open at the end of an hour are taken over by all hours up to the next change.
    taken_over = hours.where("open > 0").select(F.explode(F.sequence(F.col("hour") + 1, F.col("next"))).alias("hour"), F.col("open").alias("change"))
    rows = changes.unionByName(taken_over.withColumn("at", F.col("hour") * 3600))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = rows.groupBy("hour", "at").agg(F.sum("change").alias("change")).withColumn("open", F.sum("change").over(so_far))
    peaks = opened.groupBy("hour").agg(F.max(F.struct("open", (-F.col("at")).alias("minus_at"))).alias("peak")).where("peak.open > 0")
    return peaks.select(
        _wall("hour * 3600").alias("hour_start"), F.col("peak.open").alias("peak_visits"), _wall("-peak.minus_at").alias("peak_at")
    )


def last_working_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each missing page last worked."""
    return last_working(requests(spark, folder))


def page_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """The site's pages by importance."""
    return page_rank(followed_links(requests(spark, folder)))


def peak_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Most visits open at the same time, per hour."""
    return peak_visits(requests(spark, folder))
