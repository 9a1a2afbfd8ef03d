"""Postal codes: population filters, city and state totals, rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregate import count_where, rank_within, top_k
from tessera.session import ensure_checkpoint_dir
from tessera.sources.files import read_json_lines, read_table

ZIP_CODES = "zip_codes"
EARTH_RADIUS_KM = 6371.0

# Postal codes above a population, in SQL over a registered view.
POPULOUS_QUERY = "SELECT * FROM IDENTIFIER(:view) WHERE pop > :above"


def read_zip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read postal codes from JSON Lines, inferring the schema."""
    return read_json_lines(spark, path)


def read_zips(spark: SparkSession, folder: str) -> DataFrame:
    """The postal-code table of ``folder``."""
    return read_table(spark, folder, ZIP_CODES)


def populous(zips: DataFrame, above: int = 10_000) -> DataFrame:
    """Postal codes with a population strictly above ``above``, all columns."""
    return zips.where(F.col("pop") > above)


def populous_sql(zips: DataFrame, above: int = 10_000, view: str = "zips") -> DataFrame:
    """The same rows as ``populous``, asked in SQL over a session view of the codes."""
    zips.createOrReplaceTempView(view)
    return zips.sparkSession.sql(POPULOUS_QUERY, args={"view": view, "above": int(above)})


_SPACE = ("x", "y", "z")


def _placed(zips: DataFrame) -> DataFrame:
    """Codes with a valid longitude and latitude, and where they lie in space, in kilometres from the earth's centre."""
    lon, lat = F.get("loc", F.lit(0)), F.get("loc", F.lit(1))
    placed = zips.where((F.size("loc") == 2) & lon.between(-180, 180) & lat.between(-90, 90))
    east, north = F.radians(lon), F.radians(lat)
    space = (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))
    place = [(EARTH_RADIUS_KM * value).alias(axis) for axis, value in zip(_SPACE, space)]
    return placed.select("zip", "pop", lon.alias("lon"), lat.alias("lat"), *place)


def _within_reach(around: DataFrame, near: DataFrame, reach_km: float) -> DataFrame:
    """Pairs of ``around`` and ``near`` (its columns start with near_) at most ``reach_km`` apart, with ``distance``.

    Space is cut into cubes as wide as the reach, so only neighbouring cubes are compared, across
    the poles and the 180th meridian too. Cubes that lie wholly inside or outside the earth's surface
    hold no codes. The rows are many times those of the table that Spark sees, so they are always
    shuffled: a broadcast would gather them all on the driver.
    """
    near = near.withColumns({f"cube_{axis}": F.floor(F.col(f"near_{axis}") / reach_km) for axis in _SPACE})
    for axis in _SPACE:
        around = around.withColumn(f"cube_{axis}", F.explode(F.array(*[F.floor(F.col(axis) / reach_km) + step for step in (-1, 0, 1)])))
    low = [F.col(f"cube_{axis}") * F.lit(float(reach_km)) for axis in _SPACE]
    inner = sum((F.greatest(edge, -edge - reach_km, F.lit(0.0)) ** 2 for edge in low), F.lit(0.0))
    outer = sum((F.greatest(-edge, edge + reach_km) ** 2 for edge in low), F.lit(0.0))
    around = around.where((inner <= (EARTH_RADIUS_KM + 0.001) ** 2) & (outer >= (EARTH_RADIUS_KM - 0.001) ** 2))
    chord = F.sqrt(sum(((F.col(c) - F.col(f"near_{c}")) ** 2 for c in _SPACE), F.lit(0.0)))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    pairs = around.join(near.hint("merge"), [f"cube_{c}" for c in _SPACE]).withColumn("distance", distance)
    return pairs.where(F.col("distance") <= reach_km)


def catchment(zips: DataFrame, radius_km: float = 50) -> DataFrame:
    """Per postal code: codes and population within ``radius_km`` along the great circle.

    Codes without a valid longitude and latitude take no part. Codes at one point are added up first.
    """
    placed = _placed(zips)
    points = placed.groupBy("lon", "lat", *_SPACE).agg(F.count(F.lit(1)).alias("codes"), F.sum("pop").alias("population"))
    near = points.select(*[F.col(c).alias(f"near_{c}") for c in (*_SPACE, "codes", "population")])
    reached = _within_reach(points.select("lon", "lat", *_SPACE), near, radius_km)
    totals = reached.groupBy("lon", "lat").agg(F.sum("near_codes").alias("codes"), F.sum("near_population").alias("population"))
    return placed.join(totals.hint("merge"), ["lon", "lat"]).select("zip", "codes", "population")


def nearest(zips: DataFrame, k: int = 5, first_reach_km: float = 8) -> DataFrame:
    """The ``k`` nearest other codes of each postal code, by distance to the metre, then by code.

    Codes without a valid place take no part. The search starts close by; only codes that do not find
    enough neighbours for certain go on to look four times as far, up to the whole earth. Of many codes
    at one point only the first few can be anyone's neighbours, so a crowded point stays cheap.
    """
    ensure_checkpoint_dir(zips.sparkSession)
    codes = _placed(zips).select("zip", "lon", "lat", *_SPACE).checkpoint()
    first_here = rank_within(codes, ["lon", "lat"], [F.col("zip").asc()], "_place").where(F.col("_place") <= k + 1)
    near = first_here.select(F.col("zip").alias("neighbour"), *[F.col(c).alias(f"near_{c}") for c in _SPACE])
    waiting, found, reach = codes.select("zip", *_SPACE), [], first_reach_km
    while True:
        everywhere = reach > 4 * EARTH_RADIUS_KM
        pairs = _within_reach(waiting, near, reach).where(F.col("zip") != F.col("neighbour"))
        pairs = pairs.select("zip", "neighbour", F.round("distance", 3).alias("distance_km"))
        ranked = rank_within(pairs, ["zip"], [F.col("distance_km").asc(), F.col("neighbour").asc()], "rank").where(F.col("rank") <= k)
        if everywhere:
            found.append(ranked)
            break
        # Beyond the reach, rounding could still put a code level with the last neighbour.
        certain = ranked.groupBy("zip").agg(F.max("rank").alias("n"), F.max("distance_km").alias("last"))
        certain = certain.where((F.col("n") == k) & (F.col("last") < reach - 0.001)).select("zip")
        ranked = ranked.join(certain.hint("merge"), "zip").checkpoint()
        found.append(ranked)
        waiting = waiting.join(ranked.select("zip").distinct().hint("merge"), "zip", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        reach *= 4
    return reduce(DataFrame.unionByName, found).select("zip", "rank", "neighbour", "distance_km")


def large_cities(zips: DataFrame, above: int = 100) -> DataFrame:
    """Cities, grouped by name alone, with more than ``above`` postal codes."""
    counts = zips.groupBy("city").agg(F.count(F.lit(1)).alias("_codes"))
    return counts.where(F.col("_codes") > above).select("city")


def state_population(zips: DataFrame, state: str = "WI") -> DataFrame:
    """One row: the population of ``state`` (NULL when it has no codes)."""
    return zips.where(F.col("state") == F.lit(state)).agg(F.sum("pop").alias("population"))


def top_states(zips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most populous states, ties by state name."""
    totals = zips.groupBy("state").agg(F.sum("pop").alias("population"))
    return top_k(totals, k, [F.col("population").desc(), F.col("state").asc()])


def state_summary(zips: DataFrame) -> DataFrame:
    """Per state: codes, distinct cities, population and codes without residents."""
    summary = zips.groupBy("state").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_distinct("city").alias("cities"),
        F.sum("pop").alias("population"),
        count_where(F.col("pop") == 0).alias("empty_codes"),
    )
    return summary.orderBy(F.col("population").desc(), F.col("state").asc())


def city_population(zips: DataFrame) -> DataFrame:
    """Population per city within its state, ranked within the state (ties share a rank)."""
    cities = zips.groupBy("state", "city").agg(F.count(F.lit(1)).alias("codes"), F.sum("pop").alias("population"))
    return rank_within(cities, ["state"], [F.col("population").desc()], "rank_in_state")


# ---------------------------------------------------------------------------- jobs


def populous_job(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes above 10,000 residents, asked in SQL over a view."""
    return populous_sql(read_zips(spark, folder))


def large_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cities with more than 100 codes."""
    return large_cities(read_zips(spark, folder))


def state_population_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population of WI."""
    return state_population(read_zips(spark, folder))


def top_states_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five most populous states."""
    return top_states(read_zips(spark, folder))


def state_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state summary."""
    return state_summary(read_zips(spark, folder))


def city_population_job(spark: SparkSession, folder: str) -> DataFrame:
    """City populations ranked within their state."""
    return city_population(read_zips(spark, folder))


def catchment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Population within 50 km of each postal code."""
    return catchment(read_zips(spark, folder))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other codes of each postal code."""
    return nearest(read_zips(spark, folder))
