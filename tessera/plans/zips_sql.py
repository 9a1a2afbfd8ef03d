"""Reference SQL for the postal-code reports, written for DuckDB over the raw ``zip_codes`` table."""

POPULOUS_CODES = "SELECT * FROM zip_codes WHERE pop > 10000"

LARGE_CITIES = "SELECT city FROM zip_codes GROUP BY city HAVING count(*) > 100"

STATE_POPULATION = "SELECT CAST(sum(pop) AS BIGINT) AS population FROM zip_codes WHERE state = 'WI'"

TOP_STATES = """
SELECT state, CAST(sum(pop) AS BIGINT) AS population FROM zip_codes
GROUP BY state ORDER BY population DESC, state LIMIT 5
"""

STATE_SUMMARY = """
SELECT state, count(*) AS codes, count(DISTINCT city) AS cities, CAST(sum(pop) AS BIGINT) AS population,
    count(*) FILTER (WHERE pop = 0) AS empty_codes
FROM zip_codes GROUP BY state ORDER BY population DESC, state
"""

CITY_POPULATION = """
SELECT state, city, codes, population,
    CAST(rank() OVER (PARTITION BY state ORDER BY population DESC) AS INTEGER) AS rank_in_state
FROM (SELECT state, city, count(*) AS codes, CAST(sum(pop) AS BIGINT) AS population FROM zip_codes GROUP BY state, city)
"""

# Every pair of placed codes, by the haversine formula.
CATCHMENT = """
WITH placed AS (
    SELECT zip, pop, radians(loc[1]) AS lon, radians(loc[2]) AS lat FROM zip_codes
    WHERE len(loc) = 2 AND loc[1] BETWEEN -180 AND 180 AND loc[2] BETWEEN -90 AND 90)
SELECT a.zip, count(*) AS codes, CAST(sum(b.pop) AS BIGINT) AS population
FROM (SELECT *, row_number() OVER () AS i FROM placed) a JOIN placed b
    ON 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 50
GROUP BY a.i, a.zip"""

# Every pair of placed codes; the distance is rounded to whole metres before it counts.
NEAREST_CODES = """
WITH placed AS (
    SELECT zip, radians(loc[1]) AS lon, radians(loc[2]) AS lat FROM zip_codes
    WHERE len(loc) = 2 AND loc[1] BETWEEN -180 AND 180 AND loc[2] BETWEEN -90 AND 90),
pairs AS (
    SELECT a.zip, b.zip AS neighbour, round(2 * 6371 * asin(sqrt(least(1,
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))), 3) AS distance_km
    FROM placed a JOIN placed b ON a.zip <> b.zip)
SELECT zip, CAST(row_number() OVER (PARTITION BY zip ORDER BY distance_km, neighbour) AS INTEGER) AS rank, neighbour, distance_km
FROM pairs QUALIFY rank <= 5"""
