"""Reference SQL for the register's editions, for DuckDB over the raw ``census_editions`` table."""

_RESIDENTS = " + ".join(f"coalesce({c}, 0)" for c in ("national_men", "national_women", "foreign_men", "foreign_women"))
_CLEAN = f"""WITH clean AS (
    SELECT trim(replace(district, '"', ''), ' ') AS district, age, {_RESIDENTS} AS residents,
        register_date = DATE '2025-01-01' AS is_new
    FROM census_editions WHERE register_date IN (DATE '2024-01-01', DATE '2025-01-01'))
"""

DISTRICT_CHANGES = (
    _CLEAN
    + """, totals AS (
    SELECT district, CAST(coalesce(sum(residents) FILTER (NOT is_new), 0) AS BIGINT) AS residents_before,
        CAST(coalesce(sum(residents) FILTER (is_new), 0) AS BIGINT) AS residents_after
    FROM clean GROUP BY district)
SELECT *, residents_after - residents_before AS change,
    100 * (residents_after - residents_before) / nullif(residents_before, 0) AS change_pct
FROM totals"""
)

FORECAST = (
    _CLEAN
    + """, kept AS (SELECT * FROM clean WHERE age BETWEEN 0 AND 110),
ages AS (SELECT CAST(range AS INTEGER) AS age FROM range(111)),
town AS (
    SELECT g.age, coalesce(sum(residents) FILTER (NOT is_new), 0) AS a, coalesce(sum(residents) FILTER (is_new), 0) AS b
    FROM ages g LEFT JOIN kept k ON k.age = g.age GROUP BY g.age),
cells AS (
    SELECT d.district, g.age, CAST(coalesce(sum(k.residents), 0) AS BIGINT) AS residents
    FROM (SELECT DISTINCT district FROM kept WHERE is_new) d CROSS JOIN ages g
        LEFT JOIN kept k ON k.is_new AND k.age = g.age AND k.district IS NOT DISTINCT FROM d.district
    GROUP BY d.district, g.age),
older AS (
    SELECT c.district, c.age + 1 AS age, CASE WHEN t.a = 0 THEN c.residents ELSE c.residents * n.b / t.a END AS forecast
    FROM cells c JOIN town t ON t.age = c.age JOIN town n ON n.age = c.age + 1),
born AS (
    SELECT district, 0 AS age, coalesce(sum(forecast) * (SELECT b FROM town WHERE age = 0)
        / nullif((SELECT sum(b) FROM town WHERE age BETWEEN 15 AND 49), 0), 0) AS forecast
    FROM older WHERE age BETWEEN 15 AND 49 GROUP BY district)
SELECT c.district, c.age, c.residents, CAST(f.forecast AS DOUBLE) AS forecast
FROM cells c JOIN (SELECT * FROM older UNION ALL SELECT * FROM born) f
    ON f.age = c.age AND f.district IS NOT DISTINCT FROM c.district"""
)

_NAMES = ("district", "hood")
_ENTRY = [
    "district_code", "district", "district_hood_code", "hood", "hood_code", "district_section_code", "section_code", "age",
    "national_men", "national_women", "foreign_men", "foreign_women",
]
_CLEANED = ", ".join(f"trim(replace({c}, '\"', ''), ' ') AS {c}" if c in _NAMES else f"coalesce({c}, 0) AS {c}" for c in _ENTRY)

REGISTER_HISTORY = f"""
WITH dates AS (
    SELECT register_date, row_number() OVER (ORDER BY register_date) AS i, lead(register_date) OVER (ORDER BY register_date) AS next
    FROM (SELECT DISTINCT register_date FROM census_editions)),
counted AS (SELECT {_CLEANED}, register_date, count(*) AS copies FROM census_editions GROUP BY ALL),
runs AS (
    SELECT *, i - row_number() OVER (PARTITION BY {", ".join(_ENTRY)}, copies ORDER BY i) AS run
    FROM counted JOIN dates USING (register_date))
SELECT {", ".join(_ENTRY)}, copies, min(register_date) AS valid_from,
    CASE WHEN max(i) < (SELECT max(i) FROM dates) THEN max(next) END AS valid_to
FROM runs GROUP BY {", ".join(_ENTRY)}, copies, run"""
