"""Reference SQL for the census reports, written for DuckDB over the raw ``census_rows`` table."""

# The cleaned register: integers zero-filled, quotes then outer spaces removed from names.
CLEAN_REGISTER = """
SELECT
    coalesce(district_code, 0) AS district_code,
    trim(replace(district, '"', ''), ' ') AS district,
    coalesce(district_hood_code, 0) AS district_hood_code,
    trim(replace(hood, '"', ''), ' ') AS hood,
    coalesce(hood_code, 0) AS hood_code,
    coalesce(district_section_code, 0) AS district_section_code,
    coalesce(section_code, 0) AS section_code,
    coalesce(age, 0) AS age,
    coalesce(national_men, 0) AS national_men,
    coalesce(national_women, 0) AS national_women,
    coalesce(foreign_men, 0) AS foreign_men,
    coalesce(foreign_women, 0) AS foreign_women
FROM census_rows
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_REGISTER})\n"

DISTINCT_HOODS = _WITH_CLEAN + "SELECT DISTINCT hood FROM clean"

HOOD_COUNTS = (
    _WITH_CLEAN
    + """SELECT
    (SELECT count(*) FROM (SELECT DISTINCT hood FROM clean)) AS hoods,
    (SELECT count(DISTINCT hood) FROM clean) AS named_hoods,
    (SELECT count(*) FROM (SELECT DISTINCT district, hood FROM clean)) AS pairs"""
)

WITH_NAME_LENGTH = _WITH_CLEAN + "SELECT *, CAST(length(district) AS INTEGER) AS name_length FROM clean"

HOOD_TOTALS = (
    _WITH_CLEAN
    + """SELECT district, hood,
    CAST(sum(national_men) AS BIGINT) AS total_national_men,
    CAST(sum(national_women) AS BIGINT) AS total_national_women,
    CAST(sum(foreign_men) AS BIGINT) AS total_foreign_men,
    CAST(sum(foreign_women) AS BIGINT) AS total_foreign_women
FROM clean GROUP BY district, hood
ORDER BY total_foreign_women DESC, total_foreign_men DESC, district NULLS FIRST, hood NULLS FIRST"""
)

NATIONAL_MEN_BY_JOIN = (
    _WITH_CLEAN
    + """, keyed AS (SELECT * FROM clean WHERE district IS NOT NULL AND hood IS NOT NULL)
SELECT k.district, k.hood, k.district_code, k.district_hood_code, k.hood_code, k.district_section_code,
    k.section_code, k.age, k.national_men, k.national_women, k.foreign_men, k.foreign_women,
    CAST(length(k.district) AS INTEGER) AS name_length, t.total_national_men
FROM keyed k JOIN (
    SELECT district, hood, CAST(sum(national_men) AS BIGINT) AS total_national_men FROM keyed GROUP BY district, hood
) t ON k.district = t.district AND k.hood = t.hood"""
)

NATIONAL_MEN_BY_PAIR = (
    _WITH_CLEAN
    + """SELECT hood, district, CAST(sum(national_men) AS BIGINT) AS total_national_men
FROM clean GROUP BY district, hood"""
)

_PIVOT = """SELECT age,
    CAST(sum(national_women) FILTER (WHERE district = 'BARAJAS') AS BIGINT) AS BARAJAS,
    CAST(sum(national_women) FILTER (WHERE district = 'CENTRO') AS BIGINT) AS CENTRO,
    CAST(sum(national_women) FILTER (WHERE district = 'RETIRO') AS BIGINT) AS RETIRO
FROM clean WHERE district IN ('BARAJAS', 'CENTRO', 'RETIRO')
GROUP BY age"""

AGE_PIVOT = _WITH_CLEAN + _PIVOT + "\nORDER BY age"


def _share(d: str) -> str:
    # Divide and multiply as doubles, then round half up from the double's shortest text.
    return (
        f"CAST(CAST({d} / nullif(BARAJAS + CENTRO + RETIRO, 0) * 100 AS VARCHAR) AS DECIMAL(10, 2)) AS pct_{d}"
    )


AGE_SHARES = (
    _WITH_CLEAN
    + f", pivoted AS ({_PIVOT})\n"
    + f"SELECT *, {_share('BARAJAS')}, {_share('CENTRO')}, {_share('RETIRO')} FROM pivoted ORDER BY age"
)

PAIR_LAYOUT = (
    _WITH_CLEAN
    + "SELECT district, hood, count(*) AS rows, CAST(1 AS BIGINT) AS partitions FROM clean GROUP BY district, hood"
)

_CLEAN_NAME = "trim(replace({c}, '\"', ''), ' ')"

BAD_REGISTER_ROWS = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN district_code IS NULL OR district_hood_code IS NULL OR hood_code IS NULL
            OR district_section_code IS NULL OR section_code IS NULL THEN 'missing_code'
        WHEN district IS NULL OR hood IS NULL OR {_CLEAN_NAME.format(c="district")} = ''
            OR {_CLEAN_NAME.format(c="hood")} = '' THEN 'missing_name'
        WHEN age IS NULL OR age < 0 OR age > 110 THEN 'bad_age'
        WHEN trunc(district_hood_code / 10) <> district_code OR district_hood_code % 10 <> hood_code
            OR trunc(district_section_code / 1000000) <> district_code THEN 'code_mismatch'
    END AS problem
    FROM census_rows)
WHERE problem IS NOT NULL
"""

DISTRICT_TOTALS = (
    _WITH_CLEAN
    + """SELECT district, residents, "foreign", "foreign" / nullif(residents, 0) AS foreign_share FROM (
    SELECT district,
        CAST(sum(national_men + national_women + foreign_men + foreign_women) AS BIGINT) AS residents,
        CAST(sum(foreign_men + foreign_women) AS BIGINT) AS "foreign"
    FROM clean GROUP BY district)
ORDER BY residents DESC, district NULLS FIRST"""
)

AGE_BANDS = (
    _WITH_CLEAN
    + """SELECT CAST(trunc(age / 5) * 5 AS INTEGER) AS band_start,
    CAST(sum(national_men + foreign_men) AS BIGINT) AS men,
    CAST(sum(national_women + foreign_women) AS BIGINT) AS women,
    CAST(sum(foreign_men + foreign_women) AS BIGINT) AS "foreign"
FROM clean GROUP BY ALL ORDER BY band_start"""
)

FOREIGN_SHARE_RANKING = (
    _WITH_CLEAN
    + """, totals AS (
    SELECT district, hood,
        CAST(sum(national_men + national_women + foreign_men + foreign_women) AS BIGINT) AS residents,
        CAST(sum(foreign_men + foreign_women) AS BIGINT) AS "foreign"
    FROM clean WHERE district IS NOT NULL AND hood IS NOT NULL GROUP BY district, hood),
shared AS (SELECT *, "foreign" / nullif(residents, 0) AS foreign_share FROM totals)
SELECT *,
    CAST(rank() OVER (PARTITION BY district ORDER BY foreign_share DESC NULLS LAST) AS INTEGER) AS rank_in_district
FROM shared"""
)

MEDIAN_AGE_BY_HOOD = (
    _WITH_CLEAN.replace("FROM census_rows", "FROM census_rows WHERE age IS NOT NULL")
    + """, per_age AS (
    SELECT district, hood, age, sum(national_men + national_women + foreign_men + foreign_women) AS n
    FROM clean GROUP BY district, hood, age),
running AS (
    SELECT *, sum(n) OVER (PARTITION BY district, hood ORDER BY age ROWS UNBOUNDED PRECEDING) AS below,
        sum(n) OVER (PARTITION BY district, hood) AS total
    FROM per_age)
SELECT district, hood, CAST(max(total) AS BIGINT) AS residents,
    min(age) FILTER (WHERE total > 0 AND below * 2 >= total) AS median_age
FROM running GROUP BY district, hood"""
)
