"""Reference SQL for the access-log reports, written for DuckDB over the raw ``access_lines`` table.

Each constant states what one report returns without using the Spark code, so tests can run
both and compare. DuckDB's regular expressions are RE2, where ``\\z`` is also the absolute end
of the text.
"""

from tessera.functions.access_log import ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN, MONTH_ABBREVIATIONS

_FIELDS = ",\n    ".join(
    f"regexp_extract(value, '{ACCESS_LOG_PATTERN}', {i + 1}) AS {name}" for i, name in enumerate(ACCESS_LOG_FIELDS)
)
_MONTHS = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)

# Every raw line as nine text fields, '' for lines that do not follow the grammar.
PARSED_LINES = f"""
SELECT
    {_FIELDS},
    received_at
FROM access_lines
"""

_WITH_PARSED = f"WITH parsed AS ({PARSED_LINES}), ok AS (SELECT * FROM parsed WHERE host <> '')\n"

# The log date as a date value when it is a real calendar day.
_LOG_DAY = f"""try_strptime(
    substr(log_date, 8, 4) || '-' || lpad(CAST(list_position([{_MONTHS}], substr(log_date, 4, 3)) AS VARCHAR), 2, '0')
        || '-' || substr(log_date, 1, 2),
    '%Y-%m-%d')::DATE"""

_DIGITS_SIZE = "CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END"

# The UTC time that a line's date, time and offset stand for.
EVENT_TIME_OF_FIELDS = f"""(try_strptime(
    substr(log_date, 8, 4) || '-' || lpad(CAST(list_position([{_MONTHS}], substr(log_date, 4, 3)) AS VARCHAR), 2, '0')
        || '-' || substr(log_date, 1, 2) || ' ' || log_time,
    '%Y-%m-%d %H:%M:%S')
  - (CASE WHEN substr(tz, 1, 1) = '-' THEN -1 ELSE 1 END)
    * (CAST(substr(tz, 2, 2) AS INTEGER) * 60 + CAST(substr(tz, 4, 2) AS INTEGER)) * INTERVAL 1 MINUTE)"""

PARSED_LOG_TABLE = _WITH_PARSED + "SELECT " + ", ".join(ACCESS_LOG_FIELDS) + " FROM parsed"


def _count_by(field: str) -> str:
    return (
        _WITH_PARSED
        + f"SELECT {field}, count(*) AS requests FROM parsed GROUP BY {field} ORDER BY requests DESC, {field}"
    )


REQUESTS_BY_PROTOCOL = _count_by("protocol")
REQUESTS_BY_STATUS = _count_by("status_code")
REQUESTS_BY_METHOD = _count_by("method")
REQUESTS_BY_PATH = _count_by("path")
REQUESTS_BY_DATE = _count_by("log_date")
REQUESTS_BY_HOST = _count_by("host")
REQUESTS_BY_TIME_OF_DAY = _count_by("log_time")

BYTES_BY_PATH = (
    _WITH_PARSED
    + """SELECT path, CAST(sum(TRY_CAST(size AS BIGINT)) AS BIGINT) AS total_size
FROM parsed WHERE size <> '-'
GROUP BY path ORDER BY total_size DESC NULLS LAST, path"""
)

NOT_FOUND_BY_DAY = (
    _WITH_PARSED
    + """SELECT log_date, status_code, count(*) AS requests
FROM parsed WHERE status_code = '404'
GROUP BY log_date, status_code ORDER BY requests DESC, log_date"""
)

FIRST_LINES = "SELECT value, received_at FROM access_lines ORDER BY received_at, value LIMIT 5"

QUARANTINED_LINES = f"""
SELECT value, received_at FROM access_lines
WHERE NOT coalesce(regexp_matches(value, '{ACCESS_LOG_PATTERN}'), false)
"""

REDELIVERED_ROWS = """
SELECT value, received_at, count(*) AS copies
FROM access_lines GROUP BY value, received_at HAVING count(*) >= 2
"""

EVENT_TIMES = (
    _WITH_PARSED
    + f"""SELECT host, path, status_code, size, CAST({EVENT_TIME_OF_FIELDS} AS TIMESTAMP) AS event_time, received_at
FROM ok"""
)

DAILY_SUMMARY = (
    _WITH_PARSED
    + f"""SELECT log_date, count(*) AS requests, count(DISTINCT host) AS hosts,
    CAST(coalesce(sum({_DIGITS_SIZE}), 0) AS BIGINT) AS bytes,
    count(*) FILTER (WHERE status_code = '404') AS not_found,
    count(*) FILTER (WHERE status_code LIKE '5%') AS server_errors
FROM ok GROUP BY log_date"""
)

HOURLY_TRAFFIC = (
    _WITH_PARSED
    + """SELECT log_date, CAST(substr(log_time, 1, 2) AS INTEGER) AS hour, count(*) AS requests
FROM ok GROUP BY ALL ORDER BY requests DESC, log_date, hour"""
)

TOP_PATHS_PER_DAY = (
    _WITH_PARSED
    + """, counted AS (SELECT log_date, path, count(*) AS requests FROM ok GROUP BY log_date, path)
SELECT log_date, CAST(rank AS INTEGER) AS rank, path, requests FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, path) AS rank FROM counted)
WHERE rank <= 10"""
)

STATUS_CLASSES_BY_METHOD = (
    _WITH_PARSED
    + """SELECT method,
    count(*) FILTER (WHERE status_code LIKE '2%') AS s2xx,
    count(*) FILTER (WHERE status_code LIKE '3%') AS s3xx,
    count(*) FILTER (WHERE status_code LIKE '4%') AS s4xx,
    count(*) FILTER (WHERE status_code LIKE '5%') AS s5xx,
    count(*) AS total
FROM ok GROUP BY method"""
)

HOST_ACTIVITY = (
    "WITH events AS ("
    + EVENT_TIMES
    + f""")
SELECT host, count(*) AS requests, CAST(coalesce(sum({_DIGITS_SIZE}), 0) AS BIGINT) AS bytes,
    count(DISTINCT path) AS paths, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM events GROUP BY host"""
)

ERROR_RATE_BY_PATH = (
    _WITH_PARSED
    + """SELECT path, requests, errors, errors / requests AS error_rate FROM (
    SELECT path, count(*) AS requests,
        count(*) FILTER (WHERE status_code LIKE '4%' OR status_code LIKE '5%') AS errors
    FROM ok GROUP BY path HAVING count(*) >= 100)
ORDER BY error_rate DESC, requests DESC, path"""
)

WEEKDAY_TRAFFIC = (
    _WITH_PARSED
    + f""", dated AS (SELECT log_date, {_LOG_DAY} AS log_day FROM ok)
SELECT CAST(isodow(log_day) AS INTEGER) AS weekday, count(DISTINCT log_date) AS days, count(*) AS requests,
    count(*) / count(DISTINCT log_date) AS mean_per_day
FROM dated WHERE log_day IS NOT NULL GROUP BY ALL"""
)

DAILY_ANOMALIES = (
    _WITH_PARSED
    + f""", per_day AS (
    SELECT log_day, count(*) AS requests FROM (SELECT {_LOG_DAY} AS log_day FROM ok)
    WHERE log_day IS NOT NULL GROUP BY log_day),
scored AS (SELECT *, avg(requests) OVER () AS m, stddev_pop(requests) OVER () AS sd FROM per_day)
SELECT log_day, requests, (requests - m) / sd AS z FROM scored WHERE sd > 0 AND abs((requests - m) / sd) > 2"""
)

NEW_HOSTS_PER_DAY = (
    _WITH_PARSED
    + f""", firsts AS (
    SELECT host, min(log_day) AS log_day FROM (SELECT host, {_LOG_DAY} AS log_day FROM ok)
    WHERE log_day IS NOT NULL GROUP BY host)
SELECT log_day, count(*) AS new_hosts FROM firsts GROUP BY log_day"""
)

SIZE_BY_STATUS = (
    _WITH_PARSED
    + f"""SELECT status_code, count(*) AS responses,
    count(*) FILTER (WHERE regexp_full_match(size, '[0-9]+')) AS sized,
    CAST(sum({_DIGITS_SIZE}) AS BIGINT) AS total_size,
    sum({_DIGITS_SIZE}) / nullif(count(*) FILTER (WHERE regexp_full_match(size, '[0-9]+')), 0) AS mean_size
FROM ok GROUP BY status_code"""
)

LOG_BY_DAY_TABLE = (
    _WITH_PARSED
    + f"""SELECT {", ".join(ACCESS_LOG_FIELDS)}, log_day FROM (SELECT *, {_LOG_DAY} AS log_day FROM ok)
WHERE log_day IS NOT NULL"""
)

PARSED_LINES_WITH_ARRIVAL = _WITH_PARSED + "SELECT * FROM parsed"

DISTINCT_RAW_ROWS = "SELECT DISTINCT value, received_at FROM access_lines"

HOURLY_WINDOWS_IN_TIME = (
    "WITH events AS ("
    + EVENT_TIMES
    + """)
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
    substr(status_code, 1, 1) || 'xx' AS status_class, count(*) AS requests
FROM events
WHERE event_time IS NOT NULL AND received_at <= date_trunc('hour', event_time) + INTERVAL 7 HOUR
GROUP BY ALL"""
)

VISIT_SESSIONS = (
    "WITH events AS ("
    + EVENT_TIMES
    + f"""),
flagged AS (
    SELECT host, event_time, {_DIGITS_SIZE} AS bytes,
        CASE WHEN event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) < INTERVAL 30 MINUTE
             THEN 0 ELSE 1 END AS starts
    FROM events WHERE event_time IS NOT NULL),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY host, session"""
)

STATUS_TREND = (
    _WITH_PARSED
    + f""", per_class AS (
    SELECT log_day, substr(status_code, 1, 1) || 'xx' AS status_class, count(*) AS requests
    FROM (SELECT *, {_LOG_DAY} AS log_day FROM ok) WHERE log_day IS NOT NULL GROUP BY ALL),
shared AS (SELECT *, requests / sum(requests) OVER (PARTITION BY log_day) AS share FROM per_class)
SELECT s.*, s.share - w.share AS share_change
FROM shared s LEFT JOIN shared w ON w.status_class = s.status_class AND w.log_day = s.log_day - 7"""
)

ENTRY_AND_EXIT_PAGES = (
    "WITH events AS ("
    + EVENT_TIMES
    + """),
flagged AS (
    SELECT host, event_time, path,
        CASE WHEN event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) < INTERVAL 30 MINUTE
             THEN 0 ELSE 1 END AS starts
    FROM events WHERE event_time IS NOT NULL),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged),
sessions AS (
    SELECT host, session, first(path ORDER BY event_time, path) AS entry,
        first(path ORDER BY event_time DESC, path DESC) AS exit
    FROM numbered GROUP BY host, session),
entries AS (SELECT entry AS path, count(*) AS entries FROM sessions GROUP BY entry),
exits AS (SELECT exit AS path, count(*) AS exits FROM sessions GROUP BY exit)
SELECT coalesce(entries.path, exits.path) AS path, coalesce(entries, 0) AS entries, coalesce(exits, 0) AS exits
FROM entries FULL JOIN exits ON entries.path = exits.path"""
)

HOST_RETENTION = (
    _WITH_PARSED
    + f""", active AS (
    SELECT DISTINCT host, CAST(date_trunc('week', log_day) AS DATE) AS week
    FROM (SELECT host, {_LOG_DAY} AS log_day FROM ok) WHERE log_day IS NOT NULL),
firsts AS (SELECT host, min(week) AS first_week FROM active GROUP BY host),
returned AS (
    SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS hosts
    FROM active JOIN firsts USING (host) GROUP BY ALL)
SELECT r.*, r.hosts / z.hosts AS share
FROM returned r JOIN returned z ON z.first_week = r.first_week AND z.weeks_later = 0"""
)

TRAFFIC_ROLLUP = (
    _WITH_PARSED
    + """SELECT log_date, status_class, method, count(*) AS requests, count(DISTINCT host) AS hosts
FROM (SELECT *, left(status_code, 1) || 'xx' AS status_class FROM ok) GROUP BY CUBE (log_date, status_class, method)
HAVING count(*) > 0"""
)
