"""Reference SQL for the reports on referrers and agents, for DuckDB over the raw ``agent_lines`` table."""

from tessera.functions.access_log import ACCESS_LOG_FIELDS, ACCESS_LOG_PATTERN
from tessera.plans.logs_sql import EVENT_TIME_OF_FIELDS

# What stands before the referrer, the referrer and the agent.
_PARTS = ", ".join(
    f"""regexp_extract(value, '^([\\s\\S]*) "([^"]*)" "([^"]*)"\\z', {i}) AS {name}"""
    for i, name in enumerate(("line", "referrer", "agent"), 1)
)
_FIELDS = ", ".join(f"regexp_extract(line, '{ACCESS_LOG_PATTERN}', {i}) AS {name}" for i, name in enumerate(ACCESS_LOG_FIELDS, 1))

# Distinct lines of the right format whose date and time exist.
GOOD_REQUESTS = f"""
SELECT host, event_time, method, path, protocol, CAST(status_code AS INTEGER) AS status,
    TRY_CAST(size AS BIGINT) AS bytes, referrer, agent, received_at
FROM (
    SELECT *, {EVENT_TIME_OF_FIELDS} AS event_time
    FROM (
        SELECT {_FIELDS}, referrer, agent, received_at
        FROM (SELECT {_PARTS}, received_at FROM (SELECT DISTINCT value, received_at FROM agent_lines)))
    WHERE host <> '')
WHERE event_time IS NOT NULL"""

_WITH_REQUESTS = f"WITH requests AS ({GOOD_REQUESTS})\n"

CRAWLERS = (
    _WITH_REQUESTS
    + """, hosts AS (
    SELECT host, count(*) AS requests, count(DISTINCT date_trunc('hour', event_time)) AS active_hours,
        count(DISTINCT path) AS paths, bool_or(regexp_matches(lower(agent), 'bot|crawler|spider')) AS declared
    FROM requests GROUP BY host)
SELECT host, requests, active_hours, requests / active_hours AS rate, paths, paths / requests AS variety,
    requests / (SELECT count(*) FROM requests) AS share, declared
FROM hosts WHERE requests / active_hours >= 60 AND paths / requests >= 0.5"""
)

BROKEN_LINKS = (
    _WITH_REQUESTS
    + """SELECT referrer, path, count(*) AS failures, count(DISTINCT host) AS hosts,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM requests WHERE status = 404 AND contains(referrer, '://') GROUP BY referrer, path"""
)

# Requests numbered by the visit of their host and agent that they belong to.
_WITH_VISITS = (
    _WITH_REQUESTS
    + """, flagged AS (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY host, agent ORDER BY event_time) < INTERVAL 30 MINUTE
        THEN 0 ELSE 1 END AS starts
    FROM requests),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY host, agent ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM flagged)"""
)

TRAFFIC_SOURCES = (
    _WITH_VISITS
    + """, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY host, agent, visit ORDER BY event_time, received_at, referrer) AS place,
        count(*) OVER (PARTITION BY host, agent, visit) AS n
    FROM numbered)
SELECT coalesce(nullif(lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), ''), 'direct') AS source,
    count(*) AS visits, CAST(sum(n) AS BIGINT) AS requests, count(*) / (SELECT count(*) FROM ranked WHERE place = 1) AS share
FROM ranked WHERE place = 1 GROUP BY source"""
)

LAST_WORKING = (
    _WITH_REQUESTS
    + """SELECT host, path, event_time, received_at,
    (SELECT max(w.event_time) FROM requests w
     WHERE w.path = r.path AND w.status BETWEEN 200 AND 399 AND w.event_time < r.event_time) AS last_worked
FROM requests r WHERE status = 404"""
)

# From each failure on, the third one received of those within ten minutes completes an alert.
HOST_ALERTS = (
    _WITH_REQUESTS
    + """, failures AS (SELECT host, event_time, received_at FROM requests WHERE status BETWEEN 400 AND 599),
windows AS (
    SELECT host, list(received_at) OVER (
        PARTITION BY host ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL '599.999999' SECOND FOLLOWING) AS received
    FROM failures)
SELECT host, min(list_sort(received)[3]) AS alerted_at FROM windows WHERE len(received) >= 3 GROUP BY host"""
)

PEAK_VISITS = (
    _WITH_VISITS
    + """, spans AS (SELECT min(event_time) AS a, max(event_time) AS b FROM numbered GROUP BY host, agent, visit),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour_start FROM spans),
points AS (
    SELECT hour_start, hour_start AS t FROM hours
    UNION SELECT date_trunc('hour', a), a FROM spans),
counted AS (SELECT hour_start, t, (SELECT count(*) FROM spans WHERE a <= t AND b >= t) AS n FROM points)
SELECT hour_start, max(n) AS peak_visits, arg_max(t, (n, -epoch(t))) AS peak_at FROM counted GROUP BY hour_start"""
)
