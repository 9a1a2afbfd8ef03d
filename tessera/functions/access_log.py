"""Column expressions for web server access-log lines.

A line looks like ``host - - [dd/Mon/yyyy:HH:mm:ss ±zzzz] "METHOD path PROTOCOL" status size``.
Parsing keeps every field as text, exactly as written; a line that does not follow the
grammar becomes nine empty strings, so every report still accounts for every input line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, _col

# The log grammar: host, "- -", [date:time offset], "method path protocol", status, size.
# Nine groups: host, date, time, offset, method, optional path, protocol, status, size.
ACCESS_LOG_GRAMMAR = (
    r'(\S+) - - \[(\d{2}/\w{3}/\d{4}):(\d{2}:\d{2}:\d{2}) ([+\-]\d{4})\] '
    r'"([^ ]*) (/\S*)? (\w{4}/\d\.\d)" (\d{3}) (\d+|-)'
)
# The grammar over the whole line. \z is the absolute end of the line: unlike $, it does not
# let a trailing carriage return or newline through.
ACCESS_LOG_PATTERN = "^" + ACCESS_LOG_GRAMMAR + r"\z"

# Output names of the nine groups, in group order.
ACCESS_LOG_FIELDS = ("host", "log_date", "log_time", "tz", "method", "path", "protocol", "status_code", "size")

# English month abbreviations as they appear in log dates, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# None of the nine groups can contain a space, so one regex pass can rewrite a line into its
# fields joined by single spaces. The second alternative takes any other line whole; its
# rewrite is eight spaces, which split into nine empty fields.
_WHOLE_LINE = r"^(?:" + ACCESS_LOG_GRAMMAR + r"|[\s\S]*)\z"
_REWRITE = " ".join(f"${i}" for i in range(1, len(ACCESS_LOG_FIELDS) + 1))


def access_log_fields(value: ColumnOrName) -> Column:
    """Array of the nine text fields of a log line, nine ``''`` when it does not match.

    One regular-expression pass per line, where extracting each group separately takes nine.
    """
    line = F.coalesce(_col(value), F.lit(""))
    return F.split(F.regexp_replace(line, _WHOLE_LINE, _REWRITE), " ", -1)


def access_log_field(value: ColumnOrName, name: str) -> Column:
    """One field of a log line (``''`` when the line does not match), by a single extraction."""
    return F.regexp_extract(_col(value), ACCESS_LOG_PATTERN, ACCESS_LOG_FIELDS.index(name) + 1)


def matches_access_log(value: ColumnOrName) -> Column:
    """True when the whole line follows the log grammar."""
    return F.coalesce(_col(value).rlike(ACCESS_LOG_PATTERN), F.lit(False))


def _month_number(abbreviation: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.array_position(months, abbreviation).cast("int")


def _local_timestamp(log_date: Column, log_time: Column | None) -> Column:
    day = F.substring(log_date, 1, 2).try_cast("int")
    month = _month_number(F.substring(log_date, 4, 3))
    year = F.substring(log_date, 8, 4).try_cast("int")
    if log_time is None:
        hour = minute = second = F.lit(0)
    else:
        hour = F.substring(log_time, 1, 2).try_cast("int")
        minute = F.substring(log_time, 4, 2).try_cast("int")
        second = F.substring(log_time, 7, 2).try_cast("int")
        # A leap second would roll over into the next minute; it is not a clock time here.
        second = F.when(second < 60, second)
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(log_date.rlike(r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}\z"), stamp)


def log_day(log_date: ColumnOrName) -> Column:
    """The ``dd/Mon/yyyy`` text as a date; NULL unless it is a real calendar day.

    The month must be an English abbreviation with its first letter upper case.
    """
    return _local_timestamp(_col(log_date), None).cast("date")


def offset_minutes(tz: ColumnOrName) -> Column:
    """A ``±hhmm`` offset as signed minutes east of UTC."""
    tz = _col(tz)
    magnitude = F.substring(tz, 2, 2).try_cast("int") * 60 + F.substring(tz, 4, 2).try_cast("int")
    return F.when(tz.rlike(r"^[+\-][0-9]{4}\z"), F.when(tz.startswith("-"), -magnitude).otherwise(magnitude))


def event_time_utc(log_date: ColumnOrName, log_time: ColumnOrName, tz: ColumnOrName) -> Column:
    """The request's UTC wall time: local date and time minus the offset, to the second.

    NULL when the date is not a real calendar day or the month is unknown.
    """
    local = _local_timestamp(_col(log_date), _col(log_time))
    return F.timestamp_add("MINUTE", -offset_minutes(tz), local)


def status_class(status_code: ColumnOrName) -> Column:
    """First character of the status followed by ``xx``, e.g. ``4xx``."""
    return F.concat(F.substring(_col(status_code), 1, 1), F.lit("xx"))
