"""Column expressions on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions import (
    ACCESS_LOG_FIELDS,
    digits_only,
    download_tier,
    event_time_utc,
    hash_fraction_below,
    labeled,
    log_day,
    parse_installs,
    parse_price,
    strip_quotes_and_spaces,
    to_long,
    valid_rating,
)
from tessera.plans.logs import parse_access_log

GOOD = 'a.example.com - - [02/Jan/2024:10:00:01 -0400] "GET /x HTTP/1.0" 200 512'

# Made-up log lines for the test, one per rule of the grammar.
LINES = [
    (GOOD, ["a.example.com", "02/Jan/2024", "10:00:01", "-0400", "GET", "/x", "HTTP/1.0", "200", "512"]),
    (GOOD.replace("200 512", "404 -"), ["a.example.com", "02/Jan/2024", "10:00:01", "-0400", "GET", "/x", "HTTP/1.0", "404", "-"]),
    ('a.example.com - - [02/Jan/2024:10:00:01 -0400] "GET  HTTP/1.0" 200 1', ["a.example.com", "02/Jan/2024", "10:00:01", "-0400", "GET", "", "HTTP/1.0", "200", "1"]),
    ('a.example.com - - [02/Jan/2024:10:00:01 -0400] "GET /x" 200 1', None),
    ('a.example.com - - [02/Jan/2024:10:00:01 -0400] "GET /x y HTTP/1.0" 200 1', None),
    ('a.example.com - sam [02/Jan/2024:10:00:01 -0400] "GET /x HTTP/1.0" 200 1', None),
    (GOOD + "\r", None),
    (GOOD + " ", None),
    (GOOD + "\n", None),
    ("", None),
    ("        ", None),
    ('h - - [31/Feb/2024:10:00:01 +0000] "get /a?b=c HTTP/2.0" 500 99999999999', ["h", "31/Feb/2024", "10:00:01", "+0000", "get", "/a?b=c", "HTTP/2.0", "500", "99999999999"]),
]


@pytest.mark.parametrize("fields", [ACCESS_LOG_FIELDS, ("status_code",), ("host", "path")])
def test_log_parsing_follows_the_grammar(spark, fields):
    lines = spark.createDataFrame([(v,) for v, _ in LINES], "value string")
    got = [tuple(r) for r in parse_access_log(lines, fields).collect()]
    expected = []
    for _, parts in LINES:
        parts = parts or [""] * 9
        expected.append(tuple(parts[ACCESS_LOG_FIELDS.index(f)] for f in fields))
    assert sorted(got) == sorted(expected)


def test_log_day_and_event_time(spark):
    # Made-up log dates, times and offsets: valid ones and each way a date or time can be wrong.
    rows = [
        ("13/Jul/2025", "10:00:00", "-0400", dt.date(2025, 7, 13), dt.datetime(2025, 7, 13, 14, 0, 0)),
        ("01/Jan/2025", "00:30:00", "+0130", dt.date(2025, 1, 1), dt.datetime(2024, 12, 31, 23, 0, 0)),
        ("31/Feb/2025", "10:00:00", "-0400", None, None),
        ("13/JUL/2025", "10:00:00", "-0400", None, None),
        ("13/jul/2025", "10:00:00", "-0400", None, None),
        ("13/Jul/2025", "10:00:60", "-0400", dt.date(2025, 7, 13), None),
        ("13/Jul/2025", "24:00:00", "+0000", dt.date(2025, 7, 13), None),
        ("", "", "", None, None),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "d string, t string, z string")
    got = df.select(log_day("d"), event_time_utc("d", "t", "z")).collect()
    assert [tuple(r) for r in got] == [(r[3], r[4]) for r in rows]


def test_digit_text_and_longs(spark):
    df = spark.createDataFrame([("123",), ("-1",), ("",), ("1 ",), ("12\n",), ("99999999999999999999",), (None,)], "s string")
    got = df.select(digits_only("s"), to_long("s")).collect()
    assert [tuple(r) for r in got] == [
        (True, 123), (False, None), (False, None), (False, None), (False, None), (True, None), (None, None)
    ]


def test_installs_and_tiers(spark):
    values = ["49,999+", "50,000+", "999,999+", "1,000,000+", "49,999,999+", "50,000,000+", "n/a", None, "5,000,000,000+", "Free"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_installs("s").alias("n")).select("n", download_tier("n")).collect()
    assert [tuple(r) for r in got] == [
        (49999, "Baja"), (50000, "Media"), (999999, "Media"), (1000000, "Alta"), (49999999, "Alta"),
        (50000000, "Muy Alta"), (None, "Unknown"), (None, "Unknown"), (None, "Unknown"), (None, "Unknown"),
    ]


def test_prices_strict_and_optional_cents(spark):
    values = ["0", "$4.35", "$4.999", "$5", "$4.5", "Everyone", None, "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    strict = [r[0] for r in df.select(parse_price("s")).collect()]
    loose = [r[0] for r in df.select(parse_price("s", optional_cents=True)).collect()]
    assert strict[:7] == [0.0, 4.35, 4.99, None, None, None, None]
    assert loose[:7] == [0.0, 4.35, 4.99, 5.0, 4.0, None, None]
    assert strict[7] != strict[7]  # the text NaN reads as NaN


def test_valid_rating_excludes_nan_and_out_of_range(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "5.0", "4.5", "NaN", "19", "Unknown", None, "0.9"]], "s string")
    assert [r[0] for r in df.select(valid_rating("s")).collect()] == [1.0, 5.0, 4.5, None, None, None, None, None]


def test_name_cleaning_keeps_tabs_and_no_break_spaces(spark):
    values = ['  "RETIRO" ', "CENTRO   ", "X\t", "Y ", '""', None, "LA  ESTACADA "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(strip_quotes_and_spaces("s").alias("s"))
    twice = once.select(strip_quotes_and_spaces("s"))
    assert [r[0] for r in once.collect()] == ["RETIRO", "CENTRO", "X\t", "Y ", "", None, "LA  ESTACADA"]
    assert [r[0] for r in twice.collect()] == [r[0] for r in once.collect()]


def test_label_prints_null(spark):
    df = spark.createDataFrame([("1990-91",), (None,)], "s string")
    assert [r[0] for r in df.select(labeled("Name: ", "s")).collect()] == ["Name: 1990-91", "Name: null"]


def test_hash_sample_matches_md5_rule(spark):
    import hashlib

    names = [f"app {i}" for i in range(500)] + ["Ünïcode app", ""]
    df = spark.createDataFrame([(n,) for n in names], "app string")
    kept = {r[0] for r in df.where(hash_fraction_below("app", 0.1, 123)).collect()}
    expected = {n for n in names if int(hashlib.md5(f"123:{n}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32}
    assert kept == expected
    assert 20 < len(kept) < 90


def test_spark_rounds_shares_half_up_from_the_double(spark):
    df = spark.createDataFrame([(23, 160)], "a bigint, b bigint")
    got = df.select((F.try_divide("a", "b") * 100).cast("decimal(10,2)")).collect()[0][0]
    assert str(got) == "14.37"


def test_busiest_times_at_hour_grain(spark):
    from tessera.plans.logs import requests_by_time

    times = ["10:00:01", "10:59:59", "11:00:00", "", "10:30:00"]
    parsed = spark.createDataFrame([(t,) for t in times], "log_time string")
    assert [tuple(r) for r in requests_by_time(parsed, "hour").collect()] == [("10", 3), ("", 1), ("11", 1)]
    assert requests_by_time(parsed, "second").count() == 5
