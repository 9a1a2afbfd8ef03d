"""Column expressions: parsing and cleaning helpers built from Spark's own functions."""

from tessera.functions.access_log import (
    ACCESS_LOG_FIELDS,
    ACCESS_LOG_PATTERN,
    MONTH_ABBREVIATIONS,
    access_log_field,
    access_log_fields,
    event_time_utc,
    log_day,
    matches_access_log,
    offset_minutes,
    status_class,
)
from tessera.functions.catalog_values import download_tier, parse_installs, parse_price, valid_rating
from tessera.functions.text import (
    bucket_label,
    digits_only,
    flag,
    hash_fraction_below,
    labeled,
    strip_quotes_and_spaces,
    to_double,
    to_long,
)

__all__ = [
    "ACCESS_LOG_FIELDS",
    "ACCESS_LOG_PATTERN",
    "MONTH_ABBREVIATIONS",
    "access_log_field",
    "access_log_fields",
    "bucket_label",
    "digits_only",
    "download_tier",
    "event_time_utc",
    "flag",
    "hash_fraction_below",
    "labeled",
    "log_day",
    "matches_access_log",
    "offset_minutes",
    "parse_installs",
    "parse_price",
    "status_class",
    "strip_quotes_and_spaces",
    "to_double",
    "to_long",
    "valid_rating",
]
