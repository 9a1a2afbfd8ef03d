"""Column expressions for cleaning and reading text values.

All of them are built-in Spark expressions, so they run inside generated code and never
raise on bad input: unreadable text gives NULL rather than failing the job, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: ColumnOrName) -> Column:
    """True when the whole text is one or more ASCII digits (no sign, no spaces, no line end)."""
    return _col(c).rlike(r"^[0-9]+\z")


def to_long(c: ColumnOrName) -> Column:
    """Digit-only text as a 64-bit integer; anything else, or an overflow, gives NULL."""
    c = _col(c)
    return F.when(digits_only(c), c.try_cast("bigint"))


def to_double(c: ColumnOrName) -> Column:
    """Text read as a double the way Spark casts it (``'NaN'`` gives NaN); unreadable gives NULL."""
    return _col(c).try_cast("double")


def strip_quotes_and_spaces(c: ColumnOrName) -> Column:
    """Remove every double quote, then leading and trailing ordinary spaces (U+0020).

    Tabs, no-break spaces and inner spaces stay; NULL stays NULL. Applying it twice gives the
    same text as applying it once.
    """
    return F.trim(F.regexp_replace(_col(c), '"', ""))


def flag(predicate: Column) -> Column:
    """A predicate as a boolean that is never NULL (unknown counts as false)."""
    return F.coalesce(predicate, F.lit(False))


def labeled(prefix: str, c: ColumnOrName) -> Column:
    """``prefix`` followed by the value, printing NULL as ``null`` instead of losing the row."""
    return F.concat(F.lit(prefix), F.coalesce(_col(c).cast("string"), F.lit("null")))


def hash_fraction_below(key: ColumnOrName, fraction: float, seed: int | str) -> Column:
    """True when the first 8 hex digits of ``md5('<seed>:<key>')`` fall below ``fraction`` * 2^32.

    The decision depends only on the key, so every row of a key is kept or dropped together
    and the result does not change with partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") < F.lit(float(fraction) * 2.0**32)


def bucket_label(value: ColumnOrName, bounds: list[tuple[float, str]], top: str, default: str) -> Column:
    """Label half-open ranges: the first ``(upper, label)`` with ``value < upper`` wins.

    Values at or above the last bound get ``top``; NULL gets ``default``.
    """
    v = _col(value)
    expr = None
    for upper, label in bounds:
        expr = F.when(v < upper, label) if expr is None else expr.when(v < upper, label)
    return expr.when(v.isNotNull(), top).otherwise(default)
