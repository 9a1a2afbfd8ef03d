"""Column expressions for the app catalogue's hand-written values: install counts and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnOrName, _col, bucket_label

# Download tiers: each label covers install counts below its bound; the top tier has no bound.
DOWNLOAD_TIERS = [(50_000, "Baja"), (1_000_000, "Media"), (50_000_000, "Alta")]
TOP_TIER = "Muy Alta"
UNKNOWN = "Unknown"

# A price with a dollar sign: digits, a dot and exactly two digits (further digits ignored).
PRICE_WITH_CENTS = r"\$(\d+\.\d{2})"
# The lenient form: the cents are optional, so "$5" is 5 and "$4.5" reads as "$4".
PRICE_OPTIONAL_CENTS = r"\$(\d+(\.\d{2})?)"


def parse_installs(c: ColumnOrName) -> Column:
    """Text like ``1,000,000+`` as a 32-bit integer.

    Commas are removed and the first run of digits is read; no digits, or a value beyond 32
    bits, gives NULL.
    """
    digits = F.regexp_extract(F.translate(_col(c), ",", ""), r"\d+", 0)
    return digits.try_cast("int")


def download_tier(installs: ColumnOrName) -> Column:
    """``Baja`` below 50,000, ``Media`` below 1,000,000, ``Alta`` below 50,000,000, then ``Muy Alta``."""
    return bucket_label(installs, DOWNLOAD_TIERS, TOP_TIER, UNKNOWN)


def parse_price(c: ColumnOrName, optional_cents: bool = False) -> Column:
    """A price as a double.

    With a ``$`` the first dollar amount is read (``$4.35`` is 4.35, ``$4.999`` is 4.99); by
    default cents are required, so ``$5`` is NULL. Without a ``$`` the text is cast, and text
    that is not a number gives NULL.
    """
    c = _col(c)
    pattern = PRICE_OPTIONAL_CENTS if optional_cents else PRICE_WITH_CENTS
    dollars = F.regexp_extract(c, pattern, 1).try_cast("double")
    return F.when(c.contains("$"), dollars).otherwise(c.try_cast("double"))


def valid_rating(c: ColumnOrName) -> Column:
    """The rating as a double when it reads as a number from 1 to 5, else NULL (NaN excluded)."""
    value = _col(c).try_cast("double")
    return F.when(~F.isnan(value) & (value >= 1.0) & (value <= 5.0), value)
