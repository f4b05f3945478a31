"""String-to-number conversions that never raise, and rounding for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, regexp_replace, rlike, trim, when

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def extract_leading_number(text: Column | str, pattern: str) -> Column:
    """Return the numeric prefix exactly as written, or ``'0'`` if there is none."""
    number = regexp_extract(text, f"^ *({pattern})", 1)
    return when(number == "", "0").otherwise(number)


def to_integer(text: Column | str) -> Column:
    """Parse the leading integer: ``'12x'`` and ``'12.7'`` become 12, ``'n/a'`` becomes 0.

    Return null for null input or on 64-bit overflow.
    """
    # Fast path: nearly all values are plain digits, and checking is much cheaper than extracting.
    is_digits = rlike(text, lit(r"\A[0-9]+\z"))
    zero_padded_prefix = regexp_replace(text, r"(?s)\A *([+-]?)([0-9]*).*", r"$1\0$2")
    return when(is_digits, trim(text)).otherwise(zero_padded_prefix).try_cast("long")


def to_double(text: Column | str) -> Column:
    """Parse the leading decimal: ``'1.5e3x'`` becomes 1500, ``'NaN'`` becomes 0. Preserve nulls."""
    return extract_leading_number(text, DECIMAL).cast("double")


def round_half_away(value: Column, places: int = 0) -> Column:
    """Round half away from zero.

    The value is scaled in double precision first, so the result depends on the binary value rather
    than its decimal representation.
    """
    scale = 10**places
    return F.round(value * scale) / scale
