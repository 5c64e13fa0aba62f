"""Typing and cleaning expressions for staged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status that counts as revenue; compared exactly, never cleaned.
COMPLETED = "completed"
# The three canonical status spellings.
CANONICAL_STATUSES = ("completed", "returned", "cancelled")
# Largest gap between stated total and quantity x price that still counts as valid.
PRICE_TOLERANCE = 0.01

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_is_valid(total: Column | str = "total_price", quantity: Column | str = "quantity",
                   unit_price: Column | str = "unit_price",
                   tolerance: float = PRICE_TOLERANCE) -> Column:
    """``|total - quantity * unit_price| < tolerance`` in double precision.

    Null when any operand is null (SQL three-valued logic does that for us).
    """
    expected = _col(quantity).cast("double") * _col(unit_price)
    return F.abs(_col(total) - expected) < F.lit(tolerance)


def is_qualifying(status: Column | str = "status",
                  valid: Column | str = "price_is_valid") -> Column:
    """A revenue order: status exactly ``completed`` and a true price flag."""
    return (_col(status) == F.lit(COMPLETED)) & F.coalesce(_col(valid), F.lit(False))


def parse_date(text: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text as a date. Null stays null; bad text is an error."""
    return _col(text).cast("date")


def parse_timestamp_ntz(text: Column | str) -> Column:
    """ISO timestamp text as a zoneless timestamp. Null stays null; bad text is an error."""
    return _col(text).cast("timestamp_ntz")


def trim_spaces(text: Column | str) -> Column:
    """Strip outer spaces only; tabs and inner spaces stay."""
    return F.trim(_col(text))


def normalize_email(text: Column | str) -> Column:
    """Email with outer spaces removed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(text)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def phone_digits(phone: Column | str) -> Column:
    """Digits of a phone number, a leading 1 dropped when 11 digits remain; empty is null."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    digits = F.when((F.length(digits) == 11) & digits.startswith("1"),
                    F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(digits) > 0, digits)
