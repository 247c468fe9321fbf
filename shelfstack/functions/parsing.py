"""Typing of landing text into silver values.

Bad text never fails a job: every parser returns NULL for a value it cannot
read, so a malformed row is kept and flagged instead of stopping the load.
All expressions are built-in Spark functions and stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing timestamps are written as 'yyyy-MM-dd HH:mm:ss' in UTC.
LANDING_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _spaces_trimmed(c) -> Column:
    return F.trim(_col(c))


def parse_long(c) -> Column:
    """Integer text (spaces trimmed) to BIGINT; anything else is NULL."""
    return _spaces_trimmed(c).try_cast("bigint")


def parse_int(c) -> Column:
    """Integer text (spaces trimmed) to INT; anything else is NULL."""
    return _spaces_trimmed(c).try_cast("int")


def parse_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text to DECIMAL(precision, scale); anything else is NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def parse_timestamp(c, fmt: str = LANDING_TS_FORMAT) -> Column:
    """Exact ``fmt`` text of a real instant to TIMESTAMP (UTC session); else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def clean_text(c) -> Column:
    """Trim spaces and lower-case with Unicode rules (full-width stays full-width)."""
    return F.lower(_spaces_trimmed(c))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts) -> Column:
    """An instant truncated to its whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def minutes_between(later, earlier) -> Column:
    """Minutes from ``earlier`` to ``later`` as DOUBLE (negative if reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(60_000_000.0)


def hours_between(later, earlier) -> Column:
    """Hours from ``earlier`` to ``later`` as DOUBLE (negative if reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def holds_one_object(text: str) -> Column:
    """Whether a JSON text is a single object with nothing after it, which the JSON reader itself does not check."""
    objects = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<struct<any: string>>")
    return F.coalesce(F.size(objects) == 1, F.lit(False))
