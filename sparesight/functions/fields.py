"""Field formats of the ERP screens and reports, as column expressions.

Every function maps columns to a column with built-in expressions, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from codes read out of fixed-width columns.
CODE_BLANKS = " \t"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_code(c) -> Column:
    """Strip blanks and tabs from both ends of a code (``F.trim`` keeps tabs)."""
    return F.btrim(col(c), F.lit(CODE_BLANKS))


def trim_blanks(c) -> Column:
    """Strip blanks from both ends of a code or customer id."""
    return F.trim(col(c))


def replacement_code(a, b) -> Column:
    """Concatenate two code parts; NULL when either is NULL."""
    return F.concat(col(a), col(b))


def fill_zero(c) -> Column:
    """Missing numbers count as 0 (uploaded files leave cells blank)."""
    return F.coalesce(col(c), F.lit(0))


def truncate_to_long(c) -> Column:
    """Truncate a number toward zero as a long; NULL when it cannot be one."""
    return col(c).try_cast("long")


def week_code(d, iso_year: bool = False) -> Column:
    """Week as the integer YYWW: two-digit year, then two-digit ISO week.

    By default the year is the calendar year, so 2024-12-30 (ISO week 1 of
    2025) gives 2401; ``iso_year=True`` uses the ISO week-numbering year.
    """
    d = col(d)
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return (year % 100 * 100 + F.weekofyear(d)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_days(ts, first_day: dt.date | None, last_day: dt.date | None) -> Column:
    """Whether a timestamp falls on a UTC date from ``first_day`` to ``last_day`` (either open).

    Written as bounds on the timestamp itself, between UTC midnights, so the
    Parquet scan receives them as pushed filters and skips row groups outside
    the dates.
    """
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (col(ts) >= F.lit(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)))
    if last_day is not None:
        end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cond = cond & (col(ts) < F.lit(end))
    return cond


def week_code_of(as_of: dt.date, iso_year: bool = False) -> int:
    """Python twin of :func:`week_code` for a run date parameter."""
    iso_y, iso_w, _ = as_of.isocalendar()
    return (iso_y if iso_year else as_of.year) % 100 * 100 + iso_w


def clamp_weekday(c) -> Column:
    """Cap a weekday at 5 (Friday); no lower bound; NULL stays NULL."""
    c = col(c)
    return F.when(c > 5, F.lit(5)).otherwise(c)


def zero_fill(c, width: int, zeros: int) -> Column:
    """Prefix ``zeros`` zeros and keep the rightmost ``width`` characters.

    Longer values lose their leading characters, and a minus sign is cut
    once the value fills the width, as the ERP entry fields do.
    """
    return F.right(F.concat(F.lit("0" * zeros), col(c).cast("string")), F.lit(width))


def blank_fill(c, blanks: int, width: int | None = None) -> Column:
    """Append ``blanks`` spaces, then optionally cut to ``width`` characters."""
    out = F.concat(col(c).cast("string"), F.lit(" " * blanks))
    return F.substring(out, 1, width) if width else out


def date_stamp(d, style: str = "compact") -> Column:
    """Format a date or timestamp: ``compact`` yyyyMMdd, ``short`` dd-MM-yy,
    ``minute`` dd-MM-yy HH-mm."""
    fmt = {"compact": "yyyyMMdd", "short": "dd-MM-yy", "minute": "dd-MM-yy HH-mm"}[style]
    return F.date_format(col(d), fmt)


def audit_comment(c, stamp: str | Column, default: str, width: int = 57) -> Column:
    """Comment padded with blanks or cut to ``width`` characters, then ``-stamp``."""
    stamp = F.lit(stamp) if isinstance(stamp, str) else stamp
    return F.concat(F.rpad(F.coalesce(col(c), F.lit(default)), width, " "), F.lit("-"), stamp)


def render_text(c, null_as: str = "") -> Column:
    """A value as a report shows it: integers in plain decimal, NULL as ``null_as``."""
    return F.coalesce(col(c).cast("string"), F.lit(null_as))
