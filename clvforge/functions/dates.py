"""Invoice date text → calendar day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice dates are written month/day/two-digit-year; month and day may be unpadded.
DAY_PATTERN = "M/d/yy"
# Two-digit years from 69 to 99 belong to the 1900s, 00 to 68 to the 2000s.
CENTURY_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c) -> Column:
    """First 8 characters of the invoice date text, untrimmed."""
    return F.substring(_col(c), 1, 8)


def invoice_day(c, strict: bool = True) -> Column:
    """Parse a date prefix (or whole date text) into a DATE.

    The prefix is trimmed of surrounding blanks so unpadded spellings such as
    ``12/1/10 8:26`` parse. Spark reads ``yy`` as 2000-2099, so years from the
    pivot up move back a century. ``strict`` fails the job on a prefix that is
    not a calendar date; otherwise such a prefix gives NULL.
    """
    text = F.trim(date_prefix(c))
    parsed = F.to_date(text, DAY_PATTERN) if strict else F.try_to_date(text, DAY_PATTERN)
    return F.when(F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)).otherwise(parsed)


def days_until(later, earlier) -> Column:
    """Signed whole days from ``earlier`` to ``later`` as BIGINT."""
    def as_col(x):
        if isinstance(x, dt.date):
            return F.lit(x)
        return _col(x)

    return F.datediff(as_col(later), as_col(earlier)).cast("long")
