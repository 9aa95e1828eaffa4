"""Exact money arithmetic.

Float sums depend on summation order, which a distributed aggregate does not
fix, and that can flip a "> 0" test. Money is therefore carried as DECIMAL
through sums and ratios and turned into DOUBLE only at table boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unit prices are exact to 4 decimal places; stored day values to 10 is ample.
PRICE = T.DecimalType(18, 4)
EXACT_MONEY = T.DecimalType(38, 10)
UNITS = T.DecimalType(20, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price="UnitPrice", qty="Quantity") -> Column:
    """Signed price × quantity, with the price first rounded to 4 places; exact."""
    return _col(price).cast(PRICE) * _col(qty).cast(UNITS)


def exact_money(c) -> Column:
    """A stored DOUBLE amount as an exact decimal."""
    return _col(c).cast(EXACT_MONEY)


def round_money(c) -> Column:
    """Round to cents, ties away from zero (exact on a decimal input)."""
    return F.round(_col(c), 2)


def money_to_double(c) -> Column:
    return _col(c).cast("double")


def ratio_rounded(num, den) -> Column:
    """num / den rounded to 2 places, ties away from zero; NULL when den is 0 or NULL.

    The division runs in DECIMAL, whose result keeps at least 10 fractional
    digits here, so rounding the quotient equals rounding the exact ratio.
    """
    n = _col(num)
    d = _col(den)
    q = F.when(d != 0, n.cast(EXACT_MONEY) / d.cast(UNITS))
    return F.round(q, 2).cast("double")
