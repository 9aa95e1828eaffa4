"""Column expressions shared by every job, each rule defined once."""

from clvforge.functions.dates import date_prefix, days_until, invoice_day
from clvforge.functions.money import (
    EXACT_MONEY,
    exact_money,
    line_amount,
    money_to_double,
    ratio_rounded,
    round_money,
)
from clvforge.functions.rules import (
    cap_count,
    cap_money,
    consistent_sign,
    has_returned,
    md5_fold,
)

__all__ = [
    "EXACT_MONEY",
    "cap_count",
    "cap_money",
    "consistent_sign",
    "date_prefix",
    "days_until",
    "exact_money",
    "has_returned",
    "invoice_day",
    "line_amount",
    "md5_fold",
    "money_to_double",
    "ratio_rounded",
    "round_money",
]
