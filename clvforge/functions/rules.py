"""Conditional column rules: sign test, caps, return flag, stable folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def consistent_sign(value="order_value", qty="order_qty_articles") -> Column:
    """Both strictly positive or both strictly negative; NULL or 0 fails."""
    v, q = _col(value), _col(qty)
    return F.coalesce(((v > 0) & (q > 0)) | ((v < 0) & (q < 0)), F.lit(False))


def cap_count(c, cap: int | Column) -> Column:
    """Upper cap on a count; NULL stays NULL (``least`` would turn it into the cap)."""
    x = _col(c)
    return F.when(x > F.lit(cap), F.lit(cap).cast("long")).otherwise(x).cast("long")


def cap_money(c, cap: float | Column, rounded=None) -> Column:
    """Upper cap on money; otherwise the value rounded to cents (``rounded`` if given)."""
    x = _col(c)
    r = F.round(x, 2) if rounded is None else _col(rounded)
    top = F.lit(cap).cast("double")
    return F.when(x > top, top).otherwise(r.cast("double"))


def has_returned(cnt="cnt_returns") -> Column:
    return F.when(_col(cnt) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")


def md5_fold(key="customer_id", folds: int = 5) -> Column:
    """Fold number from the first 8 hex digits of md5(key), so it never depends on partitioning."""
    head = F.substring(F.md5(_col(key)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(folds)).cast("long")
