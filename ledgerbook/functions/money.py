"""Exact money arithmetic on Spark decimals.

Spark widens decimal products and sums and, past 38 digits, silently drops scale.
These helpers keep every product exact: a sum is brought back to DECIMAL(23,8)
before it meets a DECIMAL(14,8) rate, so the product is DECIMAL(38,16), which is
then rounded once to 8 places, halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerbook.schemas import MONEY, RATE


def money(c: Column | str) -> Column:
    """Cast to DECIMAL(23,8)."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def rate(c: Column | str) -> Column:
    """Cast to DECIMAL(14,8)."""
    return F.col(c).cast(RATE) if isinstance(c, str) else c.cast(RATE)


def convert(amount: Column | str, rate_col: Column | str) -> Column:
    """amount * rate rounded to 8 places (half away from zero), as DECIMAL(23,8).

    A NULL rate means 1, as the ledger treats a missing rate; a NULL amount stays NULL.
    """
    r = F.coalesce(rate(rate_col), F.lit(1).cast(RATE))
    return F.round(money(amount) * r, 8).cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def or_zero(c: Column | str) -> Column:
    """NULL as 0, typed as money."""
    return F.coalesce(money(c), zero())
