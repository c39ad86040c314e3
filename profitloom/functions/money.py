"""Exact money arithmetic as Spark column expressions.

Money is ``decimal(24,6)`` and VAT multipliers are ``decimal(9,6)``. Products
of one money value and one rate stay within 38 digits (``decimal(34,12)``), so
Spark never drops scale; ledger values are emitted as ``decimal(38,12)`` and
fact totals as ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"
RATE = "decimal(9,6)"
LEDGER = "decimal(38,12)"
CENTS = "decimal(38,2)"


def z(c: Column, typ: str = MONEY) -> Column:
    """NULL as 0, keeping the operand's decimal type narrow."""
    return F.coalesce(c, F.lit(0).cast(typ))


def u(c: Column, typ: str = RATE) -> Column:
    """NULL as 1 (a missing VAT multiplier), keeping the rate type."""
    return F.coalesce(c, F.lit(1).cast(typ))


def d2(c: Column) -> Column:
    """Round to cents, half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(c, 2)
