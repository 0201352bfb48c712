"""Money and integer arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"
MONEY = "decimal(18,2)"


def exact_price(price: Column) -> Column:
    """A DOUBLE as its shortest decimal form (2.675 stays 2.675), exactly."""
    return price.cast(EXACT)


def round_money(amount: Column) -> Column:
    """Round a decimal half up to 2 places."""
    return F.round(amount, 2).cast(MONEY)


def java_remainder(a: Column, b: int) -> Column:
    """Remainder with the sign of the dividend, as 32-bit integer ``%``: -3 % 2 = -1."""
    return a % F.lit(b)


def truncating_div(a: Column, b: int) -> Column:
    """Integer division truncated toward zero, as 32-bit ``/``: -13 / 10 = -1."""
    wide = a.cast("long")
    return ((wide - wide % F.lit(b)) / F.lit(b)).cast("int")
