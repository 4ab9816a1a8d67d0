"""Exact money arithmetic.

Amounts stay in decimal from the line to the total, and rounding happens once at the
end, half away from zero. Casting before summing keeps totals independent of how the
rows happen to be partitioned, which a floating-point sum would not be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT = "decimal(28,2)"  # price decimal(18,2) times a 32-bit quantity fits exactly
NET_AMOUNT = "decimal(34,4)"  # line amount times a decimal(5,2) factor
TOTAL = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_gross(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """price * quantity, exact."""
    return (_col(price) * _col(quantity).cast("decimal(10,0)")).cast(LINE_AMOUNT)


def line_net(price: str | Column = "unit_price", quantity: str | Column = "quantity",
             discount: str | Column = "discount") -> Column:
    """price * quantity * (1 - discount), exact; NULL when the discount is NULL."""
    factor = (F.lit(1).cast("decimal(5,2)") - _col(discount)).cast("decimal(5,2)")
    return (line_gross(price, quantity) * factor).cast(NET_AMOUNT)


def cents(amount: str | Column) -> Column:
    """Round half away from zero to two places, typed decimal(38,2)."""
    return F.round(_col(amount), 2).cast(TOTAL)
