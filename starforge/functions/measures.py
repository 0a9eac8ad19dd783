"""Repair of order-line measures.

Both repairs read the raw values of the line, never each other's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_sales(sales, qty, price) -> Column:
    """Sales amount recomputed as ``qty * |price|`` when it is missing, not
    positive or inconsistent; a positive amount survives a NULL product."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    expected = qty * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(bad, expected).otherwise(sales)


def repair_price(sales, qty, price) -> Column:
    """Unit price rebuilt as raw sales divided by quantity, truncated toward
    zero, when the price is missing or not positive.  Zero quantity gives NULL."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    derived = F.call_function("div", sales, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def default_null(c, value=0) -> Column:
    """Replace NULL with ``value``; other values, negatives included, stay."""
    return F.coalesce(_col(c), F.lit(value))
