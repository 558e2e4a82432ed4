"""Conversion of ordered quantities to whole base units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions._col import ColumnOrName, col


def converted_quantity(order_qty: ColumnOrName, numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``order_qty * (numerator / denominator)`` rounded half-up to three places.

    With ``decimal(18,3)`` quantities and ``decimal(18,6)`` ratio terms the
    quotient is typed ``decimal(38,20)`` and the product ``decimal(38,6)``
    (rounded half-up), so the result is rounded to six places, then to three.
    A missing ratio, a zero denominator or an overflow gives NULL.
    """
    return F.round(F.try_multiply(col(order_qty), F.try_divide(col(numerator), col(denominator))), 3)


def to_base_uom(
    order_qty: ColumnOrName,
    sales_uom: ColumnOrName,
    base_uom: ColumnOrName,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
) -> Column:
    """Ordered quantity in whole base units (``bigint``).

    1. Sales unit equal to base unit (both known): the ordered quantity.
    2. Otherwise, NULL units included: the converted quantity.
    3. No usable conversion: the unconverted ordered quantity.
    4. Truncate toward zero.

    So 3 x 1/3 gives 1, 10 x 1/4 gives 2, 1999 x 1/2000 gives 1 and
    -10 x 1/4 gives -2.
    """
    qty = col(order_qty)
    same_unit = col(sales_uom) == col(base_uom)
    chosen = F.when(same_unit, qty).otherwise(F.coalesce(converted_quantity(qty, numerator, denominator), qty))
    return chosen.try_cast("bigint")


def same_unit(sales_uom: ColumnOrName, base_uom: ColumnOrName) -> Column:
    """True when both units are known and equal."""
    return F.coalesce(col(sales_uom) == col(base_uom), F.lit(False))
