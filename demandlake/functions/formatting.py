"""Rendering typed values back to ERP text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions._col import ColumnOrName, col


def erp_date_text(c: ColumnOrName) -> Column:
    """A date as eight digits ``yyyyMMdd``."""
    return F.date_format(col(c), "yyyyMMdd")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """An integer in decimal, zero-padded on the left to at least ``width`` digits, never cut.

    ``format_string`` is used rather than ``lpad``, which would cut a longer
    value (``lpad('123', 2, '0')`` is ``12``) and make labels collide.
    """
    n = col(number).cast("bigint")
    return F.when(n.isNotNull(), F.format_string(f"%0{int(width)}d", n))


def zero_padded_label(prefix: str, number: ColumnOrName, width: int) -> Column:
    """``prefix`` followed by ``number`` zero-padded to at least ``width`` digits (``PLNT-`` + 7 gives ``PLNT-07``)."""
    return F.concat(F.lit(prefix), zero_pad(number, width))


def digits_as_integer(c: ColumnOrName) -> Column:
    """Text of digits only as ``bigint``; anything else (or too large) is NULL."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
