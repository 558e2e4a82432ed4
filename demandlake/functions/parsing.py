"""Typing of ERP text: dates written yyyyMMdd and plain decimal numerals.

ERP extracts hold dirty values (``00000000``, ``20240230``, ``2024-02-10``,
comma decimals, trailing minus signs).  These never fail a job: anything that
is not a well-formed value becomes NULL, independent of the session's ANSI
setting, because both parsers are ``try_`` expressions behind a shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from demandlake.functions._col import ColumnOrName, col

# Exactly eight digits; the calendar check is left to the strict date parser.
_ERP_DATE_SHAPE = r"^[0-9]{8}\z"
# Optional leading sign, digits, optional dot followed by fraction digits.
_PLAIN_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_erp_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` text to a date; any other text, or an impossible day, is NULL."""
    c = col(c)
    return F.when(c.rlike(_ERP_DATE_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def parse_decimal(c: ColumnOrName, scale: int, precision: int = 18) -> Column:
    """Plain numeral to ``decimal(precision, scale)``, rounded half-up; otherwise NULL.

    Blank text, comma decimals, trailing minus signs, exponents, padding
    spaces and values too large for the type all give NULL.
    """
    c = col(c)
    return F.when(c.rlike(_PLAIN_NUMERAL), c.try_cast(DecimalType(precision, scale)))
