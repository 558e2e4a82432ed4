"""One-way hashing of personal or sensitive codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions._col import ColumnOrName, col


def hash_column(c: ColumnOrName, digits: int = 12) -> Column:
    """First ``digits`` lower-case hex digits of the SHA-256 of the UTF-8 text; '' stays ''.

    NULL is read as ''.  The hash is unsalted, so equal codes stay equal across
    tables; it hides the code, it does not anonymise it.
    """
    v = F.coalesce(col(c), F.lit(""))
    return F.when(v == "", v).otherwise(F.substring(F.sha2(v, 256), 1, digits))
