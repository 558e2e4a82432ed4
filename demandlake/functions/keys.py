"""Keys of the demand report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlake.functions._col import ColumnOrName, col


def business_key(segment: ColumnOrName, plant: ColumnOrName, material: ColumnOrName) -> Column:
    """Forecast series key: segment (NULL read as ''), plant and material, with no separator.

    NULL when plant or material is NULL.  Text is kept exactly (no trimming,
    case kept), so different triples can give the same key; consumers look
    series up by this exact text.
    """
    return F.concat(F.coalesce(col(segment), F.lit("")), col(plant), col(material))


def surrogate_key(*parts: ColumnOrName, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; a NULL part is skipped with its separator."""
    return F.md5(F.concat_ws(sep, *[col(p) for p in parts]))
