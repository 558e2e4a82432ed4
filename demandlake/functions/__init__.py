"""Column expressions shared by the layers: parsing, keys, unit conversion, formatting, hashing.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from demandlake.functions.formatting import erp_date_text, zero_pad, zero_padded_label
from demandlake.functions.hashing import hash_column
from demandlake.functions.keys import business_key, surrogate_key
from demandlake.functions.parsing import parse_decimal, parse_erp_date
from demandlake.functions.units import to_base_uom

__all__ = [
    "business_key",
    "erp_date_text",
    "hash_column",
    "parse_decimal",
    "parse_erp_date",
    "surrogate_key",
    "to_base_uom",
    "zero_pad",
    "zero_padded_label",
]
