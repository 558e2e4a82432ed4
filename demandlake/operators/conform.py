"""Silver conformance: business names, types and row filters for each extract.

Every function takes the raw (or bronze) DataFrame of one extract and returns a
typed DataFrame.  Text is copied unchanged (no trimming, case kept); dirty dates
and amounts become NULL rather than failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.contracts import CEPC
from demandlake.functions.parsing import parse_decimal, parse_erp_date
from demandlake.operators.dedupe import first_per_key

FIRST_SCHEDULE_LINE = "0001"
EXCLUDED_ITEM_CATEGORIES = ("YOPR",)
REPORT_LANGUAGE = "E"
PROFIT_CENTER_LANGUAGE = "P"


def _as_date(value: dt.date | str):
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def conform_order_headers(vbak: DataFrame) -> DataFrame:
    """One typed row per header row (repeats kept): order date and header value parsed."""
    return vbak.select(
        F.col("VBELN").alias("order_number"),
        parse_erp_date("ERDAT").alias("order_date"),
        F.col("AUART").alias("order_type"),
        F.col("VKORG").alias("sales_org"),
        F.col("VTWEG").alias("distribution_channel"),
        F.col("SPART").alias("division"),
        parse_decimal("NETWR", 2).alias("header_net_value"),
        F.col("WAERK").alias("currency"),
        F.col("KUNNR").alias("customer_number"),
        F.col("BSTNK").alias("customer_po"),
    )


def conform_schedule_lines(vbep: DataFrame, line: str = FIRST_SCHEDULE_LINE) -> DataFrame:
    """The first schedule line of each item (exact text ``0001``), with typed date and confirmed quantity."""
    return vbep.where(F.col("ETENR") == line).select(
        F.col("VBELN").alias("order_number"),
        F.col("POSNR").alias("order_item"),
        F.col("ETENR").alias("schedule_line"),
        parse_erp_date("EDATU").alias("delivery_date"),
        parse_decimal("BMENG", 3).alias("confirmed_qty"),
        F.col("VRKME").alias("sales_uom"),
        F.col("MEINS").alias("base_uom"),
    )


def active_item_filter(excluded: Sequence[str] = EXCLUDED_ITEM_CATEGORIES):
    """Not rejected (reason NULL or '') and of a known category outside ``excluded``."""
    rejection = F.col("ABGRU")
    category = F.col("PSTYV")
    return (rejection.isNull() | (rejection == "")) & category.isNotNull() & ~category.isin(*excluded)


def conform_order_items(vbap: DataFrame, excluded: Sequence[str] = EXCLUDED_ITEM_CATEGORIES, keep: Sequence[str] = ()
                        ) -> DataFrame:
    """Active order items with typed quantity, price and value; every version and repeat kept.

    ``keep`` names further columns of ``vbap`` to carry along.
    """
    return vbap.where(active_item_filter(excluded)).select(
        F.col("VBELN").alias("order_number"),
        F.col("POSNR").alias("order_item"),
        F.col("MATNR").alias("material_number"),
        F.col("WERKS").alias("plant"),
        F.col("PSTYV").alias("item_category"),
        parse_decimal("KWMENG", 3).alias("order_qty"),
        F.col("VRKME").alias("sales_uom_vbap"),
        F.col("MEINS").alias("item_base_uom"),
        parse_decimal("NETPR", 2).alias("net_price"),
        parse_decimal("NETWR", 2).alias("net_value"),
        F.col("WAERK").alias("item_currency"),
        F.col("PRCTR").alias("profit_center"),
        F.col("ARKTX").alias("item_description"),
        F.col("EKGRP").alias("purchasing_group"),
        *keep,
    )


def material_descriptions(makt: DataFrame, language: str = REPORT_LANGUAGE) -> DataFrame:
    """Material texts in one language (exact, case-sensitive code), repeats kept."""
    return makt.where(F.col("SPRAS") == language).select(
        F.col("MATNR").alias("material_number"), F.col("MAKTX").alias("material_description")
    )


def silver_valuation(mbew: DataFrame) -> DataFrame:
    """Typed valuation rows per material and plant (BWKEY holds the plant); no filter, no dedup."""
    return mbew.select(
        F.col("MATNR").alias("material_number"),
        F.col("BWKEY").alias("plant"),
        parse_decimal("VERPR", 4).alias("moving_avg_price"),
        parse_decimal("STPRS", 4).alias("standard_price"),
        F.col("BKLAS").alias("valuation_class"),
        F.col("VPRSV").alias("price_control"),
    )


def silver_uom_conversion(marm: DataFrame) -> DataFrame:
    """Typed unit ratios (``numerator/denominator`` base units per alternative unit), denominator > 0."""
    typed = marm.select(
        F.col("MATNR").alias("material_number"),
        F.col("MEINH").alias("alt_uom"),
        parse_decimal("UMREZ", 6).alias("numerator"),
        parse_decimal("UMREN", 6).alias("denominator"),
    )
    return typed.where(F.col("denominator") > 0)


def valid_as_of(cepc: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Profit-centre rows whose validity period contains ``as_of``, both bounds inclusive.

    A NULL or unparsable bound drops the row; ``99991231`` is an open end.
    """
    day = _as_date(as_of)
    valid = (parse_erp_date("DATAB") <= day) & (day <= parse_erp_date("DATBI"))
    return cepc.where(valid).select(*[c for c in CEPC.columns if c in cepc.columns])


def silver_profit_centers(
    cepc: DataFrame, as_of: dt.date | str, language: str = PROFIT_CENTER_LANGUAGE
) -> DataFrame:
    """One row per profit centre valid on ``as_of`` in ``language``.

    Overlapping periods are resolved by a total order: latest valid_from, then
    latest valid_to, then the smallest segment, then the smallest department
    (NULL after any value).
    """
    rows = valid_as_of(cepc, as_of).where(F.col("SPRAS") == language).select(
        F.col("PRCTR").alias("profit_center"),
        F.col("NPRCTR").alias("segment_profit_center"),
        F.col("ABTEI").alias("department"),
        parse_erp_date("DATAB").alias("valid_from"),
        parse_erp_date("DATBI").alias("valid_to"),
    )
    return first_per_key(
        rows,
        ["profit_center"],
        [
            F.col("valid_from").desc_nulls_last(),
            F.col("valid_to").desc_nulls_last(),
            F.col("segment_profit_center").asc_nulls_last(),
            F.col("department").asc_nulls_last(),
        ],
    )
