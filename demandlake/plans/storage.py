"""Jobs that exercise the table store and the CSV sink on the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.contracts import MAKT, VBAK
from demandlake.operators.projection import contract_projection
from demandlake.sources.raw import read_raw
from demandlake.session import scratch_folder
from demandlake.sources.csv_files import csv_export as write_csv
from demandlake.sources.csv_files import raw_export_scan
from demandlake.sources.store import TableStore


def overwrite_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared order-header columns written twice to ``bronze.vbak`` of a new store, then read back.

    The second write replaces the first, so the table holds one copy.
    """
    store = TableStore(spark, scratch_folder(spark, "overwrite"))
    headers = contract_projection(read_raw(spark, source_dir, "vbak", declared_layout=False), VBAK)
    store.overwrite(headers, "bronze", "vbak")
    store.overwrite(headers, "bronze", "vbak")
    return store.read("bronze", "vbak")


def append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers appended in two batches, the second carrying one more column (``AEDAT``).

    Batch one holds headers created in 2023, batch two all others; reading
    the table back merges the schemas, so batch-one rows show NULL ``AEDAT``.
    """
    store = TableStore(spark, scratch_folder(spark, "append"))
    vbak = read_raw(spark, source_dir, "vbak", declared_layout=False)
    in_2023 = F.coalesce(F.col("ERDAT").startswith("2023"), F.lit(False))
    declared = contract_projection(vbak, VBAK).columns
    store.append(vbak.where(in_2023).select(*declared), "bronze", "vbak_history")
    store.append(vbak.where(~in_2023).select(*declared, "AEDAT"), "bronze", "vbak_history")
    return store.read_appended("bronze", "vbak_history").select(*declared, "AEDAT")


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Material texts written as ``MAKT.csv`` and read back as text with '' for empty values."""
    makt = read_raw(spark, source_dir, "makt", declared_layout=False)
    target = os.path.join(scratch_folder(spark, "csv-export"), MAKT.file_name)
    write_csv(makt, target)
    return raw_export_scan(spark, target).select(*makt.columns)
