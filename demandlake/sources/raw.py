"""Raw ERP tables stored as one Parquet dataset per table in a source folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandlake.contracts import CONTRACTS


def raw_table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table.lower()}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str, declared_layout: bool = True) -> DataFrame:
    """One raw table, every column text, as extracted (repeated rows kept).

    Known tables are read with their extract layout by default, so no schema
    inference pass over the files is needed; columns are bound by name and a
    column the files lack reads as NULL.  With ``declared_layout=False`` the
    files' own columns are used, for jobs that must see exactly what arrived.
    """
    layout = CONTRACTS.get(table.lower()) if declared_layout else None
    reader = spark.read if layout is None else spark.read.schema(layout.extract_schema)
    return reader.parquet(raw_table_path(source_dir, table))


class RawTables:
    """Lazily read raw tables of one source folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, source_dir: str, declared_layout: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.declared_layout = declared_layout
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        key = table.lower()
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.source_dir, key, self.declared_layout)
        return self._cache[key]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        return self[table]
