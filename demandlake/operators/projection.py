"""Declared-column projection and lineage stamps for landed extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.contracts import INGESTED_AT, SOURCE_FILE, TableContract


class MissingKeyColumnError(ValueError):
    """An extract lacks a key column of its contract."""


def contract_projection(df: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the declared columns that are present, by exact name and in declared order.

    Undeclared columns are dropped and a missing non-key column is left out.  A
    missing key column raises before anything is written.  Columns named in
    ``keep`` (such as lineage stamps) follow the declared ones when present.
    """
    present = set(df.columns)
    missing_keys = [k for k in contract.keys if k not in present]
    if missing_keys:
        raise MissingKeyColumnError(f"{contract.name}: key column(s) {missing_keys} missing from extract")
    names = [c for c in contract.columns if c in present] + [c for c in keep if c in present]
    return df.select(*[F.col(f"`{c}`") for c in names])


def file_name_of(path: Column) -> Column:
    """Last path segment of a file URI."""
    return F.substring_index(path, "/", -1)


def stamp_lineage(df: DataFrame, run_ts: str, source_file: Column | str | None = None) -> DataFrame:
    """Add ``_ingested_at`` (one value for the run) and ``_source_file`` (each row's own file name).

    By default the file comes from the scan's hidden ``_metadata`` column, so
    multi-file input is stamped per row; call this directly on the scan.
    """
    if source_file is None:
        source_file = file_name_of(F.col("_metadata.file_path"))
    elif isinstance(source_file, str):
        source_file = F.lit(source_file)
    return df.withColumns({INGESTED_AT: F.lit(run_ts), SOURCE_FILE: source_file})
