"""Layered table store: ``<root>/<layer>/<table>`` folders of Parquet (or another file format).

Overwritten tables are written as a new version folder and then committed by
appending ``(table, version)`` to the layer's ``_commits`` log.  Several tables
of a layer written together are committed by one append, so they become
visible together.  Readers resolve the latest committed version once and read
only that folder, so

* a reader never sees a half-written table (a stopped write is never committed),
* a page and its total read from one version are consistent while a refresh
  writes the next one, and
* a rerun replaces the table's rows and schema without touching what a running
  plan reads.

Earlier versions stay in place for readers that resolved them; removing old
versions is a retention decision left to the operator of the store.
Append-only tables (the quality log) are plain folders appended to and read
with schema merging, so later batches may add columns.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_version() -> str:
    """A unique, time-ordered version name."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._current: dict[tuple[str, str], str] = {}

    def table_path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def _read_files(self, path: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.load(path)

    def _try_read(self, path: str, merge_schema: bool = False) -> DataFrame | None:
        try:
            return self._read_files(path, merge_schema)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    # Versioned tables -------------------------------------------------------------------------

    def _write_version(self, df: DataFrame, layer: str, table: str, cluster_by: tuple[str, ...] = ()) -> str:
        version = new_version()
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        target = os.path.join(self.table_path(layer, table), f"version={version}")
        df.write.format(self.fmt).mode("errorifexists").save(target)
        return version

    def _commit(self, layer: str, versions: dict[str, str]) -> None:
        """Make written versions current with one append to the layer's commit log."""
        committed_at = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(table, version, committed_at) for table, version in versions.items()]
        commit = self.spark.createDataFrame(rows, "table string, version string, committed_at string")
        commit.coalesce(1).write.mode("append").parquet(os.path.join(self.root, layer, COMMITS))
        for table, version in versions.items():
            self._current[(layer, table)] = version

    def overwrite(self, df: DataFrame, layer: str, table: str, cluster_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` as the table's next version and commit it; returns the version.

        ``cluster_by`` sorts each write task's rows by those columns, so every
        row group holds a narrow value range and equality filters on them skip
        most row groups.  The sort is local to each task: no shuffle, and a
        heavy value stays spread over the tasks that produced it.
        """
        version = self._write_version(df, layer, table, cluster_by)
        self._commit(layer, {table: version})
        return version

    def overwrite_all(self, frames: dict[str, DataFrame], layer: str, parallelism: int = 4) -> dict[str, str]:
        """Write several tables of one layer as concurrent Spark jobs, then commit them together.

        Small tables share the cluster instead of running one after another,
        and readers see either all new versions or none.
        """
        if len(frames) <= 1 or parallelism <= 1:
            versions = {name: self._write_version(df, layer, name) for name, df in frames.items()}
        else:
            with ThreadPoolExecutor(max_workers=min(parallelism, len(frames))) as pool:
                futures = {name: pool.submit(self._write_version, df, layer, name) for name, df in frames.items()}
                versions = {name: f.result() for name, f in futures.items()}
        self._commit(layer, versions)
        return versions

    def current_version(self, layer: str, table: str) -> str | None:
        """The latest committed version, or None for a table never written."""
        key = (layer, table)
        if key not in self._current:
            commits = self._try_read(os.path.join(self.root, layer, COMMITS))
            if commits is None:
                return None
            for row in commits.groupBy("table").agg(F.max("version").alias("version")).collect():
                self._current.setdefault((layer, row["table"]), row["version"])
        return self._current.get(key)

    def refresh(self) -> None:
        """Forget cached versions so the next read sees commits made by other writers."""
        self._current.clear()

    def exists(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None

    def read(self, layer: str, table: str, version: str | None = None) -> DataFrame:
        """One committed version of a table, the latest by default."""
        version = version or self.current_version(layer, table)
        if version is None:
            raise LookupError(f"table {layer}.{table} has no committed version under {self.root}")
        return self._read_files(os.path.join(self.table_path(layer, table), f"version={version}"))

    def layer(self, layer: str) -> LayerTables:
        return LayerTables(self, layer)

    # Append-only tables -----------------------------------------------------------------------

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Append rows without rewriting earlier ones; new columns are accepted."""
        df.write.format(self.fmt).mode("append").save(self.table_path(layer, table))

    def read_appended(self, layer: str, table: str) -> DataFrame | None:
        """All appended rows with merged schema (columns missing from older batches are NULL)."""
        return self._try_read(self.table_path(layer, table), merge_schema=True)


class LayerTables:
    """The current versions of one layer's tables, indexable by table name."""

    def __init__(self, store: TableStore, layer: str):
        self.store = store
        self.name = layer

    def __getitem__(self, table: str) -> DataFrame:
        return self.store.read(self.name, table)


def table_scan(spark: SparkSession, root: str, layer: str, table: str, version: str | None = None) -> DataFrame:
    """A stored layer table of the store at ``root``: its latest committed version unless ``version`` is given."""
    return TableStore(spark, root).read(layer, table, version)
