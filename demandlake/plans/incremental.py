"""The demand report kept current from batches of changed order extracts.

Orders are filed in blocks of successive order numbers.  A batch only reads and replaces
the blocks that hold its orders, and within them only the report rows of those orders change.  New and changed orders
are mostly recent ones, so a day's batch touches few blocks however long the history is.

The result does not depend on how the extracts are split into batches or on their order: an item counts with its
latest version, a repeated header or schedule line counts once, and an item may arrive before its header.

A batch is applied in two steps, so a stop at any moment loses nothing:

1. The next version of all touched blocks is written beside the current one, and the batch is listed as prepared.
2. The names of the blocks' current versions are replaced, and the batch is listed as applied.

After a stop in step 2 the next call first repeats that step, which needs nothing but the prepared names.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demandlake.contracts import VBAK, VBAP, VBEP, TableContract
from demandlake.operators.gold import REPORT_COLUMNS, demand_report
from demandlake.operators.silver import SilverTables, build_silver, silver_orders
from demandlake.operators.upsert import ITEM_COLUMNS, latest_headers, latest_versions, single_lines
from demandlake.plans.params import RunParameters
from demandlake.session import checkpoint_root, shared_clustering

BLOCK, VERSION = "order_block", "version"
ORDER_TABLES: tuple[TableContract, ...] = (VBAK, VBEP, VBAP)
BATCHES = "batch_id string, state string, folder string"


CURRENT = {"vbak": latest_headers, "vbep": single_lines, "vbap": latest_versions}
"""How each order table's rows are reduced to the current ones."""


class IncrementalReport:
    """Current order tables and the demand report under ``root``, maintained batch by batch.

    ``masters`` holds the master tables by name (``marc``, ``mara``, ``makt``, ``mbew``, ``marm``, ``cepc``).  They
    count as unchanged; after a change of theirs start a new folder.  Without ``masters`` only the order tables are
    maintained.  ``block_digits`` is how many last characters of an order number are left out to name its block: with
    5 a block holds up to 100,000 orders.
    """

    def __init__(self, spark: SparkSession, root: str, masters=None, params: RunParameters | None = None, block_digits: int = 5):
        self.spark, self.root, self.params = spark, root, params or RunParameters()
        self.block_digits = block_digits
        self.schemas = {c.name: c.extract_schema for c in ORDER_TABLES}
        self.schemas["vbap"] = StructType([VBAP.extract_schema[c] for c in ITEM_COLUMNS])
        self.masters = None
        if masters is not None:
            empty = {name: self._empty(schema) for name, schema in self.schemas.items()}
            silver = build_silver({**{t: masters[t] for t in ("marc", "mara", "makt", "mbew", "marm", "cepc")}, **empty}, self.params.as_of)
            checkpoint_root(spark)
            # Joined once here, as every batch reads them.
            self.masters = SilverTables(**{name: df if name == "orders" else df.checkpoint() for name, df in silver.items()})
            self.schemas["report"] = self._fresh_report(empty).schema

    def _empty(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _read(self, folder: str, schema: StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(folder)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self._empty(schema)
            raise

    def _versions(self, folder: str, table: str) -> DataFrame:
        """The version of each block that ``folder`` names: the current one under ``root``, or a prepared one."""
        return self._read(os.path.join(folder, table), f"{VERSION} string, {BLOCK} string")

    def _blocks(self, folder: str, table: str, blocks: list[str] | None = None) -> DataFrame:
        """The rows of all blocks, or of the given ones, in the versions that ``folder`` names."""
        versions = self._versions(folder, table)
        named = (versions if blocks is None else versions.where(F.col(BLOCK).isin(blocks))).collect()  # one row per block
        schema = StructType([*self.schemas[table], StructField(VERSION, StringType()), StructField(BLOCK, StringType())])
        if not named:
            return self._empty(schema).drop(VERSION)
        top = self._contents(table)
        paths = [os.path.join(top, f"{VERSION}={v}") for v in sorted({r[VERSION] for r in named})]
        rows = self.spark.read.schema(schema).option("basePath", top).parquet(*paths)
        return rows.where(F.concat(VERSION, BLOCK).isin([r[VERSION] + r[BLOCK] for r in named])).drop(VERSION)

    def _contents(self, table: str) -> str:
        return os.path.join(self.root, "contents", table)

    def _block(self) -> F.Column:
        """The leading letter keeps block names text, whatever the order numbers look like."""
        number = F.col("VBELN")
        return F.concat(F.lit("b"), F.substring(number, F.lit(1), F.greatest(F.length(number) - self.block_digits, F.lit(0))))

    def table(self, name: str) -> DataFrame:
        """The current ``vbak``, ``vbep``, ``vbap`` or ``report``."""
        rows = self._blocks(self.root, name)
        return rows.where(F.col("order_number" if name == "report" else "VBELN").isNotNull()).drop(BLOCK)

    @property
    def report(self) -> DataFrame:
        return self.table("report")

    def states(self) -> dict[str, tuple[str, str]]:
        """Each batch's furthest state (``prepared`` or ``applied``) and the folder of its prepared contents."""
        rows = self._read(os.path.join(self.root, "batches"), BATCHES).collect()
        return {r["batch_id"]: (r["state"], r["folder"]) for r in sorted(rows, key=lambda r: r["state"], reverse=True)}

    def _list(self, batch_id: str, state: str, folder: str) -> None:
        self.spark.createDataFrame([(batch_id, state, folder)], BATCHES).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "batches"))

    def apply(self, batch_id: str, **extracts: DataFrame) -> bool:
        """Bring in changed rows of ``vbak``, ``vbep`` and ``vbap``; False if the batch was applied before."""
        states = self.states()
        for other, (state, folder) in states.items():
            if state == "prepared":
                self._publish(other, folder)
        if batch_id in states:
            return states[batch_id][0] == "prepared"
        folder = os.path.join(self.root, "prepared", uuid.uuid4().hex)
        self._prepare(folder, extracts)
        self._list(batch_id, "prepared", folder)
        self._publish(batch_id, folder)
        return True

    def _prepare(self, folder: str, extracts: dict[str, DataFrame]) -> None:
        """Write the next version of every block that the batch touches."""
        incoming = {t: df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in self.schemas[t].names])
                    for t, df in extracts.items()}
        numbers = [df.select("VBELN", self._block().alias(BLOCK)) for df in incoming.values()]
        touched = numbers[0]
        for more in numbers[1:]:
            touched = touched.union(more)
        checkpoint_root(self.spark)
        touched = touched.where("VBELN is not null").distinct().checkpoint()
        blocks = [r[BLOCK] for r in touched.select(BLOCK).distinct().collect()]
        for table, rows in incoming.items():
            both = self._blocks(self.root, table, blocks).unionByName(rows.where("VBELN is not null").withColumn(BLOCK, self._block()))
            self._add(CURRENT[table](both.repartition(BLOCK), [BLOCK]), blocks, folder, table)
        if self.masters is None:
            return

        def contents(table: str) -> DataFrame:
            """The touched orders' current rows, this batch included."""
            source = self._blocks(folder if table in incoming else self.root, table, blocks)
            return source.drop(BLOCK).join(touched.select("VBELN"), "VBELN", "left_semi")

        fresh = self._fresh_report({t.name: contents(t.name) for t in ORDER_TABLES}).withColumn("VBELN", F.col("order_number"))
        kept = self._blocks(self.root, "report", blocks).join(touched.select(F.col("VBELN").alias("order_number")), "order_number", "left_anti")
        rows = fresh.withColumn(BLOCK, self._block()).drop("VBELN").unionByName(kept)
        self._add(rows.repartition(BLOCK), blocks, folder, "report")

    def _add(self, rows: DataFrame, blocks: list[str], folder: str, table: str) -> None:
        """Write ``rows``, dealt out by block, as a new version of ``blocks`` and name it in ``folder``."""
        version = f"v{uuid.uuid4().hex}"  # the letter keeps it text
        with shared_clustering(self.spark):
            rows.write.partitionBy(BLOCK).parquet(os.path.join(self._contents(table), f"{VERSION}={version}"))
        self._write(self.spark.createDataFrame([(version, b) for b in blocks], f"{VERSION} string, {BLOCK} string"), folder, table)

    def _fresh_report(self, orders: dict[str, DataFrame]) -> DataFrame:
        silver = silver_orders(orders["vbak"], orders["vbep"], orders["vbap"])
        p = self.params
        return demand_report(replace(self.masters, orders=silver), p.plants, p.order_types, p.run_ts).select(*REPORT_COLUMNS)

    def _write(self, rows: DataFrame, folder: str, table: str) -> None:
        """Replace the version names of the blocks in ``rows``."""
        rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(os.path.join(folder, table))

    def _publish(self, batch_id: str, folder: str) -> None:
        for table in self.schemas:
            rows = self._versions(folder, table)
            if not rows.isEmpty():
                self._write(rows, self.root, table)
        self._list(batch_id, "applied", folder)
