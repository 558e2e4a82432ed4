"""Running ordered-quantity totals per plant and material over order items read as a stream.

The aggregation state lives in the query's checkpoint, so a restarted query
continues from the totals it had without counting a file twice.  Each
micro-batch emits the groups it changed (update mode); they are appended to a
change log tagged with the batch id, and the current totals are the latest
row of each group.  A replayed batch writes identical rows, so reading stays
exact even when a batch is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from demandlake.functions.parsing import parse_decimal, parse_erp_date
from demandlake.operators.conform import active_item_filter
from demandlake.operators.dedupe import first_per_key

GROUP = ["plant", "material_number"]


def demand_totals(items: DataFrame) -> DataFrame:
    """Active items per plant and material: count, summed quantity and latest change day.

    Works on a batch or a streaming DataFrame of raw order items (with ``AEDAT``).
    """
    active = items.where(active_item_filter()).select(
        F.col("WERKS").alias("plant"),
        F.col("MATNR").alias("material_number"),
        parse_decimal("KWMENG", 3).alias("order_qty"),
        parse_erp_date("AEDAT").alias("__changed"),
    )
    return active.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("order_qty").alias("total_order_qty"),
        F.max("__changed").alias("last_change"),
    )


def start_demand_totals(spark: SparkSession, items_dir: str, schema: StructType, changes_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stream the Parquet item files of ``items_dir`` into running totals appended to ``changes_dir``."""
    stream = spark.readStream.schema(schema).parquet(items_dir)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes_dir)

    writer = (
        demand_totals(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append_changes)
        .queryName("demand_totals")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The latest totals of every group from the change log."""
    changes = spark.read.parquet(changes_dir)
    latest = first_per_key(changes, GROUP, [F.col("batch_id").desc()])
    return latest.select(*GROUP, "items", "total_order_qty", "last_change")
