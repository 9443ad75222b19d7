"""Running per-seller sales from order lines read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import money
from marketlens.sources.schemas import ORDER_ITEMS
from marketlens.streaming.batch_log import read_latest, write_batch
from marketlens.streaming.runner import start


def seller_order_state(items: DataFrame) -> DataFrame:
    """Running figures per (seller, order): the state is keyed by the pair,
    so orders are counted once per seller however their lines are split
    across batches, and a hot seller's state spreads over its orders."""
    return (items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("seller_id", "order_id")
            .agg(F.sum("order_item_id").alias("item_sum"),
                 F.sum(money("price")).alias("amount")))


def run_seller_sales_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                            files_per_batch: int | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    """Keep ``output`` (a batch log keyed by seller and order) current as
    order lines arrive. Returns the streaming query."""
    reader = spark.readStream.schema(ORDER_ITEMS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = seller_order_state(reader.parquet(landing))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, available_now, processing_time)


def seller_sales_table(spark: SparkSession, output: str) -> DataFrame:
    """Orders, item figure, revenue and both per order per seller so far."""
    pairs = read_latest(spark, output, ["seller_id", "order_id"])
    agg = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("item_sum").cast("bigint").alias("total_items_sold"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"))
    return agg.select(
        "seller_id", "order_count", "total_items_sold", "revenue",
        F.try_divide(F.col("total_items_sold").cast("double"), F.col("order_count"))
        .alias("items_per_order"),
        F.try_divide(F.col("revenue"), F.col("order_count")).alias("revenue_per_order"))
