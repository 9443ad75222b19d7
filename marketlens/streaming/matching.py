"""Orders joined with their reviews while both still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import MICROS_PER_DAY
from marketlens.sources.schemas import ORDER_REVIEWS, SHOP_ORDERS
from marketlens.streaming.batch_log import read_log, write_batch
from marketlens.streaming.runner import start

# A review belongs to an order if it is answered within this time of the purchase.
TIMELY = "90 days"
# How far rows may arrive behind newer ones of their table.
BEHIND = "60 days"


def run_review_matching(spark: SparkSession, orders_landing: str, reviews_landing: str, checkpoint: str, output: str,
                        files_per_batch: int | None = None, available_now: bool = True, processing_time: str | None = None):
    """Append orders and their timely reviews to ``output`` as both land.

    Each side is kept only until no match can arrive any more: the watermarks
    and the time range of the join let go of orders and reviews. An order then
    still without a review is written with null review columns. Returns the
    streaming query.
    """
    def stream(schema, landing: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing)

    orders = (stream(SHOP_ORDERS, orders_landing).select("order_id", F.col("order_purchase_timestamp").cast("timestamp").alias("bought"))
              .withWatermark("bought", BEHIND))
    reviews = (stream(ORDER_REVIEWS, reviews_landing)
               .select(F.col("order_id").alias("reviewed"), "row_ordinal", "review_score", F.col("review_answer_timestamp").cast("timestamp").alias("answered"))
               .withWatermark("answered", BEHIND))
    timely = F.expr(f"order_id = reviewed AND answered >= bought AND answered <= bought + interval {TIMELY}")
    days = (F.unix_micros("answered") - F.unix_micros("bought")) / F.lit(float(MICROS_PER_DAY))
    matched = orders.join(reviews, timely, "leftOuter").select("order_id", "row_ordinal", "review_score", days.alias("days_to_answer"))
    writer = matched.writeStream.outputMode("append").foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
    return start(writer, checkpoint, available_now, processing_time)


def reviewed_orders_table(spark: SparkSession, orders_landing: str, output: str) -> DataFrame:
    """One row per order and timely review, and one with nulls for each landed
    order without any so far. Copies of a review count once."""
    columns = ["order_id", "row_ordinal", "review_score", "days_to_answer"]
    found = read_log(spark, output).select(columns).where("row_ordinal is not null").dropDuplicates(["order_id", "row_ordinal"])
    orders = spark.read.schema(SHOP_ORDERS).parquet(orders_landing).select("order_id").distinct()
    return orders.join(found, "order_id", "left").select(columns)
