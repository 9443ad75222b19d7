"""Alerts for orders whose promised date passes without a delivery.

Orders and deliveries arrive as one stream of events. The stream's clock is the
latest event time seen. Each batch moves it on, and that alone raises the alerts
of orders that fall due on the way, with no further event of theirs: orders are
filed by the month in which they fall due, and a batch looks through the months
that the clock passes. Late events count at their own time and may withdraw an
alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.streaming.batch_log import DELETED, batch_ids, read_latest, read_log, write_batch
from marketlens.streaming.runner import start

EVENTS = ("order_id string, event string, happened_at timestamp_ntz, order_status string, "
          "order_estimated_delivery_date timestamp_ntz")
NO_ALERT = ("canceled", "unavailable")


def order_states(events: DataFrame) -> DataFrame:
    """What is known of each order: when it is due, its status, its first
    delivery, and the time of its latest event."""
    at, is_purchase = F.col("happened_at"), F.col("event") == "purchase"
    return events.where("order_id is not null").groupBy("order_id").agg(
        F.max(F.when(is_purchase, F.col("order_estimated_delivery_date"))).alias("due"),
        F.max(F.when(is_purchase, F.col("order_status"))).alias("status"),
        F.min(F.when(F.col("event") == "delivery", at)).alias("delivered"), F.max(at).alias("latest"))


def _alerts(states: DataFrame, clock) -> DataFrame:
    """Alerts by order, marked as deleted where none is due."""
    late = F.coalesce((F.col("due") < F.lit(clock)) & ~F.coalesce(F.col("status").isin(*NO_ALERT), F.lit(False))
                      & (F.col("delivered").isNull() | (F.col("delivered") > F.col("due"))), F.lit(False))
    return states.select("order_id", F.col("due").alias("overdue_since"), F.col("delivered").alias("delivered_at"), (~late).alias(DELETED))


def run_overdue_alerts(spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int | None = None,
                       available_now: bool = True, processing_time: str | None = None):
    """Keep the alerts under ``output`` current as events (``EVENTS``) land.
    Returns the streaming query. A batch run again replaces what it wrote."""
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.withColumn("due_month", F.date_format("due", "yyyy-MM")), f"{output}/orders", batch_id, partition_by="due_month")
        orders = read_log(spark, f"{output}/orders", f"{batch.schema.simpleString()[7:-1].replace(':', ' ')}, batch int, due_month string").where(F.col("batch") <= batch_id)
        touched = orders.where(F.col("batch") == batch_id).select(batch.columns)
        done = [number for number in batch_ids(spark, f"{output}/clock") if number < batch_id]
        before = spark.read.parquet(f"{output}/clock/batch={done[-1]}").first().clock if done else None
        clock = touched.agg(F.max("latest")).first()[0]
        clock = max(filter(None, (before, clock)), default=None)
        changes = _alerts(touched, clock)
        if before is not None and clock > before:
            passed = orders.where(F.col("due_month").between(f"{before:%Y-%m}", f"{clock:%Y-%m}") & (F.col("due") >= F.lit(before)) & (F.col("due") < F.lit(clock)))
            latest = passed.groupBy("order_id").agg(F.max_by(F.struct("due", "status", "delivered"), "batch").alias("state")).select("order_id", "state.*")
            changes = changes.unionByName(_alerts(latest.join(touched, "order_id", "left_anti"), clock))
        write_batch(changes, f"{output}/alerts", batch_id)
        write_batch(spark.createDataFrame([(clock,)], "clock timestamp_ntz"), f"{output}/clock", batch_id)

    writer = order_states(reader.parquet(landing)).writeStream.outputMode("update").foreachBatch(advance)
    return start(writer, checkpoint, available_now, processing_time)


def overdue_alerts_table(spark: SparkSession, output: str) -> DataFrame:
    """Orders that are or were overdue: order_id, overdue_since and
    delivered_at, null as long as they haven't come."""
    return read_latest(spark, f"{output}/alerts", ["order_id"]).select("order_id", "overdue_since", "delivered_at")
