"""Payments against what the order lines say is due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import money


def order_payment_reconciliation(catalog, tolerance: float = 0.01) -> DataFrame:
    """Per order with payments or lines: paid total, due total (price plus
    freight of the distinct lines, a re-sent copy counted once), the gap and
    whether it exceeds ``tolerance``.

    What is due is unknown where a line has no price, so due, gap and
    is_mismatch are null there. Both sides are reduced to one row per order
    before the join."""
    paid = (catalog["order_payments"].where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(money("payment_value")).alias("paid")))
    due = (catalog["order_items"].where(F.col("order_id").isNotNull())
           .dropDuplicates(["order_id", "order_item_id"])
           .groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.when(F.count("price") == F.count(F.lit(1)),
                       F.sum(money("price") + F.coalesce(money("freight_value"), F.lit(0)))).alias("due")))
    joined = paid.join(due, "order_id", "full")
    due_total = F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.col("due"))
    gap = F.coalesce("paid", F.lit(0)) - due_total
    return joined.select(
        "order_id",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("paid", F.lit(0)).cast("double").alias("paid"),
        due_total.cast("double").alias("due"),
        gap.cast("double").alias("gap"),
        (F.abs(gap) > F.lit(tolerance).cast("decimal(28,10)")).alias("is_mismatch"))
