"""How sellers change their prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import MICROS_PER_DAY

BLOCK_DAYS = 30


def price_changes(catalog) -> DataFrame:
    """Each order line with the price last asked for the same product by the
    same seller, strictly before the line's purchase, and when that was.

    Of several prices at that time the lowest counts. Copies of a line count
    once. Each block of ``BLOCK_DAYS`` days is searched on its own, and its last
    price is carried over to the blocks after it, however far away. So a
    product that one seller sells all the time spreads over as many tasks as
    there are blocks.
    """
    offer = ["product_id", "seller_id"]
    lines = (catalog["order_items"].select("order_id", "order_item_id", *offer, "price").dropDuplicates(["order_id", "order_item_id"])
             .join(catalog["shop_orders"].select("order_id", F.col("order_purchase_timestamp").alias("time")), "order_id"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time"))
    lines = lines.withColumn("at", micros).withColumn("block", F.floor(F.col("at") / (BLOCK_DAYS * MICROS_PER_DAY)))
    # The greatest of these is the latest time with its lowest price.
    asked = F.when(F.col("price").isNotNull(), F.struct("time", (-F.col("price")).alias("lowest")))
    before = Window.partitionBy(*offer, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(*offer).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lines.groupBy(*offer, "block").agg(F.max(asked).alias("asked"))
               .select(*offer, "block", F.max("asked").over(earlier_blocks).alias("carried")))
    last = F.coalesce("within", "carried")
    return (lines.withColumn("within", F.max(asked).over(before)).join(carried, [*offer, "block"])
            .select("order_id", "order_item_id", *offer, "price", (-last["lowest"]).alias("previous_price"), last["time"].alias("previous_time"))
            .withColumn("price_change", F.col("price") - F.col("previous_price")))
