"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(catalog) -> DataFrame:
    """Every pair of products that share an order, how many orders hold both,
    and the lift: how much more often that is than by chance.

    Only orders with several products meet in the join. Its rows are the pairs
    to count, and Spark counts them before the shuffle.
    """
    baskets = catalog["order_items"].select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    several = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where("products > 1").select("order_id")
    shared = baskets.join(several, "order_id")
    pairs = (shared.withColumnRenamed("product_id", "product_a")
             .join(shared.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    everything = catalog["order_items"].select(F.count_distinct("order_id")).scalar()
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * everything
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
