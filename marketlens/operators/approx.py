"""Approximate aggregates: sketches merged map-side, so a hot group (one
customer state, one seller, one category) never lands whole on one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between
from marketlens.operators.orders import DELIVERED
from marketlens.operators.products import english_categories

# Sketch accuracy: a percentile is within 1/ACCURACY of the row count of its
# exact position; distinct counts come from up to 2 ** DISTINCT_BITS registers,
# which gives a relative standard deviation of 0.8%.
PERCENTILE_ACCURACY = 10_000
DISTINCT_BITS = 14


def wait_time_percentiles_approx(catalog, quantiles=(0.1, 0.5, 0.9)) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of delivered orders' wait
    per customer state, with the exact order count."""
    orders = (catalog["shop_orders"]
              .where((F.col("order_status") == DELIVERED)
                     & F.col("order_delivered_customer_date").isNotNull())
              .select("customer_id",
                      days_between("order_delivered_customer_date",
                                   "order_purchase_timestamp").alias("wait_time")))
    rows = orders.join(catalog["customers"].select("customer_id", "customer_state"),
                       "customer_id")
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("wait_time", list(quantiles), PERCENTILE_ACCURACY).alias("q"))
    return agg.select("customer_state", "n",
                      *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def distinct_buyers_per_seller_approx(catalog) -> DataFrame:
    """Approximate distinct persons (customer_unique_id) buying from each
    seller, over lines of every status.

    A sketch grows with its seller's buyers, so many small sellers take little
    memory."""
    buyers = (catalog["shop_orders"].select("order_id", "customer_id")
              .join(catalog["customers"].select("customer_id", "customer_unique_id"),
                    "customer_id"))
    lines = (catalog["order_items"].where(F.col("seller_id").isNotNull())
             .select("order_id", "seller_id").join(buyers, "order_id"))
    # Sketches skip empty strings, but an empty id is a person too.
    buyer = F.concat(F.lit("="), "customer_unique_id")
    return lines.groupBy("seller_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(buyer, DISTINCT_BITS)).alias("buyers_estimate"))


def category_median_price_approx(catalog) -> DataFrame:
    """Approximate median line price per English category, with the exact
    number of priced lines."""
    lines = (catalog["order_items"].where(F.col("price").isNotNull())
             .select("product_id", "price")
             .join(english_categories(catalog).where(F.col("category").isNotNull()),
                   "product_id"))
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("price", 0.5, PERCENTILE_ACCURACY).alias("median_price"))
