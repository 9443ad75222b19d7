"""What was known of a seller when each of their sales was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import MICROS_PER_DAY

FIGURES = ("orders", "deliveries", "waited", "late", "reviews", "scores", "score_sum")


def _micros(stamp: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(stamp))


def _events(rows: DataFrame, stamp: str, **figures: Column) -> DataFrame:
    """Something that becomes known of a seller at ``stamp``."""
    zero = F.lit(0).cast("bigint")
    return rows.where(F.col(stamp).isNotNull()).select(
        "seller_id", F.when(F.lit("orders" in figures), F.col("order_id")).alias("order_id"), _micros(stamp).alias("at"),
        *(F.coalesce(figures.get(name, zero).cast("bigint"), zero).alias(name) for name in FIGURES))


def seller_track_record(catalog) -> DataFrame:
    """For every sale, the seller's earlier orders, deliveries and reviews.

    Purchases, deliveries and reviews form one timeline per seller, and a sale
    sums up what lies strictly before it. Each day is summed on its own and then
    carried over to the days after it, so a seller with a large share of all
    sales spreads over as many tasks as there are days. All sums are of whole
    numbers, hence exact.
    """
    pairs = catalog["order_items"].select("seller_id", "order_id").distinct()
    sales = pairs.join(catalog["shop_orders"].select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"), "order_id")
    reviews = (catalog["order_reviews"].where(F.col("order_id").isNotNull())
               .groupBy("row_ordinal").agg(*(F.first(name).alias(name) for name in
                                             ("order_id", "review_answer_timestamp", "review_score"))))
    one, delivered = F.lit(1), "order_delivered_customer_date"
    known = (_events(sales, "order_purchase_timestamp", orders=one)
             .unionAll(_events(sales, delivered, deliveries=one,
                               waited=_micros(delivered) - _micros("order_purchase_timestamp"),
                               late=(F.col(delivered) > F.col("order_estimated_delivery_date")).cast("int")))
             .unionAll(_events(reviews.join(sales.select("order_id", "seller_id"), "order_id"), "review_answer_timestamp",
                               reviews=one, scores=F.col("review_score").isNotNull().cast("int"),
                               score_sum=F.col("review_score")))
             .withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)))
    days = known.groupBy("seller_id", "day").agg(*(F.sum(name).alias(name) for name in FIGURES))
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("seller_id", "day", *(F.sum(name).over(earlier_days).alias(f"{name}_carried") for name in FIGURES))
    earlier = Window.partitionBy("seller_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = known.select("seller_id", "day", "order_id", *(F.sum(name).over(earlier).alias(name) for name in FIGURES))
    zero = F.lit(0)
    past = same_day.where(F.col("order_id").isNotNull()).join(carried, ["seller_id", "day"]).select(
        "order_id", "seller_id",
        *((F.coalesce(name, zero) + F.coalesce(f"{name}_carried", zero)).alias(name) for name in FIGURES))
    return past.select(
        "order_id", "seller_id", F.col("orders").alias("past_orders"), F.col("deliveries").alias("past_deliveries"),
        F.try_divide(F.col("waited") / F.lit(float(MICROS_PER_DAY)), "deliveries").alias("past_wait_time"),
        F.try_divide(F.col("late").cast("double"), "deliveries").alias("past_late_share"),
        F.col("reviews").alias("past_reviews"),
        F.try_divide(F.col("score_sum").cast("double"), "scores").alias("past_review_score"))
