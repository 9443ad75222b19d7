"""Customer features: one row per person, and how many persons come back.

An order names a customer_id of its own; customer_unique_id tells which person
it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import days_between, money
from marketlens.operators.orders import DELIVERED, first_reviews

PERSON = "customer_unique_id"


def _orders_of_persons(catalog) -> DataFrame:
    return catalog["shop_orders"].join(
        catalog["customers"].select("customer_id", PERSON, "customer_state"), "customer_id")


def customer_training(catalog) -> DataFrame:
    """Purchases, spending, delivery waits and review scores of each person
    with an order.

    Lines meet the orders as they are, since summing them up per order first
    would move them twice. The person's sellers are counted in an aggregate of
    their own, so the other figures need no distinct count.
    """
    orders = _orders_of_persons(catalog).select(
        "order_id", PERSON, "customer_state", "order_purchase_timestamp",
        F.when(F.col("order_status") == DELIVERED,
               days_between("order_delivered_customer_date", "order_purchase_timestamp")).alias("wait"))
    scores = first_reviews(catalog["order_reviews"]).select("order_id", "review_score")
    # The longest time ago comes last: the least pair is the latest order's state.
    age = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("order_purchase_timestamp"))
    persons = orders.join(scores, "order_id", "left").groupBy(PERSON).agg(
        F.min(F.struct(age.alias("age"), "customer_state"))["customer_state"].alias("customer_state"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        F.avg("wait").alias("wait_time"),
        F.avg("review_score").alias("review_score"))
    lines = catalog["order_items"].select("order_id", "seller_id", "price", "freight_value")
    spending = lines.join(orders.select("order_id", PERSON), "order_id").groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("items_bought"), F.count_distinct("seller_id").alias("number_of_sellers"),
        F.sum(money("price")).cast("double").alias("revenue"), F.sum(money("freight_value")).cast("double").alias("freight_value"))
    return persons.join(spending, PERSON, "left").select(
        PERSON, "customer_state", "order_count", "first_order", "last_order",
        *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("items_bought", "number_of_sellers")),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ("revenue", "freight_value")),
        "wait_time", "review_score")


def customer_cohort_retention(catalog) -> DataFrame:
    """Per month of first purchase, how many of its persons buy in each later
    month."""
    month = F.trunc("order_purchase_timestamp", "month")
    active = (_orders_of_persons(catalog).groupBy(PERSON)
              .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
              .select("cohort_month", F.explode("months").alias("month")))
    counted = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # Everybody buys in the first month. One row per month pair is left here.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
