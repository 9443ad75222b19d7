"""How long customers wait for their orders, undelivered ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between

NEVER_SENT = ("canceled", "unavailable")


def delivery_time_curve(catalog) -> DataFrame:
    """Kaplan-Meier estimate, per customer state, of the share of orders still
    waiting after each number of days.

    An order without a delivery has waited until the latest delivery in the
    table, which is all that is known of it, so it counts among the orders at
    risk up to then. Canceled and unavailable orders count only if delivered.
    Orders are counted per state and day before anything is summed up, so the
    sums are over days, not orders.
    """
    delivered = F.col("order_delivered_customer_date")
    orders = catalog["shop_orders"].select("customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
    latest = orders.agg(F.max(delivered)).scalar()
    sent = delivered.isNotNull() | ~F.coalesce(F.col("order_status").isin(*NEVER_SENT), F.lit(False))
    waited = F.floor(days_between(F.coalesce(delivered, latest), "order_purchase_timestamp"))
    days = (orders.where(sent).select("customer_id", F.greatest(waited, F.lit(0)).cast("int").alias("days_waited"), delivered.isNotNull().alias("arrived"))
            .join(catalog["customers"].select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state", "days_waited").agg(F.count("*").alias("orders"), F.count_if("arrived").alias("deliveries")))
    by_day = Window.partitionBy("customer_state").orderBy("days_waited")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    still = 1 - F.col("deliveries") / F.col("at_risk")
    return (days.withColumn("at_risk", F.sum("orders").over(onward)).where("deliveries > 0")
            .select("customer_state", "days_waited", "at_risk", "deliveries",
                    F.product(still).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("share_waiting")))
