"""Spells of late delivery on a route, and when a seller's lateness shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import days_between

# 5% level of the largest gap between two running shares.
SHIFT_LEVEL = 1.358


def _delivered(catalog) -> DataFrame:
    arrived = F.col("order_delivered_customer_date")
    return catalog["shop_orders"].where((F.col("order_status") == "delivered") & arrived.isNotNull()).select(
        "order_id", "customer_id", F.col("order_delivered_carrier_date").alias("sent"), arrived.alias("arrived"),
        F.coalesce(arrived > F.col("order_estimated_delivery_date"), F.lit(False)).alias("is_late"))


def orders_in_late_spells(catalog) -> DataFrame:
    """Delivered orders that were on their way during a spell of late delivery
    on one of their routes, with the days of overlap.

    A route's week is late if half of two deliveries or more came late, and a
    spell is an unbroken run of late weeks. Orders meet spells by route and
    week, so no order is compared with spells of other times.
    """
    route = ["seller_state", "customer_state"]
    orders = (catalog["order_items"].select("order_id", "seller_id").distinct()
              .join(catalog["sellers"].select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
              .join(_delivered(catalog), "order_id").join(catalog["customers"].select("customer_id", "customer_state"), "customer_id"))
    monday = lambda stamp: F.date_trunc("week", stamp).cast("date")
    weeks = (orders.groupBy(*route, monday(F.col("arrived")).alias("week")).agg(F.count("*").alias("deliveries"), F.count_if("is_late").alias("late"))
             .where("deliveries >= 2 and 2 * late >= deliveries"))
    in_turn = Window.partitionBy(*route).orderBy("week")
    # Weeks without a gap keep the same distance to their number.
    weeks = weeks.withColumn("run", F.date_sub("week", 7 * F.row_number().over(in_turn)))
    spell = Window.partitionBy(*route, "run")
    weeks = weeks.select(*route, "week", F.min("week").over(spell).alias("spell_start"), F.date_add(F.max("week").over(spell), 7).alias("spell_end"))
    travelled = orders.where("sent < arrived").withColumn("week", F.explode(F.sequence(monday(F.col("sent")), monday(F.col("arrived")), F.expr("interval 7 days"))))
    overlap = days_between(F.least("arrived", F.col("spell_end").cast("timestamp_ntz")), F.greatest("sent", F.col("spell_start").cast("timestamp_ntz")))
    return (travelled.join(weeks, [*route, "week"]).select("order_id", *route, "spell_start", "spell_end", overlap.alias("days_in_spell"))
            .where("days_in_spell > 0").distinct())


def seller_lateness_shift(catalog) -> DataFrame:
    """The day from which a seller's share of late deliveries differs most from
    that before, and whether more than chance is behind it.

    Late deliveries and all deliveries are summed up day by day. The shift
    follows the day on which they are furthest from growing in step. Deliveries
    are counted per seller and day first.
    """
    sold = catalog["order_items"].select("order_id", "seller_id").distinct()
    days = (sold.join(_delivered(catalog).select("order_id", "arrived", "is_late"), "order_id")
            .groupBy("seller_id", F.col("arrived").cast("date").alias("day")).agg(F.count("*").alias("orders"), F.count_if("is_late").alias("late")))
    by_day, everything = Window.partitionBy("seller_id").orderBy("day"), Window.partitionBy("seller_id")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("seller_id", F.sum("orders").over(everything).alias("n"), F.sum("late").over(everything).alias("m"),
                       F.sum("orders").over(upto).alias("orders"), F.sum("late").over(upto).alias("late"), F.lead("day").over(by_day).alias("next_day"), "day")
    gap = F.abs(F.col("n") * F.col("late") - F.col("m") * F.col("orders"))
    # Of equal gaps the earliest counts.
    first = F.struct(gap.alias("gap"), (-F.unix_date("day")).alias("earliest"), "n", "m", "orders", "late", "next_day")
    return (days.groupBy("seller_id").agg(F.max(first).alias("found")).select("seller_id", "found.*").where("gap > 0")
            .select("seller_id", F.col("next_day").alias("shift_day"), (F.col("late") / F.col("orders")).alias("late_share_before"),
                    ((F.col("m") - F.col("late")) / (F.col("n") - F.col("orders"))).alias("late_share_after"),
                    (F.col("gap") / F.sqrt(F.col("n").cast("double") * F.col("m") * (F.col("n") - F.col("m")))).alias("statistic"))
            .withColumn("is_shift", F.col("statistic") > SHIFT_LEVEL))
