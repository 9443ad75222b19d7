"""Which orders will arrive after their promised date, told at the purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import days_between
from marketlens.operators.orders import order_distance

# So many deliveries weigh as much in a late share as what is usual elsewhere.
USUAL = 20
FEATURES = ["promised_days", "log_promised_days", "no_promise", "lines", "mass_kg", "distance_km", "no_distance",
            "seller_late", "seller_known", "state_late", "state_known"]


def _late() -> Column:
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def earlier_lateness(orders: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and day with a purchase: deliveries up to the day before
    (``known``) and how many came late (``late``), each divided by the
    deliveries plus ``USUAL``. A weighted sum of the two is a late share drawn
    towards the usual one where little is known.

    Each day is summed up first, so a key with a large share of all orders has
    no more rows than there are days.
    """
    orders = orders.where(F.col(key).isNotNull())
    arrived = orders.where(_late().isNotNull()).select(
        key, F.to_date("order_delivered_customer_date").alias("day"), F.lit(1).alias("n"), _late().cast("int").alias("late"),
        F.lit(False).alias("bought"))
    bought = orders.select(key, F.to_date("order_purchase_timestamp").alias("day"), F.lit(0), F.lit(0), F.lit(True))
    days = arrived.unionAll(bought).groupBy(key, "day").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("bought").alias("bought"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    n, late = (F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("n", "late"))
    return days.select(key, "day", "bought", (late / (n + USUAL)).alias("late"), (n / (n + USUAL)).alias("known")).where(
        "bought").drop("bought")


def purchase_features(catalog) -> DataFrame:
    """What is known of every order at its purchase (``FEATURES``, never null),
    with its purchase, its delivery and whether that was late.

    Of other orders, only deliveries on earlier days count. An order without
    lines or place has 0 in their features, and so has one without a promise.
    """
    orders = catalog["shop_orders"].join(catalog["customers"].select("customer_id", "customer_state"), "customer_id", "left")
    day = F.to_date("order_purchase_timestamp").alias("day")
    pairs = catalog["order_items"].join(catalog["products"].select("product_id", "product_weight_g"), "product_id", "left").groupBy(
        "order_id", "seller_id").agg(F.count("*").alias("lines"), F.sum("product_weight_g").alias("mass_g"))
    sales = pairs.join(orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                                     "order_estimated_delivery_date"), "order_id")
    baskets = (sales.select("order_id", "seller_id", day, "lines", "mass_g")
               .join(earlier_lateness(sales, "seller_id"), ["seller_id", "day"], "left")
               .groupBy("order_id").agg(F.sum("lines").alias("lines"), (F.sum("mass_g") / 1000).alias("mass_kg"),
                                        F.avg("late").alias("seller_late"), F.avg("known").alias("seller_known")))
    states = earlier_lateness(orders, "customer_state").withColumnsRenamed({"late": "state_late", "known": "state_known"})
    promised = days_between("order_estimated_delivery_date", "order_purchase_timestamp")
    known = (orders.withColumn("day", day).join(states, ["customer_state", "day"], "left")
             .join(baskets, "order_id", "left").join(order_distance(catalog), "order_id", "left")
             .withColumns({"promised_days": promised, "log_promised_days": F.log1p(F.greatest(promised, F.lit(0.0))),
                           "no_promise": promised.isNull(), "no_distance": F.col("distance_km").isNull()}))
    return known.select("order_id", F.col("order_purchase_timestamp").alias("purchased"),
                        F.col("order_delivered_customer_date").alias("delivered"), _late().alias("late"),
                        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in FEATURES))


def _learned_from(features: DataFrame, since: str) -> DataFrame:
    return features.where((F.col("delivered") < F.lit(since).cast("timestamp_ntz")) & F.col("late").isNotNull())


def late_delivery_forecast(features: DataFrame, since: str) -> DataFrame:
    """order_id, late and late_probability of every order purchased at ``since``
    or later, by a logistic regression over the orders delivered before.

    The fit depends on the learning rows alone and draws nothing at random, so
    what happens later changes no forecast. Without any delivery to learn from,
    each order gets 0.5.
    """
    asked = features.where(F.col("purchased") >= F.lit(since).cast("timestamp_ntz"))
    learned = _learned_from(features, since)
    if learned.isEmpty():
        return asked.select("order_id", "late", F.lit(0.5).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=1e-4).fit(
        vectors.transform(learned.withColumn("label", F.col("late").cast("double"))))
    return model.transform(vectors.transform(asked)).select(
        "order_id", "late", vector_to_array("probability")[1].alias("late_probability"))


def forecast_quality(forecast: DataFrame, features: DataFrame, since: str) -> DataFrame:
    """One row: the orders whose lateness is known by now, the forecast's mean
    squared error over them, and that of giving each the late share of the
    orders learned from."""
    told = forecast.select(F.col("late").cast("int").alias("late"), "late_probability", F.lit(None).cast("int").alias("before"))
    learned = _learned_from(features, since).select(F.lit(None), F.lit(None), F.col("late").cast("int"))
    known = F.col("late").isNotNull()
    found = told.unionAll(learned).agg(
        F.count("late").alias("orders"), F.avg(F.when(known, F.pow(F.col("late_probability") - F.col("late"), 2))).alias("squared_error"),
        F.avg("late").alias("late"), F.avg("before").alias("before"))
    # Of a constant share, the error follows from the share of late orders.
    constant = F.col("late") * F.pow(1 - F.col("before"), 2) + (1 - F.col("late")) * F.pow("before", F.lit(2))
    return found.select("orders", "squared_error", constant.alias("constant_squared_error"))
