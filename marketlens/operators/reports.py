"""Marketplace reports built on the feature tables: monthly figures, rankings,
routes, distance bands and roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import days_between, money, money_sum
from marketlens.operators.orders import DELIVERED, first_reviews
from marketlens.operators.products import english_categories


def _purchase_month() -> F.Column:
    return F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")


def monthly_kpis(catalog) -> DataFrame:
    """Orders, deliveries, line revenue, mean wait and mean first-review score
    per purchase month.

    Line revenue and the first review are reduced to one row per order first,
    so the month aggregate reads one row per order and every join is keyed on
    order_id.
    """
    revenue = (catalog["order_items"].where(F.col("order_id").isNotNull())
               .groupBy("order_id")
               .agg(F.sum(money("price")).alias("amount")))
    scores = first_reviews(catalog["order_reviews"]).select("order_id", "review_score")
    orders = catalog["shop_orders"].select(
        "order_id", _purchase_month(),
        (F.col("order_status") == DELIVERED).alias("is_delivered"),
        days_between("order_delivered_customer_date",
                     "order_purchase_timestamp").alias("wait_time"))
    rows = orders.join(revenue, "order_id", "left").join(scores, "order_id", "left")
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
        F.avg(F.when(F.col("is_delivered"), F.col("wait_time"))).alias("mean_wait_time"),
        F.avg("review_score").alias("mean_review_score"))


def _lines_by_month(catalog) -> DataFrame:
    orders = catalog["shop_orders"].select("order_id", _purchase_month())
    return (catalog["order_items"].select("order_id", "product_id", "seller_id", "price")
            .join(orders, "order_id"))


def seller_monthly_revenue(catalog) -> DataFrame:
    """Revenue and orders per (seller, purchase month) with the seller's
    running revenue.

    Lines are summed per (order, seller) first, so the join to the orders
    reads one row per pair, and since an order has one month, the orders of
    a (seller, month) are simply its pairs: no distinct count is needed. The
    running total is a window over the seller's monthly rows, at most one
    per month.
    """
    pairs = (catalog["order_items"]
             .where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
             .groupBy("order_id", "seller_id")
             .agg(F.sum(money("price")).alias("amount")))
    orders = catalog["shop_orders"].select("order_id", _purchase_month())
    monthly = (pairs.join(orders, "order_id")
               .groupBy("seller_id", "purchase_month")
               .agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
                    F.count(F.lit(1)).alias("orders")))
    running = (Window.partitionBy("seller_id").orderBy("purchase_month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("seller_id", "purchase_month", "revenue", "orders",
                          F.sum("revenue").over(running).alias("cumulative_revenue"))


def seller_revenue(catalog) -> DataFrame:
    """Sum of non-null line prices per seller (0 if all are null)."""
    lines = catalog["order_items"].where(F.col("seller_id").isNotNull())
    return lines.groupBy("seller_id").agg(
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"))


def top_by_value(table: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most k, ties
    at the boundary kept.

    The k largest rows come from a per-partition top-k merged on one task, so
    no task sorts the whole table. A value in that top-k list is outranked
    only by values also in the list, so ranking the k rows gives every
    value's true rank; the at most k distinct ranked values are then joined
    back to pick up all tied rows.
    """
    top = table.select(value).orderBy(F.col(value).desc()).limit(k)
    ranked = (top.select(value, F.rank().over(Window.orderBy(F.col(value).desc()))
                         .alias(rank_name))
              .distinct())
    return table.join(F.broadcast(ranked), value).select(
        *table.columns, F.col(rank_name).cast("int").alias(rank_name))


def top_sellers_by_revenue(catalog, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue, ties with the k-th included."""
    return top_by_value(seller_revenue(catalog), "revenue", k, "revenue_rank")


def top_categories_per_month(catalog, k: int = 3) -> DataFrame:
    """Per purchase month, the English categories of rank k or better by line
    revenue, ties kept.

    Lines are first summed per (month, product), so the join to the
    category dictionary reads one row per pair instead of one per line, and a
    hot product is combined map-side. The rank window is per month over at
    most one row per category.
    """
    per_product = (_lines_by_month(catalog).where(F.col("product_id").isNotNull())
                   .groupBy("purchase_month", "product_id")
                   .agg(F.sum(money("price")).alias("amount")))
    categories = english_categories(catalog).where(F.col("category").isNotNull())
    revenue = (per_product.join(categories, "product_id")
               .groupBy("purchase_month", "category")
               .agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue")))
    by_month = Window.partitionBy("purchase_month").orderBy(F.col("revenue").desc())
    return (revenue.withColumn("category_rank", F.rank().over(by_month).cast("int"))
            .where(F.col("category_rank") <= k))


def delivery_route_performance(catalog) -> DataFrame:
    """Wait and lateness of delivered lines per (seller state, customer state).

    Lines are counted per (order, seller) before meeting the orders and
    sellers, and the per-line means are weighted by those counts, so the
    joins read one row per pair instead of one per line.
    """
    orders = (catalog["shop_orders"]
              .where((F.col("order_status") == DELIVERED)
                     & F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", "customer_id",
                      days_between("order_delivered_customer_date",
                                   "order_purchase_timestamp").alias("wait_time"),
                      (F.col("order_delivered_customer_date")
                       > F.col("order_estimated_delivery_date")).cast("int").alias("is_late")))
    orders = orders.join(catalog["customers"].select("customer_id", "customer_state"),
                         "customer_id")
    pairs = (catalog["order_items"].where(F.col("order_id").isNotNull())
             .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n_lines"))
             .join(catalog["sellers"].select("seller_id", "seller_state"), "seller_id"))
    rows = pairs.join(orders, "order_id")
    lines = F.sum("n_lines")
    return rows.groupBy("seller_state", "customer_state").agg(
        lines.alias("item_rows"),
        F.count_distinct("order_id").alias("orders"),
        (F.sum(F.col("wait_time") * F.col("n_lines")) / lines).alias("mean_wait_time"),
        (F.sum(F.col("is_late") * F.col("n_lines")) / lines).alias("late_share"))


def late_delivery_review_impact(training: DataFrame) -> DataFrame:
    """Review outcomes of late versus on-time orders of a training table."""
    return (training.withColumn("is_late", F.col("delay_vs_expected") > 0)
            .groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("review_score").alias("mean_review_score"),
                 F.avg("dim_is_one_star").alias("share_one_star"),
                 F.avg("dim_is_five_star").alias("share_five_star"),
                 F.avg("delay_vs_expected").alias("mean_delay")))


def wait_time_by_distance_band(training_with_distance: DataFrame,
                               band_km: int = 100) -> DataFrame:
    """Wait, lateness and score per distance band of ``band_km`` km."""
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return (training_with_distance.withColumn("band_km", band)
            .groupBy("band_km")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("wait_time").alias("mean_wait_time"),
                 F.avg((F.col("delay_vs_expected") > 0).cast("double")).alias("late_share"),
                 F.avg("review_score").alias("mean_review_score")))


def seller_distance_profile(distances: DataFrame) -> DataFrame:
    """Located lines and their mean, shortest and longest km per seller, from
    per-(order, seller) distances weighted by their line counts."""
    lines = F.sum("n_lines")
    return distances.groupBy("seller_id").agg(
        lines.cast("bigint").alias("located_items"),
        (F.sum(F.col("distance_km") * F.col("n_lines")) / lines).alias("mean_km"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"))


def seller_state_summary(seller_training: DataFrame) -> DataFrame:
    """Seller training figures rolled up per seller state as stored."""
    return seller_training.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("months_active").alias("mean_months_active"),
        F.avg("share_of_one_stars").alias("mean_share_of_one_stars"),
        F.avg("review_score").alias("mean_review_score"))


def dashboard_cube(catalog) -> DataFrame:
    """Lines, orders, persons and revenue per purchase month, customer state
    and product category, with every subtotal and the grand total.

    Lines are summed per (order, category) before the cube multiplies the rows
    by its eight levels.
    """
    lines = (catalog["order_items"].join(english_categories(catalog), "product_id", "left")
             .groupBy("order_id", F.coalesce("category", F.lit("unknown")).alias("category"))
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(money("price")).alias("amount")))
    orders = catalog["shop_orders"].select("order_id", "customer_id", _purchase_month())
    persons = catalog["customers"].select("customer_id", "customer_unique_id", "customer_state")
    levels = {"month": "purchase_month", "state": "customer_state", "category": "category"}
    cube = (lines.join(orders, "order_id").join(persons, "customer_id").cube(*levels.values()).agg(
        F.concat_ws("+", *(F.when(F.grouping(column) == 0, F.lit(name)) for name, column in levels.items())).alias("level"),
        F.sum("lines").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue")))
    level = F.when(F.col("level") == "", F.lit("total")).otherwise(F.col("level"))
    return cube.where("items > 0").select(level.alias("level"), *levels.values(), "items", "orders", "customers", "revenue")
