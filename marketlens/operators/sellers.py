"""Seller features: one row per seller_id.

Each standalone block (durations, tenure, quantities, review scores) is one
aggregate per seller. The training table fuses them: lines are reduced to one
row per (order, seller), joined once to the per-order facts, and finished by
a single aggregate per seller. The review block, whose grain is line x
review of its order, always meets the lines as per-order review counts, so
no line-by-review fan-out is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import days_between, money, money_sum, months_active

DELIVERED = "delivered"

DURATION_COLUMNS = ["wait_time", "expected_wait_time", "delay_vs_expected",
                    "seller_to_carrier", "carrier_to_customer"]
QUANTITY_COLUMNS = ["order_count", "total_items_sold", "revenue",
                    "items_per_order", "revenue_per_order"]
REVIEW_COLUMNS = ["one_star", "five_star", "review_score", "review_row_count",
                  "share_of_one_stars", "share_of_five_stars"]
TRAINING_COLUMNS = (["seller_id", "first_order", "last_order", "months_active"]
                    + QUANTITY_COLUMNS + REVIEW_COLUMNS
                    + ["seller_city", "seller_state"] + DURATION_COLUMNS)


def _lines(catalog) -> DataFrame:
    return catalog["order_items"].where(F.col("seller_id").isNotNull())


def _lines_with_orders(catalog) -> DataFrame:
    """Every stored line with its order's status and timestamps."""
    orders = catalog["shop_orders"].select(
        "order_id", "order_status", "order_purchase_timestamp",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    return _lines(catalog).select("order_id", "order_item_id", "seller_id", "price").join(
        orders, "order_id")


def _durations():
    purchase, carrier = "order_purchase_timestamp", "order_delivered_carrier_date"
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    return {
        "wait_time": days_between(delivered, purchase),
        "expected_wait_time": days_between(estimated, purchase),
        "delay_vs_expected": days_between(delivered, estimated),
        "seller_to_carrier": days_between(carrier, purchase),
        "carrier_to_customer": days_between(delivered, carrier),
    }


def seller_features(catalog) -> DataFrame:
    """City and state of every registered seller, as stored."""
    return catalog["sellers"].select("seller_id", "seller_city", "seller_state")


def seller_timedeltas(catalog, is_delivered: bool = True) -> DataFrame:
    """Line-weighted means of the delivery durations per seller (delay signed,
    never floored); each mean skips its own nulls."""
    rows = _lines_with_orders(catalog)
    if is_delivered:
        rows = rows.where(F.col("order_status") == DELIVERED)
    return rows.groupBy("seller_id").agg(
        *[F.avg(expr).alias(name) for name, expr in _durations().items()])


def seller_active_dates(catalog) -> DataFrame:
    """First and last purchase among the seller's lines (any status) and the
    months between them, counting the first month."""
    rows = _lines_with_orders(catalog).where(F.col("order_purchase_timestamp").isNotNull())
    return (rows.groupBy("seller_id")
            .agg(F.min("order_purchase_timestamp").alias("first_order"),
                 F.max("order_purchase_timestamp").alias("last_order"))
            .withColumn("months_active", months_active("last_order", "first_order")))


def _quantities(lines: DataFrame, item_figure) -> DataFrame:
    agg = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        item_figure.cast("bigint").alias("total_items_sold"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"))
    return agg.select(
        "seller_id", "order_count", "total_items_sold", "revenue",
        F.try_divide(F.col("total_items_sold").cast("double"), F.col("order_count"))
        .alias("items_per_order"),
        F.try_divide(F.col("revenue"), F.col("order_count")).alias("revenue_per_order"))


def seller_quantities(catalog, corrected: bool = False) -> DataFrame:
    """Orders, item figure, revenue and both per order, over lines of every
    status. The item figure sums line numbers; ``corrected`` counts each line
    once and takes a re-sent copy of a line once."""
    lines = _lines(catalog)
    if corrected:
        lines = lines.dropDuplicates(["order_id", "order_item_id"])
        return _quantities(lines, F.count(F.lit(1)))
    return _quantities(lines, F.sum("order_item_id"))


def _review_counts_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: distinct review rows and their score figures."""
    distinct_reviews = (reviews.where(F.col("order_id").isNotNull())
                        .select("order_id", "row_ordinal", "review_score")
                        .dropDuplicates(["row_ordinal"]))
    return distinct_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("review_score") == 1).alias("n_one"),
        F.count_if(F.col("review_score") == 5).alias("n_five"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"))


def seller_review_score(catalog) -> DataFrame:
    """Star counts, mean score and shares per seller over every (distinct
    line, distinct review of its order) pair; an unreviewed order's line is
    one row with no score.

    Equivalent to counting the line-by-review join, computed as line x
    per-order review totals so the join never fans out.
    """
    lines = (_lines(catalog).select("order_id", "order_item_id", "seller_id")
             .dropDuplicates(["order_id", "order_item_id"]))
    per_order = _review_counts_per_order(catalog["order_reviews"])
    rows = lines.join(per_order, "order_id", "left")
    agg = rows.groupBy("seller_id").agg(
        F.coalesce(F.sum("n_one"), F.lit(0)).cast("bigint").alias("one_star"),
        F.coalesce(F.sum("n_five"), F.lit(0)).cast("bigint").alias("five_star"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n")).alias("review_score"),
        F.sum(F.coalesce(F.col("n_reviews"), F.lit(1))).cast("bigint").alias("review_row_count"))
    return agg.select(
        "seller_id", "one_star", "five_star", "review_score", "review_row_count",
        (F.col("one_star") / F.col("review_row_count")).alias("share_of_one_stars"),
        (F.col("five_star") / F.col("review_row_count")).alias("share_of_five_stars"))


def _seller_order_blocks(catalog) -> DataFrame:
    """One row per (order, seller): stored lines, summed line numbers, price
    and distinct lines (re-sent copies once).

    Copies are combined first. What is left is dealt by order, as the join with
    the orders needs it, and moves no more."""
    lines = _lines(catalog).where(F.col("order_id").isNotNull())
    distinct_lines = lines.groupBy("order_id", "seller_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(money("price")).alias("amount"))
    return distinct_lines.repartition("order_id").groupBy("order_id", "seller_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.col("order_item_id") * F.col("n_lines")).alias("item_sum"),
        F.sum("amount").alias("amount"),
        F.count("order_item_id").alias("n_distinct"))


def seller_training(catalog) -> DataFrame:
    """Per-seller training table: sellers with at least one line, with
    tenure, volume, review block, location and delivered-order durations;
    nulls kept.

    Lines are first reduced to one row per (order, seller); that block meets
    the per-order facts (status and stamps, review counts) in one join on
    order_id, and one aggregate per seller finishes every figure. Line
    weights are carried as counts, so a seller's mean over its lines is a
    weighted mean over its orders, and the line-by-review fan-out is never
    built. A hot seller is combined map-side by the final aggregate.
    """
    orders = catalog["shop_orders"].select(
        "order_id", "order_status", "order_purchase_timestamp",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    reviews = _review_counts_per_order(catalog["order_reviews"])
    rows = (_seller_order_blocks(catalog).join(orders, "order_id")
            .join(reviews, "order_id", "left"))
    delivered = F.col("order_status") == DELIVERED
    weighted = []
    for name, expr in _durations().items():
        counted = delivered & expr.isNotNull()
        weighted.append(F.try_divide(
            F.sum(F.when(counted, expr * F.col("n_lines"))),
            F.sum(F.when(counted, F.col("n_lines")))).alias(name))
    lines_x = F.col("n_distinct")
    agg = rows.groupBy("seller_id").agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("item_sum").cast("bigint").alias("total_items_sold"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue"),
        F.sum(lines_x * F.coalesce("n_one", F.lit(0))).cast("bigint").alias("one_star"),
        F.sum(lines_x * F.coalesce("n_five", F.lit(0))).cast("bigint").alias("five_star"),
        F.try_divide(F.sum(lines_x * F.col("score_sum")).cast("double"),
                     F.sum(lines_x * F.col("score_n"))).alias("review_score"),
        F.sum(lines_x * F.coalesce("n_reviews", F.lit(1))).cast("bigint")
        .alias("review_row_count"),
        *weighted)
    table = agg.select(
        "*",
        months_active("last_order", "first_order").alias("months_active"),
        F.try_divide(F.col("total_items_sold").cast("double"), F.col("order_count"))
        .alias("items_per_order"),
        F.try_divide(F.col("revenue"), F.col("order_count")).alias("revenue_per_order"),
        (F.col("one_star") / F.col("review_row_count")).alias("share_of_one_stars"),
        (F.col("five_star") / F.col("review_row_count")).alias("share_of_five_stars"))
    return table.join(seller_features(catalog), "seller_id", "left").select(*TRAINING_COLUMNS)
