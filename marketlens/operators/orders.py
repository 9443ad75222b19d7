"""Order features: one row per order_id.

The per-order blocks (durations, first review, line totals, distance) are each
keyed by order_id, so the training table joins them on hash partitionings that
already exist after the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import (days_between, floor_at_zero, money_sum, review_text,
                                  star_flag)
from marketlens.operators.geo import pair_distances

DELIVERED = "delivered"

TIMEDELTA_COLUMNS = ["order_id", "wait_time", "expected_wait_time",
                     "delay_vs_expected", "order_status"]
REVIEW_COLUMNS = ["order_id", "dim_is_five_star", "dim_is_one_star",
                  "review_score", "review_all"]
TRAINING_COLUMNS = TIMEDELTA_COLUMNS + REVIEW_COLUMNS[1:] + [
    "number_of_items", "number_of_sellers", "revenue", "freight_value"]


def order_timedeltas(catalog, is_delivered: bool = True) -> DataFrame:
    """Actual wait, promised wait and lateness (floored at 0) in days.

    With ``is_delivered`` only orders whose status is exactly 'delivered'
    are kept; a missing delivery date leaves wait and delay null.
    """
    orders = catalog["shop_orders"]
    if is_delivered:
        orders = orders.where(F.col("order_status") == DELIVERED)
    delivered = "order_delivered_customer_date"
    purchase = "order_purchase_timestamp"
    estimated = "order_estimated_delivery_date"
    return orders.select(
        "order_id",
        days_between(delivered, purchase).alias("wait_time"),
        days_between(estimated, purchase).alias("expected_wait_time"),
        floor_at_zero(days_between(delivered, estimated)).alias("delay_vs_expected"),
        "order_status")


def first_reviews(reviews: DataFrame) -> DataFrame:
    """The review row with the smallest row_ordinal per order.

    Each field is an aggregate of its own, so a query that only takes the score
    reads and shuffles no text. Rows sharing a row_ordinal are exact copies, so
    ties cannot mix two reviews.
    """
    fields = ("review_score", "review_comment_title", "review_comment_message")
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(*(F.min_by(name, "row_ordinal").alias(name) for name in fields)))


def order_reviews(catalog) -> DataFrame:
    """First review of each reviewed order with star flags and joined text."""
    first = first_reviews(catalog["order_reviews"])
    return first.select(
        "order_id",
        star_flag("review_score", 5).alias("dim_is_five_star"),
        star_flag("review_score", 1).alias("dim_is_one_star"),
        "review_score",
        review_text("review_comment_title", "review_comment_message").alias("review_all"))


def order_item_totals(catalog, corrected: bool = False) -> DataFrame:
    """Item figure, distinct sellers, revenue and freight per order in one
    aggregate over the order lines.

    The item figure is the sum of line numbers (lines 1, 2, 3 give 6), as the
    feature tables define it; ``corrected`` counts distinct lines instead.
    Revenue and freight sum the stored rows, nulls skipped, 0 when all null.
    """
    items = catalog["order_items"].where(F.col("order_id").isNotNull())
    items_figure = (F.count_distinct("order_item_id") if corrected
                    else F.sum("order_item_id"))
    return items.groupBy("order_id").agg(
        items_figure.cast("bigint").alias("number_of_items"),
        distinct_sellers().alias("number_of_sellers"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_value"))


def distinct_sellers() -> F.Column:
    """Distinct non-null sellers of an order's lines. Spark plans it as a
    two-level aggregate (by order and seller, then by order), so even an
    order holding a large share of all lines is split across tasks."""
    return F.count_distinct("seller_id")


def order_item_count(catalog, corrected: bool = False) -> DataFrame:
    """number_of_items per order with at least one line."""
    items = catalog["order_items"].where(F.col("order_id").isNotNull())
    figure = F.count_distinct("order_item_id") if corrected else F.sum("order_item_id")
    return items.groupBy("order_id").agg(figure.cast("bigint").alias("number_of_items"))


def order_seller_count(catalog) -> DataFrame:
    """Distinct non-null sellers per order."""
    items = catalog["order_items"].where(F.col("order_id").isNotNull())
    return items.groupBy("order_id").agg(distinct_sellers().alias("number_of_sellers"))


def order_revenue_freight(catalog) -> DataFrame:
    """Summed price and freight per order; all-null sums give 0."""
    items = catalog["order_items"].where(F.col("order_id").isNotNull())
    return items.groupBy("order_id").agg(
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_sum("freight_value"), F.lit(0.0)).alias("freight_value"))


def order_distance(catalog, distances: DataFrame | None = None) -> DataFrame:
    """Mean seller-to-customer km over each order's located lines, from the
    per-(order, seller) distances weighted by their line counts."""
    if distances is None:
        distances = pair_distances(catalog)
    return distances.groupBy("order_id").agg(
        (F.sum(F.col("distance_km") * F.col("n_lines")) / F.sum("n_lines")).alias("distance_km"))


def order_training(catalog, is_delivered: bool = True,
                   with_distance: bool = False) -> DataFrame:
    """The per-order training table: durations, first review, line totals,
    optionally the mean distance; inner joins on order_id, then rows with any
    null dropped (so orders without a delivery date vanish whatever the
    status)."""
    table = (order_timedeltas(catalog, is_delivered)
             .join(order_reviews(catalog), "order_id")
             .join(order_item_totals(catalog), "order_id"))
    columns = list(TRAINING_COLUMNS)
    if with_distance:
        table = table.join(order_distance(catalog), "order_id")
        columns.append("distance_km")
    return table.select(*columns).dropna()
