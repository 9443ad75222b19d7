"""Review features: message length, the English categories of each reviewed
order, and the review training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.orders import first_reviews
from marketlens.operators.products import english_categories


def _lengths(catalog) -> DataFrame:
    return catalog["order_reviews"].select(
        "review_id",
        F.length(F.coalesce("review_comment_message", F.lit(""))).cast("int")
        .alias("length_review"),
        "review_score")


def review_length(catalog) -> DataFrame:
    """Distinct (review_id, length_review, review_score); the length counts
    the code points of the message as stored, 0 when it is null."""
    return _lengths(catalog).distinct()


def review_categories(catalog) -> DataFrame:
    """Every distinct (review_id, order_id, English category) reachable from
    the order lines; unreviewed orders give a null review_id.

    Both sides are reduced to distinct pairs per order before the join, so the
    join emits distinct triples directly and the line-by-review fan-out is
    never built. Reviews are dealt by order before that, so they move once.
    """
    categories = english_categories(catalog)
    order_categories = (catalog["order_items"].where(F.col("order_id").isNotNull())
                        .select("order_id", "product_id")
                        .join(categories, "product_id", "left")
                        .select("order_id", "category").distinct())
    order_reviews = (catalog["order_reviews"].where(F.col("order_id").isNotNull())
                     .select("order_id", "review_id").repartition("order_id").distinct())
    return (order_categories.join(order_reviews, "order_id", "left")
            .select("review_id", "order_id",
                    F.col("category").alias("product_category_name")))


def review_training(catalog) -> DataFrame:
    """review_categories with every distinct (length, score) of the review
    id; a null review_id matches nothing. Unreviewed orders stay out of the
    join, where their null ids would all meet in one task."""
    categories = review_categories(catalog)
    lengths = _lengths(catalog).where(F.col("review_id").isNotNull()).repartition("review_id").distinct()
    reviewed = (categories.where(F.col("review_id").isNotNull())
                .join(lengths, "review_id", "left")
                .select("review_id", "order_id", "product_category_name",
                        "length_review", "review_score"))
    unreviewed = categories.where(F.col("review_id").isNull()).select(
        "*", F.lit(None).cast("int").alias("length_review"), F.lit(None).cast("int").alias("review_score"))
    return reviewed.union(unreviewed)


def category_review_length(catalog) -> DataFrame:
    """Per English category: reviewed rows, mean message length and mean
    score over the review training table."""
    table = review_training(catalog).where(F.col("product_category_name").isNotNull())
    reviewed = F.col("review_id").isNotNull()
    return (table.groupBy(F.col("product_category_name").alias("category"))
            .agg(F.count("review_id").alias("review_rows"),
                 F.avg(F.when(reviewed, F.col("length_review"))).alias("mean_length"),
                 F.avg(F.when(reviewed, F.col("review_score"))).alias("mean_score")))


def review_score_distribution(catalog) -> DataFrame:
    """Orders and share per first-review score (a null score is its own
    row). The window runs over the handful of aggregated score rows only."""
    counts = (first_reviews(catalog["order_reviews"])
              .groupBy("review_score").agg(F.count(F.lit(1)).alias("orders")))
    total = F.sum("orders").over(Window.partitionBy(F.lit(0)))
    return counts.select("review_score", "orders",
                         (F.col("orders") / total).alias("share"))
