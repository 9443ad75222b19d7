"""Zip-prefix centroids and seller-to-customer distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import haversine_km


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix.

    Every point counts, repeated points as often as they appear and far-off
    points too. The result has one row per prefix, so it is bounded by the
    prefix domain, not by the number of points; the aggregate is combined
    map-side before the shuffle.
    """
    return (geolocation
            .where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                 F.avg("geolocation_lng").alias("geolocation_lng")))


def _order_customer_points(catalog, centroids: DataFrame) -> DataFrame:
    """order_id -> centroid of the order's customer zip prefix."""
    customers = catalog["customers"].select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip"))
    located = customers.join(
        centroids.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                         F.col("geolocation_lat").alias("customer_lat"),
                         F.col("geolocation_lng").alias("customer_lng")),
        "zip").drop("zip")
    return (catalog["shop_orders"].select("order_id", "customer_id")
            .join(located, "customer_id").drop("customer_id"))


def _seller_points(catalog, centroids: DataFrame) -> DataFrame:
    sellers = catalog["sellers"].select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip"))
    return sellers.join(
        centroids.select(F.col("geolocation_zip_code_prefix").alias("zip"),
                         F.col("geolocation_lat").alias("seller_lat"),
                         F.col("geolocation_lng").alias("seller_lng")),
        "zip").drop("zip")


def pair_distances(catalog, centroids: DataFrame | None = None) -> DataFrame:
    """(order_id, seller_id, n_lines, distance_km): every line of one
    (order, seller) pair travels the same distance, so lines are counted per
    pair first and the joins to the located points read one row per pair.
    Means and counts over lines are then weighted by ``n_lines``."""
    if centroids is None:
        centroids = zip_centroids(catalog["geolocation"])
    pairs = (catalog["order_items"]
             .where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
             .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("n_lines")))
    located = (pairs.join(_seller_points(catalog, centroids), "seller_id")
               .join(_order_customer_points(catalog, centroids), "order_id"))
    return located.select("order_id", "seller_id", "n_lines",
                          haversine_km("seller_lat", "seller_lng",
                                       "customer_lat", "customer_lng").alias("distance_km"))


def item_distances(catalog, centroids: DataFrame | None = None) -> DataFrame:
    """Great-circle km from the seller's zip centroid to the order customer's
    zip centroid, one row per stored order line of any status.

    Lines whose seller or customer prefix has no centroid are dropped. The
    centroid table is small (one row per prefix) so adaptive execution
    broadcasts it; the line-to-order join is the only large shuffle.
    """
    if centroids is None:
        centroids = zip_centroids(catalog["geolocation"])
    lines = (catalog["order_items"].select("order_id", "order_item_id", "seller_id")
             .join(_seller_points(catalog, centroids), "seller_id"))
    return (lines.join(_order_customer_points(catalog, centroids), "order_id")
            .select("order_id", "order_item_id", "seller_id",
                    haversine_km("seller_lat", "seller_lng",
                                 "customer_lat", "customer_lng").alias("distance_km")))
