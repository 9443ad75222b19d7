"""The sellers nearest to each customer zip prefix."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import haversine_km
from marketlens.functions.expressions import EARTH_RADIUS_KM
from marketlens.operators.geo import zip_centroids
from marketlens.session import shared_dir

NEAREST = 3
# Sides of the grid's cubes in Earth radii: about 12, 100, 800 and 6,400 km.
SIDES = (1 / 512, 1 / 64, 1 / 8, 1.0)


def _axes(lat: str, lng: str) -> list[Column]:
    """A point of the unit sphere. Cubes in space have no edge at the date line
    and none at the poles."""
    flat = F.cos(F.radians(lat))
    return [flat * F.cos(F.radians(lng)), flat * F.sin(F.radians(lng)), F.sin(F.radians(lat))]


def _cubes(axes: list[Column], side: float) -> Column:
    """The eight cubes that hold all within half a side of a point."""
    low = [F.floor(axis / side - 0.5) for axis in axes]
    return F.array(*(F.struct((low[0] + a).alias("a"), (low[1] + b).alias("b"), (low[2] + c).alias("c"))
                     for a in (0, 1) for b in (0, 1) for c in (0, 1)))


def _ranked(pairs: DataFrame) -> DataFrame:
    """The nearest sellers per customer prefix and category."""
    nearest = Window.partitionBy("customer_zip_code_prefix", "category").orderBy("distance_km", "seller_id")
    return (pairs.withColumn("distance_km", haversine_km("lat", "lng", "seller_lat", "seller_lng"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= NEAREST))


def nearest_sellers(catalog) -> DataFrame:
    """The three nearest sellers of every category for each customer prefix.

    A grid around the prefix is searched, first its close surroundings. A
    search is over once the third seller found is nearer than anything outside
    the searched cubes can be; the others go on with larger cubes, and at last
    with all sellers of the category. Each seller prefix enters with its three
    least seller ids per category, as others there can't be among the nearest.
    So no step compares every customer with every seller.
    """
    centroids = zip_centroids(catalog["geolocation"]).toDF("zip", "lat", "lng").where("lat is not null and lng is not null")
    shared_dir(centroids.sparkSession)
    named = catalog["products"].join(catalog["product_category_name_translation"], "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category")).where("category is not null")
    sold = catalog["order_items"].select("seller_id", "product_id").distinct().join(named, "product_id").select("seller_id", "category").distinct()
    first_ids = Window.partitionBy("category", "zip").orderBy("seller_id")
    sellers = (sold.join(catalog["sellers"].select("seller_id", F.col("seller_zip_code_prefix").alias("zip")), "seller_id")
               .withColumn("nth", F.row_number().over(first_ids)).where(F.col("nth") <= NEAREST).join(centroids, "zip")
               .select("category", "seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng")).checkpoint())
    customers = catalog["customers"].select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(centroids, "zip")
    categories = sellers.agg(F.collect_set("category")).scalar()
    searching = customers.select(F.col("zip").alias("customer_zip_code_prefix"), "lat", "lng", F.explode(categories).alias("category")).checkpoint()
    columns = ["customer_zip_code_prefix", "category", "rank", "seller_id", "distance_km"]
    found = None
    for side in SIDES:
        near = (searching.withColumn("cube", F.explode(_cubes(_axes("lat", "lng"), side)))
                .join(sellers.withColumn("cube", F.struct(*(F.floor(axis / side).alias(name) for axis, name in zip(_axes("seller_lat", "seller_lng"), "abc")))),
                      ["category", "cube"]))
        # Anything nearer than this lies in the searched cubes; rounding is left out.
        reach = 2 * EARTH_RADIUS_KM * math.asin(side / 4) * (1 - 1e-9)
        ranked = _ranked(near).select(columns).checkpoint()
        done = ranked.where((F.col("rank") == NEAREST) & (F.col("distance_km") < reach)).select("customer_zip_code_prefix", "category")
        sure = ranked.join(done, ["customer_zip_code_prefix", "category"], "left_semi")
        found = sure if found is None else found.union(sure)
        searching = searching.join(done, ["customer_zip_code_prefix", "category"], "left_anti").checkpoint()
        if searching.isEmpty():
            return found
    return found.union(_ranked(searching.join(sellers, "category")).select(columns))
