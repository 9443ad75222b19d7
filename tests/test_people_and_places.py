"""Hand-worked cases for the customer, seller record, place and basket tables."""

from datetime import datetime

from pyspark.sql import functions as F

from marketlens.operators.baskets import products_bought_together
from marketlens.operators.places import clean_city, place_directory
from marketlens.operators.track_record import seller_track_record
from marketlens.sources.catalog import Catalog
from marketlens.sources.schemas import TABLE_SCHEMAS


def _table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema)


def test_cities_are_cleaned(spark):
    # Made-up spellings: composed and combining accents, padding, state codes.
    given = [("São Xavi - PR ", "PR", "sao xavi"), ("SÃO   XAVI", "PR", "sao xavi"), ("Ipê - sp", "PR", "ipe - sp"),
             ("  ", "PR", ""), ("İtu", None, "itu"), (None, "PR", None)]
    found = spark.createDataFrame([row[:2] for row in given], "city string, state string").select(
        clean_city(F.col("city"), F.col("state"))).collect()
    assert [row[0] for row in found] == [row[2] for row in given]


def test_a_tie_of_cities_goes_to_the_first(spark):
    people = [{"customer_id": str(n), "customer_unique_id": str(n), "customer_zip_code_prefix": 7, "customer_city": city,
               "customer_state": "SP"} for n, city in enumerate(["Bê", "be", "Á", "a"])]
    catalog = Catalog({"customers": _table(spark, "customers", people), "sellers": _table(spark, "sellers", []),
                       "geolocation": _table(spark, "geolocation", [])})
    assert [tuple(row) for row in place_directory(catalog).collect()] == [(7, "a", "SP", 4, 4, 0.5)]


def test_only_what_is_stamped_before_a_sale_counts(spark):
    def order(name, bought, delivered=None, due=datetime(2020, 1, 9)):
        return {"order_id": name, "customer_id": name, "order_status": "shipped", "order_purchase_timestamp": bought,
                "order_delivered_customer_date": delivered, "order_estimated_delivery_date": due}

    first, second = datetime(2020, 1, 1, 12), datetime(2020, 1, 3, 12)
    orders = [order("a", first, second, datetime(2020, 1, 2)), order("b", second), order("c", second),
              order("d", datetime(2020, 1, 3, 12, 0, 1))]
    lines = [{"order_id": name, "order_item_id": n, "seller_id": "s", "product_id": "p", "price": 1.0, "freight_value": 1.0,
              "shipping_limit_date": second} for name in "abcd" for n in (1, 2)]
    review = {"review_id": "r", "order_id": "a", "review_score": 4, "review_creation_date": first,
              "review_answer_timestamp": second, "row_ordinal": 1}
    catalog = Catalog({"shop_orders": _table(spark, "shop_orders", orders), "order_items": _table(spark, "order_items", lines),
                       "order_reviews": _table(spark, "order_reviews", [review, review])})
    assert sorted(tuple(row) for row in seller_track_record(catalog).collect()) == [
        ("a", "s", 0, 0, None, None, 0, None), ("b", "s", 1, 0, None, None, 0, None),
        ("c", "s", 1, 0, None, None, 0, None), ("d", "s", 3, 1, 2.0, 1.0, 1, 4.0)]


def test_copies_of_a_line_make_no_pair(spark):
    lines = [{"order_id": order, "order_item_id": n, "seller_id": "s", "product_id": product, "price": 1.0, "freight_value": 1.0,
              "shipping_limit_date": datetime(2020, 1, 1)}
             for order, products in (("x", "ppq"), ("y", "pp"), ("z", "q")) for n, product in enumerate(products)]
    found = products_bought_together(Catalog({"order_items": _table(spark, "order_items", lines)})).collect()
    assert [tuple(row) for row in found] == [("p", "q", 1, 2, 2, 0.75)]
