"""Null keys, null prices and null scores in small tables built here."""

import datetime as dt

from marketlens.operators import orders, sellers
from marketlens.sources.schemas import TABLE_SCHEMAS
from tests.edge_fixture import edge_catalog

T0 = dt.datetime(2018, 1, 3)


def _catalog(spark):
    base = edge_catalog(spark)
    items = base["order_items"].unionByName(spark.createDataFrame(
        [("o1", 4, "p4", None, T0, None, 2.0),        # no seller, no price
         ("o2", 2, None, "s1", T0, 3.0, 1.0),         # no product
         ("o4", 3, "p4", "s3", T0, None, 0.0)],       # seller s3's only line, no price
        TABLE_SCHEMAS["order_items"]))
    reviews_ = base["order_reviews"].unionByName(spark.createDataFrame(
        [("r9", "o3", None, None, None, T0, T0, 9)], TABLE_SCHEMAS["order_reviews"]))
    return base.with_tables(order_items=items, order_reviews=reviews_)


def test_null_seller_is_not_counted(spark):
    cat = _catalog(spark)
    got = {r.order_id: r.number_of_sellers for r in orders.order_seller_count(cat).collect()}
    assert got["o1"] == 2 and got["o2"] == 1
    assert None not in {r.seller_id for r in sellers.seller_quantities(cat).collect()}


def test_seller_with_only_null_prices_has_zero_revenue(spark):
    got = {r.seller_id: r for r in sellers.seller_training(_catalog(spark)).collect()}
    assert got["s3"].revenue == 0.0 and got["s3"].order_count == 1
    assert got["s3"].total_items_sold == 3
