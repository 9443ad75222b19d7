"""A five-order marketplace small enough to work out every feature by hand.

Orders: o1 early with two reviews and a repeated product; o2 late with no
review text; o3 without delivery date or review; o4 canceled, with an unknown
customer zip and two categories; o5 without lines. Review texts are made up
for the test.
"""

from __future__ import annotations

import datetime as dt

from marketlens.sources.catalog import Catalog
from marketlens.sources.schemas import TABLE_SCHEMAS


def d(month, day, hour=0):
    return dt.datetime(2018, month, day, hour)


ORDERS = [
    # order, customer, status, purchase, approved, carrier, delivered, estimated
    ("o1", "c1", "delivered", d(1, 1), d(1, 1), d(1, 2), d(1, 5, 12), d(1, 10)),
    ("o2", "c2", "delivered", d(2, 15), d(2, 15), d(2, 17), d(2, 27), d(2, 25)),
    ("o3", "c1", "delivered", d(1, 16), d(1, 16), d(1, 17), None, d(1, 26)),
    ("o4", "c3", "canceled", d(1, 10), d(1, 10), d(1, 11), d(1, 13), d(1, 20)),
    ("o5", "c1", "delivered", d(1, 20), d(1, 20), d(1, 21), d(1, 22), d(1, 30)),
]

ITEMS = [
    # order, item, product, seller, shipping limit, price, freight
    ("o1", 1, "p1", "s1", d(1, 3), 10.0, 1.0),
    ("o1", 2, "p1", "s1", d(1, 3), 10.0, 1.0),
    ("o1", 3, "p2", "s2", d(1, 3), 40.0, 4.0),
    ("o2", 1, "p1", "s1", d(2, 17), 16.0, 2.0),
    ("o3", 1, "p3", "s2", d(1, 18), 5.0, 1.0),
    ("o4", 1, "p2", "s2", d(1, 12), 50.0, 5.0),
    ("o4", 2, "p3", "s2", d(1, 12), 7.0, 1.0),
]

REVIEWS = [
    # review, order, score, title, message, created, answered, row_ordinal
    ("r1", "o1", 5, "Bom", "ótimo", d(1, 6), d(1, 7), 0),
    ("r2", "o1", 1, None, "ruim", d(1, 6), d(1, 8), 1),
    ("r3", "o2", 1, None, None, d(2, 28), d(3, 1), 2),
    ("r4", "o4", 3, "ok", None, d(1, 14), d(1, 15), 3),
    ("r5", "o5", 4, None, 'a,"b"\nc', d(1, 23), d(1, 24), 4),
]

PRODUCTS = [
    ("p1", "casa", 10, 100, 1, 500.0, 10.0, 10.0, 10.0),
    ("p2", "casa", 12, 120, 2, 1500.0, 20.0, 10.0, 10.0),
    ("p3", "jogos", 14, 140, 3, None, None, None, None),
    ("p4", "livros", 16, 160, 4, 100.0, 10.0, 5.0, 2.0),
]

TRANSLATION = [("casa", "home"), ("livros", "books")]

SELLERS = [("s1", 100, "city a", "SP"), ("s2", 200, "city b", "RJ"),
           ("s3", 300, "city c", "SP")]

CUSTOMERS = [("c1", "u1", 100, "city a", "SP"), ("c2", "u2", 200, "city b", "RJ"),
             ("c3", "u3", 999, "city z", "MG")]

GEOLOCATION = [(100, 0.0, -1.0, "city a", "SP"), (100, 0.0, 1.0, "city a", "SP"),
               (200, 0.0, 1.0, "city b", "RJ")]

PAYMENTS = [("o1", 1, "credit_card", 1, 66.0), ("o2", 1, "boleto", 1, 18.0)]


def edge_catalog(spark) -> Catalog:
    rows = {
        "shop_orders": ORDERS, "order_items": ITEMS, "order_reviews": REVIEWS,
        "order_payments": PAYMENTS, "customers": CUSTOMERS, "sellers": SELLERS,
        "products": PRODUCTS, "product_category_name_translation": TRANSLATION,
        "geolocation": GEOLOCATION,
    }
    return Catalog({name: spark.createDataFrame(data, TABLE_SCHEMAS[name])
                    for name, data in rows.items()})
