"""Hand-worked values on the five-order edge fixture."""

import datetime as dt

import pytest

from marketlens.operators import geo, orders, reviews, sellers
from tests.edge_fixture import edge_catalog


@pytest.fixture(scope="module")
def cat(spark):
    return edge_catalog(spark)


def by_key(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def approx(value, digits=4):
    return None if value is None else round(value, digits)


def test_zip_centroids(cat):
    got = {r[0]: (r[1], r[2]) for r in geo.zip_centroids(cat["geolocation"]).collect()}
    assert got == {100: (0.0, 0.0), 200: (0.0, 1.0)}


def test_order_timedeltas(cat):
    got = by_key(orders.order_timedeltas(cat))
    assert set(got) == {"o1", "o2", "o3", "o5"}
    assert (got["o1"].wait_time, got["o1"].expected_wait_time, got["o1"].delay_vs_expected) == (4.5, 9.0, 0.0)
    assert (got["o2"].wait_time, got["o2"].expected_wait_time, got["o2"].delay_vs_expected) == (12.0, 10.0, 2.0)
    assert (got["o3"].wait_time, got["o3"].expected_wait_time, got["o3"].delay_vs_expected) == (None, 10.0, None)
    every = by_key(orders.order_timedeltas(cat, is_delivered=False))
    assert (every["o4"].wait_time, every["o4"].delay_vs_expected, every["o4"].order_status) == (3.0, 0.0, "canceled")


def test_order_reviews(cat):
    got = by_key(orders.order_reviews(cat))
    assert tuple(got["o1"])[1:] == (1, 0, 5, "Bomótimo")
    assert tuple(got["o2"])[1:] == (0, 1, 1, "no review")
    assert tuple(got["o4"])[1:] == (0, 0, 3, "ok")
    assert tuple(got["o5"])[1:] == (0, 0, 4, 'a,"b"\nc')


def test_first_review_follows_row_ordinal_not_review_id(spark, cat):
    later_smaller_id = spark.createDataFrame(
        [("a9", "o9", 2, None, "first", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2), 7),
         ("a1", "o9", 5, None, "second", dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 3), 8)],
        cat["order_reviews"].schema)
    got = orders.order_reviews(cat.with_tables(order_reviews=later_smaller_id)).collect()
    assert [(r.review_score, r.review_all) for r in got] == [(2, "first")]


def test_null_score_gives_no_flags(spark, cat):
    null_score = spark.createDataFrame(
        [("a1", "o9", None, "t", None, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2), 1)],
        cat["order_reviews"].schema)
    row = orders.order_reviews(cat.with_tables(order_reviews=null_score)).first()
    assert (row.dim_is_five_star, row.dim_is_one_star, row.review_score, row.review_all) == (0, 0, None, "t")


def test_order_item_totals(cat):
    got = by_key(orders.order_item_totals(cat))
    assert tuple(got["o1"])[1:] == (6, 2, 60.0, 6.0)
    assert tuple(got["o2"])[1:] == (1, 1, 16.0, 2.0)
    assert tuple(got["o3"])[1:] == (1, 1, 5.0, 1.0)
    assert tuple(got["o4"])[1:] == (3, 1, 57.0, 6.0)
    corrected = {r.order_id: r.number_of_items
                 for r in orders.order_item_count(cat, corrected=True).collect()}
    assert corrected == {"o1": 3, "o2": 1, "o3": 1, "o4": 2}


def test_all_null_prices_sum_to_zero(spark, cat):
    items = spark.createDataFrame(
        [("o9", 1, "p1", "s1", dt.datetime(2018, 1, 1), None, 1.5)], cat["order_items"].schema)
    row = orders.order_revenue_freight(cat.with_tables(order_items=items)).first()
    assert (row.revenue, row.freight_value) == (0.0, 1.5)


def test_order_distance(cat):
    got = {r.order_id: approx(r.distance_km) for r in orders.order_distance(cat).collect()}
    assert got == {"o1": 37.0650, "o2": 111.1951, "o3": 111.1951}


def test_order_training(cat):
    assert set(by_key(orders.order_training(cat))) == {"o1", "o2"}
    assert set(by_key(orders.order_training(cat, with_distance=True))) == {"o1", "o2"}
    assert set(by_key(orders.order_training(cat, is_delivered=False))) == {"o1", "o2", "o4"}


def test_seller_timedeltas(cat):
    got = {r.seller_id: tuple(approx(v) for v in tuple(r)[1:])
           for r in sellers.seller_timedeltas(cat).collect()}
    assert got == {"s1": (7.0, 9.3333, -2.3333, 1.3333, 5.6667),
                   "s2": (4.5, 9.5, -4.5, 1.0, 3.5)}


def test_seller_active_dates_round_half_even(cat):
    got = by_key(sellers.seller_active_dates(cat), "seller_id")
    assert (got["s1"].first_order, got["s1"].last_order, got["s1"].months_active) == (
        dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 15), 2.0)
    assert (got["s2"].first_order, got["s2"].last_order, got["s2"].months_active) == (
        dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 16), 2.0)


def test_seller_quantities(cat):
    got = {r.seller_id: tuple(approx(v) for v in tuple(r)[1:])
           for r in sellers.seller_quantities(cat).collect()}
    assert got == {"s1": (2, 4, 36.0, 2.0, 18.0), "s2": (3, 7, 102.0, 2.3333, 34.0)}


def test_seller_review_score(cat):
    got = {r.seller_id: tuple(approx(v) for v in tuple(r)[1:])
           for r in sellers.seller_review_score(cat).collect()}
    assert got == {"s1": (3, 2, 2.6, 5, 0.6, 0.4), "s2": (1, 1, 3.0, 5, 0.2, 0.2)}


def test_seller_training(cat):
    got = by_key(sellers.seller_training(cat), "seller_id")
    assert set(got) == {"s1", "s2"}
    assert len(sellers.seller_training(cat).columns) == 22
    assert got["s1"].seller_city == "city a" and approx(got["s1"].delay_vs_expected) == -2.3333


def test_review_length(cat):
    got = {r.review_id: (r.length_review, r.review_score)
           for r in reviews.review_length(cat).collect()}
    assert got == {"r1": (5, 5), "r2": (4, 1), "r3": (0, 1), "r4": (0, 3), "r5": (7, 4)}


def test_review_categories_and_training(cat):
    got = sorted((tuple(r) for r in reviews.review_categories(cat).collect()), key=str)
    want = [("r1", "o1", "home"), ("r2", "o1", "home"), ("r3", "o2", "home"),
            ("r4", "o4", "home"), ("r4", "o4", None), (None, "o3", None)]
    assert got == sorted(want, key=str)
    training = {(r.review_id, r.order_id, r.product_category_name): (r.length_review, r.review_score)
                for r in reviews.review_training(cat).collect()}
    assert len(training) == 6
    assert training[(None, "o3", None)] == (None, None)
    assert training[("r1", "o1", "home")] == (5, 5)
