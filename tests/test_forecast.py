"""Late deliveries are told from what is known at the purchase, and better than
by a constant share."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast
from marketlens.plans import jobs
from marketlens.sources.catalog import load_catalog
from tests.edge_fixture import edge_catalog


def _forecast(catalog):
    features = forecast.purchase_features(catalog)
    return {row.order_id: row.late_probability
            for row in forecast.late_delivery_forecast(features, jobs.FORECAST_FROM).collect()}


def test_forecast_beats_the_constant_share(spark, sf001):
    told = jobs.late_delivery_forecast(spark, sf001).toPandas()
    quality = jobs.latest_table(spark, sf001, "late_delivery_forecast_quality").first()
    assert told.order_id.is_unique and told.late_probability.between(0, 1).all()
    known = told[told.late.notna()]
    error = ((known.late_probability - known.late.astype(float)) ** 2).mean()
    assert (quality.orders, quality.squared_error) == (len(known), pytest.approx(error))
    features = forecast.purchase_features(load_catalog(spark, sf001)).toPandas()
    share = features[(features.delivered < jobs.FORECAST_FROM) & features.late.notna()].late.astype(float).mean()
    assert quality.constant_squared_error == pytest.approx(((share - known.late.astype(float)) ** 2).mean())
    assert error < 0.85 * quality.constant_squared_error


def test_what_happens_later_changes_no_forecast(spark, sf0001):
    catalog = load_catalog(spark, sf0001)
    orders = catalog["shop_orders"]
    recent = orders.where(F.col("order_purchase_timestamp") >= F.lit(jobs.FORECAST_FROM).cast("timestamp_ntz"))
    asked = recent.orderBy("order_purchase_timestamp").collect()[recent.count() // 2]
    # Made up for the test: from this purchase on, nothing is approved, sent or delivered.
    stamps = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    halted = orders.withColumn("order_status", F.lit("canceled")).withColumns({
        name: F.when(F.col(name) < F.lit(asked.order_purchase_timestamp), F.col(name)) for name in stamps})
    before, after = _forecast(catalog), _forecast(catalog.with_tables(shop_orders=halted))
    assert before.keys() == after.keys() == {row.order_id for row in recent.collect()}
    assert after[asked.order_id] == pytest.approx(before[asked.order_id], abs=1e-9)


def test_earlier_lateness_counts_deliveries_of_earlier_days(spark):
    day = lambda n, hour=0: dt.datetime(2023, 1, n, hour)
    rows = [("a", day(1), day(3), day(5)), ("a", day(2), day(6), day(5)), ("a", day(6, 12), None, day(9)),
            ("a", day(7), day(9), None), ("b", day(7), day(8), day(7)), (None, day(7), day(8), day(7))]
    orders = spark.createDataFrame(rows, "shop string, order_purchase_timestamp timestamp_ntz, "
                                         "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    got = {(row.shop, row.day.day): (row.late, row.known) for row in forecast.earlier_lateness(orders, "shop").collect()}
    assert got == {("a", 1): (0, 0), ("a", 2): (0, 0), ("a", 6): (0, 1 / 21), ("a", 7): (1 / 22, 2 / 22), ("b", 7): (0, 0)}


def test_forecast_without_anything_to_learn_from(spark):
    features = forecast.purchase_features(edge_catalog(spark))
    assert features.count() == edge_catalog(spark)["shop_orders"].count()
    told = forecast.late_delivery_forecast(features, "2000-01-01 00:00:00").collect()
    assert told and {row.late_probability for row in told} == {0.5}
