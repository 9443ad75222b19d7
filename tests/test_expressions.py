"""Column expressions and the what-if on hand-checked inputs."""

import datetime as dt
import math


from marketlens.functions import (EARTH_RADIUS_KM, days_between, floor_at_zero,
                                  haversine_km, months_active, review_text)
from marketlens.operators import sellers, what_if
from tests.edge_fixture import edge_catalog


def test_haversine_same_point_and_antipodes(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0),
                                (90.0, 0.0, -90.0, 0.0), (0.0, -1.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], math.pi * EARTH_RADIUS_KM, rel_tol=1e-12)
    assert math.isclose(got[2], math.pi * EARTH_RADIUS_KM, rel_tol=1e-12)
    assert math.isclose(got[3], 222.3902, abs_tol=1e-4)


def test_days_floor_and_months(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 16)),
         (dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 15)),
         (dt.datetime(2018, 1, 1, 12), dt.datetime(2018, 1, 1)),
         (dt.datetime(2018, 1, 1), None)],
        "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(days_between("b", "a").alias("d"),
                     floor_at_zero(days_between("b", "a")).alias("f"),
                     months_active("b", "a").alias("m")).collect()
    assert [tuple(r) for r in rows] == [(15.0, 15.0, 2.0), (45.0, 45.0, 2.0),
                                        (-0.5, 0.0, 1.0), (None, None, None)]


def test_review_text(spark):
    # Made-up review texts.
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None), ("", "")],
                               "t string, m string")
    assert [r[0] for r in df.select(review_text("t", "m")).collect()] == [
        "ab", "b", "a", "no review", ""]


def test_what_if_keeping_none_and_all(spark):
    training = sellers.seller_training(edge_catalog(spark))
    got = {r.cutoff: tuple(r)[1:] for r in
           what_if.profit_what_if(training, cutoffs=(0.0, 0.2, 0.6, 1.0)).collect()}
    # s1: share 0.6, revenue 36; s2: share 0.2, revenue 102.
    assert got == {0.0: (0, 0.0, -138.0), 0.2: (1, 102.0, -36.0),
                   0.6: (2, 138.0, 0.0), 1.0: (2, 138.0, 0.0)}


def test_what_if_null_share_always_kept(spark):
    entities = spark.createDataFrame([(None, 5.0), (0.5, None), (0.9, 10.0)],
                                     "share_of_one_stars double, revenue double")
    got = {r.cutoff: tuple(r)[1:] for r in
           what_if.profit_what_if(entities, cutoffs=(0.0, 0.5)).collect()}
    assert got == {0.0: (1, 5.0, -10.0), 0.5: (2, 5.0, -10.0)}


def test_sizing_conf_bounds():
    from marketlens.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = sizing_conf(100 * 1024 ** 4, total_cores=8000)
    assert huge["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert int(sizing_conf(1024 ** 4, total_cores=100)["spark.sql.shuffle.partitions"]) == 4096
