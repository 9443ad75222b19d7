"""Properties every run must keep: grains, totals, ranges, and results that
do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import orders, reviews, sellers
from marketlens.sources.catalog import load_catalog
from marketlens.testing.compare import compare_frames


@pytest.fixture(scope="module")
def cat(spark, sf001):
    return load_catalog(spark, sf001)


@pytest.mark.parametrize("build,key", [
    (lambda c: orders.order_training(c), "order_id"),
    (lambda c: orders.order_training(c, with_distance=True), "order_id"),
    (lambda c: orders.order_reviews(c), "order_id"),
    (lambda c: sellers.seller_training(c), "seller_id"),
])
def test_one_row_per_key(cat, build, key):
    df = build(cat)
    assert df.count() == df.select(key).distinct().count()
    assert df.where(F.col(key).isNull()).count() == 0


def test_training_table_has_no_nulls(cat):
    table = orders.order_training(cat)
    assert table.dropna().count() == table.count() > 0


def test_revenue_totals_agree(cat):
    prices = cat["order_items"].agg(F.sum("price")).first()[0]
    by_order = orders.order_revenue_freight(cat).agg(F.sum("revenue")).first()[0]
    by_seller = sellers.seller_training(cat).agg(F.sum("revenue")).first()[0]
    assert by_order == pytest.approx(prices, rel=1e-12)
    assert by_seller == pytest.approx(prices, rel=1e-12)


@pytest.mark.parametrize("build", [
    lambda c: orders.order_training(c),
    lambda c: sellers.seller_training(c),
    lambda c: reviews.review_training(c),
])
def test_same_result_after_repartition(cat, build):
    shuffled = cat.with_tables(**{name: cat[name].repartition(5, F.rand(11))
                                  for name in ("order_items", "order_reviews", "shop_orders")})
    assert compare_frames(build(shuffled).toPandas(), build(cat).toPandas(),
                          rel=1e-9, abs_tol=1e-9) == []


def test_results_of_different_sources_do_not_share_a_folder(spark, sf001, sf0001):
    from marketlens.plans import jobs

    assert jobs.output_dir(spark, sf001) != jobs.output_dir(spark, sf0001)
    assert jobs.output_dir(spark, sf001) == jobs.output_dir(spark, sf001 + "/")
    small = jobs.order_training(spark, sf0001)
    large = jobs.order_training(spark, sf001)
    assert small.count() < large.count()
    assert small.inputFiles()[0].startswith("file:" + jobs.output_dir(spark, sf0001)) or \
        jobs.output_dir(spark, sf0001) in small.inputFiles()[0]


def test_a_new_run_leaves_earlier_results_readable(spark, sf0001):
    from marketlens.plans import jobs

    first = jobs.order_training(spark, sf0001)
    second = jobs.order_training(spark, sf0001)
    assert first.count() == second.count() > 0
    latest = jobs.latest_table(spark, sf0001, "order_features")
    assert sorted(latest.inputFiles()) == sorted(second.inputFiles())
