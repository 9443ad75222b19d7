"""Fits, quantiles and correlations against brute-force numpy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import approx, orders, stats
from marketlens.plans import jobs
from marketlens.sources.catalog import load_catalog
from tests.student_t import student_t_two_sided


@pytest.fixture(scope="module")
def training(spark, sf001):
    return orders.order_training(load_catalog(spark, sf001)).toPandas()


def _ols_brute(y, X):
    X = np.column_stack([np.ones(len(y)), X])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = len(y) - X.shape[1]
    s2 = resid @ resid / dof
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    t = beta / se
    p = [student_t_two_sided(v, dof) for v in t]
    return beta, se, t, np.array(p)


def test_ols_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(10)], "x double, y double")
    got = {r.term: r for r in stats.ols_regression(df, "y", ["x"]).collect()}
    assert math.isclose(got["intercept"].coefficient, 1.0, abs_tol=1e-9)
    assert math.isclose(got["x"].coefficient, 2.0, abs_tol=1e-9)
    assert got["x"].std_error < 1e-6


def test_feature_regression_matches_numpy(spark, sf001, training):
    got = {r.term: r for r in jobs.feature_regression(spark, sf001).collect()}
    beta, se, t, p = _ols_brute(training.review_score.to_numpy(float),
                                training[["wait_time"]].to_numpy(float))
    for i, term in enumerate(["intercept", "wait_time"]):
        assert math.isclose(got[term].coefficient, beta[i], rel_tol=1e-8)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-6)
        assert math.isclose(got[term].t_value, t[i], rel_tol=1e-6)
        assert (got[term].p_value < 1e-12 and p[i] < 1e-12) or math.isclose(
            got[term].p_value, p[i], rel_tol=1e-4, abs_tol=1e-12)


def test_student_t_tail():
    # t = 2.228 with 10 degrees of freedom is the two-sided 5% point.
    assert math.isclose(student_t_two_sided(2.228138852, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(student_t_two_sided(0.0, 7), 1.0, rel_tol=1e-12)


def _logit_brute(y, X, iterations=50):
    X = np.column_stack([np.ones(len(y)), X])
    beta = np.zeros(X.shape[1])
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        info = X.T @ (X * w[:, None])
        beta = beta + np.linalg.solve(info, X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ beta))
    info = X.T @ (X * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


@pytest.mark.parametrize("job,label", [(jobs.one_star_logit, "dim_is_one_star"),
                                       (jobs.five_star_logit, "dim_is_five_star")])
def test_logits_match_newton(spark, sf001, training, job, label):
    got = {r.term: r for r in job(spark, sf001).collect()}
    beta, se = _logit_brute(training[label].to_numpy(float),
                            training[["wait_time", "delay_vs_expected"]].to_numpy(float))
    for i, term in enumerate(["intercept", "wait_time", "delay_vs_expected"]):
        assert math.isclose(got[term].coefficient, beta[i], rel_tol=1e-5, abs_tol=1e-7)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-4)


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_with_ties_and_brackets(spark, accuracy):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.zeros(500), np.ones(400),
                             rng.integers(0, 5, 2000)])
    flags = (rng.random(len(values)) < 0.3).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(values, flags)],
                               "v double, f double")
    got = {(r.column_name, r.q): r.value
           for r in stats.exact_quantiles(df, ["v", "f"], (0.1, 0.25, 0.5, 0.75, 0.9),
                                          accuracy=accuracy).collect()}
    for name, data in (("v", values), ("f", flags)):
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            assert math.isclose(got[(name, q)], float(np.percentile(data, q * 100)),
                                rel_tol=1e-12, abs_tol=1e-12)


def test_summary_statistics_match_numpy(spark, sf001, training):
    got = {r.column_name: r for r in jobs.feature_summary_statistics(spark, sf001).collect()}
    for column in jobs.NUMERIC_TRAINING_COLUMNS:
        data = training[column].to_numpy(float)
        row = got[column]
        assert row.n == len(data)
        assert math.isclose(row.mean, data.mean(), rel_tol=1e-9)
        assert math.isclose(row.stddev, data.std(ddof=1), rel_tol=1e-9)
        for q, name in ((25, "p25"), (50, "p50"), (75, "p75")):
            assert math.isclose(getattr(row, name), np.percentile(data, q), rel_tol=1e-12,
                                abs_tol=1e-12)


def test_correlations_zero_variance_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation
           for r in stats.pairwise_correlations(df, ["c", "b", "a"]).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got[("a", "c")] is None and got[("b", "c")] is None
    assert math.isclose(got[("a", "b")], np.corrcoef([1, 2, 3], [2, 4.5, 5])[0, 1])


def _rank_ok(value, data, q, n):
    data = np.sort(np.asarray(data))
    target = math.ceil(q * n)
    positions = np.nonzero(data == value)[0] + 1
    return len(positions) > 0 and min(abs(positions - target)) <= 0.01 * n


def test_wait_time_percentiles_within_rank_tolerance(spark, sf001):
    cat = load_catalog(spark, sf001)
    got = approx.wait_time_percentiles_approx(cat).toPandas()
    exact = (orders.order_timedeltas(cat).where(F.col("wait_time").isNotNull())
             .join(cat["shop_orders"].select("order_id", "customer_id"), "order_id")
             .join(cat["customers"].select("customer_id", "customer_state"), "customer_id")
             .toPandas())
    for row in got.itertuples():
        data = exact[exact.customer_state == row.customer_state].wait_time.to_numpy()
        assert row.n == len(data)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert _rank_ok(value, data, q, len(data))


def test_category_median_within_rank_tolerance(spark, sf001):
    cat = load_catalog(spark, sf001)
    got = approx.category_median_price_approx(cat).toPandas()
    lines = (cat["order_items"].where(F.col("price").isNotNull())
             .join(cat["products"], "product_id")
             .join(cat["product_category_name_translation"], "product_category_name")
             .select("product_category_name_english", "price").toPandas())
    for row in got.itertuples():
        data = lines[lines.product_category_name_english == row.category].price.to_numpy()
        assert row.lines == len(data)
        assert _rank_ok(row.median_price, data, 0.5, len(data))


def test_distinct_buyers_within_tolerance(spark, sf001):
    cat = load_catalog(spark, sf001)
    got = {r.seller_id: r.buyers_estimate
           for r in approx.distinct_buyers_per_seller_approx(cat).collect()}
    exact = {r.seller_id: r.n for r in
             cat["order_items"].join(cat["shop_orders"], "order_id")
             .join(cat["customers"], "customer_id").groupBy("seller_id")
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for seller, n in exact.items():
        assert abs(got[seller] - n) <= (1 if n < 20 else 0.05 * n)


def test_few_buyers_are_counted_exactly(spark):
    rows = spark.range(10_000).selectExpr("string(id) order_id", "string(id) customer_id", "if(id < 20, '', string(id)) customer_unique_id",
                                          "string(id % 20) seller_id")
    got = approx.distinct_buyers_per_seller_approx({"shop_orders": rows, "customers": rows, "order_items": rows}).collect()
    assert [row.buyers_estimate for row in got] == [500] * 20


def test_multi_regression_matches_numpy(spark, sf001):
    terms = ["wait_time", "delay_vs_expected", "number_of_sellers", "distance_km"]
    table = orders.order_training(load_catalog(spark, sf001), with_distance=True).toPandas()
    got = {r.term: r for r in jobs.feature_regression_multi(spark, sf001).collect()}
    beta, se, t, p = _ols_brute(table.review_score.to_numpy(float), table[terms].to_numpy(float))
    for i, term in enumerate(["intercept"] + terms):
        assert math.isclose(got[term].coefficient, beta[i], rel_tol=1e-7, abs_tol=1e-10)
        assert math.isclose(got[term].std_error, se[i], rel_tol=1e-6)
        assert (got[term].p_value < 1e-12 and p[i] < 1e-12) or math.isclose(
            got[term].p_value, p[i], rel_tol=1e-4, abs_tol=1e-12)
