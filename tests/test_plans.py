"""Plans stay on the JVM and read only what they need."""

import contextlib
import io
import re

import pytest

from marketlens.operators import customers, reviews, sellers
from marketlens.plans import jobs
from marketlens.sources.catalog import load_catalog

BATCH_JOBS = [
    "order_timedeltas", "order_first_review", "order_item_count", "order_distance",
    "seller_review_score", "seller_active_dates", "product_review_features",
    "review_categories", "monthly_kpis", "top_sellers_by_revenue",
    "wait_time_percentiles_approx", "distinct_buyers_per_seller_approx",
]


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_status_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.order_timedeltas(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    assert "order_approved_at" not in plan
    assert "customer_id" not in plan


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.order_item_count(spark, sf0001))
    assert "ReadSchema: struct<order_id:string,order_item_id:int>" in plan


@pytest.mark.parametrize("build, most", [(sellers.seller_training, 7), (customers.customer_training, 11), (reviews.review_training, 16)])
def test_rows_are_dealt_by_the_key_of_the_next_join(spark, sf0001, build, most):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(build(load_catalog(spark, sf0001)))
    finally:
        spark.conf.unset(threshold)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) <= most
