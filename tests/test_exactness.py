"""Figures that must hold for any price, file layout, partitioning and order of arrival."""

import datetime as dt
import math
import tempfile

import pytest

from marketlens.operators import orders, payments, reports, sellers
from marketlens.sources.csv_scan import read_csv_table
from marketlens.sources.row_index import with_row_index
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.streaming.incremental import OrderFeatureTable
from marketlens.testing.compare import compare_frames
from tests.edge_fixture import edge_catalog


def test_prices_below_a_cent_count(spark):
    catalog = edge_catalog(spark)
    lines = spark.createDataFrame([("o1", n, "p1", "s1", dt.datetime(2018, 1, 3), 0.004, 0.0) for n in range(1, 101)],
                                  TABLE_SCHEMAS["order_items"])
    catalog = catalog.with_tables(order_items=lines)
    revenue = lambda df: [row.revenue for row in df.collect() if row.revenue]
    assert revenue(orders.order_revenue_freight(catalog)) == [0.4]
    assert revenue(sellers.seller_training(catalog)) == [0.4]
    assert revenue(reports.monthly_kpis(catalog)) == [0.4]


def test_unpriced_orders_are_unknown(spark):
    catalog = edge_catalog(spark)
    lines = spark.createDataFrame([("o1", 1, "p1", "s1", None, None, 1.0), ("o2", 1, "p1", "s1", None, 2.0, None)],
                                  TABLE_SCHEMAS["order_items"])
    paid = spark.createDataFrame([("o1", 1, "voucher", 1, 9.0), ("o2", 1, "voucher", 1, 2.0)], TABLE_SCHEMAS["order_payments"])
    found = payments.order_payment_reconciliation(catalog.with_tables(order_items=lines, order_payments=paid)).collect()
    assert {row.order_id: (row.due, row.gap, row.is_mismatch) for row in found} == {"o1": (None, None, None), "o2": (2.0, 0.0, False)}


def test_review_scores_read_no_text(spark, sf001):
    from marketlens.plans import jobs
    for job in (jobs.monthly_kpis, jobs.product_review_features, jobs.review_score_distribution, jobs.category_summary_corrected):
        assert "review_comment" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_csv_columns_are_found_by_name(spark, tmp_path):
    folder = tmp_path / "sellers.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\na,1.0,lima,SP\n")
    (folder / "part-1.csv").write_text("seller_state,seller_id,seller_city,seller_zip_code_prefix\nRJ,b,rio,2\n")
    rows = read_csv_table(spark, str(folder), "sellers").collect()
    assert {(r.seller_id, r.seller_zip_code_prefix, r.seller_city, r.seller_state) for r in rows} == {("a", 1, "lima", "SP"), ("b", 2, "rio", "RJ")}
    (folder / "part-2.csv").write_text("seller_id,seller_zip_code_prefix\nc,1.5\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_table(spark, str(folder), "sellers").collect()


def test_row_index_of_a_filtered_table_has_no_gaps(spark, tmp_path):
    spark.range(1000).repartition(4).write.parquet(str(tmp_path / "t"))
    kept = spark.read.parquet(str(tmp_path / "t")).where("id % 3 = 0")
    assert sorted(row.row_index for row in with_row_index(kept).collect()) == list(range(334))


def test_batches_count_in_the_order_they_arrive(spark):
    catalog = edge_catalog(spark)
    table = OrderFeatureTable(spark, tempfile.mkdtemp(prefix="incremental-"))
    lines = catalog["order_items"]
    first = lines.where("order_item_id = 1")
    assert table.apply(5, catalog["shop_orders"], first, catalog["order_reviews"])
    assert table.apply(3, catalog["shop_orders"].limit(0), lines.where("order_item_id > 1"), catalog["order_reviews"].limit(0))
    assert not table.apply(5, catalog["shop_orders"], first, catalog["order_reviews"])
    assert compare_frames(table.current().toPandas(), orders.order_training(catalog).toPandas()) == []


@pytest.mark.parametrize("size", [1, 2, 3, 5, 120_000])
def test_quartiles_at_any_size(spark, size):
    import numpy as np
    from marketlens.operators import stats
    values = spark.range(size).selectExpr("cast(pmod(xxhash64(id), 1000003) as double) / 7 as v")
    data = values.toPandas().v.to_numpy()
    for row in stats.exact_quantiles(values, ["v"], accuracy=500).collect():
        assert math.isclose(row.value, np.percentile(data, row.q * 100), rel_tol=1e-12)


def test_headers_of_many_part_files_are_read_in_tasks(spark, tmp_path):
    folder = tmp_path / "sellers.csv"
    folder.mkdir()
    columns = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    for n in range(60):
        order = columns if n % 2 else columns[::-1]
        row = {"seller_id": f"s{n}", "seller_zip_code_prefix": str(n), "seller_city": "lima", "seller_state": "SP"}
        lines = [",".join(order)] + [",".join(row[name] for name in order)] * (1 + 20_000 * (n == 7))
        (folder / f"part {n}.csv").write_text("\n".join(lines) + "\n")
    (folder / "empty.csv").write_text("")
    rows = read_csv_table(spark, str(folder), "sellers").distinct().collect()
    assert {(row.seller_id, row.seller_zip_code_prefix, row.seller_state) for row in rows} == {(f"s{n}", n, "SP") for n in range(60)}


def test_row_index_over_many_files(spark, tmp_path):
    spark.range(0, 3000, 1, 150).write.parquet(str(tmp_path / "many"))
    indexed = with_row_index(spark.read.parquet(str(tmp_path / "many"))).collect()
    assert sorted(row.row_index for row in indexed) == list(range(3000))
