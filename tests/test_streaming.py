"""Streams and incremental batches end where the batch jobs end, whatever
the split into batches, and survive stops and replays."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.operators import orders, sellers
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.streaming.incremental import OrderFeatureTable
from marketlens.streaming.reviews import (compact_daily_reviews, daily_reviews_table, first_reviews_table,
                                          run_daily_review_stream, run_first_review_stream)
from marketlens.streaming.sales import run_seller_sales_stream, seller_sales_table
from marketlens.testing.compare import compare_frames
from tests.edge_fixture import edge_catalog


def _review(review_id, order_id, score, message, created_day, ordinal):
    return (review_id, order_id, score, None, message, dt.datetime(2018, 1, created_day),
            dt.datetime(2018, 3, 1), ordinal)


def _land(spark, rows, table, landing):
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(landing)


def test_first_review_stream_smaller_ordinal_arriving_late(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, output = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    _land(spark, [_review("b", "o1", 2, "second", 1, 20), _review("c", "o2", 5, None, 1, 30)],
          "order_reviews", landing)
    run_first_review_stream(spark, landing, checkpoint, output)
    # A stop and a restart: the smaller ordinal of o1 and an exact copy arrive.
    _land(spark, [_review("a", "o1", None, "first", 2, 10), _review("c", "o2", 5, None, 1, 30)],
          "order_reviews", landing)
    run_first_review_stream(spark, landing, checkpoint, output)
    # Running again with nothing new changes nothing.
    run_first_review_stream(spark, landing, checkpoint, output)
    got = {r.order_id: tuple(r)[1:] for r in first_reviews_table(spark, output).collect()}
    assert got == {"o1": (0, 0, None, "first"), "o2": (1, 0, 5, "no review")}


def test_daily_review_stream_counts_copies_once_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, output = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    _land(spark, [_review("a", "o1", 1, None, 1, 1), _review("b", "o2", 5, None, 2, 2)],
          "order_reviews", landing)
    run_daily_review_stream(spark, landing, checkpoint, output)
    _land(spark, [_review("a", "o1", 1, None, 1, 1), _review("c", "o3", None, None, 1, 3)],
          "order_reviews", landing)
    compact_daily_reviews(spark, output)
    run_daily_review_stream(spark, landing, checkpoint, output)
    for _ in range(2):
        got = {r.review_day: tuple(r)[1:] for r in daily_reviews_table(spark, output).collect()}
        assert got == {dt.date(2018, 1, 1): (2, 1.0, 1, 0), dt.date(2018, 1, 2): (1, 5.0, 0, 1)}
        compact_daily_reviews(spark, output)


def test_seller_sales_stream_equals_batch(spark):
    catalog = edge_catalog(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, output = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    items = catalog["order_items"].collect()
    # Lines of one order split over two waves, and a re-sent copy.
    _land(spark, items[:2], "order_items", landing)
    run_seller_sales_stream(spark, landing, checkpoint, output, files_per_batch=1)
    _land(spark, items[2:] + items[:1], "order_items", landing)
    run_seller_sales_stream(spark, landing, checkpoint, output, files_per_batch=1)
    resent = catalog.with_tables(order_items=catalog["order_items"].unionByName(
        spark.createDataFrame(items[:1], TABLE_SCHEMAS["order_items"])))
    want = sellers.seller_quantities(resent).toPandas()
    assert compare_frames(seller_sales_table(spark, output).toPandas(), want) == []


def _split(df, column, cut):
    return [df.where(F.col(column) <= F.lit(cut)), df.where(~(F.col(column) <= F.lit(cut))
                                                            | F.col(column).isNull())]


def test_incremental_order_features_equal_batch_whatever_the_split(spark):
    catalog = edge_catalog(spark)
    want = orders.order_training(catalog).toPandas()
    for cut_day in (2, 20):
        cut = dt.datetime(2018, 1, cut_day)
        table = OrderFeatureTable(spark, tempfile.mkdtemp(prefix="incremental-"))
        parts = {name: _split(catalog[name], column, cut) for name, column in (
            ("shop_orders", "order_purchase_timestamp"), ("order_items", "shipping_limit_date"),
            ("order_reviews", "review_creation_date"))}
        for batch_id in (0, 1):
            assert table.apply(batch_id, parts["shop_orders"][batch_id],
                               parts["order_items"][batch_id], parts["order_reviews"][batch_id])
        assert not table.apply(1, parts["shop_orders"][1], parts["order_items"][1],
                               parts["order_reviews"][1])
        assert compare_frames(table.current().toPandas(), want) == []


def test_incremental_removes_orders_that_stop_qualifying(spark):
    catalog = edge_catalog(spark)
    table = OrderFeatureTable(spark, tempfile.mkdtemp(prefix="incremental-"))
    table.apply(0, catalog["shop_orders"], catalog["order_items"], catalog["order_reviews"])
    assert {r.order_id for r in table.current().collect()} == {"o1", "o2"}
    # A review with a smaller ordinal and no score becomes o2's first review.
    late = spark.createDataFrame([_review("r0", "o2", None, "late", 3, -1)],
                                 TABLE_SCHEMAS["order_reviews"])
    empty_orders = catalog["shop_orders"].limit(0)
    empty_items = catalog["order_items"].limit(0)
    table.apply(1, empty_orders, empty_items, late)
    assert {r.order_id for r in table.current().collect()} == {"o1"}


def test_incremental_batch_stopped_before_commit_is_redone(spark):
    from marketlens.streaming.batch_log import write_batch
    from marketlens.streaming.incremental import condensed

    catalog = edge_catalog(spark)
    want = orders.order_training(catalog).toPandas()
    table = OrderFeatureTable(spark, tempfile.mkdtemp(prefix="incremental-"))
    # A run that stopped after writing some received rows of batch 0 (a
    # partial line table) and before its commit.
    partial = condensed("order_items", catalog["order_items"].limit(2))
    write_batch(partial, f"{table.root}/received/order_items", 0)
    assert table.committed() == [] and table.current().count() == 0
    assert table.apply(0, catalog["shop_orders"], catalog["order_items"],
                       catalog["order_reviews"])
    assert compare_frames(table.current().toPandas(), want) == []


def test_incremental_readers_see_committed_batches_only(spark):
    from marketlens.streaming.batch_log import write_batch
    from marketlens.streaming.incremental import condensed

    catalog = edge_catalog(spark)
    table = OrderFeatureTable(spark, tempfile.mkdtemp(prefix="incremental-"))
    items = catalog["order_items"]
    table.apply(7, catalog["shop_orders"], items.where("order_item_id = 1"), catalog["order_reviews"])
    before = table.current().toPandas()
    # A batch that stopped before its commit, with every line once more.
    write_batch(condensed("order_items", items), f"{table.root}/received/order_items", 1)
    assert compare_frames(table.current().toPandas(), before) == []
    table.compact()
    assert compare_frames(table.current().toPandas(), before) == []
    table.apply(8, catalog["shop_orders"].limit(0), items.where("order_item_id > 1"), catalog["order_reviews"].limit(0))
    want = orders.order_training(catalog).toPandas()
    for _ in range(2):
        assert compare_frames(table.current().toPandas(), want) == []
        table.compact()
    folder = f"{table.root}/received/order_items"
    assert len([name for name in os.listdir(folder) if name.startswith("latest-")]) == 2


def test_stream_keeps_running_on_a_processing_time_trigger(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, output = f"{root}/in", f"{root}/ckpt", f"{root}/out"
    _land(spark, [_review("a", "o1", 4, "x", 1, 1)], "order_reviews", landing)
    query = run_first_review_stream(spark, landing, checkpoint, output, available_now=False,
                                    processing_time="1 second")
    try:
        query.processAllAvailable()
        _land(spark, [_review("b", "o2", 1, None, 1, 2)], "order_reviews", landing)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.order_id: r.review_score for r in first_reviews_table(spark, output).collect()}
    assert got == {"o1": 4, "o2": 1}


def test_compacted_log_reads_the_same(spark):
    from marketlens.streaming.batch_log import compact, read_latest, write_batch

    path = tempfile.mkdtemp(prefix="batch-log-")

    def add(batch, *rows):
        write_batch(spark.createDataFrame(rows, "key string, value long, deleted boolean"), path, batch)

    def current():
        return {tuple(row) for row in read_latest(spark, path, ["key"]).collect()}

    add(0, ("a", 1, False), ("b", 1, False), ("c", 1, False))
    add(1, ("a", 2, False), ("b", None, True))
    compact(spark, path, ["key"])
    compact(spark, path, ["key"])
    snapshots = [name for name in os.listdir(path) if name.startswith("latest-")]
    assert len(snapshots) == 1 and spark.read.parquet(f"{path}/{snapshots[0]}").count() == 2
    assert current() == {("a", 2), ("c", 1)}
    os.mkdir(f"{path}/latest-2-stopped")
    add(2, ("b", 3, False), ("c", None, True))
    assert current() == {("a", 2), ("b", 3)}
    compact(spark, path, ["key"])
    assert current() == {("a", 2), ("b", 3)}
