"""CSV export and scan, row index, catalog ingest and raw-table validation on
small tables built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens.sources.csv_export import export_csv_catalog, export_table
from marketlens.sources.csv_scan import load_csv_folder_to_lake, scan_csv_catalog
from marketlens.sources.ingest import ingest_catalog, split_column
from marketlens.sources.row_index import with_row_index
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.sources.validation import validate_catalog
from tests.edge_fixture import edge_catalog

# Review texts below are made up for the test: quotes, commas, line breaks,
# padding, accents (composed and decomposed), emoji and literal null tokens.
TRICKY = [
    ("r1", "o1", 5, "Bom", 'a,"b"\nc', 0),
    ("r2", "o1", 1, "  padded  ", "line\r\nbreak", 1),
    ("r3", "o2", None, None, "ótimo e ótimo 😀", 2),
    ("r4", "o2", 3, "", "NA", 3),
    ("r5", "o3", 2, "None", "plain", 4),
]


def _reviews(spark):
    rows = [(r, o, s, t, m, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2, 3, 4, 5), k)
            for r, o, s, t, m, k in TRICKY]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["order_reviews"])


def test_row_index_is_gap_free_in_stored_order(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    got = with_row_index(df, "i").orderBy("i").collect()
    assert [r.i for r in got] == list(range(1000))
    assert [r.v for r in got] == list(range(1000))


def test_row_index_over_parquet_files(spark):
    folder = tempfile.mkdtemp(prefix="rowindex-")
    spark.range(0, 500, numPartitions=5).write.parquet(f"{folder}/t")
    df = spark.read.parquet(f"{folder}/t")
    got = with_row_index(df, "i").collect()
    assert sorted(r.i for r in got) == list(range(500))
    assert len({r.id for r in got}) == 500


def test_csv_round_trip_keeps_text_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    reviews = _reviews(spark)
    export_table(reviews, f"{folder}/order_reviews.csv", with_index=False)
    back = scan_csv_catalog(spark, folder)["order_reviews"]
    got = {r.review_id: r for r in back.collect()}
    assert got["r1"].review_comment_message == 'a,"b"\nc'
    assert got["r2"].review_comment_title == "  padded  "
    assert got["r2"].review_comment_message == "line\r\nbreak"
    assert got["r3"].review_comment_message == "ótimo e ótimo 😀"
    assert got["r3"].review_score is None
    # '', 'NA' and 'None' are read as missing, as the export format defines.
    assert got["r4"].review_comment_title is None
    assert got["r4"].review_comment_message is None
    assert got["r5"].review_comment_title is None
    assert got["r1"].review_answer_timestamp == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert back.schema["row_ordinal"].dataType.typeName() == "long"


def test_export_index_and_scan_rules(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    catalog = edge_catalog(spark)
    summary = {r.table_name: r.rows_written
               for r in export_csv_catalog(spark, catalog, folder).collect()}
    assert summary["order_items"] == 7 and len(summary) == 9
    # Not loaded: a non-CSV file, a wrong-case suffix, a CSV in a subfolder.
    with open(f"{folder}/notes.txt", "w") as handle:
        handle.write("not a table\n")
    os.makedirs(f"{folder}/nested/inner.csv")
    with open(f"{folder}/nested/inner.csv/part.csv", "w") as handle:
        handle.write("a,b\n1,2\n")
    with open(f"{folder}/upper.CSV", "w") as handle:
        handle.write("a,b\n1,2\n")
    with open(f"{folder}/extra.csv", "w") as handle:
        handle.write(",x,unknown_column\n0,1,NA\n1,2,keep\n")
    scanned = scan_csv_catalog(spark, folder)
    assert set(scanned) == set(catalog) | {"extra"}
    items = scanned["order_items"]
    assert items.columns[0] == "row_ordinal"
    assert sorted(r.row_ordinal for r in items.collect()) == list(range(7))
    ordered = items.orderBy("row_ordinal").select(*catalog["order_items"].columns).collect()
    assert ordered == catalog["order_items"].collect()
    extra = scanned["extra"].orderBy("row_ordinal").collect()
    assert [(r.x, r.unknown_column) for r in extra] == [("1", None), ("2", "keep")]
    lake = tempfile.mkdtemp(prefix="lake-")
    counts = {r.table_name: (r.row_count, r.column_count)
              for r in load_csv_folder_to_lake(spark, folder, lake).collect()}
    assert counts["order_items"] == (7, 7)
    assert counts["products"] == (4, 9)


def test_ingest_lists_tables_not_views(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    spark.sql(f"CREATE DATABASE ingest_test LOCATION '{root}/db'")
    try:
        for name, df in edge_catalog(spark).items():
            df.write.saveAsTable(f"ingest_test.{name}")
        spark.sql("CREATE VIEW ingest_test.a_view AS SELECT * FROM ingest_test.sellers")
        got = {r.table_name: (r.row_count, r.column_count)
               for r in ingest_catalog(spark, "ingest_test", f"{root}/lake").collect()}
    finally:
        spark.sql("DROP DATABASE ingest_test CASCADE")
    assert "a_view" not in got and len(got) == 9
    assert got["order_reviews"] == (5, 8)


def test_validation_counts_and_outputs(spark):
    base = edge_catalog(spark)
    items = base["order_items"].unionByName(spark.createDataFrame(
        [("o1", 1, "p1", "s1", dt.datetime(2018, 1, 3), 10.0, 1.0),   # copy of a line
         ("o9", 1, "p9", "s1", dt.datetime(2018, 1, 3), -1.0, 1.0),   # orphan, negative
         (None, 2, "p1", "s1", dt.datetime(2018, 1, 3), 1.0, 1.0)],   # null key
        TABLE_SCHEMAS["order_items"]))
    orders = base["shop_orders"].unionByName(spark.createDataFrame(
        [("o8", "c9", "lost", dt.datetime(2018, 1, 5), None, dt.datetime(2018, 1, 4), None,
          dt.datetime(2018, 1, 9))], TABLE_SCHEMAS["shop_orders"]))
    catalog = base.with_tables(order_items=items, shop_orders=orders)
    out = tempfile.mkdtemp(prefix="validation-")
    got = {(r.table_name, r.rule): r.violations
           for r in validate_catalog(spark, catalog, out).collect()}
    assert len(got) == 45
    assert got[("order_items", "repeated_row")] == 1
    assert got[("order_items", "orphan")] == 1
    assert got[("order_items", "bad_value")] == 1
    assert got[("order_items", "null_key")] == 1
    assert got[("shop_orders", "orphan")] == 1
    assert got[("shop_orders", "bad_value")] == 1
    assert got[("shop_orders", "time_order")] == 1
    assert got[("products", "null_key")] == 0
    clean = spark.read.parquet(f"{out}/clean/order_items")
    assert clean.count() == 7
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where("table_name = 'order_items'").count() == 4


def test_export_then_scan_returns_the_source_rows(spark, sf0001):
    from marketlens.sources.catalog import load_catalog
    from marketlens.sources.csv_scan import NULL_TOKENS
    from marketlens.testing.compare import compare_frames

    source = load_catalog(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="roundtrip-")
    export_csv_catalog(spark, source, folder)
    scanned = scan_csv_catalog(spark, folder)
    for name in source:
        df = source[name]
        expected = df.select(*[
            F.when(F.col(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c))
            .alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in df.columns])
        got = scanned[name].select(*df.columns)
        assert compare_frames(got.toPandas(), expected.toPandas(), rel=0, abs_tol=0) == [], name
        if name != "order_reviews":
            ordinals = sorted(r[0] for r in scanned[name].select("row_ordinal").collect())
            assert ordinals == list(range(df.count()))


def test_database_reads_split_by_the_first_whole_number():
    assert split_column(TABLE_SCHEMAS["order_items"]) == "order_item_id"
    assert split_column(TABLE_SCHEMAS["product_category_name_translation"]) is None
