"""Check the raw tables against basic rules, count violations, quarantine
offending rows and write clean tables.

Rules, one count per table and rule (0 where a rule does not apply):

* null_key: a key column is null (ids, line number, category name, zip
  prefix, whichever the table has);
* repeated_row: rows identical in every column to an earlier row;
* orphan: a reference to a missing order, product, seller or customer;
* bad_value: a score outside 1..5, a negative amount, an unknown order
  status, or a coordinate out of range;
* time_order: a carrier or delivery stamp before the purchase.

Each table is tagged with one flag per row rule, grouped by whole rows and
written once; counts, quarantine and clean tables are read from that copy. A
hot group of copies is combined map-side instead of landing on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.catalog import load_catalog
from marketlens.sources.concurrent import run_each

RULES = ("null_key", "repeated_row", "orphan", "bad_value", "time_order")
ROW_RULES = ("null_key", "orphan", "bad_value", "time_order")

# Columns that act as keys wherever a table has them.
KEY_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "review_id",
               "customer_id", "product_category_name", "customer_zip_code_prefix",
               "seller_zip_code_prefix", "geolocation_zip_code_prefix")

# The order statuses the marketplace uses.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved")

# (table, column) -> (referenced table, referenced column)
REFERENCES = {
    "order_items": [("order_id", "shop_orders", "order_id"),
                    ("product_id", "products", "product_id"),
                    ("seller_id", "sellers", "seller_id")],
    "order_reviews": [("order_id", "shop_orders", "order_id")],
    "order_payments": [("order_id", "shop_orders", "order_id")],
    "shop_orders": [("customer_id", "customers", "customer_id")],
}


def _any(conditions) -> F.Column:
    conditions = list(conditions)
    if not conditions:
        return F.lit(False)
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _bad_value(name: str, df: DataFrame) -> F.Column:
    c = F.col
    if name == "order_reviews":
        return _any([(c("review_score") < 1) | (c("review_score") > 5)])
    if name == "order_items":
        return _any([c("price") < 0, c("freight_value") < 0])
    if name == "order_payments":
        return _any([c("payment_value") < 0])
    if name == "shop_orders":
        return _any([~c("order_status").isin(*ORDER_STATUSES)])
    if name == "geolocation":
        return _any([(c("geolocation_lat") < -90) | (c("geolocation_lat") > 90),
                     (c("geolocation_lng") < -180) | (c("geolocation_lng") > 180)])
    return F.lit(False)


def _time_order(name: str) -> F.Column:
    if name != "shop_orders":
        return F.lit(False)
    purchase = F.col("order_purchase_timestamp")
    return _any([F.col("order_delivered_carrier_date") < purchase,
                 F.col("order_delivered_customer_date") < purchase])


def tag_rows(catalog, name: str) -> DataFrame:
    """The table with one boolean column per row rule."""
    df = catalog[name]
    tagged = df
    missing = []
    for i, (column, ref_table, ref_column) in enumerate(REFERENCES.get(name, [])):
        if ref_table not in catalog:
            continue
        found = f"_found{i}"
        keys = (catalog[ref_table].select(F.col(ref_column).alias(column))
                .where(F.col(column).isNotNull()).distinct()
                .withColumn(found, F.lit(True)))
        tagged = tagged.join(keys, column, "left")
        missing.append(F.col(column).isNotNull() & F.col(found).isNull())
    keys_present = [F.col(k).isNull() for k in KEY_COLUMNS if k in df.columns]
    return tagged.select(
        *[F.col(c) for c in df.columns],
        _any(keys_present).alias("null_key"),
        _any(missing).alias("orphan"),
        _bad_value(name, df).alias("bad_value"),
        _time_order(name).alias("time_order"))


def validate_catalog(spark: SparkSession, catalog, out_dir: str) -> DataFrame:
    """Counts per (table, rule); writes ``<out>/quarantine`` (table_name,
    rule, the row as JSON, and how often it breaks the rule) and ``<out>/clean/<table>`` (rows
    breaking no rule, one copy of repeated rows)."""
    out_dir = out_dir.rstrip("/")

    def check(name: str):
        columns = catalog[name].columns
        grouped_path = f"{out_dir}/grouped/{name}"
        # Identical rows carry identical flags, so the grouped rows tell all.
        (tag_rows(catalog, name).groupBy(*columns)
         .agg(F.count(F.lit(1)).alias("copies"), *[F.max(r).alias(r) for r in ROW_RULES])
         .write.mode("overwrite").parquet(grouped_path))
        groups = spark.read.parquet(grouped_path)
        violations = {r: F.when(F.col(r), F.col("copies")).otherwise(F.lit(0)) for r in ROW_RULES}
        violations["repeated_row"] = F.col("copies") - 1
        count = groups.agg(*[F.coalesce(F.sum(violations[r]), F.lit(0)).cast("bigint").alias(r) for r in RULES])
        broken = F.filter(F.array(*[F.struct(F.lit(r).alias("rule"), violations[r].cast("bigint").alias("occurrences"))
                                    for r in RULES]), lambda found: found["occurrences"] > 0)
        held = (groups.select(F.to_json(F.struct(*columns)).alias("record"), F.explode(broken).alias("broken"))
                .select(F.lit(name).alias("table_name"), "broken.rule", "record", "broken.occurrences"))
        clean = groups.where(~_any([F.col(r) for r in ROW_RULES])).select(*columns)
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean/{name}")
        return count.select(F.lit(name).alias("table_name"), *RULES), held

    results = run_each(check, list(catalog))
    counts = [count for count, _ in results]
    union_all([held for _, held in results]).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    wide = union_all(counts)
    stacked = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"))
                        for r in RULES])
    return wide.select("table_name", F.inline(stacked))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def validate_folder(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Validate the nine tables under ``source_dir``."""
    return validate_catalog(spark, load_catalog(spark, source_dir), out_dir)
