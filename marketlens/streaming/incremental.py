"""Keep the delivered-order training table current as orders, lines and
reviews arrive in batches.

Each batch is applied once, identified by its id:

1. its rows are condensed to what the features need: the latest row of each
   order, sums per order and seller of the lines, and each order's first
   review. These merge with those of other batches by order_id, so a batch
   costs what it holds, however long the history is;
2. they are written to ``received/<table>``, one folder per batch, numbered in
   the order of commits, whatever the caller's ids are;
3. a commit marker records the batch. A batch already committed is skipped,
   so replaying it changes nothing; one stopped before its marker leaves its
   number to the next, which replaces its folders.

Readers merge the rows of committed batches and see nothing of others.
``compact`` writes the merged rows down for later reads to start from.

An order row received again replaces the earlier one; lines and reviews
accumulate as stored, so copies count again exactly as in the batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import money
from marketlens.operators.orders import order_training
from marketlens.sources.catalog import Catalog
from marketlens.sources.schemas import TABLE_SCHEMAS
from marketlens.streaming.batch_log import BATCH, batch_ids, compact_by, read_rows, write_batch

TABLES = ("shop_orders", "order_items", "order_reviews")


def condensed(name: str, rows: DataFrame) -> DataFrame:
    """Fewer rows of table ``name`` that give the same features: one per order,
    or per order and seller for lines. ``rows`` carry their batch."""
    rows = rows.where(F.col("order_id").isNotNull())
    if name == "order_items":
        return rows.groupBy("order_id", "seller_id").agg(
            F.sum("order_item_id").alias("order_item_id"), F.sum(money("price")).alias("price"),
            F.sum(money("freight_value")).alias("freight_value"))
    fields = [field for field in TABLE_SCHEMAS[name].names if field != "order_id"]
    kept = (F.max(F.struct(BATCH, *fields)) if name == "shop_orders"
            else F.min_by(F.struct(*fields), "row_ordinal"))
    return rows.groupBy("order_id").agg(kept.alias("kept")).select("order_id", *(f"kept.{field}" for field in fields))


class OrderFeatureTable:
    """The order training table under ``root``, updated batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def committed(self) -> list[int]:
        return batch_ids(self.spark, self._path("commits"))

    def apply(self, batch_id: int, shop_orders: DataFrame, order_items: DataFrame,
              order_reviews: DataFrame) -> bool:
        """Apply one batch; False when it was applied before."""
        done = self.committed()
        if batch_id in done:
            return False
        for name, rows in zip(TABLES, (shop_orders, order_items, order_reviews)):
            write_batch(condensed(name, rows.withColumn(BATCH, F.lit(len(done)))), self._path(f"received/{name}"), len(done))
        write_batch(self.spark.createDataFrame([(batch_id,)], "batch_id long"),
                    self._path("commits"), batch_id)
        return True

    def current(self) -> DataFrame:
        """The training table over every batch applied so far."""
        done = len(self.committed())
        if not done:
            return order_training(Catalog({name: self.spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in TABLES}))
        return order_training(Catalog({
            name: condensed(name, read_rows(self.spark, self._path(f"received/{name}"), done - 1)) for name in TABLES}))

    def compact(self) -> None:
        """Merge the rows of all batches applied so far, for later reads to
        start from."""
        done = len(self.committed())
        for name in TABLES if done else ():
            compact_by(self.spark, self._path(f"received/{name}"), lambda rows: condensed(name, rows), done - 1)
