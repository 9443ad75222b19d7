"""Shared steps of the text jobs: reading tables, cutting lineage, and running
totals that no single task has to add up alone."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlens.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
# Numbers set aside for the rows of one file.
FILE_ROWS = 2 ** 40


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read
    back. Later steps start from the files, so a lost executor costs them no
    recomputation and branches don't repeat the work."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_uri(path: str) -> str:
    """A folder that Spark names, as pyarrow names it: Spark's ``s3a`` and
    ``s3n`` are S3, and ``dbfs`` is mounted at /dbfs."""
    scheme, _, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    return f"file:///dbfs/{rest.lstrip('/')}" if scheme == "dbfs" else path


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, for use inside tasks, and
    the folder's path in it."""
    return fs.FileSystem.from_uri(store_uri(path))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(docs: DataFrame, function: Callable, *added: StructField) -> DataFrame:
    """``docs`` through ``function``, batch by batch. The function sees the
    columns in order but under plain names, since Spark can't pass on names with
    dots; it may add the fields ``added`` at the end."""
    plain = docs.toDF(*(f"_{n}" for n in range(len(docs.columns))))
    return (plain.mapInArrow(function, StructType([*plain.schema.fields, *added]))
            .toDF(*docs.columns, *(field.name for field in added)))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number per row, and the column's name, which is none of
    theirs.

    Rows of a stored table are numbered by their file and their place in it. So
    each read gives them the same numbers, however the files are split among
    tasks. Other rows are written with their numbers and read from that copy.
    Rows made from a table's by exploding them must be written before.
    """
    name = unused_name(docs, "row")
    file, place = (unused_name(docs, column) for column in ("file_path", "row_index"))
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
    paths = sorted(path for path, in placed.select(file).distinct().collect())
    begins = docs.sparkSession.createDataFrame([(path, n * FILE_ROWS) for n, path in enumerate(paths)], f"{file} string, {name} long")
    return (placed.join(F.broadcast(begins), file).withColumn(name, F.col(name) + F.col(place)).drop(file, place)), name


def with_running_total(df: DataFrame, group: str, order: str, ties: list[str], size: str,
                       rows_per_block: int = 10_000) -> DataFrame:
    """Adds ``before``, the total of ``size`` over the rows of the same
    ``group`` that come earlier by ``order``.

    ``order`` must be a hash spread over all longs and ``group`` not null. A
    group is cut into blocks by the top bits of the hash, about
    ``rows_per_block`` rows each, and each block is summed on its own; only
    one total per block is summed across a group. So a group that holds most
    of the table still runs on many tasks. Rows equal in ``order`` are put in
    the order of ``ties``. ``df`` is read three times: pass a written table.
    """
    blocks = max(1, math.ceil(df.count() / rows_per_block))
    bits = math.ceil(math.log2(blocks)) if blocks > 1 else 0
    block = F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0).cast("long")
    df = df.withColumn("block", block)
    totals = df.groupBy(group, "block").agg(F.sum(size).alias("_total"))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "block",
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "block").orderBy(order, *ties)
    return (df
            .withColumn("_upto", F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .join(offsets, [group, "block"])
            .withColumn("before", F.col("_offset") + F.col("_upto") - F.col(size))
            .drop("_upto", "_offset", "block"))


def in_order(df: DataFrame, group: str, order: list[str], totals: list[str]) -> DataFrame:
    """``df`` with ``before_<name>`` for each of ``totals``: its sum over the
    rows of the same ``group`` that come earlier by ``order``, nulls first.

    ``group`` must not be null. Rows are sorted across tasks and each range is
    summed on its own; only one row per group and range is summed across
    ranges. So a group that holds most of the table still runs on many tasks.
    ``df`` is read twice: pass a stored table.
    """
    spot = F.monotonically_increasing_id()
    ranges = written(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("_spot", spot).withColumn("_range", F.shiftright("_spot", 33)), "in-order")
    inside = Window.partitionBy(group, "_range").orderBy("_spot").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(group, "_range").agg(*(F.sum(name).alias(f"_sum_{name}") for name in totals))
    offsets = sums.select(group, "_range", *(F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_from_{name}") for name in totals))
    upto = ranges.select("*", *((F.sum(name).over(inside) - F.col(name)).alias(f"_upto_{name}") for name in totals))
    kept = [F.col(f"`{name}`") for name in df.columns]
    return upto.join(offsets, [group, "_range"]).select(
        *kept, *((F.col(f"_from_{name}") + F.col(f"_upto_{name}")).alias(f"before_{name}") for name in totals))
