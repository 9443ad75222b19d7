"""Ingest every table of a source catalog or database into the lake.

The source is anything Spark can list: a database of the session catalog
(Hive metastore, or a catalog plugin), or a database reached over JDBC whose
table list comes from a metadata query. Every listed table is read whole and
written under its own name; views and system tables are not listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.catalog import Catalog
from marketlens.sources.csv_scan import write_catalog


def list_catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables (not views, not temporary) of ``database``."""
    return [t.name for t in spark.catalog.listTables(database)
            if not t.isTemporary and (t.tableType or "").upper() != "VIEW"]


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], lake: str) -> DataFrame:
    return write_catalog(spark, Catalog(tables), lake, count_index=True)


def ingest_catalog(spark: SparkSession, database: str, lake: str) -> DataFrame:
    """Read every table of a session-catalog database in full and write it to
    the lake; one summary row per table (name, rows, columns)."""
    names = list_catalog_tables(spark, database)
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in names}
    return _write_all(spark, tables, lake)


def list_jdbc_tables(spark: SparkSession, url: str, properties: dict,
                     listing_query: str) -> list[str]:
    """Table names from a metadata query of the source database, e.g. over
    its information schema; the list is a handful of names."""
    listing = spark.read.jdbc(url, f"({listing_query}) listing", properties=properties)
    return [row[0] for row in listing.select(listing.columns[0]).collect()]


def split_column(schema: T.StructType) -> str | None:
    """The column that a table's read is split by where none is named: its
    first one of whole numbers."""
    return next((field.name for field in schema if isinstance(field.dataType, T.IntegralType)), None)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """A whole table over JDBC, split into ``num_partitions`` range queries
    between the bounds of ``partition_column`` or else of ``split_column``. A
    table without whole numbers is read in one task: name a date column."""
    whole = spark.read.jdbc(url, table, properties=properties)
    column = partition_column or split_column(whole.schema)
    if column is None or num_partitions <= 1:
        return whole
    low, high = whole.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    if low is None:
        return whole
    return (spark.read.options(partitionColumn=column, lowerBound=low, upperBound=high, numPartitions=num_partitions)
            .jdbc(url, table, properties=properties))


def ingest_jdbc(spark: SparkSession, url: str, properties: dict, listing_query: str,
                lake: str, partition_columns: dict[str, str] | None = None,
                num_partitions: int = 8) -> DataFrame:
    """Every table the listing query returns, read whole and written to the
    lake; one summary row per table."""
    partition_columns = partition_columns or {}
    tables = {name: read_jdbc_table(spark, url, name, properties,
                                    partition_columns.get(name), num_partitions)
              for name in list_jdbc_tables(spark, url, properties, listing_query)}
    return _write_all(spark, tables, lake)
