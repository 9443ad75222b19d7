"""Load a folder of exported CSV files as a catalog of typed tables.

Only entries directly inside the folder whose names end in exactly ``.csv``
are loaded, each under its stem; an entry may be a file or a folder of part
files. Fields are read as text, the null tokens below are nulled in every
column, then known columns are cast to their declared types by header name;
unknown columns pass through as text. The unnamed leading index column
becomes ``row_ordinal``, unless the table has a row_ordinal of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.catalog import Catalog
from marketlens.sources.concurrent import run_each
from marketlens.sources.files import list_folder
from marketlens.sources.schemas import TABLE_SCHEMAS

# Field values read as missing, in every column including text.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

INDEX_COLUMN = "row_ordinal"

# A size that no file reaches.
WHOLE_FILES = 2 ** 40

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def _typed(column: str, kind: T.DataType) -> F.Column:
    raw = F.col(f"`{column}`")
    text = F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)
    if isinstance(kind, T.StringType):
        return text.alias(column)
    if isinstance(kind, T.TimestampNTZType):
        return F.to_timestamp_ntz(text).alias(column)
    if isinstance(kind, T.IntegralType):
        # Tools that hold nullable integers as floats write 1 as 1.0.
        text = F.regexp_replace(text, r"^([+-]?\d+)\.0*$", "$1")
    return text.cast(kind).alias(column)


def _headers(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line of each file at ``path`` by file name, read in tasks: one
    per file, which stops after its first lines."""
    settings = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.slice(0, 1)
                return

    lines = spark.read.text(path).select("_metadata.file_name", "value").mapInArrow(first, "file_name string, value string")
    for name in settings:
        spark.conf.set(name, str(WHOLE_FILES))
    try:
        return {unquote(row.file_name): row.value for row in lines.collect()}
    finally:
        for name, value in settings.items():
            spark.conf.set(name, value)


def _part_files(spark: SparkSession, path: str) -> list[list[str]]:
    """The files of a table, grouped by header line, so that columns are found
    by name although part files order them differently."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if not dict(list_folder(spark, folder)).get(name, False):
        return [[path]]
    groups: dict[str, list[str]] = {}
    for file, header in sorted(_headers(spark, path).items()):
        if header:
            groups.setdefault(header, []).append(f"{path}/{file}")
    return list(groups.values()) or [[path]]


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One exported table with declared types where the name is known. A column
    that some part files lack is null in their rows."""
    parts = [_read_alike(spark, files, name) for files in _part_files(spark, path)]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part, allowMissingColumns=True)
    return table


def _read_alike(spark: SparkSession, files: list[str], name: str) -> DataFrame:
    """Files that have one header."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(files)
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS.get(name, T.StructType()).fields}
    declared.setdefault(INDEX_COLUMN, T.LongType())
    has_own_ordinal = INDEX_COLUMN in raw.columns
    columns = []
    for position, column in enumerate(raw.columns):
        target = column
        if position == 0 and column in ("", "_c0"):
            if has_own_ordinal:
                # The table keeps its own row_ordinal; the export position
                # adds nothing to it.
                continue
            target = INDEX_COLUMN
        kind = declared.get(target, T.StringType())
        columns.append(_typed(column, kind).alias(target))
    return raw.select(*columns)


def scan_csv_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Every ``<name>.csv`` directly in ``folder`` as a typed table."""
    tables = {}
    for entry, _ in list_folder(spark, folder):
        if entry.endswith(".csv") and len(entry) > 4:
            tables[entry[:-4]] = read_csv_table(spark, f"{folder.rstrip('/')}/{entry}", entry[:-4])
    return Catalog(tables)


def catalog_summary(catalog, count_index: bool = False) -> DataFrame:
    """One row per table: name, rows, and columns (row_ordinal counted only
    with ``count_index``)."""
    parts = []
    for name, df in catalog.items():
        width = len([c for c in df.columns if count_index or c != INDEX_COLUMN])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(width).cast("int").alias("column_count")))
    result = parts[0]
    for other in parts[1:]:
        result = result.unionByName(other)
    return result


def load_csv_folder_to_lake(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Scan the CSV folder, write each table as ``<lake>/<name>.parquet`` and
    return the summary of the written tables."""
    return write_catalog(spark, scan_csv_catalog(spark, folder), lake)


def write_catalog(spark: SparkSession, catalog, lake: str,
                  count_index: bool = False) -> DataFrame:
    """Write every table as ``<lake>/<name>.parquet`` and return the summary
    of the written tables."""
    def write(name: str) -> DataFrame:
        path = f"{lake.rstrip('/')}/{name}.parquet"
        catalog[name].write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    names = list(catalog)
    return catalog_summary(Catalog(dict(zip(names, run_each(write, names)))), count_index)
