"""Export a catalog as CSV: one folder of part files per table, each with a
header and a leading unnamed 0-based row index in stored order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.concurrent import run_each
from marketlens.sources.row_index import with_row_index

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Writer settings: quote fields holding commas, quotes or line breaks and
# double the quotes inside; keep leading and trailing spaces; nulls as empty
# fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def export_table(df: DataFrame, path: str, with_index: bool = True) -> DataFrame:
    """Write one table to ``path`` (replacing it) and return the written
    frame, the index column first when ``with_index``."""
    out = with_row_index(df, "") if with_index else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return out


def export_csv_catalog(spark: SparkSession, catalog: Mapping[str, DataFrame], out_dir: str,
                       without_index: Iterable[str] = ()) -> DataFrame:
    """Write every table to ``<out_dir>/<name>.csv`` and return one row per
    table with the rows written."""
    skip = set(without_index)

    def export(name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}.csv"
        export_table(catalog[name], path, with_index=name not in skip)
        written = spark.read.options(header=True, multiLine=True, escape='"').csv(path)
        return (written.agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(name).alias("table_name"), "rows_written"))

    summaries = run_each(export, list(catalog))
    result = summaries[0]
    for other in summaries[1:]:
        result = result.unionByName(other)
    return result
