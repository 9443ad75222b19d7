"""A gap-free 0-based row index in stored order, computed without a sort.

For a file scan the stored order is (file path, row within the file): the
scan exposes both as metadata, rows are counted per file, each file gets the
running count of the files before it as offset, and the index is offset plus
the row's position in its file. For any other DataFrame the same is done per
partition with the partition id and the position inside the partition. The
table itself is never shuffled.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_UNIT = "_unit"
_POS = "_pos"
_BEFORE = "_before"


def _file_positions(df: DataFrame) -> DataFrame | None:
    if not df.inputFiles():
        return None
    try:
        return df.select("*", F.col("_metadata.file_path").alias(_UNIT),
                         F.col("_metadata.row_index").alias(_POS))
    except Exception:
        return None


def _partition_positions(df: DataFrame) -> DataFrame:
    unit = F.spark_partition_id().cast("bigint")
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position in the partition in the lower 33.
    position = F.monotonically_increasing_id() - F.shiftleft(unit, 33)
    return df.select("*", unit.alias(_UNIT), position.alias(_POS))


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """``df`` with a leading column ``name``: 0, 1, 2, ... in stored order.

    A frame that leaves out rows of its files has gaps in their positions, so it
    is indexed by partition instead.
    """
    positioned = _file_positions(df)
    counts = None if positioned is None else _counts(positioned)
    if counts is None or any(row.last + 1 != row.rows for row in counts):
        positioned = _partition_positions(df)
        counts = _counts(positioned)
    # One row per file or partition. The planner broadcasts them while they are few.
    before = [0, *accumulate(row.rows for row in counts)]
    unit = positioned.schema[_UNIT].dataType
    offsets = df.sparkSession.createDataFrame(pa.table({
        _UNIT: pa.array([row.unit for row in counts], pa.string() if isinstance(unit, StringType) else pa.int64()),
        _BEFORE: pa.array(before[:-1], pa.int64())}))
    columns = [F.col(f"`{column}`") for column in df.columns]
    return positioned.join(offsets, _UNIT).select((F.col(_BEFORE) + F.col(_POS)).cast("bigint").alias(name), *columns)


def _counts(positioned: DataFrame) -> list:
    """Rows and last position of each file or partition, in order."""
    return (positioned.groupBy(F.col(_UNIT).alias("unit"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max(_POS).alias("last")).orderBy("unit").collect())
