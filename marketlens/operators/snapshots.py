"""What changed between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are dealt into ranges of about this many rows.
RANGE_ROWS = 50_000


def _marked(snapshot: DataFrame, ranges: int, key: str) -> DataFrame:
    return snapshot.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(ranges)))


def _checksums(snapshot: DataFrame, name: str) -> DataFrame:
    """Rows and two checksums per key range; the order of rows plays no part."""
    columns = [name for name in snapshot.columns if name != "_range"]
    # Hashes skip nulls, so where they stand is hashed as well.
    nulls = F.concat(*(F.when(F.col(column).isNull(), "0").otherwise("1") for column in columns))
    row = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]
    return snapshot.groupBy("_range").agg(
        F.struct(F.count("*").alias("rows"), F.bit_xor(row[0]).alias("one"), F.bit_xor(row[1]).alias("other")).alias(name))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per ``key`` whose row differs: the key, change (``inserted``,
    ``removed`` or ``updated``) and changed_columns, for updated rows the
    differing columns in their order, joined by commas.

    Both snapshots have the same columns and hold each key once. Checksums per
    key range come first, and only ranges that differ are joined: two snapshots
    with few changes in few ranges cost two scans and next to no shuffle. Null
    equals null.
    """
    ranges = max(1, old.count() // range_rows)
    old, new = (_marked(snapshot.select(new.columns), ranges, key) for snapshot in (old, new))
    sums = _checksums(old, "before").join(_checksums(new, "after"), "_range", "full")
    differing = sums.where(~F.col("before").eqNullSafe(F.col("after"))).select("_range")
    values = [name for name in new.columns if name not in {key, "_range"}]
    before, after = (snapshot.join(differing, "_range", "left_semi").select(key, F.struct(*values).alias(side))
                     for snapshot, side in ((old, "before"), (new, "after")))
    changed = F.array_join(F.array(*(F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), F.lit(name)) for name in values)), ",")
    return (before.join(after, key, "full").where(~F.col("before").eqNullSafe(F.col("after")))
            .select(key, F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("updated").alias("change"),
                    F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), changed).alias("changed_columns")))
