"""A table kept as a log of batches: ``<path>/batch=<id>/``.

Each micro-batch (or incremental batch) writes its changed rows into its own
folder, replacing whatever an earlier attempt of the same batch left there,
so a replayed batch changes nothing. The current table is, per key, the row
of the highest batch; rows may carry a ``deleted`` flag that removes the key.
Reading resolves the latest row per key with one aggregate (``max_by``),
combined map-side, so a hot key never lands whole on one task.

``compact`` writes that table down as a snapshot, ``<path>/latest-<id>-<name>``.
Later reads take the newest finished snapshot and only the batches after it.
``compact_by`` does so for logs whose rows are merged in another way.
Older folders stay until the lake's retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.files import folder_exists, list_folder

BATCH = "batch"
DELETED = "deleted"
SNAPSHOT = "latest"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one batch's rows, replacing an earlier attempt of that batch,
    optionally partitioned inside the batch folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batches present in the log (empty when it does not exist yet)."""
    if not folder_exists(spark, path):
        return []
    entries = list_folder(spark, path)
    return sorted(int(name.split("=", 1)[1]) for name, is_dir in entries
                  if is_dir and name.startswith(f"{BATCH}="))


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every row of every batch, with its batch id."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{BATCH}=*")


def newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that a finished snapshot covers, and its folder."""
    path = path.rstrip("/")
    found = sorted(((int(name.split("-")[1]), f"{path}/{name}") for name, is_dir in list_folder(spark, path)
                    if is_dir and name.startswith(f"{SNAPSHOT}-")), reverse=True)
    return next((each for each in found if folder_exists(spark, f"{each[1]}/_SUCCESS")), None)


def compact(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Write the current table, one row per key, for later reads to start
    from."""
    compact_by(spark, path, lambda rows: _latest(rows, keys))


def compact_by(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], upto: int | None = None) -> None:
    """Write all rows up to batch ``upto``, or else the last one, as ``merge``
    makes them fewer, for later reads to start from. A run that stops halfway
    leaves a folder that no read looks at."""
    batches, done = batch_ids(spark, path), newest_snapshot(spark, path)
    if batches and upto is None:
        upto = batches[-1]
    if batches and (done is None or done[0] < upto):
        merge(read_rows(spark, path, upto)).write.parquet(
            f"{path.rstrip('/')}/{SNAPSHOT}-{upto}-{uuid.uuid4().hex[:8]}")


def read_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """The rows of the newest snapshot and of every batch after it, with their
    batch id; as they were after batch ``upto``, if given, which no snapshot
    may be newer than."""
    log = read_log(spark, path)
    if upto is not None:
        log = log.where(F.col(BATCH) <= upto)
    snapshot = newest_snapshot(spark, path)
    if snapshot is None:
        return log
    settled = spark.read.parquet(snapshot[1]).withColumn(BATCH, F.lit(snapshot[0]))
    if DELETED in log.columns:
        settled = settled.withColumn(DELETED, F.lit(False))
    return log.where(F.col(BATCH) > snapshot[0]).unionByName(settled)


def read_latest(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame:
    """The current table: per key, the row of the latest batch, without
    deleted keys and without the bookkeeping columns; as it was after batch
    ``upto``, if given, which no snapshot may be newer than."""
    return _latest(read_rows(spark, path, upto), keys)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
              .select(*keys, "_row.*"))
    if DELETED in values:
        latest = latest.where(~F.col(DELETED)).drop(DELETED)
    return latest
