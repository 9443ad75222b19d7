"""Session settings and shared storage locations.

Jobs that write tables or keep streaming state need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers here read it from the session. Only a session that runs on one machine
may do without it.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so no implicit cast adds daylight saving to
# a duration, and adaptive execution so joins and shuffles are re-planned from
# measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams keep running figures per key; RocksDB holds them on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

LAKE_DIR_KEY = "marketlens.lake.dir"


def sizing_conf(input_bytes: int, total_cores: int,
                partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Scan and shuffle sizing for a run over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's data fits in executor memory and sorts spill rarely. The shuffle
    starts with at least two waves of tasks; adaptive execution then coalesces
    small partitions and splits skewed ones around the same target size.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "marketlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder from ``spark.checkpoint.dir``. Where it is unset
    but ``required``, a session on one machine gets a new temporary folder and
    any other an error."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found and required:
        if spark.sparkContext.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="marketlens-")
            spark.sparkContext.setCheckpointDir(found)
            return found
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return found.rstrip("/") if found else None


def lake_dir(spark: SparkSession) -> str:
    """Where feature tables are written: ``marketlens.lake.dir`` if set, else
    a folder under the shared one."""
    found = spark.conf.get(LAKE_DIR_KEY, None)
    if found:
        return found.rstrip("/")
    return f"{shared_dir(spark)}/marketlens-lake"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
