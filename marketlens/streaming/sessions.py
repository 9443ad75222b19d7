"""Visits of users, kept current as events arrive in any order.

Events are filed by day. A batch looks up the sessions that its events touch,
reads back only those sessions' events, and cuts them anew. So a late event
starts, extends or joins sessions as if it had come in time, and the work per
batch follows the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.streaming.batch_log import DELETED, batch_ids, read_latest, read_log, write_batch
from marketlens.streaming.runner import start

PAUSE = "30 minutes"
EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
KEPT = "event_id long, ts timestamp_ntz, user_id long, event_type string, batch int, day date"


def sessions_of(events: DataFrame) -> DataFrame:
    """user_id, session_start, session_end, events and purchases: a user's
    events with no more than ``PAUSE`` from one to the next. Events count once
    by their id."""
    in_turn = Window.partitionBy("user_id").orderBy("ts")
    starts = F.coalesce(F.col("ts") > F.lag("ts").over(in_turn) + F.expr(f"interval {PAUSE}"), F.lit(True))
    return (events.withColumn("starts", starts.cast("int")).withColumn("nth", F.sum("starts").over(in_turn)).groupBy("user_id", "nth")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.countDistinct("event_id").alias("events"),
                 F.countDistinct(F.when(F.col("event_type") == "purchase", F.col("event_id"))).alias("purchases")).drop("nth"))


def run_user_sessions(spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int | None = None,
                      available_now: bool = True, processing_time: str | None = None):
    """Keep the sessions under ``output`` current as events land. Events
    without user or time are left out. Returns the streaming query."""
    reader = spark.readStream.schema(EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, keys = batch.sparkSession, ["user_id", "session_start"]
        write_batch(batch.withColumn("day", F.to_date("ts")), f"{output}/events", batch_id, partition_by="day")
        received = read_log(spark, f"{output}/events", KEPT)
        events = received.where(F.col("batch") == batch_id)
        done = [number for number in batch_ids(spark, f"{output}/sessions") if number < batch_id]
        if not done:
            write_batch(sessions_of(events).withColumn(DELETED, F.lit(False)), f"{output}/sessions", batch_id)
            return
        new = sessions_of(events).select("user_id", F.col("session_start").alias("first"), F.col("session_end").alias("last"))
        pause = F.expr(f"interval {PAUSE}")
        touched = (read_latest(spark, f"{output}/sessions", keys, done[-1]).join(new, "user_id")
                   .where((F.col("session_start") <= F.col("last") + pause) & (F.col("session_end") >= F.col("first") - pause))
                   .select(*keys, "session_end").distinct())
        days = touched.withColumn("day", F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))))
        earlier = (received.where(F.col("batch") < batch_id).join(days, ["user_id", "day"])
                   .where(F.col("ts").between(F.col("session_start"), F.col("session_end"))).select(events.columns))
        found = sessions_of(events.union(earlier)).withColumn(DELETED, F.lit(False))
        # Sessions that became part of an earlier one.
        gone = touched.join(found, keys, "left_anti").select(
            *keys, "session_end", *(F.lit(0).cast("long").alias(name) for name in ("events", "purchases")), F.lit(True).alias(DELETED))
        write_batch(found.unionByName(gone), f"{output}/sessions", batch_id)

    events = reader.parquet(landing).where("user_id is not null and ts is not null").select("event_id", "ts", "user_id", "event_type")
    return start(events.writeStream.foreachBatch(update), checkpoint, available_now, processing_time)


def user_sessions_table(spark: SparkSession, output: str) -> DataFrame:
    """The sessions so far."""
    return read_latest(spark, f"{output}/sessions", ["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "events", "purchases")
