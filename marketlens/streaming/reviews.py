"""Review streams: each order's first review, and reviews per creation day.

The review table is read as a stream of Parquet files from a landing
folder, in any split into micro-batches and any arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import review_text, star_flag
from marketlens.sources.schemas import ORDER_REVIEWS
from marketlens.streaming.batch_log import compact_by, read_latest, read_rows, write_batch
from marketlens.streaming.runner import start


def _review_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_REVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def first_review_state(reviews: DataFrame) -> DataFrame:
    """Per order, the review fields of the row with the smallest row_ordinal
    seen so far. The state per order is one struct; a later-arriving row with
    a smaller ordinal replaces it."""
    first = F.min(F.struct("row_ordinal", "review_score", "review_comment_title",
                           "review_comment_message"))
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(first.alias("r")))


def _first_review_rows(state: DataFrame) -> DataFrame:
    return state.select(
        "order_id",
        star_flag("r.review_score", 5).alias("dim_is_five_star"),
        star_flag("r.review_score", 1).alias("dim_is_one_star"),
        F.col("r.review_score").alias("review_score"),
        review_text("r.review_comment_title", "r.review_comment_message").alias("review_all"))


def run_first_review_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                            files_per_batch: int | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    """Keep ``output`` (a batch log keyed by order_id) holding each order's
    first review with star flags and text. Returns the streaming query."""
    state = first_review_state(_review_stream(spark, landing, files_per_batch))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(_first_review_rows(batch), output, batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, available_now, processing_time)


def first_reviews_table(spark: SparkSession, output: str) -> DataFrame:
    """The current first-review table written by the stream."""
    return read_latest(spark, output, ["order_id"]).select(
        "order_id", "dim_is_five_star", "dim_is_one_star", "review_score", "review_all")


def run_daily_review_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                            files_per_batch: int | None = None, available_now: bool = True,
                            processing_time: str | None = None):
    """Per creation day, partial review counts of each micro-batch.

    Rows sharing a row_ordinal are copies: the stream drops repeats with
    keyed state, whatever batch they arrive in. Each batch then adds its new
    rows' per-day sums to the log, so a late row still counts in its
    creation day and nothing is dropped for lateness.
    """
    reviews = _review_stream(spark, landing, files_per_batch).dropDuplicates(["row_ordinal"])

    def add_partials(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.to_date("review_creation_date").alias("review_day"))
                   .agg(F.count(F.lit(1)).alias("reviews"),
                        F.sum("review_score").alias("score_sum"),
                        F.count("review_score").alias("score_n"),
                        F.count_if(F.col("review_score") == 1).alias("one_star"),
                        F.count_if(F.col("review_score") == 5).alias("five_star")))
        write_batch(partial, output, batch_id)

    writer = reviews.writeStream.outputMode("append").foreachBatch(add_partials)
    return start(writer, checkpoint, available_now, processing_time)


def _added_up(partials: DataFrame) -> DataFrame:
    """One row of counts per creation day."""
    return partials.groupBy("review_day").agg(
        *(F.sum(name).alias(name) for name in ("reviews", "score_sum", "score_n", "one_star", "five_star")))


def compact_daily_reviews(spark: SparkSession, output: str) -> None:
    """Add up the counts written so far, for later reads to start from."""
    compact_by(spark, output, _added_up)


def daily_reviews_table(spark: SparkSession, output: str) -> DataFrame:
    """Reviews, mean score and star counts per creation day so far."""
    return _added_up(read_rows(spark, output)).select(
        "review_day", "reviews", F.try_divide(F.col("score_sum").cast("double"), "score_n").alias("mean_score"),
        "one_star", "five_star")
