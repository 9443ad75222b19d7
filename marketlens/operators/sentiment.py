"""Whether review texts are positive, learned from the scores beside them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import review_text

WORD_SLOTS = 2 ** 14
HELD_OUT = 0.2


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """One row per written review (order_id, text, label, is_held_out): label 1
    for 4 or 5 stars, 0 for 1 or 2, null in between or without a score. Reviews
    without title and message aren't written ones."""
    text = F.trim(review_text("review_comment_title", "review_comment_message"))
    score = F.col("review_score")
    return (reviews.where("order_id is not null and (review_comment_title is not null or review_comment_message is not null)")
            .select("order_id", "row_ordinal", text.alias("text"),
                    F.when(score >= 4, 1.0).when(score <= 2, 0.0).alias("label"))
            .where("text <> ''").distinct()
            .withColumn("is_held_out", F.pmod(F.xxhash64("text"), F.lit(1000)) < HELD_OUT * 1000))


def with_sentiment(labelled: DataFrame) -> DataFrame:
    """``labelled`` with ``positive``, the probability that a text is positive.
    The model learns from labelled texts that aren't held out; equal texts are
    held out together. ``labelled`` should be stored, as the fit reads it again
    and again."""
    steps = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50)])
    model = steps.fit(labelled.where("label is not null and not is_held_out"))
    return (model.transform(labelled).withColumn("positive", vector_to_array("probability")[1])
            .select(*labelled.columns, "positive"))


def sentiment_by_subject(scored: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and per product: written reviews of its orders, how many read
    as positive, their share and the mean probability."""
    subjects = F.array(*(F.struct(F.lit(kind).alias("subject"), F.col(f"{kind}_id").alias("subject_id"))
                         for kind in ("seller", "product")))
    pairs = (items.where(F.col("order_id").isNotNull()).select("order_id", F.inline(subjects))
             .where(F.col("subject_id").isNotNull()).distinct())
    return (scored.join(pairs, "order_id").groupBy("subject", "subject_id")
            .agg(F.count(F.lit(1)).alias("written_reviews"),
                 F.count_if(F.col("positive") >= 0.5).alias("positive_reviews"),
                 F.avg((F.col("positive") >= 0.5).cast("double")).alias("positive_share"),
                 F.avg("positive").alias("mean_positive")))
