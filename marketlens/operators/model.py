"""A model of the review score from an order's delivery, basket and distance
features, trained on part of the training table and scored on the rest."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["wait_time", "expected_wait_time", "delay_vs_expected", "number_of_items",
            "number_of_sellers", "revenue", "freight_value", "distance_km"]


def review_score_model(training: DataFrame, features=FEATURES, held_out: float = 0.2,
                       seed: int = 42, num_trees: int = 20, max_depth: int = 5,
                       model_path: str | None = None) -> DataFrame:
    """(order_id, review_score, predicted_score, is_held_out) for every order
    of ``training``; the forest is fitted on the orders not held out.

    The split goes by a hash of order_id and ``seed``, so the same orders are
    held out however the table is partitioned. With ``model_path`` the fitted forest is saved there. Trees are
    grown in parallel over the partitions; the fitted model scores rows with
    JVM code, so prediction stays inside the plan.
    """
    rows = training.select("order_id", F.col("review_score").cast("double").alias("label"),
                           *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    place = F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(10_000))
    fit_rows, test_rows = data.where(place >= held_out * 10_000), data.where(place < held_out * 10_000)
    forest = RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, seed=seed,
                                   featuresCol="features", labelCol="label")
    model = forest.fit(fit_rows)
    if model_path:
        # Saved for scoring new orders with RandomForestRegressionModel.load.
        model.write().overwrite().save(model_path)
    scored = (model.transform(fit_rows).withColumn("is_held_out", F.lit(False))
              .unionByName(model.transform(test_rows).withColumn("is_held_out", F.lit(True))))
    return scored.select("order_id", F.col("label").cast("int").alias("review_score"),
                         F.col("prediction").alias("predicted_score"), "is_held_out")
