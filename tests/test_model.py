"""The review-score model beats the mean of the fitted orders on the orders
it did not see."""

import numpy as np

from marketlens.plans import jobs


def test_model_beats_mean_on_held_out_orders(spark, sf001):
    scored = jobs.review_score_model(spark, sf001).toPandas()
    fit, held = scored[~scored.is_held_out], scored[scored.is_held_out]
    assert 0.1 < len(held) / len(scored) < 0.3
    assert scored.order_id.is_unique
    baseline = np.sqrt(((held.review_score - fit.review_score.mean()) ** 2).mean())
    model = np.sqrt(((held.review_score - held.predicted_score) ** 2).mean())
    assert model < baseline


def test_model_is_saved_for_later_scoring(spark, sf001):
    from pyspark.ml.regression import RandomForestRegressionModel

    jobs.review_score_model(spark, sf001).count()
    saved = RandomForestRegressionModel.load(f"{jobs.output_dir(spark, sf001)}/review_score_model")
    assert saved.getNumTrees == 20
