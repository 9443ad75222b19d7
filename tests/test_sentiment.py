import random

from pyspark.sql import functions as F

from marketlens.operators import sentiment
from marketlens.plans import jobs
from marketlens.sources.schemas import TABLE_SCHEMAS


def test_held_out_texts_beat_the_majority(spark):
    # Made-up reviews: most use some words of their side, all use neutral ones.
    random.seed(2)
    sides = {1: ["ruim", "quebrado", "atrasou", "péssimo"], 5: ["ótimo", "rápido", "adorei", "perfeito"]}
    neutral = ["produto", "loja", "entrega", "caixa", "cor", "tamanho", "compra", "semana"]
    rows = []
    for n in range(1500):
        score = random.choice([1, 2, 3, 4, 5, 5, 5])
        words = random.choices(neutral, k=6) + random.choices(sides.get(score, neutral), k=2)
        random.shuffle(words)
        rows.append((f"r{n}", f"o{n}", score, None, " ".join(words), None, None, n))
    labelled = sentiment.labelled_reviews(spark.createDataFrame(rows, TABLE_SCHEMAS["order_reviews"])).checkpoint()
    tested = (sentiment.with_sentiment(labelled).where("is_held_out and label is not null")
              .select("label", (F.col("positive") >= 0.5).cast("double").alias("guess")).toPandas())
    assert len(tested) > 150
    assert (tested.guess == tested.label).mean() > max(tested.label.mean(), 1 - tested.label.mean()) + 0.1


def test_every_seller_and_product_with_written_reviews_once(spark, sf001):
    table = jobs.review_text_sentiment(spark, sf001).toPandas()
    assert set(table.subject) == {"seller", "product"}
    assert not table.duplicated(["subject", "subject_id"]).any()
    assert (table.positive_reviews <= table.written_reviews).all() and table.positive_share.between(0, 1).all()


def test_reviews_without_words_are_not_written(spark):
    # Made-up reviews.
    rows = [("r1", "o1", 5, None, None, None, None, 1), ("r2", "o2", 1, "no review", None, None, None, 2),
            ("r3", "o3", 4, "", "  ", None, None, 3), ("r4", "o4", None, None, "bom", None, None, 4)]
    written = sentiment.labelled_reviews(spark.createDataFrame(rows, TABLE_SCHEMAS["order_reviews"])).collect()
    assert {(row.order_id, row.text, row.label) for row in written} == {("o2", "no review", 0.0), ("o4", "bom", None)}
