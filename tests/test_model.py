"""The engagement model beats always predicting the most common level on held-out accounts."""

from pyspark.sql import functions as F

from snapmetrics.plans import model


def test_held_out_accuracy_beats_majority(spark, data_root):
    predictions = model.engagement_prediction_model(spark, f"{data_root}/sf0.01").cache()
    n = predictions.count()
    assert n > 0
    accuracy = predictions.where(F.col("engagement_level") == F.col("predicted_level")).count() / n
    majority = predictions.groupBy("engagement_level").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority
    assert set(r[0] for r in predictions.select("predicted_level").distinct().collect()) <= {"none", "low", "high"}
