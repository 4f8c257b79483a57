"""Jobs that train models."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from snapmetrics.operators import model, recommend
from snapmetrics.session import shared_folder
from snapmetrics.sources.store import ResultStore
from snapmetrics.sources.tables import load_tables


def engagement_prediction_model(spark: SparkSession, path: str) -> DataFrame:
    """Train the future-engagement model; return its predictions for held-out accounts."""
    shared_folder(spark)
    t = load_tables(spark, path)
    _, predictions = model.engagement_prediction(t.users, t.photos, t.likes, t.comments, t.follows)
    return predictions


def post_recommendation_model(spark: SparkSession, path: str, output_root: str | None = None) -> DataFrame:
    """Ten posts for every account that likes any, from a model trained without each account's latest like.

    Stored below the output folder: the trained ``model``, the ``recommendations`` and the ``hit_rate`` on held-out likes.
    """
    root = (output_root or f"{shared_folder(spark)}/snapmetrics/post_recommendations/{uuid.uuid4().hex}").rstrip("/")
    found, model, hit_rate = recommend.recommend_posts(load_tables(spark, path).likes)
    store = ResultStore(spark, root)
    model.write().save(store.new_attempt_path("model"))
    store.write_all({"recommendations": found, "hit_rate": hit_rate})
    return store.read("recommendations")
