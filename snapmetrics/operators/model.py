"""Predict an account's future engagement level from its history.

History and future are split at a cutoff time (by default one year before the last
event). Features are the account's counts before the cutoff: posts, likes and
comments given and received, followers and accounts followed, and account age. The
label is the level of its weighted engagement score after the cutoff: ``none`` (no
engagement), ``low``, or ``high`` (at or above the 75th percentile of positive
scores). A multinomial logistic regression is trained with Spark ML on a
deterministic 80% of accounts (by hash of the id) and evaluated on the other 20%.

All feature work is the same distributed aggregation as the engagement reports; the
training set has one row per account.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmetrics.operators.engagement import COUNTS, SCORE_HALVES, contributions, sum_counts
from snapmetrics.operators.facts import distinct_follows
from snapmetrics.functions.numeric import weighted_units

LEVELS = ("none", "low", "high")
FEATURES = [f"h_{c}" for c in COUNTS] + ["followers", "following", "age_days"]
HELD_OUT_BUCKETS = 1  # of 5 buckets of the id hash


def default_cutoff(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> Column:
    """One year before the last event (a scalar subquery)."""
    last = (
        photos.select("created_at").unionByName(likes.select("created_at")).unionByName(comments.select("created_at"))
        .agg(F.max("created_at")).scalar()
    )
    return last - F.expr("INTERVAL 365 DAYS")


def training_set(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """One row per account: history features, future score and level, and a held-out flag."""
    cutoff = default_cutoff(photos, likes, comments) if cutoff is None else cutoff

    def side(ts: Column) -> Column:
        return F.when(ts < cutoff, F.lit("h")).when(ts >= cutoff, F.lit("f"))

    per_side = sum_counts(contributions(photos, likes, comments, side), ["user_id", "period"])
    pivoted = per_side.groupBy("user_id").agg(
        *[F.sum(F.when(F.col("period") == "h", F.col(c))).alias(f"h_{c}") for c in COUNTS],
        *[F.sum(F.when(F.col("period") == "f", F.col(c))).alias(f"f_{c}") for c in COUNTS],
    )
    edges = distinct_follows(follows).where(F.col("created_at") < cutoff)
    followers = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))
    following = edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    rows = (
        users.select(F.col("id").alias("user_id"), "created_at")
        .join(pivoted, "user_id", "left")
        .join(followers, "user_id", "left")
        .join(following, "user_id", "left")
        .fillna(0, subset=[f"h_{c}" for c in COUNTS] + [f"f_{c}" for c in COUNTS] + ["followers", "following"])
        .withColumn("age_days", F.greatest(F.coalesce(F.datediff(cutoff, "created_at"), F.lit(0)), F.lit(0)).cast("double"))
        .withColumn("future_halves", weighted_units([(w, F.col(f"f_{c}")) for c, w in SCORE_HALVES.items()]))
    )
    high = rows.where(F.col("future_halves") > 0).agg(F.percentile_approx("future_halves", 0.75, 10000)).scalar()
    level = F.when(F.col("future_halves") == 0, 0).when(F.col("future_halves") < high, 1).otherwise(2)
    return rows.select(
        "user_id",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES],
        level.cast("double").alias("label"),
        (F.pmod(F.xxhash64("user_id"), F.lit(5)) < HELD_OUT_BUCKETS).alias("held_out"),
    )


def fit(train: DataFrame) -> PipelineModel:
    """Scale the features and fit a multinomial logistic regression."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.001, labelCol="label", featuresCol="features"),
    ]
    return Pipeline(stages=stages).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(user_id, engagement_level, predicted_level, confidence) for each row."""
    names = F.array(*[F.lit(v) for v in LEVELS])
    scored = model.transform(rows)
    return scored.select(
        "user_id",
        F.element_at(names, F.col("label").cast("int") + 1).alias("engagement_level"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_level"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def engagement_prediction(
    users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame
) -> tuple[PipelineModel, DataFrame]:
    """Train on 80% of accounts; return the model and its predictions for the held-out 20%."""
    from snapmetrics.session import checkpoint

    rows = checkpoint(training_set(users, photos, likes, comments, follows))
    model = fit(rows.where(~F.col("held_out")))
    return model, predict(model, rows.where(F.col("held_out")))
