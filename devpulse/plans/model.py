"""Answer likelihood: will a new question be answered, from its tags, title and timing.

A logistic regression trained with Spark ML on the question snapshot. Tags and
title words are hashed into a fixed-width sparse vector, so the model's size
does not grow with the vocabulary; training is a distributed tree aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.text import title_words


def answer_features(snapshot_full: DataFrame) -> DataFrame:
    tags = F.transform(F.coalesce("tag_list", F.array().cast("array<string>")), lambda t: F.concat(F.lit("tag:"), t))
    words = F.transform(title_words("title"), lambda w: F.concat(F.lit("word:"), w))
    return snapshot_full.select(
        "question_id",
        F.col("is_answered").cast("double").alias("label"),
        F.concat(tags, words).alias("tokens"),
        F.length("title").cast("double").alias("title_length"),
        F.size(F.coalesce("tag_list", F.array().cast("array<string>"))).cast("double").alias("n_tags"),
        F.hour("creation_ts").cast("double").alias("hour"),
        F.dayofweek("creation_ts").cast("double").alias("weekday"),
        F.col("title").contains("?").cast("double").alias("asks"),
    )


def answer_likelihood(snapshot_full: DataFrame, holdout: float = 0.2, seed: int = 7,
                      num_features: int = 1 << 12, reg_param: float = 1.0) -> DataFrame:
    """Trains on a random share of the questions and scores every question.

    The regularization is strong by default: on the landed questions the
    hashed tags, title words and timing separate answered from unanswered
    questions no better than chance, and a weakly regularized model then fits
    noise and scores below always predicting the majority class.

    Returns question_id, split ('train' or 'holdout'), is_answered, the
    predicted probability of an answer and the 0/1 prediction.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler

    features = answer_features(snapshot_full)
    train, test = features.randomSplit([1.0 - holdout, holdout], seed=seed)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=num_features, binary=True),
        VectorAssembler(inputCols=["title_length", "n_tags", "hour", "weekday", "asks"], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled"),
        VectorAssembler(inputCols=["hashed", "numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])
    model = pipeline.fit(train)
    scored_train = model.transform(train).withColumn("split", F.lit("train"))
    scored_test = model.transform(test).withColumn("split", F.lit("holdout"))
    from pyspark.ml.functions import vector_to_array
    return scored_train.unionByName(scored_test).select(
        "question_id", "split", F.col("label").cast("boolean").alias("is_answered"),
        vector_to_array("probability")[1].alias("answer_probability"),
        F.col("prediction").cast("boolean").alias("predicted_answered"))
