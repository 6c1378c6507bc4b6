"""Filling in missing event categories with a classifier trained on the categorised records.

A multinomial naive Bayes model (Spark ML) over the words of the event name and the state:
training and scoring are distributed, and the model is a small table of word weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BUCKETS = 1 << 16


def _with_text(events: DataFrame) -> DataFrame:
    return events.withColumn("_text", F.concat_ws(" ", F.col("event_name"), F.concat(F.lit("uf_"), F.col("state"))))


def has_category(events: DataFrame):
    return F.col("category").isNotNull() & (F.col("category") != "")


def fit_category_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Trains on event records that have a category."""
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    stages = [indexer,
              RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\W+", toLowercase=True),
              HashingTF(inputCol="_words", outputCol="features", numFeatures=FEATURE_BUCKETS),
              NaiveBayes(smoothing=smoothing, modelType="multinomial")]
    pipeline = Pipeline(stages=stages)
    model = pipeline.fit(_with_text(labelled))
    return model


def predict_categories(model: PipelineModel, events: DataFrame) -> DataFrame:
    labels = model.stages[0].labelsArray[0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = model.transform(_with_text(events).withColumn("category", F.lit(labels[0])))
    return to_name.transform(scored)


def impute_event_category(tourism_event: DataFrame) -> DataFrame:
    """Event records without a category, each with the category the model predicts."""
    labelled = tourism_event.where(has_category(tourism_event))
    missing = tourism_event.where(~has_category(tourism_event))
    model = fit_category_model(labelled)
    out = predict_categories(model, missing.drop("category"))
    return out.select("event_date", "event_name", "city", "state", "predicted_category")
