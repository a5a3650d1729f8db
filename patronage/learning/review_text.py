"""Classify bad reviews from their comment text, so that reviews with an invalid score still provide a signal."""

from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.rules import is_bad_review
from patronage.functions.text import bigrams, tokens
from patronage.functions.times import timestamp_ntz_literal
from patronage.learning.fitting import classifier_quality, save_model_and_metrics
from patronage.models.staging import parse_reviews
from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize

MESSAGE = "review_comment_message"
# Feature hashing keeps the model size independent of the vocabulary and handles out-of-vocabulary words.
NUM_HASH_FEATURES = 2**17


def predict_bad_reviews(
    raw_reviews: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Train on commented reviews before the cutoff and predict `bad_probability` for those from the cutoff onward."""
    commented_reviews = parse_reviews(raw_reviews.filter(F.col(MESSAGE) != ""))
    reviews = commented_reviews.withColumn(
        "is_bad", is_bad_review(F.col("review_score"))
    )
    is_holdout = F.col("review_creation_date") >= timestamp_ntz_literal(cutoff)
    label = F.col("is_bad").cast("double").alias("label")
    train_examples = _with_terms(
        reviews.filter(~is_holdout & F.isnotnull("is_bad"))
    ).select("terms", label)
    # One empty example per class keeps the fit defined when the training data has only one class, or no rows.
    prior = create_local_dataframe(
        reviews.sparkSession, [([], 0.0), ([], 1.0)], train_examples.schema
    ).coalesce(1)
    featurizers = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    train_features = materialize(
        PipelineModel(featurizers)
        .transform(train_examples.union(prior))
        .select("features", "label")
    )
    classifier = LogisticRegression(
        regParam=1e-3, standardization=False, maxIter=25, tol=1e-4
    )
    model = PipelineModel([*featurizers, classifier.fit(train_features)])

    predictions = score_reviews(reviews.filter(is_holdout), model)
    scored = materialize(
        predictions.select("review_id", "order_id", "is_bad", "bad_probability")
    )
    save_model_and_metrics(
        reviews.sparkSession,
        model,
        folder,
        partial(classifier_quality, scored, "is_bad", "bad_probability"),
    )
    return scored


def score_reviews(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `bad_probability` to reviews that have a comment, using a fitted or loaded model."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_terms(reviews)).select(
        *reviews.columns, probability.alias("bad_probability")
    )


def _with_terms(reviews: DataFrame) -> DataFrame:
    # Rebalance first: comments compress well but are slow to tokenize, so file splits are a poor proxy for CPU cost.
    tokenized = reviews.hint("rebalance").withColumn("terms", tokens(F.col(MESSAGE)))
    return tokenized.withColumn("terms", F.concat("terms", bigrams(F.col("terms"))))
