"""Shared helpers for the ML jobs: fitting regressions and saving models with their evaluation metrics."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize
from patronage.session import run_parallel_jobs

log = logging.getLogger(__name__)

Metrics = Mapping[str, float | None]


def fit_regression(
    training: DataFrame,
    features: Collection[str],
    label: Column,
    prediction: str,
    family: str = "binomial",
    weight: Column | float = 1.0,
) -> list[Transformer]:
    """Fit a logistic (`binomial`) or linear (`gaussian`) model and return stages that add the `prediction` column.

    Two pseudo-observations, labelled 0 and 1, act as a prior. They have negligible effect on real data, and
    keep the fit well defined when the training set is empty or has only one label value.
    """
    examples = training.withColumns({"label": label, "weight": F.lit(weight)}).select(
        [F.col(column).cast("double") for column in ("label", "weight", *features)]
    )
    prior_rows = [
        [label_value, 1.0] + [0.0] * len(features) for label_value in (0.0, 1.0)
    ]
    examples = materialize(
        examples.union(
            create_local_dataframe(
                training.sparkSession, prior_rows, examples.schema
            ).coalesce(1)
        )
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=f"{prediction}_features"
    )
    regression = GeneralizedLinearRegression(
        family=family,
        featuresCol=assembler.getOutputCol(),
        weightCol="weight",
        predictionCol=prediction,
        regParam=1e-3,
        tol=1e-3,
    )
    return [assembler, regression.fit(assembler.transform(examples))]


def classifier_quality(scored: DataFrame, label: str, probability: str) -> Metrics:
    """Compute ROC AUC and calibration metrics over the labelled rows."""
    labelled = scored.select(F.col(label).cast("double"), probability).dropna()
    row_count, actual_rate, predicted_rate = labelled.agg(
        F.count("*"), F.avg(label), F.avg(probability)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability, labelCol=label
    )
    auc = evaluator.evaluate(labelled) if row_count and 0 < actual_rate < 1 else None
    return {
        "rows": row_count,
        "actual_rate": actual_rate,
        "predicted_rate": predicted_rate,
        "area_under_roc": auc,
    }


def save_model_and_metrics(
    spark: SparkSession,
    model: PipelineModel,
    output_dir: str,
    compute_metrics: Callable[[], Metrics],
) -> None:
    """Save the model to `<output_dir>/model` while computing its metrics, then save those to `<output_dir>/quality`."""
    _, metrics = run_parallel_jobs(
        spark, partial(model.save, f"{output_dir}/model"), compute_metrics
    )
    save_metrics(spark, f"{output_dir}/quality", metrics)


def save_metrics(spark: SparkSession, output_dir: str, metrics: Metrics) -> None:
    """Log the metrics and write them to a new directory as `metric` and `value` columns."""
    log.info("%s: %s", output_dir, dict(metrics))
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    create_local_dataframe(spark, rows, "metric string, value double").coalesce(
        1
    ).write.parquet(output_dir)
