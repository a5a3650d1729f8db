"""Evaluate each model on held-out data against the baseline it should outperform."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from patronage import Marketplace
from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.learning import lifetime, queries
from patronage.learning.review_text import MESSAGE, score_reviews
from patronage.models.duckdb_sql import CUSTOMER_RFM, DATED_ORDERS, IS_VALID
from patronage.reports.duckdb_sql import CHURN_OUTCOMES
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data(samples):
    return f"{samples}/sf0.1"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "model")


def area_under_roc(labels, scores):
    is_positive = labels.astype(bool)
    positive_count = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - positive_count * (positive_count + 1) / 2
    ) / (positive_count * (len(labels) - positive_count))


def read_quality_report(folder):
    return dict(pd.read_parquet(f"{folder}/quality").to_numpy())


def test_clusters_have_lower_inertia_than_rfm_segments(spark, data, folder):
    customers = queries.rfm_clusters(spark, data, folder).toPandas()
    segments = customers[CUSTOMER_UNIQUE_ID].map(
        dict(
            run_sql(
                data, f"SELECT {CUSTOMER_UNIQUE_ID}, rfm_segment FROM ({CUSTOMER_RFM})"
            )[1]
        )
    )
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.cluster_id).mean()
    nearest_cluster = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == list(range(6))
    assert (nearest_cluster == customers.cluster_id).mean() >= 0.97
    assert compute_inertia(customers.cluster_id) <= 0.75 * compute_inertia(segments)
    assert np.allclose(
        PipelineModel.load(f"{folder}/model").stages[-1].clusterCenters(),
        centroids,
        atol=0.05,
    )


def test_churn_model_outperforms_tiers_and_is_calibrated(spark, data, folder):
    predictions = queries.churn_propensity_model(spark, data, folder=folder)
    _, outcomes = run_sql(
        data, f"SELECT person, churn_risk_tier, NOT came_back FROM ({CHURN_OUTCOMES})"
    )
    assert_same_rows(predictions.drop("churn_probability"), outcomes)
    customers = predictions.toPandas()
    auc = area_under_roc(customers.churned, customers.churn_probability)
    assert auc > area_under_roc(
        customers.churned,
        customers.churn_risk_tier.map({"High": 2, "Medium": 1, "Low": 0}),
    )
    assert customers.churn_probability.mean() == pytest.approx(
        customers.churned.mean(), abs=0.05
    )
    assert read_quality_report(folder)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_spend_model_outperforms_past_spend_and_approximates_total(spark, data, folder):
    predictions = queries.future_spend_model(spark, data, folder=folder)
    _, outcomes = run_sql(
        data, f"SELECT person, past_spend, later_spend FROM ({CHURN_OUTCOMES})"
    )
    assert_same_rows(predictions.drop("predicted_spend"), outcomes)
    customers = predictions.drop(CUSTOMER_UNIQUE_ID).toPandas().astype(float)

    def sum_top_quintile_spend(rank_column):
        return customers.nlargest(len(customers) // 5, rank_column).actual_spend.sum()

    assert sum_top_quintile_spend("predicted_spend") > sum_top_quintile_spend(
        "past_spend"
    )
    assert customers.predicted_spend.sum() == pytest.approx(
        customers.actual_spend.sum(), rel=0.35
    )
    assert read_quality_report(folder)["predicted_total"] == pytest.approx(
        customers.predicted_spend.sum()
    )


def test_delivery_model_ranks_late_orders_first(spark, data, folder):
    orders = queries.late_delivery_model(spark, data, folder=folder).toPandas()
    assert orders.late_probability.between(0, 1).all() and orders.order_id.is_unique
    labeled_orders = orders.dropna()
    assert (
        area_under_roc(
            labeled_orders.is_delivered_late, labeled_orders.late_probability
        )
        >= 0.70
    )


def test_review_model_classifies_comments_and_can_be_reloaded(
    spark, frame, data, folder
):
    labeled_reviews = (
        queries.review_text_model(spark, data, folder=folder)
        .toPandas()
        .dropna(subset="is_bad")
    )
    assert (
        area_under_roc(labeled_reviews.is_bad, labeled_reviews.bad_probability) >= 0.85
    )

    # These review comments are synthetic.
    comments = frame(
        f"{MESSAGE} string", ["it was cracked"], ["  IT WAS Cracked\n"], ["zxqv"]
    )
    lowercase_score, mixed_case_score, unseen_token_score = (
        score_reviews(comments, PipelineModel.load(f"{folder}/model"))
        .toPandas()
        .bad_probability
    )
    assert lowercase_score == mixed_case_score > unseen_token_score


def test_lifetime_model_forecasts_purchases_for_next_180_days(spark, data, folder):
    history = Marketplace.from_extract(spark, data).purchased_before(
        datetime(2024, 7, 1)
    )
    customers = lifetime.predict_ltv(
        history.paid_orders, folder, horizon_days=180
    ).toPandas()
    sql = f"""
    SELECT person, count(DISTINCT bought_on) FROM ({DATED_ORDERS})
    WHERE {IS_VALID} AND bought_on - DATE '2024-07-01' BETWEEN 0 AND 179 GROUP BY 1
    """
    actual_purchases = (
        customers[CUSTOMER_UNIQUE_ID].map(dict(run_sql(data, sql)[1])).fillna(0)
    )
    assert customers.expected_purchases.sum() == pytest.approx(
        actual_purchases.sum(), rel=0.2
    )
    assert area_under_roc(actual_purchases > 0, customers.p_active) > 0.8
    assert (
        customers.p_active.between(0, 1).all() and (customers.remaining_ltv >= 0).all()
    )
