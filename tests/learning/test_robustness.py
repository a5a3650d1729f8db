"""Model robustness tests for data leakage, a dominant account, and minimal history."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from patronage import Marketplace
from patronage.columns import DELIVERED_AT, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.times import timestamp_ntz_literal
from patronage.learning import delivery, lifetime, outlook, recommendations, review_text
from patronage.learning.clusters import cluster_customers
from patronage.learning.queries import CUTOFF
from tests.comparing import assert_same_rows
from tests.extracts import make_marketplace, make_purchase, make_valid_tables


def churn(market, folder):
    return outlook.predict_churn(market.customer_orders, CUTOFF, folder).select(
        CUSTOMER_UNIQUE_ID, "churn_probability"
    )


def spend(market, folder):
    return outlook.predict_spend(market.paid_orders, CUTOFF, folder).select(
        CUSTOMER_UNIQUE_ID, "predicted_spend"
    )


def lateness(market, folder):
    return delivery.predict_late_delivery(market, CUTOFF, folder).select(
        "order_id", "late_probability"
    )


def without_later_orders(market):
    return market.purchased_before(CUTOFF)


def with_later_orders_delayed(market):
    delayed = F.when(
        F.col(PURCHASED_AT) >= timestamp_ntz_literal(CUTOFF),
        F.col(PURCHASED_AT) + timedelta(days=99),
    )
    return market.replacing(
        orders=market.orders.withColumn(
            DELIVERED_AT, delayed.otherwise(F.col(DELIVERED_AT))
        )
    )


@pytest.mark.parametrize(
    ("predict", "change_future"),
    [
        (churn, without_later_orders),
        (spend, without_later_orders),
        (lateness, with_later_orders_delayed),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, awkward, tmp_path, predict, change_future
):
    market = Marketplace.from_extract(spark, awkward)
    predictions = dict(predict(market, f"{tmp_path}/a").collect())
    assert predictions and all(0 <= value < np.inf for value in predictions.values())
    assert dict(
        predict(change_future(market), f"{tmp_path}/b").collect()
    ) == pytest.approx(predictions)


def test_post_cutoff_scores_do_not_leak_into_review_model(spark, awkward, tmp_path):
    reviews = Marketplace.from_extract(spark, awkward).source("order_reviews")
    rescored = reviews.withColumn(
        "review_score",
        F.expr("if(review_creation_date >= '2024-07', '1', review_score)"),
    )
    original, changed = (
        sorted(
            review_text.predict_bad_reviews(df, CUTOFF, f"{tmp_path}/{name}")
            .toPandas()
            .bad_probability
        )
        for name, df in {"a": reviews, "b": rescored}.items()
    )
    assert original and changed == pytest.approx(original)


def test_spend_model_is_robust_to_dominant_account(spark, samples, tmp_path):
    orders = Marketplace.from_extract(spark, f"{samples}/sf0.1").paid_orders
    skewed_orders = orders.withColumn(
        CUSTOMER_UNIQUE_ID,
        F.expr(f"if(hash(order_id) % 3 = 0, 'reseller', {CUSTOMER_UNIQUE_ID})"),
    )
    scored = outlook.predict_spend(skewed_orders, CUTOFF, f"{tmp_path}/model")
    totals = (
        scored.groupBy(F.col(CUSTOMER_UNIQUE_ID) == "reseller")
        .agg(F.sum("predicted_spend"), F.sum("actual_spend"))
        .collect()
    )
    for _, predicted, actual in totals:
        assert predicted == pytest.approx(float(actual), rel=0.35)


@pytest.mark.parametrize("predict", [churn, spend])
def test_predicts_from_single_recent_order(spark, tmp_path, predict):
    market = make_marketplace(
        spark, **make_valid_tables(make_purchase("o1", "A", "2024-06-01", "10"))
    )
    assert 0 < predict(market, f"{tmp_path}/model").first()[1] < 100


def test_ltv_is_finite_for_extreme_amounts(spark, awkward, tmp_path):
    customers = lifetime.predict_ltv(
        Marketplace.from_extract(spark, awkward).paid_orders, f"{tmp_path}/model"
    )
    assert all(
        0 <= customer.p_active <= 1 and 0 <= customer.remaining_ltv < np.inf
        for customer in customers.collect()
    )


def test_customers_with_identical_features_share_a_cluster(frame, tmp_path):
    schema = f"{CUSTOMER_UNIQUE_ID} string, recency_days int, frequency long, monetary decimal(30,2)"
    metrics = frame(
        schema,
        ("A", 1, 1, None),
        ("B", 1, 1, -5),
        ("undated", None, 1, 1),
        (None, 9, 9, 9),
    )
    cluster_ids = dict(
        cluster_customers(metrics, f"{tmp_path}/model")
        .select(CUSTOMER_UNIQUE_ID, "cluster_id")
        .collect()
    )
    assert cluster_ids.keys() == {"A", "B"} and cluster_ids["A"] == cluster_ids["B"]
    saved_model = PipelineModel.load(f"{tmp_path}/model/model")
    assert saved_model.stages[2].mean.tolist() == pytest.approx(
        [np.log(2), np.log(2), 0]
    )
    assert (
        saved_model.transform(metrics.limit(1)).first().cluster_id == cluster_ids["A"]
    )
    assert_same_rows(
        metrics.sparkSession.read.parquet(f"{tmp_path}/model/centres"), [(0, [0.0] * 3)]
    )


def test_recommendations_match_brute_force_scoring(spark, tmp_path):
    rng = np.random.default_rng(1)
    categories = {f"k{i:03}": ["cama", "cama", "mesa", None][i % 4] for i in range(150)}
    products = list(categories)
    purchased = {
        f"p{i}": set(rng.choice(products, rng.integers(1, 9)).tolist())
        for i in range(40)
    }
    purchased |= {
        "collector": set(products[:-4]),
        "completist": set(products),
        "regular": set(products[::2]),
    }
    orders = [
        make_purchase(customer, customer, "2024-01-01") for customer in purchased
    ] + [make_purchase("later", "p0", "2024-07-01")]
    baskets = {**purchased, "later": products}
    items = [
        {"order_id": order, "product_id": product}
        for order, basket in baskets.items()
        for product in basket
    ]
    catalogue = [
        {"product_id": product, "product_category_name": category}
        for product, category in categories.items()
    ]
    market = make_marketplace(
        spark,
        **make_valid_tables(*orders) | {"order_items": items, "products": catalogue},
    )

    buyer_counts = {
        product: sum(product in basket for basket in purchased.values())
        for product in products
    }
    category_sales = {
        category: sum(
            buyer_counts[product]
            for product in products
            if categories[product] == category
        )
        for category in categories.values()
    }

    def score(customer, product):
        category_purchases = sum(
            categories[other] == categories[product] for other in purchased[customer]
        )
        popularity_prior = recommendations.SMOOTHING_PURCHASES * (
            buyer_counts[product] / sum(category_sales.values())
        )
        return (
            category_purchases
            * (buyer_counts[product] / category_sales[categories[product]])
            + popularity_prior
        )

    def rank_products(customer):
        return sorted(
            set(products) - purchased[customer],
            key=lambda product: (-score(customer, product), product),
        )

    expected = [
        (customer, rank, product)
        for customer in purchased
        for rank, product in enumerate(rank_products(customer)[:10], 1)
    ]
    assert_same_rows(
        recommendations.recommend_products(market, CUTOFF, f"{tmp_path}/model"),
        expected,
    )
