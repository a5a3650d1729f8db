from decimal import Decimal
from math import sqrt

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models.duckdb_sql import CHURN_TIERS
from patronage.reports.queries import campaign_holdout_sample
from patronage.reports.segments import revenue_concentration, with_holdout
from tests.comparing import assert_matches_sql, assert_same_rows


def test_holdout_is_about_ten_percent_of_each_tier_and_id_range(spark, sample):
    assignments_df = campaign_holdout_sample(spark, sample)
    assert_matches_sql(assignments_df.drop("is_holdout"), sample, CHURN_TIERS)
    customers_pdf = assignments_df.toPandas().sort_values(CUSTOMER_UNIQUE_ID)
    halves = (
        customers_pdf[: len(customers_pdf) // 2],
        customers_pdf[len(customers_pdf) // 2 :],
    )
    for group in (
        customers_pdf,
        *halves,
        *(tier for _, tier in customers_pdf.groupby("churn_risk_tier")),
    ):
        assert abs(group.is_holdout.sum() - len(group) / 10) <= 1 + 1.5 * sqrt(
            len(group)
        )


def test_holdout_assignment_depends_on_campaign_but_not_other_customers(spark):
    def get_holdout_ids(customer_count, campaign):
        customers_df = spark.range(customer_count).selectExpr(
            f"string(id) AS {CUSTOMER_UNIQUE_ID}"
        )
        return {
            int(row[CUSTOMER_UNIQUE_ID])
            for row in with_holdout(customers_df, campaign)
            .where("is_holdout")
            .collect()
        }

    assert get_holdout_ids(200, "spring") == {
        customer_id
        for customer_id in get_holdout_ids(500, "spring")
        if customer_id < 200
    }
    assert get_holdout_ids(200, "spring") != get_holdout_ids(200, "autumn")


def test_abc_class_uses_cumulative_share_of_preceding_ranks(frame):
    spend = {"a": 80, "b": 15, "c": 5, "refunded": -1, None: 50}
    customers_df = frame(
        f"{CUSTOMER_UNIQUE_ID} string, lifetime_spend decimal(30,2)",
        *((key, Decimal(spend[key])) for key in spend),
    )
    expected = [("a", 80, 1, 0.8, "A"), ("b", 15, 2, 0.95, "B"), ("c", 5, 3, 1.0, "C")]
    assert_same_rows(revenue_concentration(customers_df), expected)
