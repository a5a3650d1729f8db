from datetime import date

import pytest

from patronage.learning.demand import forecast_demand, forecast_weekly_totals
from patronage.learning.queries import CUTOFF, category_demand_forecast
from tests.extracts import make_marketplace, make_purchase, make_valid_tables


def test_trend_is_robust_to_sales_spike():
    weekly_sales = {week: 1000 + 10 * week for week in range(-52, 0)}
    assert forecast_weekly_totals(weekly_sales | {-3: 9000}, 13) == pytest.approx(
        forecast_weekly_totals(weekly_sales, 13)
    )
    assert (
        990
        < forecast_weekly_totals(weekly_sales, 13)[0]
        < forecast_weekly_totals(weekly_sales, 13)[-1]
        < 1120
    )
    assert (
        forecast_weekly_totals({}, 2) == [0, 0]
        and min(forecast_weekly_totals({-2: 100, -1: 1}, 13)) == 0
    )


def test_orders_after_cutoff_count_as_actuals_but_are_excluded_from_training(
    spark, tmp_path
):
    training_purchases = [
        make_purchase("o1", "A", "2024-06-30 23:59", "1"),
        make_purchase("o2", "A", "2024-06-24", "1"),
    ]
    holdout_purchases = [
        make_purchase("o3", "A", "2024-07-07 23:59", "1"),
        make_purchase("o4", "A", "2024-07-01", "1", order_status=None),
    ]
    forecast = forecast_demand(
        make_marketplace(
            spark, **make_valid_tables(*training_purchases, *holdout_purchases)
        ),
        CUTOFF,
        str(tmp_path),
        weeks=2,
    )
    assert sorted(forecast.collect()) == [
        ("cozinha", date(2024, 7, 1), 1, 2.0),
        ("cozinha", date(2024, 7, 8), 0, 2.0),
    ]


def test_forecast_outperforms_prior_year_mean(spark, samples, tmp_path):
    category_demand_forecast(spark, f"{samples}/sf0.1", folder=str(tmp_path))
    metrics = dict(spark.read.parquet(f"{tmp_path}/quality").collect())
    assert metrics["forecast_error"] < metrics["baseline_error"]
