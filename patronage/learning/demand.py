"""Weekly demand forecasts per category, for inventory and campaign planning.

A category's weekly sales are noisy, but its market share is stable. The market total is therefore forecast with a
trend that is robust to sales spikes, then allocated to categories by recency-weighted share.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.columns import PURCHASED_AT
from patronage.functions.numbers import zero_if_null, safe_divide
from patronage.learning.fitting import save_metrics
from patronage.models.marketplace import Marketplace
from patronage.models.orders import filter_valid_orders
from patronage.scratch import materialize
from patronage.sources.extract import export

CATEGORY = "product_category_name"
WEEKS_PER_YEAR = 52
SHARE_HALF_LIFE_WEEKS = 26
# Fraction of the previous week's growth that carries over to each forecast week.
TREND_DAMPING = 0.85


def forecast_demand(
    market: Marketplace, cutoff: datetime, output_dir: str, weeks: int = 13
) -> DataFrame:
    """Return forecast and actual weekly units from the Monday of the `cutoff` week, for each category sold before it.

    Forecasts are written to `<output_dir>/forecasts`. `<output_dir>/quality` compares their absolute error with a
    baseline that predicts each category's mean over the last 52 weeks.
    """
    forecast_start = cutoff.date() - timedelta(cutoff.weekday())
    week = F.col("week")
    units = F.col("units")
    weekly_sales = materialize(
        market.items.join(filter_valid_orders(market.orders), "order_id")
        .join(market.products, "product_id")
        .dropna(subset=[CATEGORY, PURCHASED_AT])
        .groupBy(
            CATEGORY,
            F.floor(F.datediff(PURCHASED_AT, F.lit(forecast_start)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.count("*").alias("units"))
    )
    past_sales = weekly_sales.filter(week < 0).withColumn(
        "recent_units", units * F.pow(2.0, week / SHARE_HALF_LIFE_WEEKS)
    )
    weekly_totals = dict(
        past_sales.filter(week >= -WEEKS_PER_YEAR).groupBy(week).sum("units").collect()
    )
    category_stats = past_sales.groupBy(CATEGORY).agg(
        F.sum("recent_units").alias("recent_units"),
        (
            zero_if_null(F.sum(F.when(week >= -WEEKS_PER_YEAR, units))) / WEEKS_PER_YEAR
        ).alias("baseline"),
    )
    share = zero_if_null(
        safe_divide("recent_units", past_sales.agg(F.sum("recent_units")).scalar())
    )
    forecasts = materialize(
        category_stats.select(
            "*",
            F.posexplode(F.lit(forecast_weekly_totals(weekly_totals, weeks))).alias(
                "week", "market_units"
            ),
        )
        .join(weekly_sales, [CATEGORY, "week"], "left")
        .select(
            CATEGORY,
            F.date_add(F.lit(forecast_start), 7 * week).alias("week_start"),
            zero_if_null(units).alias("actual_units"),
            (share * F.col("market_units")).alias("forecast_units"),
            "baseline",
        )
    )
    error_exprs = (
        F.sum(F.abs(F.col("actual_units") - F.col(prediction)))
        for prediction in ("forecast_units", "baseline")
    )
    metrics = forecasts.agg(F.sum("actual_units"), *error_exprs).toDF(
        "actual_units", "forecast_error", "baseline_error"
    )
    save_metrics(
        weekly_sales.sparkSession, f"{output_dir}/quality", metrics.first().asDict()
    )
    return export(forecasts.drop("baseline"), f"{output_dir}/forecasts")


def forecast_weekly_totals(weekly_totals: dict[int, int], weeks: int) -> list[float]:
    """Forecast weeks 0, 1, ... from weeks -1, -2, ... with a damped Theil-Sen trend from the recent median level."""
    week_offsets = np.arange(min(weekly_totals, default=-1), 0)
    values = np.array([weekly_totals.get(offset, 0) for offset in week_offsets])
    start_idx, end_idx = np.triu_indices(len(week_offsets), 1)
    slope = (
        np.median((values[end_idx] - values[start_idx]) / (end_idx - start_idx))
        if len(week_offsets) > 1
        else 0
    )
    level = np.median((values - slope * (week_offsets + 1))[-weeks:])
    return np.maximum(
        level + slope * np.cumsum(TREND_DAMPING ** np.arange(1, weeks + 1)), 0
    ).tolist()
