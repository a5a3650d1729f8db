"""Percentiles and scores from quantile sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import TOTAL_PAYMENT_VALUE, STATE
from patronage.models.orders import filter_valid_orders
from patronage.operators.quantiles import Measure

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def order_value_percentiles(
    paid_orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles for valid orders in each state, without interpolation."""
    estimates = F.percentile_approx(
        TOTAL_PAYMENT_VALUE,
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        filter_valid_orders(paid_orders)
        .filter(F.isnotnull(TOTAL_PAYMENT_VALUE))
        .groupBy(STATE)
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def with_approximate_scores(
    df: DataFrame, measures: Mapping[str, Measure], num_buckets: int = 5
) -> DataFrame:
    """Add a score from 1 (worst) to `num_buckets` per measure, using approximate quantile boundaries to avoid a sort.

    Unlike exact equal-frequency binning, ties always get the same score, so bucket sizes can differ.
    `df` is scanned twice.
    """

    def get_ranking_value(measure: Measure) -> Column:
        value = F.coalesce(F.col(measure.column).cast("double"), F.lit(float("-inf")))
        return value if measure.higher_is_better else -value

    def compute_score(name: str, measure: Measure) -> Column:
        boundaries = (
            F.col("_borders")[name][index] for index in range(num_buckets - 1)
        )
        return sum(
            (
                (get_ranking_value(measure) > boundary).cast("int")
                for boundary in boundaries
            ),
            F.lit(1),
        ).alias(name)

    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    quantile_exprs = (
        F.percentile_approx(
            get_ranking_value(measure), probabilities, PERCENTILE_ACCURACY
        ).alias(name)
        for name, measure in measures.items()
    )
    with_boundaries = df.withColumn(
        "_borders", df.agg(F.struct(*quantile_exprs)).scalar()
    )
    return with_boundaries.select(
        *df.columns,
        *(compute_score(name, measure) for name, measure in measures.items()),
    )
