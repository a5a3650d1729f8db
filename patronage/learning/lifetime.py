"""Customer lifetime value from probabilistic models of purchasing, dropout and spend.

Purchases follow the MBG/NBD model (Batislam, Denizel and Filiztekin, 2007). Each customer has a
Gamma(r, alpha) purchase rate and a Beta(a, b) probability of dropping out permanently after every purchase,
including the first. This suits a marketplace where most customers buy once. Purchase value follows the
Gamma-Gamma model (Fader, Hardie and Lee, 2005). A customer's orders on the same day count as one purchase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.columns import TOTAL_PAYMENT_VALUE, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.numbers import zero_if_null
from patronage.learning.fitting import save_metrics
from patronage.learning.likelihood import log_gamma, maximize_likelihood
from patronage.models.orders import filter_dated_orders, filter_valid_orders
from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize
from patronage.session import run_concurrently


def predict_ltv(
    paid_orders: DataFrame, output_dir: str, horizon_days: int = 3 * 365
) -> DataFrame:
    """Predict each customer's probability of being active, and their expected purchases and spend over the horizon."""
    spark = paid_orders.sparkSession
    people = materialize(summarize_purchase_histories(paid_orders))
    purchase_params, spend_params = run_concurrently(
        spark, lambda fit: fit(people), (fit_buying, fit_spending)
    )
    save_metrics(spark, f"{output_dir}/parameters", purchase_params | spend_params)

    # The forecast depends only on `repeats` and `age`, so compute it once per distinct pair.
    purchases_if_active = _expected_purchases_if_active(horizon_days, **purchase_params)
    forecasts = (
        people.select("repeats", "age")
        .distinct()
        .withColumn("if_active", purchases_if_active)
    )
    p = spend_params["p"]
    q = spend_params["q"]
    scale = spend_params["scale"]
    p_active = F.exp(-_softplus(_dropout_log_odds(**purchase_params)))
    expected_purchases = p_active * F.col("if_active")
    expected_value = p * (scale + F.col("paid_total")) / (p * F.col("paid_days") + q)
    return null_safe_join(people, forecasts, ["repeats", "age"]).select(
        CUSTOMER_UNIQUE_ID,
        F.col("repeats").alias("repeat_purchases"),
        (F.col("age") - F.col("span")).alias("recency_days"),
        "historical_spend",
        p_active.alias("p_active"),
        expected_purchases.alias("expected_purchases"),
        expected_value.alias("expected_purchase_value"),
        (expected_purchases * expected_value).alias("remaining_ltv"),
    )


def summarize_purchase_histories(paid_orders: DataFrame) -> DataFrame:
    """Return each customer's `repeats`, spend, and days from first purchase to the last (`span`) and to now (`age`)."""
    is_paid = F.col("spend") > 0
    people = materialize(
        filter_valid_orders(filter_dated_orders(paid_orders))
        .groupBy(CUSTOMER_UNIQUE_ID, F.to_date(PURCHASED_AT).alias("day"))
        .agg(F.sum(TOTAL_PAYMENT_VALUE).alias("spend"))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            (F.count("*") - 1).alias("repeats"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_if(is_paid).alias("paid_days"),
            zero_if_null(F.sum(F.when(is_paid, F.col("spend"))))
            .cast("double")
            .alias("paid_total"),
            zero_if_null(F.sum("spend"))
            .cast("decimal(30,2)")
            .alias("historical_spend"),
        )
    )
    as_of_date = people.agg(F.max("last_day") + 1).scalar()
    return people.withColumns(
        {
            "span": F.datediff("last_day", "first_day"),
            "age": F.datediff(as_of_date, "first_day"),
        }
    )


def fit_buying(people: DataFrame) -> dict[str, float]:
    """Fit MBG/NBD `r`, `alpha`, `a` and `b`. Identical histories are grouped, so the date range bounds each scan."""
    repeats = F.col("repeats")

    def log_likelihood(r: Column, alpha: Column, a: Column, b: Column) -> Column:
        purchase_term = (
            log_gamma(r + repeats)
            - log_gamma(r)
            + r * F.log(alpha)
            - (r + repeats) * F.log(alpha + F.col("age"))
        )
        survival_term = (
            log_gamma(b + repeats + 1)
            - log_gamma(b)
            + log_gamma(a + b)
            - log_gamma(a + b + repeats + 1)
        )
        return F.col("count") * (
            purchase_term + survival_term + _softplus(_dropout_log_odds(r, alpha, a, b))
        )

    history_counts = materialize(people.groupBy("repeats", "span", "age").count())
    return maximize_likelihood(
        history_counts, log_likelihood, {"r": 1.0, "alpha": 100.0, "a": 1.0, "b": 1.0}
    )


def fit_spending(people: DataFrame) -> dict[str, float]:
    """Fit Gamma-Gamma `p`, `q` and `scale`. Here `q` is the usual shape minus one, which keeps the mean finite."""
    paid_days = F.col("paid_days")
    paid_total = F.col("paid_total")

    def log_likelihood(p: Column, q: Column, scale: Column) -> Column:
        customer_shape, prior_shape = p * paid_days, q + 1
        log_beta = (
            log_gamma(customer_shape)
            + log_gamma(prior_shape)
            - log_gamma(customer_shape + prior_shape)
        )
        return -F.col("count") * (
            log_beta
            + customer_shape * F.log1p(scale / paid_total)
            + prior_shape * F.log1p(paid_total / scale)
        )

    spend_counts = materialize(
        people.filter(paid_days > 0).groupBy(paid_days, paid_total).count()
    )
    mean_value = spend_counts.agg(F.avg(paid_total / paid_days)).first()[0] or 1.0
    return maximize_likelihood(
        spend_counts, log_likelihood, {"p": 2.0, "q": 2.0, "scale": mean_value}
    )


def _dropout_log_odds(
    r: Column | float, alpha: Column | float, a: Column | float, b: Column | float
) -> Column:
    repeats = F.col("repeats")
    return F.log(a / (b + repeats)) + (r + repeats) * F.log(
        (alpha + F.col("age")) / (alpha + F.col("span"))
    )


def _softplus(value: Column) -> Column:
    """Compute `log(1 + exp(value))` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _expected_purchases_if_active(
    horizon_days: int, r: float, alpha: float, a: float, b: float
) -> Column:
    """Sum over n the probability of at least n purchase occasions times the probability of surviving to the n-th.

    The number of occasions is negative binomial; the sum is truncated far into its tail.
    """
    repeats = F.col("repeats")
    shape = r + repeats
    odds = horizon_days / (alpha + F.col("age"))
    num_terms = F.ceil(shape * odds + 12 * F.sqrt((shape + 1) * odds * (1 + odds)) + 12)

    def build_state(
        log_pmf: Column, tail_prob: Column, survival_prob: Column, total: Column
    ) -> Column:
        return F.struct(
            log_pmf.alias("log_exactly"),
            tail_prob.alias("at_least"),
            survival_prob.alias("staying"),
            total.alias("total"),
        )

    def add_term(acc: Column, n: Column) -> Column:
        tail_prob = acc["at_least"] - F.exp(acc["log_exactly"])
        return build_state(
            acc["log_exactly"] + F.log((shape + n - 1) / n * odds / (1 + odds)),
            tail_prob,
            acc["staying"] * (b + repeats + n) / (a + b + repeats + n),
            acc["total"] + tail_prob * acc["staying"],
        )

    initial_state = build_state(
        -shape * F.log1p(odds), F.lit(1.0), F.lit(1.0), F.lit(0.0)
    )
    return F.aggregate(F.sequence(F.lit(1), num_terms), initial_state, add_term)[
        "total"
    ]
