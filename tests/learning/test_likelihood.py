import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.learning.lifetime import fit_buying
from patronage.learning.likelihood import (
    ConvergenceError,
    log_gamma,
    maximize_likelihood,
)


def test_log_gamma(frame):
    values = [1e-6, 0.5, 1.0, 3.7, 1e6]
    actual = frame("x double", *zip(values)).select("x", log_gamma(F.col("x")))
    assert dict(actual.collect()) == pytest.approx(
        {x: math.lgamma(x) for x in values}, abs=1e-7
    )


def test_fit_matches_closed_form_estimates(frame):
    values = np.random.default_rng(1).normal(40, 3, 2000)

    def normal_log_likelihood(mean, spread):
        return -F.log(spread) - ((F.col("x") - mean) / spread) ** 2 / 2

    fitted_params = maximize_likelihood(
        frame("x double", *zip(values)),
        normal_log_likelihood,
        {"mean": 20.0, "spread": 10.0},
    )
    assert fitted_params == pytest.approx(
        {"mean": values.mean(), "spread": values.std()}, rel=0.01
    )


def test_fit_raises_convergence_error_after_max_passes(frame):
    with pytest.raises(ConvergenceError, match="After 2 passes"):
        maximize_likelihood(
            frame("x double", [1e6]),
            lambda mean: -((F.col("x") - mean) ** 2),
            {"mean": 1.0},
            2,
        )


def test_purchase_model_recovers_simulation_parameters(frame):
    rng, age = np.random.default_rng(1), 700
    customers = []
    for purchase_rate, dropout_probability in zip(
        rng.gamma(2, 1 / 120, 6000), rng.beta(1.5, 3, 6000), strict=True
    ):
        repeat_purchases, last_purchase_day = 0, 0.0
        while (
            rng.random() > dropout_probability
            and (
                next_purchase_day := last_purchase_day
                + rng.exponential(1 / purchase_rate)
            )
            < age
        ):
            repeat_purchases = repeat_purchases + 1
            last_purchase_day = next_purchase_day
        customers.append((repeat_purchases, round(last_purchase_day), age))
    fitted_params = fit_buying(frame("repeats long, span int, age int", *customers))
    assert fitted_params["r"] / fitted_params["alpha"] == pytest.approx(
        2 / 120, rel=0.1
    )
    assert fitted_params["a"] / (
        fitted_params["a"] + fitted_params["b"]
    ) == pytest.approx(1.5 / 4.5, rel=0.1)
