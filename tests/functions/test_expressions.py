from datetime import date, datetime
from hashlib import md5
from math import pi

import pytest
from pyspark.sql import functions as F

from patronage.functions.geo import EARTH_RADIUS_KM, great_circle_km
from patronage.functions.keys import surrogate_key
from patronage.functions.numbers import safe_divide
from patronage.functions.rules import CHURN_RULE, ChurnRule, rfm_segment
from patronage.functions.sql import quote_identifier, quote_text
from patronage.functions.text import bigrams, normalize_place_name, ngrams, tokens
from patronage.functions.times import timestamp_ntz_literal, month_start, months_apart
from tests.extracts import EDGE_CASE_STRINGS


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def test_quoting_preserves_special_characters(spark):
    assert (
        tuple(
            spark.sql(f"SELECT {', '.join(map(quote_text, EDGE_CASE_STRINGS))}").first()
        )
        == EDGE_CASE_STRINGS
    )
    assert spark.sql(f"SELECT 1 AS {quote_identifier('a `b`.c')}").columns == [
        "a `b`.c"
    ]


def test_surrogate_key_uses_placeholder_for_null(value):
    assert (
        value(surrogate_key(F.lit("o1"), F.lit(1)))
        == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    )
    assert value(surrogate_key(F.lit(None), F.lit(1))) == md5(b"_null_-1").hexdigest()


def test_safe_divide_by_zero_returns_null(value):
    assert value(safe_divide(F.lit(1), F.lit(0))) is None


def test_time_functions_ignore_session_time_zone(value):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    assert value(timestamp_ntz_literal(dst_gap_timestamp)) == dst_gap_timestamp
    assert value(month_start(timestamp_ntz_literal(datetime(2024, 3, 1)))) == date(
        2024, 3, 1
    )
    assert value(months_apart(F.lit(date(2024, 1, 1)), F.lit(date(2023, 12, 31)))) == 1


@pytest.mark.parametrize(
    ("lat", "lng", "half_turns"),
    [(10.0, 20.0, 0), (-80.0, 20.0, 0.5), (-10.0, -160.0, 1)],
)
def test_great_circle_distance(value, lat, lng, half_turns):
    start, end = (
        F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lng"))
        for a, b in [(10.0, 20.0), (lat, lng)]
    )
    assert value(great_circle_km(start, end)) == pytest.approx(
        half_turns * pi * EARTH_RADIUS_KM
    )


def test_churn_tiers_change_the_day_after_each_threshold(frame):
    expected = {
        **{
            (90, 1): "Low",
            (91, 1): "Medium",
            (180, 1): "Medium",
            (181, 1): "High",
            (None, 1): "Low",
        },
        **{(91, 2): "Low", (180, 2): "Low", (181, 2): "Medium"},
    }
    customers = frame("days int, orders int", *expected)
    tiers = customers.select("*", CHURN_RULE.tier(customers.days, customers.orders))
    assert {(days, orders): tier for days, orders, tier in tiers.collect()} == expected


def test_churn_thresholds_are_configurable(value):
    assert (
        value(ChurnRule(quiet_days=10, silent_days=20).tier(F.lit(21), F.lit(1)))
        == "High"
    )


def test_rfm_segment_uses_first_matching_rule(frame):
    expected = {
        **{
            (4, 4, 4): "Champions",
            (5, 5, 3): "Loyal",
            (1, 4, 3): "Loyal",
            (4, 2, 5): "New",
        },
        **{(2, 3, 5): "At Risk", (1, 5, 2): "At Risk", (2, 2, 5): "Hibernating"},
        **{
            (3, 1, 1): "Needs Attention",
            (5, 5, 2): "Needs Attention",
            (5, 3, 5): "Needs Attention",
        },
    }
    scores = frame("r int, f int, m int", *expected)
    segments = scores.select("*", rfm_segment(scores.r, scores.f, scores.m))
    assert {row[:3]: row[3] for row in segments.collect()} == expected


def test_normalizes_place_name_case_accents_and_whitespace(frame):
    names = frame("name string", ["São  Bento "], ["\tSÃO\nBENTO"], [None])
    assert [
        row[0] for row in names.select(normalize_place_name(names.name)).collect()
    ] == ["sao bento", "sao bento", None]


def test_tokens_bigrams_and_ngrams(value):
    words = tokens(F.lit(" NOT good!\U0001f620"))
    assert value(words) == ["not", "good", "\U0001f620"]
    assert value(bigrams(words)) == ["not good", "good \U0001f620"]
    assert value(ngrams(words, 2)) == [
        "not",
        "not good",
        "good",
        "good \U0001f620",
        "\U0001f620",
    ]
    assert (
        value(bigrams(tokens(F.lit("")))) == value(ngrams(tokens(F.lit("")), 2)) == []
    )
