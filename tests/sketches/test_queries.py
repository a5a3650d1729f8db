"""Compare each approximate query with the exact result."""

from bisect import bisect_left, bisect_right
from math import inf

import pytest

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.models.duckdb_sql import (
    CUSTOMER_RFM,
    DATED_ORDERS,
    IS_VALID,
    PAID_ORDERS,
)
from patronage.sketches import queries
from patronage.sources.schemas import EXTRACT_SCHEMAS, RAW_SCHEMAS
from tests.comparing import assert_same_rows, run_sql


def run_exact_query(extract, sql):
    return run_sql(extract, sql)[1]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_rfm_scores_match_percentile_rank_within_tolerance(spark, extract):
    customers = queries.approx_rfm_scores(spark, extract).collect()
    metrics_sql = f"SELECT {CUSTOMER_UNIQUE_ID}, recency_days, frequency, monetary FROM ({CUSTOMER_RFM}) WHERE {CUSTOMER_UNIQUE_ID} IS NOT NULL"
    assert_same_rows(
        [customer[:4] for customer in customers], run_exact_query(extract, metrics_sql)
    )
    ranking_values = {
        "r_score": [
            inf if customer.recency_days is None else -customer.recency_days
            for customer in customers
        ],
        "f_score": [customer.frequency for customer in customers],
        "m_score": [
            -inf if customer.monetary is None else customer.monetary
            for customer in customers
        ],
    }
    tolerance = 0.01 + 1 / len(customers)
    for score_column, values in ranking_values.items():
        sorted_values, value_score_pairs = sorted(values), sorted(
            {
                (value, customer[score_column])
                for value, customer in zip(values, customers)
            }
        )
        assert len(value_score_pairs) == len(set(values))
        assert [score for _, score in value_score_pairs] == sorted(
            score for _, score in value_score_pairs
        )
        for value, score in value_score_pairs:
            fraction_below = bisect_left(sorted_values, value) / len(customers)
            assert (
                1 + int(5 * max(fraction_below - tolerance, 0))
                <= score
                <= min(1 + int(5 * (fraction_below + tolerance)), 5)
            )


def test_approx_distinct_customers_at_every_cube_level(spark, extract):
    sql = f"""
    SELECT ['month_state', 'month', 'state', 'all'][1 + grouping(month, customer_state)], month, customer_state,
        count(*), count(DISTINCT person)
    FROM (SELECT *, date_trunc('month', bought_at)::DATE AS month FROM ({DATED_ORDERS}))
    GROUP BY CUBE (month, customer_state)
    """
    estimates = {
        row[:4]: row.approx_persons
        for row in queries.approx_active_customers(spark, extract).collect()
    }
    assert estimates == {
        row[:4]: approx_count(row[4]) for row in run_exact_query(extract, sql)
    }


def test_approx_percentiles_are_order_values_within_rank_tolerance(spark, extract):
    sql = f"""
    SELECT customer_state, list_sort(list(total_payment_value)) FROM ({PAID_ORDERS})
    WHERE {IS_VALID} AND total_payment_value IS NOT NULL GROUP BY 1
    """
    values_by_state = dict(run_exact_query(extract, sql))
    estimates = queries.approx_order_value_percentiles(spark, extract).collect()
    assert {row[0]: row.order_count for row in estimates} == {
        state: len(values_by_state[state]) for state in values_by_state
    }
    for state, count, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(values_by_state[state], value) + 1,
                bisect_right(values_by_state[state], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 1 + 0.002 * count for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, extract):
    heavy_hitters = queries.approx_heavy_hitters(spark, extract).collect()
    tables = {
        "seller_id": "raw_order_items",
        "product_id": "raw_order_items",
        "customer_unique_id": "raw_customers",
    }
    for column, table in tables.items():
        exact_counts = dict(
            run_exact_query(
                extract,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(exact_counts.values())
        reported = {
            row.key_value: row for row in heavy_hitters if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= total / 100
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total_rows == total
            assert (
                abs(row.approx_rows - exact_counts[value])
                <= total / 200
                <= exact_counts[value]
            )


def test_every_raw_column_is_profiled(spark, extract):
    profiles = queries.approx_source_profile(spark, extract).collect()
    assert len(profiles) == sum(len(EXTRACT_SCHEMAS[source]) for source in RAW_SCHEMAS)
    sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        for table, column, *_ in profiles
    )
    assert {row[:4]: row.approx_distinct for row in profiles} == {
        row[:4]: approx_count(row[4]) for row in run_exact_query(extract, sql)
    }


def test_empty_column_has_zero_distinct_count(spark, empty):
    assert {
        row.approx_distinct
        for row in queries.approx_source_profile(spark, empty).collect()
    } == {0}
