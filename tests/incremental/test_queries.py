from patronage.incremental import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.incremental_order_items: duckdb_sql.INCREMENTAL_ITEMS,
        queries.incremental_items_lookback: duckdb_sql.ITEMS_WITH_LOOKBACK,
        queries.items_past_watermark: duckdb_sql.ITEMS_PAST_WATERMARK,
        queries.high_watermark_audit: duckdb_sql.SKIPPED_ORDERS,
        queries.lookback_coverage: duckdb_sql.LOOKBACK_COVERAGE,
        queries.order_items_month_backfill: duckdb_sql.BACKFILLED_MONTHS,
        queries.corrected_order_lines: duckdb_sql.CORRECTED_ORDER_LINES,
        queries.customer_location_snapshot: duckdb_sql.LOCATION_HISTORY,
        queries.churn_tier_snapshot: duckdb_sql.TIER_HISTORY,
        queries.orders_location_as_of: duckdb_sql.ORDERS_WITH_KNOWN_LOCATION,
        queries.incremental_dim_customers: duckdb_sql.CORRECTED_DIM_CUSTOMERS,
        queries.churn_tier_changes: duckdb_sql.TIER_CHANGES,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
