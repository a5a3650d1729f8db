from patronage.reports import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.segment_value_cube: duckdb_sql.SEGMENT_VALUE_CUBE,
        queries.rfm_segment_migration: duckdb_sql.SEGMENT_MIGRATION,
        queries.winback_targets: duckdb_sql.WINBACK_TARGETS,
        queries.revenue_concentration: duckdb_sql.REVENUE_CONCENTRATION,
        queries.top_products_by_segment: duckdb_sql.TOP_PRODUCTS_BY_SEGMENT,
        queries.cohort_retention: duckdb_sql.COHORT_RETENTION,
        queries.customer_growth_accounting: duckdb_sql.GROWTH_ACCOUNTING,
        queries.repeat_purchase_survival: duckdb_sql.REPEAT_PURCHASE_SURVIVAL,
        queries.rolling_active_customers: duckdb_sql.ROLLING_ACTIVE_CUSTOMERS,
        queries.churn_tier_history: duckdb_sql.CHURN_TIER_HISTORY,
        queries.late_delivery_impact: duckdb_sql.LATE_DELIVERY_IMPACT,
        queries.churn_rule_backtest: duckdb_sql.CHURN_RULE_BACKTEST,
        queries.ltv_backtest: duckdb_sql.LTV_BACKTEST,
        queries.point_in_time_features: duckdb_sql.POINT_IN_TIME_FEATURES,
        queries.category_monthly_revenue: duckdb_sql.CATEGORY_MONTHLY_REVENUE,
        queries.payment_mix: duckdb_sql.PAYMENT_MIX,
        queries.seller_scorecard: duckdb_sql.SELLER_SCORECARD,
        queries.delivery_lane_performance: duckdb_sql.DELIVERY_LANE_PERFORMANCE,
        queries.late_delivery_causes: duckdb_sql.LATE_DELIVERY_CAUSES,
        queries.order_fulfillment_funnel: duckdb_sql.FULFILLMENT_FUNNEL,
        queries.freight_by_distance: duckdb_sql.FREIGHT_BY_DISTANCE,
        queries.city_name_standardize: duckdb_sql.STANDARD_CITY_NAMES,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
