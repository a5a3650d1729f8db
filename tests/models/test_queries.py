from patronage.models import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.dim_customers: duckdb_sql.DIM_CUSTOMERS,
        queries.customer_rfm: duckdb_sql.CUSTOMER_RFM,
        queries.customer_churn_risk: duckdb_sql.CUSTOMER_CHURN_RISK,
        queries.customer_ltv: duckdb_sql.CUSTOMER_LTV,
        queries.customer_360: duckdb_sql.CUSTOMER_360,
        queries.stg_customers: duckdb_sql.STAGED_CUSTOMERS,
        queries.stg_orders: duckdb_sql.STAGED_ORDERS,
        queries.stg_order_items: duckdb_sql.STAGED_ITEMS,
        queries.stg_order_payments: duckdb_sql.STAGED_PAYMENTS,
        queries.stg_order_reviews: duckdb_sql.STAGED_REVIEWS,
        queries.stg_products: duckdb_sql.STAGED_PRODUCTS,
        queries.stg_sellers: duckdb_sql.STAGED_SELLERS,
        queries.stg_category_translation: duckdb_sql.TRANSLATIONS_IN_USE,
        queries.geo_centroids: duckdb_sql.GEO_CENTROIDS,
        queries.latest_review: duckdb_sql.LATEST_REVIEWS,
        queries.customer_orders: duckdb_sql.CUSTOMER_ORDERS,
        queries.valid_orders: duckdb_sql.VALID_ORDERS,
        queries.order_payments_summary: duckdb_sql.PAYMENTS_SUMMARY,
        queries.orders_with_payment: duckdb_sql.PAID_ORDERS,
        queries.orders_with_review: duckdb_sql.REVIEWED_ORDERS,
        queries.valid_order_facts: duckdb_sql.VALID_ORDER_FACTS,
        queries.order_gaps: duckdb_sql.ORDER_GAPS,
        queries.customer_location_current: duckdb_sql.CURRENT_LOCATIONS,
        queries.order_items_enriched: duckdb_sql.ENRICHED_ITEMS,
        queries.order_item_totals: duckdb_sql.ITEM_TOTALS,
        queries.keyed_order_items: duckdb_sql.KEYED_ITEMS,
        queries.order_value_scores: duckdb_sql.ORDER_VALUE_SCORES,
        queries.customer_order_stats: duckdb_sql.ORDER_STATS,
        queries.customer_spend: duckdb_sql.SPEND,
        queries.avg_order_gap: duckdb_sql.MEAN_ORDER_GAPS,
        queries.avg_review_score: duckdb_sql.MEAN_REVIEW_SCORES,
        queries.late_delivery_rate: duckdb_sql.LATE_DELIVERY_RATES,
        queries.last_order_status: duckdb_sql.LAST_ORDER_STATUSES,
        queries.snapshot_date: duckdb_sql.SNAPSHOT_DATE,
        queries.repeat_lifespan: duckdb_sql.REPEAT_LIFESPAN,
        queries.customer_recency: duckdb_sql.RECENCY,
        queries.rfm_metrics: duckdb_sql.RFM_METRICS,
        queries.churn_features: duckdb_sql.CHURN_FEATURES,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
