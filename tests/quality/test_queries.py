from patronage.quality import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.check_not_null: duckdb_sql.MISSING_KEYS,
        queries.check_unique: duckdb_sql.DUPLICATE_KEYS,
        queries.check_accepted_values: duckdb_sql.INVALID_VALUES,
        queries.check_relationships: duckdb_sql.ORPHAN_ROWS,
        queries.check_order_timeline: duckdb_sql.STAGES_OUT_OF_ORDER,
        queries.check_non_negative_ltv: duckdb_sql.NEGATIVE_LIFETIME_VALUES,
        queries.check_payment_reconciliation: duckdb_sql.UNRECONCILED_ORDERS,
        queries.check_mart_coverage: duckdb_sql.MART_MISMATCHES,
        queries.uncovered_zip_prefixes: duckdb_sql.UNCOVERED_ZIP_PREFIXES,
        queries.one_sided_orders: duckdb_sql.UNMATCHED_ORDERS,
        queries.reconciliation_drift: duckdb_sql.RECONCILIATION_DRIFT,
        queries.review_quarantine: duckdb_sql.DROPPED_REVIEWS,
        queries.source_quarantine: duckdb_sql.QUARANTINED_ROWS,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
