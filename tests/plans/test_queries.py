from patronage.models.duckdb_sql import CUSTOMER_ORDERS
from patronage.plans import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.model_build: duckdb_sql.MODEL_INVENTORY,
        queries.gated_build: duckdb_sql.GATED_BUILDS,
        queries.quality_report: duckdb_sql.QUALITY_REPORT,
        queries.source_scan: duckdb_sql.SOURCE_ORDERS,
        queries.view_publish: CUSTOMER_ORDERS,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
