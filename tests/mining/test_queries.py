from patronage.mining import duckdb_sql, queries
from tests.comparing import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.person_identity_resolution: duckdb_sql.IDENTITIES,
        queries.dim_identities: duckdb_sql.IDENTITY_DIMENSION,
        queries.product_copurchase_rank: duckdb_sql.COPURCHASE_RANK,
        queries.frequent_category_sets: duckdb_sql.FREQUENT_CATEGORY_SETS,
    }
)
def test_query_matches_reference_sql(extract, query, sql, result):
    assert_matches_sql(result, extract, sql)
