"""DuckDB reference queries for the build outputs, used as expected results in tests."""

from patronage.models import duckdb_sql as models
from patronage.plans import lineage
from patronage.plans.inventory import KEY_COLUMNS
from patronage.quality.duckdb_sql import VALIDATED_SOURCES, UNRECONCILED_ORDERS
from patronage.quality.model_checks import MODEL_CHECKS
from patronage.quality.suite import Check

SOURCE_ORDERS = "SELECT * FROM raw_orders"

MODEL_QUERIES = {
    "stg_customers": models.STAGED_CUSTOMERS,
    "stg_orders": models.STAGED_ORDERS,
    "stg_order_items": models.STAGED_ITEMS,
    "stg_order_payments": models.STAGED_PAYMENTS,
    "stg_order_reviews": models.STAGED_REVIEWS,
    "stg_products": models.STAGED_PRODUCTS,
    "stg_sellers": models.STAGED_SELLERS,
    "stg_category_translation": models.STAGED_TRANSLATIONS,
    "geo_centroids": models.GEO_CENTROIDS,
    "customer_orders": models.CUSTOMER_ORDERS,
    "order_payments_summary": models.PAYMENTS_SUMMARY,
    "customer_location_current": models.CURRENT_LOCATIONS,
    "order_items_enriched": models.ENRICHED_ITEMS,
    "customer_location_snapshot": "FROM customer_location_current WHERE customer_unique_id IS NOT NULL",
    "dim_customers": models.DIM_CUSTOMERS,
    "customer_rfm": models.CUSTOMER_RFM,
    "customer_churn_risk": models.CUSTOMER_CHURN_RISK,
    "customer_ltv": models.CUSTOMER_LTV,
}

MODEL_CTES = "WITH " + ", ".join(
    f"{name} AS MATERIALIZED ({sql})" for name, sql in MODEL_QUERIES.items()
)

_RULE_VIOLATIONS = {
    "non_negative_ltv": "FROM customer_ltv WHERE least(historical_ltv, estimated_ltv) < 0",
    "payment_reconciliation": UNRECONCILED_ORDERS,
    "mart_coverage": """
        (SELECT #1 FROM customer_churn_risk EXCEPT SELECT #1 FROM customer_ltv)
        UNION ALL (SELECT #1 FROM customer_ltv EXCEPT SELECT #1 FROM customer_churn_risk)
        UNION ALL (SELECT #1 FROM customer_rfm EXCEPT SELECT #1 FROM customer_churn_risk)
    """,
}


def _violations_sql(check: Check) -> str:
    model, column = check.model, check.column
    match check.name:
        case "not_null":
            return f"FROM {model} WHERE {column} IS NULL"
        case "unique":
            return f"SELECT {column} FROM {model} GROUP BY 1 HAVING count({column}) > 1"
        case "accepted_values":
            return f"SELECT DISTINCT {column} FROM {model} WHERE {column} NOT IN {check.allowed}"
        case "relationships":
            return f"FROM {model} ANTI JOIN {check.parent} USING ({column}) WHERE {column} IS NOT NULL"
    return _RULE_VIOLATIONS[check.name]


_CHECK_COUNTS = " UNION ALL ".join(f"""
    SELECT '{check.model}' AS model, '{check.column}' AS column_name, '{check.name}' AS check_name,
        '{check.severity}' AS severity, count(*) AS failures
    FROM ({_violations_sql(check)})
    """ for check in MODEL_CHECKS)

QUALITY_REPORT = f"{MODEL_CTES} SELECT *, if(failures = 0, 'pass', severity) AS status FROM ({_CHECK_COUNTS})"

MODEL_INVENTORY = MODEL_CTES + " UNION ALL ".join(f"""
    SELECT '{model}' AS model, '{"view" if model in lineage.VIEWS else "table"}' AS kind, count(*) AS row_count,
        count(DISTINCT {KEY_COLUMNS[model]}) AS distinct_keys
    FROM {model}
    """ for model in MODEL_QUERIES if model != lineage.HISTORY_MODEL)

_GATED_RUN = f"""
{MODEL_CTES},
faulty AS MATERIALIZED (SELECT model AS name FROM ({_CHECK_COUNTS}) WHERE failures > 0 AND severity = 'error')
""" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS size,
        CASE WHEN EXISTS (FROM faulty WHERE name <> '{model}' AND name IN {lineage.with_ancestors([model])})
            THEN 'skipped' WHEN '{model}' IN (FROM faulty) THEN 'failed' ELSE 'built' END AS status
    FROM {model}
    """ for model in MODEL_QUERIES
)

_VALID_ROW_QUERIES = {
    table: f"SELECT * EXCLUDE (reason) FROM ({sql}) WHERE reason IS NULL"
    for table, sql in VALIDATED_SOURCES.items()
}

GATED_BUILDS = f"""
SELECT run_no, model, status, if(status = 'skipped', NULL, size) AS row_count
FROM (SELECT 1 AS run_no, * FROM ({_GATED_RUN}) UNION ALL SELECT 2, * FROM ({models.over(_GATED_RUN, **_VALID_ROW_QUERIES)}))
"""
