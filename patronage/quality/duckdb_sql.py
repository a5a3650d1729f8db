"""DuckDB reference queries that the tests use to verify check and quarantine results."""

from patronage.incremental.duckdb_sql import EDITED_CUSTOMERS, orders_arrived_before_sql
from patronage.models.duckdb_sql import (
    CUSTOMER_LTV,
    CUSTOMER_ORDERS,
    ITEM_TOTALS,
    NUMBERED_REVIEWS,
    PAYMENTS_SUMMARY,
    VALID_ORDERS,
    over,
)

# Accepted order statuses.
STATUSES = "('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')"

MISSING_KEYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, #1 AS row_key FROM {table} WHERE {column} IS NULL"
    for table, columns in {
        "raw_customers": ("customer_id", "customer_unique_id"),
        "raw_orders": ("order_id", "customer_id"),
        "raw_order_items": ("order_id", "product_id", "seller_id"),
        "raw_order_payments": ("order_id",),
        "raw_products": ("product_id",),
        "raw_sellers": ("seller_id",),
    }.items()
    for column in columns
)

DUPLICATE_KEYS = over(
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value, count(*) AS row_count
        FROM {table} GROUP BY {column} HAVING count({column}) > 1
        """
        for table, column in (
            ("raw_customers", "customer_id"),
            ("raw_orders", "order_id"),
            ("raw_order_items", "order_line"),
            ("raw_order_reviews", "review_id"),
            ("raw_order_reviews", "order_id"),
            ("raw_products", "product_id"),
            ("raw_sellers", "seller_id"),
        )
    ),
    raw_order_items="SELECT order_id || '-' || order_item_id AS order_line FROM main.raw_order_items",
)

INVALID_VALUES = f"""
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS bad_value, count(*) AS row_count
FROM raw_orders WHERE order_status NOT IN {STATUSES} GROUP BY order_status
UNION ALL
SELECT 'raw_order_reviews', 'review_score', review_score, count(*)
FROM raw_order_reviews WHERE review_score NOT IN ('1', '2', '3', '4', '5') GROUP BY review_score
"""

ORPHAN_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, order_id AS row_key, {column} AS missing_value
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL
    """
    for child, column, parent in (
        ("raw_orders", "customer_id", "raw_customers"),
        ("raw_order_items", "order_id", "raw_orders"),
        ("raw_order_items", "product_id", "raw_products"),
        ("raw_order_items", "seller_id", "raw_sellers"),
        ("raw_order_payments", "order_id", "raw_orders"),
    )
)

NEGATIVE_LIFETIME_VALUES = (
    f"SELECT * FROM ({CUSTOMER_LTV}) WHERE least(historical_ltv, estimated_ltv) < 0"
)

ORDER_BALANCES = f"""
SELECT order_id, items_total, total_payment_value, abs(total_payment_value - items_total)::DECIMAL(22, 2) AS diff
FROM ({ITEM_TOTALS}) JOIN ({PAYMENTS_SUMMARY}) USING (order_id) WHERE diff IS NOT NULL
"""

UNRECONCILED_ORDERS = f"SELECT * FROM ({ORDER_BALANCES}) WHERE diff > 0.01"

RECONCILIATION_DRIFT = f"""
SELECT *, mismatched_orders * sum(compared_orders) OVER () > 2 * compared_orders * sum(mismatched_orders) OVER ()
    AS is_drifting
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS compared_orders,
        count(*) FILTER (diff > 0.01) AS mismatched_orders, mismatched_orders / compared_orders AS mismatch_rate,
        sum(if(diff > 0.01, total_payment_value - items_total, 0))::DECIMAL(32, 2) AS net_overpaid
    FROM ({ORDER_BALANCES}) JOIN raw_orders USING (order_id) WHERE purchase_month IS NOT NULL GROUP BY 1
)
"""

MART_MISMATCHES = f"""
WITH churn AS (
    SELECT customer_unique_id FROM ({over(CUSTOMER_ORDERS, raw_orders=orders_arrived_before_sql("2024-12-01"))})
),
    ltv AS (SELECT customer_unique_id FROM ({over(CUSTOMER_ORDERS, raw_customers=EDITED_CUSTOMERS)})),
    rfm AS (SELECT customer_unique_id FROM ({over(VALID_ORDERS, raw_customers=EDITED_CUSTOMERS)}))
SELECT *, 'churn_not_in_ltv' AS problem FROM (FROM churn EXCEPT FROM ltv)
UNION ALL SELECT *, 'ltv_not_in_churn' FROM (FROM ltv EXCEPT FROM churn)
UNION ALL SELECT *, 'rfm_not_in_churn' FROM (FROM rfm EXCEPT FROM churn)
"""

UNCOVERED_ZIP_PREFIXES = """
SELECT customer_zip_code_prefix, customer_state FROM raw_customers
EXCEPT SELECT geolocation_zip_code_prefix, geolocation_state FROM raw_geolocation
"""

UNMATCHED_ORDERS = """
WITH sold AS (SELECT order_id FROM raw_order_items), paid AS (SELECT order_id FROM raw_order_payments)
SELECT *, 'items_only' AS side FROM (FROM sold EXCEPT FROM paid)
UNION ALL SELECT *, 'payments_only' FROM (FROM paid EXCEPT FROM sold)
"""

DROPPED_REVIEWS = f"""
SELECT review_id, order_id, review_score,
    CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN newness > 1 THEN 'superseded'
        WHEN ifnull(score, 0) NOT BETWEEN 1 AND 5 THEN 'bad_score' END AS reason
FROM ({NUMBERED_REVIEWS}) WHERE reason IS NOT NULL
"""

_NO_CUSTOMER = """NOT EXISTS (
    FROM main.raw_customers c WHERE c.customer_id = this.customer_id AND customer_unique_id IS NOT NULL)"""
_VALIDATED_ORDERS = f"""
SELECT *,
    CASE WHEN {_NO_CUSTOMER} THEN 'no_customer' WHEN order_status NOT IN {STATUSES} THEN 'bad_status' END AS reason
FROM main.raw_orders this
"""
_NO_ORDER = f"(order_id IN (SELECT order_id FROM ({_VALIDATED_ORDERS}) WHERE reason IS NULL)) IS NOT TRUE"

# One query per table with quarantine rules, adding a `reason` column that is null for valid rows.
VALIDATED_SOURCES = {
    "raw_customers": "SELECT *, if(customer_unique_id IS NULL, 'null_person', NULL) AS reason FROM main.raw_customers",
    "raw_orders": _VALIDATED_ORDERS,
    "raw_order_items": f"""
        SELECT *, CASE WHEN {_NO_ORDER} THEN 'no_order'
            WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'no_product'
            WHEN (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE THEN 'no_seller' END AS reason
        FROM main.raw_order_items
    """,
    "raw_order_payments": f"SELECT *, if({_NO_ORDER}, 'no_order', NULL) AS reason FROM main.raw_order_payments",
    "raw_geolocation": """
        SELECT *, if(geolocation_zip_code_prefix IS NULL, 'null_zip', NULL) AS reason FROM main.raw_geolocation
    """,
}

QUARANTINED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, #1 AS row_key, reason FROM ({validation_sql}) WHERE reason IS NOT NULL"
    for table, validation_sql in VALIDATED_SOURCES.items()
)

STAGES_OUT_OF_ORDER = """
SELECT * FROM (
    SELECT order_id, 'approved' AS stage, order_approved_at AS dated, order_purchase_timestamp AS not_before
    FROM raw_orders
    UNION ALL
    SELECT order_id, 'handed_over', order_delivered_carrier_date, greatest(order_purchase_timestamp, order_approved_at)
    FROM raw_orders
    UNION ALL
    SELECT order_id, 'delivered', order_delivered_customer_date,
        greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date)
    FROM raw_orders
)
WHERE dated < not_before
"""
