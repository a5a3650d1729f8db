"""DuckDB reference implementations of the model queries, over the extract's tables.

The tests compare each query with its reference SQL, which uses the simple window functions that the Spark code avoids.
"""


def over(query: str, **tables: str) -> str:
    """Override extract tables in `query` with CTEs. An override can read the original table as `main.<name>`."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes} SELECT * FROM ({query})"


def _parse_timestamp_sql(column: str) -> str:
    matches_format = rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return f"CASE WHEN {matches_format} AND {column} >= '0001' THEN try_cast({column} AS TIMESTAMP) END"


def churn_tier_sql(recency_days: str, order_count: str) -> str:
    """Build the SQL expression that derives the churn risk tier from recency and order count."""
    return f"""CASE
        WHEN {order_count} = 1 THEN CASE WHEN {recency_days} > 180 THEN 'High' WHEN {recency_days} > 90 THEN 'Medium' ELSE 'Low' END
        ELSE CASE WHEN {recency_days} > 180 THEN 'Medium' ELSE 'Low' END
    END"""


IS_VALID = "order_status NOT IN ('canceled', 'unavailable')"

STAGED_CUSTOMERS = "SELECT * FROM raw_customers"
STAGED_PAYMENTS = "SELECT * FROM raw_order_payments"
STAGED_PRODUCTS = "SELECT * FROM raw_products"
STAGED_SELLERS = "SELECT * FROM raw_sellers"
STAGED_TRANSLATIONS = "SELECT * FROM category_translation"
STAGED_ITEMS = "SELECT *, price + freight_value AS item_total FROM raw_order_items"

TRANSLATIONS_IN_USE = """
SELECT t.*, count(product_id) AS product_count
FROM category_translation t LEFT JOIN raw_products USING (product_category_name) GROUP BY ALL
"""

STAGED_ORDERS = """
SELECT COLUMNS('^(order|customer)_'), order_estimated_delivery_date < order_delivered_customer_date AS is_delivered_late
FROM raw_orders
"""

GEO_CENTROIDS = """
SELECT geolocation_zip_code_prefix, avg(COLUMNS('_lat|_lng')), min(COLUMNS('_city|_state'))
FROM raw_geolocation GROUP BY 1
"""

PARSED_REVIEWS = rf"""
SELECT *, {_parse_timestamp_sql("review_creation_date")} AS created, {_parse_timestamp_sql("review_answer_timestamp")} AS answered,
    try_cast(regexp_extract(review_score, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS score
FROM raw_order_reviews
"""

NUMBERED_REVIEWS = f"""
SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY created DESC, answered DESC, review_id DESC, review_score DESC) AS newness
FROM ({PARSED_REVIEWS})
"""

LATEST_REVIEWS = f"""
SELECT * EXCLUDE (created, answered, score, newness) FROM ({NUMBERED_REVIEWS})
WHERE newness = 1 AND order_id IS NOT NULL
"""

STAGED_REVIEWS = f"""
SELECT order_id, review_id, score AS review_score, created AS review_creation_date,
    answered AS review_answer_timestamp
FROM ({NUMBERED_REVIEWS}) WHERE newness = 1 AND order_id IS NOT NULL AND score IN (1, 2, 3, 4, 5)
"""

CUSTOMER_ORDERS = f"""
SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, is_delivered_late, customer_city, customer_state, customer_zip_code_prefix
FROM ({STAGED_ORDERS}) JOIN raw_customers USING (customer_id)
"""

VALID_ORDERS = f"SELECT * FROM ({CUSTOMER_ORDERS}) WHERE {IS_VALID}"

PAYMENTS_SUMMARY = """
SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
    count(DISTINCT payment_type) AS distinct_payment_types, max(payment_installments) AS max_installments
FROM raw_order_payments GROUP BY 1
"""

PAID_ORDERS = f"""
SELECT o.*, total_payment_value FROM ({CUSTOMER_ORDERS}) o LEFT JOIN ({PAYMENTS_SUMMARY}) USING (order_id)
"""

REVIEWED_ORDERS = f"SELECT o.*, review_score FROM ({CUSTOMER_ORDERS}) o LEFT JOIN ({STAGED_REVIEWS}) USING (order_id)"

VALID_ORDER_FACTS = f"""
SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp, total_payment_value, review_score
FROM ({PAID_ORDERS}) LEFT JOIN ({STAGED_REVIEWS}) USING (order_id) WHERE {IS_VALID}
"""

DATED_ORDERS = f"""
SELECT *, customer_unique_id AS person, order_purchase_timestamp AS bought_at,
    order_purchase_timestamp::DATE AS bought_on, total_payment_value AS paid
FROM ({PAID_ORDERS}) WHERE person IS NOT NULL AND bought_at IS NOT NULL
"""

ORDER_GAPS = f"""
SELECT order_id, customer_unique_id, order_purchase_timestamp,
    (order_purchase_timestamp::DATE - lag(order_purchase_timestamp::DATE) OVER timeline)::INT
        AS days_since_previous_order
FROM ({CUSTOMER_ORDERS})
WINDOW timeline AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id)
"""

KEYED_ITEMS = f"""
SELECT md5(coalesce(order_id, '_null_') || '-' || coalesce(order_item_id::VARCHAR, '_null_')) AS order_item_key, *
FROM ({STAGED_ITEMS})
"""

ENRICHED_ITEMS = f"""
SELECT i.* EXCLUDE (shipping_limit_date), product_category_name, product_category_name_english, seller_state,
    order_purchase_timestamp
FROM ({KEYED_ITEMS}) i
JOIN raw_orders USING (order_id)
LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN (FROM raw_products LEFT JOIN category_translation USING (product_category_name)) USING (product_id)
"""

ITEM_TOTALS = """
SELECT order_id, sum(price + freight_value)::DECIMAL(21, 2) AS items_total FROM raw_order_items GROUP BY 1
"""

ORDER_VALUE_SCORES = f"""
SELECT order_id, total_payment_value,
    ntile(5) OVER (ORDER BY total_payment_value NULLS FIRST, order_id)::INT AS higher_is_better_score,
    ntile(5) OVER (ORDER BY total_payment_value DESC NULLS LAST, order_id)::INT AS lower_is_better_score
FROM ({PAYMENTS_SUMMARY}) WHERE order_id IS NOT NULL
"""

SNAPSHOT_DATE = f"SELECT max(order_purchase_timestamp + INTERVAL 24 HOURS) AS snapshot_date FROM ({CUSTOMER_ORDERS})"

CUSTOMER_METRICS = f"""
SELECT customer_unique_id, min(bought_at) AS first_order_date, max(bought_at) AS last_order_date,
    count(*) AS lifetime_order_count,
    first(COLUMNS('customer_(city|state|zip)') ORDER BY bought_at DESC NULLS LAST, order_id DESC),
    first(order_status ORDER BY bought_at DESC NULLS LAST, order_id DESC) AS last_order_status,
    sum(total_payment_value)::DECIMAL(30, 2) AS lifetime_spend,
    avg(days_since_previous_order) AS avg_days_between_orders,
    avg(review_score) AS avg_review_score,
    (((200000 * count(*) FILTER (is_delivered_late) + count(*)) // (2 * count(*))) * 0.00001)::DECIMAL(6, 5)
        AS pct_orders_delivered_late,
    (({SNAPSHOT_DATE})::DATE - max(bought_at)::DATE)::INT AS recency_days
FROM (SELECT *, order_purchase_timestamp AS bought_at FROM ({PAID_ORDERS}))
JOIN (SELECT order_id, days_since_previous_order FROM ({ORDER_GAPS})) USING (order_id)
LEFT JOIN ({STAGED_REVIEWS}) USING (order_id)
GROUP BY 1
"""

CURRENT_LOCATIONS = f"""
SELECT customer_unique_id,
    first(COLUMNS('customer_(city|state|zip)') ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC)
FROM ({CUSTOMER_ORDERS}) GROUP BY 1
"""

ORDER_STATS = f"SELECT customer_unique_id, COLUMNS('_order_(date|count)') FROM ({CUSTOMER_METRICS})"
SPEND = f"SELECT customer_unique_id, lifetime_spend FROM ({CUSTOMER_METRICS})"
MEAN_REVIEW_SCORES = (
    f"SELECT customer_unique_id, avg_review_score FROM ({CUSTOMER_METRICS})"
)
LATE_DELIVERY_RATES = (
    f"SELECT customer_unique_id, pct_orders_delivered_late FROM ({CUSTOMER_METRICS})"
)
LAST_ORDER_STATUSES = (
    f"SELECT customer_unique_id, last_order_status FROM ({CUSTOMER_METRICS})"
)
RECENCY = f"SELECT customer_unique_id, last_order_date, recency_days FROM ({CUSTOMER_METRICS})"

MEAN_ORDER_GAPS = f"""
SELECT customer_unique_id, avg_days_between_orders FROM ({CUSTOMER_METRICS}) WHERE avg_days_between_orders IS NOT NULL
"""

REPEAT_LIFESPAN = f"""
SELECT avg(last_order_date::DATE - first_order_date::DATE) FILTER (lifetime_order_count >= 2)
    AS avg_customer_lifespan_days
FROM ({CUSTOMER_METRICS})
"""

DIM_CUSTOMERS = f"""
SELECT customer_unique_id, COLUMNS('_order_(date|count)'), COLUMNS('customer_(city|state|zip)'),
    ifnull(lifetime_spend, 0) AS lifetime_spend
FROM ({CUSTOMER_METRICS})
"""

RFM_METRICS = f"""
SELECT customer_unique_id, max(order_purchase_timestamp) AS last_order_date, count(*) AS frequency,
    sum(total_payment_value)::DECIMAL(30, 2) AS monetary
FROM ({PAID_ORDERS}) WHERE {IS_VALID} GROUP BY 1
"""

CUSTOMER_RFM = f"""
SELECT * RENAME (r AS r_score, f AS f_score, m AS m_score),
    CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN f >= 4 AND m >= 3 THEN 'Loyal'
        WHEN r >= 4 AND f <= 2 THEN 'New' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
        WHEN r <= 2 AND f <= 2 THEN 'Hibernating' ELSE 'Needs Attention' END AS rfm_segment
FROM (
    SELECT customer_unique_id, last_order_date, recency_days, frequency, monetary,
        ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id NULLS FIRST)::INT AS r,
        ntile(5) OVER (ORDER BY frequency, customer_unique_id NULLS FIRST)::INT AS f,
        ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_unique_id NULLS FIRST)::INT AS m
    FROM (SELECT *, (({SNAPSHOT_DATE})::DATE - last_order_date::DATE)::INT AS recency_days FROM ({RFM_METRICS}))
)
"""

CHURN_FEATURES = f"""
SELECT customer_unique_id, recency_days, lifetime_order_count AS order_frequency, avg_days_between_orders,
    lifetime_order_count = 1 AS is_one_time_buyer, avg_review_score, pct_orders_delivered_late, last_order_status
FROM ({CUSTOMER_METRICS})
"""

CUSTOMER_CHURN_RISK = f"""
SELECT *, {churn_tier_sql("recency_days", "order_frequency")} AS churn_risk_tier FROM ({CHURN_FEATURES})
"""

CHURN_TIERS = f"""
SELECT customer_unique_id, churn_risk_tier FROM ({CUSTOMER_CHURN_RISK}) WHERE customer_unique_id IS NOT NULL
"""

CUSTOMER_LTV = f"""
SELECT customer_unique_id, ifnull(lifetime_spend, 0) AS historical_ltv,
    if(avg_days_between_orders > 0,
        historical_ltv::DOUBLE / lifetime_order_count * (({REPEAT_LIFESPAN}) / avg_days_between_orders),
        historical_ltv::DOUBLE) AS estimated_ltv
FROM ({CUSTOMER_METRICS})
"""

CUSTOMER_360 = f"""
SELECT customer_unique_id, customer_state, first_order_date, dim.last_order_date, lifetime_order_count,
    r_score, f_score, m_score, rfm_segment, churn.recency_days, avg_review_score, churn_risk_tier,
    historical_ltv, estimated_ltv
FROM ({DIM_CUSTOMERS}) dim
JOIN ({CUSTOMER_CHURN_RISK}) churn USING (customer_unique_id)
JOIN ({CUSTOMER_LTV}) USING (customer_unique_id)
LEFT JOIN ({CUSTOMER_RFM}) USING (customer_unique_id)
"""
