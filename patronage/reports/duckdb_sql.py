"""DuckDB reference queries that produce the expected results for the report tests.

These queries favour readability over scalability, including the use of self-joins.
"""

from patronage.models.duckdb_sql import (
    CUSTOMER_360,
    CUSTOMER_LTV,
    CUSTOMER_ORDERS,
    CUSTOMER_RFM,
    DATED_ORDERS,
    GEO_CENTROIDS,
    IS_VALID,
    ORDER_STATS,
    SPEND,
    STAGED_ORDERS,
    STAGED_REVIEWS,
    VALID_ORDERS,
    churn_tier_sql,
    over,
)


def _with_order_cutoff(query: str, cutoff_date: str) -> str:
    return over(
        query,
        raw_orders=f"FROM main.raw_orders WHERE order_purchase_timestamp < '{cutoff_date}'",
    )


SEGMENT_VALUE_CUBE = f"""
SELECT grouping(rfm_segment, churn_risk_tier, customer_state)::INT AS total_level, rfm_segment, churn_risk_tier,
    customer_state, count(*) AS persons, count(*) FILTER (lifetime_order_count > 1) AS repeat_buyers,
    sum(historical_ltv) AS historical_ltv, sum(estimated_ltv) AS estimated_ltv
FROM ({CUSTOMER_360}) GROUP BY CUBE (rfm_segment, churn_risk_tier, customer_state) HAVING count(*) > 0
"""

SEGMENT_MIGRATION = f"""
SELECT *, persons / sum(persons) OVER (PARTITION BY from_segment) AS share
FROM (
    SELECT ifnull(earlier.rfm_segment, 'None') AS from_segment, later.rfm_segment AS to_segment, count(*) AS persons
    FROM ({CUSTOMER_RFM}) later LEFT JOIN ({_with_order_cutoff(CUSTOMER_RFM, "2024-07-01")}) earlier USING (customer_unique_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY ALL
)
"""

WINBACK_TARGETS = f"""
SELECT customer_state,
    row_number() OVER (PARTITION BY customer_state ORDER BY historical_ltv DESC, customer_unique_id)::INT AS state_rank,
    customer_unique_id, churn_risk_tier, rfm_segment, historical_ltv, estimated_ltv
FROM ({CUSTOMER_360}) WHERE churn_risk_tier IN ('High', 'Medium') AND historical_ltv > 0 QUALIFY state_rank <= 100
"""

REVENUE_CONCENTRATION = f"""
SELECT customer_unique_id, lifetime_spend, spend_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN so_far - lifetime_spend < 0.8 * total THEN 'A' WHEN so_far - lifetime_spend < 0.95 * total THEN 'B'
        ELSE 'C' END AS value_class
FROM (
    SELECT *, row_number() OVER ranking AS spend_rank, sum(lifetime_spend) OVER ranking AS so_far,
        sum(lifetime_spend) OVER () AS total
    FROM ({SPEND}) WHERE customer_unique_id IS NOT NULL AND lifetime_spend > 0
    WINDOW ranking AS (ORDER BY lifetime_spend DESC, customer_unique_id)
)
"""

TOP_PRODUCTS_BY_SEGMENT = f"""
SELECT rfm_segment,
    row_number() OVER (PARTITION BY rfm_segment ORDER BY sum(price) DESC, product_id)::INT AS segment_rank,
    product_id, sum(price)::DECIMAL(20, 2) AS revenue, count(*) AS units, count(DISTINCT customer_unique_id) AS buyers
FROM raw_order_items JOIN ({VALID_ORDERS}) USING (order_id) JOIN ({CUSTOMER_RFM}) USING (customer_unique_id)
WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY rfm_segment, product_id QUALIFY segment_rank <= 20
"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT person, paid, date_trunc('month', bought_on)::DATE AS bought_in,
        date_trunc('month', min(bought_on) OVER (PARTITION BY person))::DATE AS cohort_month
    FROM ({DATED_ORDERS}) WHERE {IS_VALID}
), grid AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size,
        unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(bought_in) FROM purchases))))::INT
            AS month_number
    FROM purchases GROUP BY 1
)
SELECT cohort_month, month_number, cohort_size, count(DISTINCT person) FILTER (age = month_number) AS active_persons,
    active_persons / cohort_size AS retention,
    ifnull(sum(paid) FILTER (age = month_number), 0)::DECIMAL(30, 2) AS revenue,
    ifnull(sum(paid) FILTER (age <= month_number), 0)::DOUBLE / cohort_size AS cumulative_revenue_per_person
FROM grid JOIN (SELECT *, date_diff('month', cohort_month, bought_in) AS age FROM purchases) USING (cohort_month)
GROUP BY 1, 2, 3
"""

REPEAT_PURCHASE_SURVIVAL = f"""
WITH timelines AS (SELECT list(bought_on ORDER BY bought_on) AS dates FROM ({DATED_ORDERS}) GROUP BY person),
durations AS (
    SELECT (ifnull(dates[2], (SELECT max(dates[-1]) + 1 FROM timelines)) - dates[1])::INT AS duration_days,
        count(dates[2]) AS repeated, count(*) - count(dates[2]) AS censored
    FROM timelines GROUP BY 1
)
SELECT duration_days, at_risk, repeated, censored,
    product(1 - repeated / at_risk) OVER (ORDER BY duration_days) AS survival
FROM (SELECT *, sum(repeated + censored) OVER (ORDER BY duration_days DESC)::BIGINT AS at_risk FROM durations)
"""

ROLLING_ACTIVE_CUSTOMERS = f"""
WITH purchases AS (
    SELECT person, bought_on, min(bought_on) OVER (PARTITION BY person) AS first_on FROM ({DATED_ORDERS})
),
calendar AS (
    SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS activity_date FROM purchases
)
SELECT activity_date, count(DISTINCT person) FILTER (bought_on = activity_date) AS buyers,
    count(DISTINCT person) FILTER (first_on = activity_date) AS new_buyers,
    count(DISTINCT person) FILTER (activity_date - bought_on < 90) AS active_90d, count(DISTINCT person) AS active_180d
FROM calendar LEFT JOIN purchases ON bought_on BETWEEN activity_date - 179 AND activity_date GROUP BY 1
"""

CHURN_TIER_HISTORY = f"""
WITH month_starts AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS as_of_date
), tiers AS (
    SELECT as_of_date, person, {churn_tier_sql("as_of_date - max(bought_on)", "count(*)")} AS churn_risk_tier
    FROM month_starts JOIN ({DATED_ORDERS}) ON bought_on < as_of_date GROUP BY 1, 2
)
SELECT as_of_date, churn_risk_tier, count(*) AS persons,
    count(*) FILTER (earlier IS DISTINCT FROM churn_risk_tier) AS entered
FROM (SELECT *, lag(churn_risk_tier) OVER (PARTITION BY person ORDER BY as_of_date) AS earlier FROM tiers)
WHERE as_of_date >= '2023-02-01' GROUP BY 1, 2
"""

LATE_DELIVERY_IMPACT = f"""
WITH first_orders AS (
    SELECT *, max(bought_on) OVER (PARTITION BY person) > bought_on AS came_back,
        order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_late
    FROM ({DATED_ORDERS}) QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought_at, order_id) = 1
)
SELECT CASE WHEN days_late IS NULL THEN 'unknown' WHEN days_late >= 8 THEN 'late_8_plus'
        WHEN days_late >= 4 THEN 'late_4_7' WHEN is_delivered_late THEN 'late_0_3' ELSE 'on_time' END AS delay_band,
    count(*) AS persons, count(review_score) AS reviewed, avg(review_score) AS avg_review_score,
    avg(came_back::INT) AS repeat_rate
FROM first_orders LEFT JOIN ({STAGED_REVIEWS}) USING (order_id) GROUP BY 1
"""

CHURN_OUTCOMES = f"""
WITH purchases AS (SELECT person, paid, bought_on - DATE '2024-07-01' AS day_number FROM ({DATED_ORDERS}))
SELECT person,
    {churn_tier_sql("-max(day_number) FILTER (day_number < 0)", "count(*) FILTER (day_number < 0)")} AS churn_risk_tier,
    bool_or(day_number BETWEEN 0 AND 179) AS came_back, ifnull(sum(paid) FILTER (day_number < 0), 0) AS past_spend,
    ifnull(sum(paid) FILTER (day_number BETWEEN 0 AND 179), 0) AS later_spend
FROM purchases GROUP BY 1 HAVING min(day_number) < 0
"""

CHURN_RULE_BACKTEST = f"""
SELECT churn_risk_tier, count(*) AS persons, count(*) FILTER (came_back) AS returned, returned / persons AS return_rate,
    sum(later_spend) AS later_spend
FROM ({CHURN_OUTCOMES}) GROUP BY 1
"""

LTV_BACKTEST = f"""
SELECT CASE WHEN lifetime_order_count > 5 THEN '6+' WHEN lifetime_order_count > 2 THEN '3-5'
        ELSE lifetime_order_count::VARCHAR END AS order_group,
    count(*) AS persons, sum(early.historical_ltv) AS early_spend, sum(later.historical_ltv) AS final_spend,
    sum(early.estimated_ltv) AS estimated_total, avg(abs(early.estimated_ltv - later.historical_ltv)) AS estimate_error,
    avg(abs(early.historical_ltv - later.historical_ltv)) AS baseline_error
FROM ({_with_order_cutoff(CUSTOMER_LTV, "2024-01-01")}) early
JOIN ({_with_order_cutoff(ORDER_STATS, "2024-01-01")}) USING (customer_unique_id)
JOIN ({CUSTOMER_LTV}) later USING (customer_unique_id)
GROUP BY 1
"""

POINT_IN_TIME_FEATURES = f"""
WITH purchases AS ({DATED_ORDERS})
SELECT this.order_id, this.customer_unique_id, count(past.order_id) AS prior_orders,
    count(*) FILTER (past.bought_at >= this.bought_at - INTERVAL 90 DAYS) AS prior_orders_90d,
    ifnull(sum(past.paid), 0)::DECIMAL(30, 2) AS prior_spend,
    min(this.bought_on - past.bought_on)::INT AS days_since_prior,
    count(*) FILTER (past.is_delivered_late AND past.order_delivered_customer_date < this.bought_at)
        AS prior_late_deliveries
FROM purchases this LEFT JOIN purchases past ON past.person = this.person AND past.bought_at < this.bought_at
GROUP BY 1, 2
"""

_PURCHASE_MONTHS = f"""
SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
FROM raw_orders WHERE {IS_VALID} AND purchase_month IS NOT NULL
"""

CATEGORY_MONTHLY_REVENUE = f"""
WITH totals AS (
    SELECT purchase_month, coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
        count(*) AS item_rows, count(DISTINCT order_id) AS order_count,
        ifnull(sum(price + freight_value), 0)::DECIMAL(21, 2) AS revenue
    FROM raw_order_items JOIN ({_PURCHASE_MONTHS}) USING (order_id)
    LEFT JOIN raw_products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
    GROUP BY 1, 2
)
SELECT this.*,
    this.revenue::DOUBLE / nullif(sum(this.revenue) OVER (PARTITION BY this.purchase_month), 0) AS month_share,
    this.revenue::DOUBLE / nullif(earlier.revenue, 0) - 1 AS growth
FROM totals this LEFT JOIN totals earlier
    ON earlier.category = this.category AND earlier.purchase_month + INTERVAL 1 MONTH = this.purchase_month
"""

PAYMENT_MIX = f"""
SELECT purchase_month, payment_type, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (methods > 1) AS mixed_orders,
    ifnull(sum(payment_value), 0)::DECIMAL(20, 2) AS amount,
    amount::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0) AS amount_share,
    avg(payment_installments) AS avg_installments
FROM (SELECT *, count(DISTINCT payment_type) OVER (PARTITION BY order_id) AS methods FROM raw_order_payments)
JOIN ({_PURCHASE_MONTHS}) USING (order_id) GROUP BY 1, 2
"""

SELLER_SCORECARD = f"""
WITH sales AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) = 1 AS is_first
    FROM raw_order_items JOIN ({STAGED_ORDERS}) USING (order_id)
    LEFT JOIN raw_customers USING (customer_id) LEFT JOIN ({STAGED_REVIEWS}) USING (order_id)
)
SELECT seller_id, seller_state, count(order_id) AS item_rows, ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (NOT {IS_VALID}) AS canceled_orders,
    count(DISTINCT customer_unique_id) AS buyers, avg(is_delivered_late::INT) FILTER (is_first) AS late_rate,
    avg(review_score) FILTER (is_first) AS avg_review_score
FROM raw_sellers LEFT JOIN sales USING (seller_id) GROUP BY 1, 2
"""

DELIVERY_LANE_PERFORMANCE = f"""
WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state, is_delivered_late,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS took
    FROM ({CUSTOMER_ORDERS}) JOIN raw_order_items USING (order_id) JOIN raw_sellers USING (seller_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
        AND is_delivered_late IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS order_count, avg(is_delivered_late::INT) AS late_rate,
    avg(took) AS avg_days, list(took ORDER BY took)[(count(*) + 1) // 2] AS median_days,
    list(took ORDER BY took)[(9 * count(*) + 9) // 10] AS p90_days
FROM trips GROUP BY 1, 2
"""

FREIGHT_BY_DISTANCE = f"""
WITH angles AS (
    SELECT #1 AS prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng FROM ({GEO_CENTROIDS})
), unit_vectors AS (
    SELECT prefix, if(isfinite(lat + lng), [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)], NULL) AS xyz
    FROM angles
), shipments AS (
    SELECT freight_value, product_weight_g AS grams,
        2 * 6371 * asin(list_distance(origin.xyz, destination.xyz) / 2) AS km
    FROM raw_order_items JOIN raw_orders USING (order_id) LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id) LEFT JOIN raw_products USING (product_id)
    LEFT JOIN unit_vectors origin ON origin.prefix = seller_zip_code_prefix
    LEFT JOIN unit_vectors destination ON destination.prefix = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_rows, avg(km) AS avg_km,
    sum(freight_value)::DOUBLE / count(*) AS avg_freight,
    (sum(freight_value) FILTER (grams > 0))::DOUBLE / (sum(grams) FILTER (grams > 0) / 1000) AS freight_per_kg
FROM shipments GROUP BY 1
"""

STANDARD_CITY_NAMES = r"""
WITH points AS (
    SELECT geolocation_zip_code_prefix, geolocation_city AS spelling,
        trim(regexp_replace(lower(strip_accents(geolocation_city)), '[\s\v]+', ' ', 'g'), ' ') AS city
    FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND city <> ''
)
SELECT geolocation_zip_code_prefix, first(city ORDER BY votes DESC, city) AS standard_city, count(*) AS point_count,
    max(votes) / count(*) AS agreement, count(DISTINCT spelling) AS spellings
FROM (SELECT *, count(*) OVER (PARTITION BY geolocation_zip_code_prefix, city) AS votes FROM points) GROUP BY 1
"""

GROWTH_ACCOUNTING = f"""
WITH active AS (
    SELECT person, date_trunc('month', bought_at)::DATE AS month, sum(paid) AS paid
    FROM ({DATED_ORDERS}) WHERE {IS_VALID} GROUP BY ALL
)
SELECT this.month AS purchase_month,
    CASE WHEN this.month = first_month THEN 'new' WHEN before.person IS NULL THEN 'reactivated' ELSE 'retained' END
        AS buyer_type,
    count(*) AS persons, ifnull(sum(this.paid), 0) AS revenue,
    if(this.month < (SELECT max(month) FROM active), count(*) - count(after.person), NULL) AS lapsed_persons
FROM active this
JOIN (SELECT person, min(month) AS first_month FROM active GROUP BY 1) USING (person)
LEFT JOIN active before ON before.person = this.person AND before.month = this.month - INTERVAL 1 MONTH
LEFT JOIN active after ON after.person = this.person AND after.month = this.month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""


def _mean_hours_sql(start: str, end: str) -> str:
    return f"avg(floor(epoch({end} - {start})) / 3600) FILTER ({end} >= {start})"


FULFILLMENT_FUNNEL = f"""
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS purchased,
    count(order_approved_at) AS approved,
    {_mean_hours_sql("order_purchase_timestamp", "order_approved_at")} AS hours_to_approved,
    count(order_delivered_carrier_date) AS handed_over,
    {_mean_hours_sql("order_approved_at", "order_delivered_carrier_date")} AS hours_to_handed_over,
    count(order_delivered_customer_date) AS delivered,
    {_mean_hours_sql("order_delivered_carrier_date", "order_delivered_customer_date")} AS hours_to_delivered
FROM raw_orders WHERE purchase_month IS NOT NULL GROUP BY 1
"""

LATE_DELIVERY_CAUSES = """
SELECT seller_id, count(*) AS order_count, count(*) FILTER (seller_was_late) AS late_handovers,
    count(*) FILTER (came_late AND seller_was_late) AS late_by_seller,
    count(*) FILTER (came_late AND NOT seller_was_late) AS late_by_carrier
FROM (
    SELECT seller_id, order_id, order_delivered_customer_date > order_estimated_delivery_date AS came_late,
        bool_or(order_delivered_carrier_date > shipping_limit_date) AS seller_was_late
    FROM raw_order_items JOIN raw_orders USING (order_id) GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL GROUP BY 1
"""
