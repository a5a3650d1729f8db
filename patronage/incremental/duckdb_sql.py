"""DuckDB reference queries that give tests the expected results of replaying the incremental jobs."""

from patronage.models.duckdb_sql import (
    CHURN_TIERS,
    CURRENT_LOCATIONS,
    DATED_ORDERS,
    DIM_CUSTOMERS,
    ENRICHED_ITEMS,
    over,
)

FIRST_RUN = "2024-01-01"
SECOND_RUN = "2024-07-01"
LAST_RUN = "2025-06-01"
END_OF_TIME = "infinity"

EDITED_CUSTOMERS = """
SELECT unnest(first(checkout ORDER BY edited_at DESC NULLS LAST, edit_id DESC))
FROM (
    SELECT customer_id, edited_at, edit_id,
        struct_pack(customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
            AS checkout
    FROM (FROM main.raw_customers UNION ALL BY NAME FROM customer_edits)
)
GROUP BY customer_id HAVING count(*) > count(edit_id)
"""


def orders_arrived_before_sql(run_time: str) -> str:
    """Return SQL for the orders that arrived before `run_time`."""
    return f"FROM main.raw_orders WHERE arrived_at < TIMESTAMP '{run_time}'"


def _edited_items_sql(run_time: str) -> str:
    edits = f"""
        SELECT * EXCLUDE (edit_id, edited_at, arrived_at) FROM order_item_edits WHERE arrived_at < TIMESTAMP '{run_time}'
        QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY edited_at DESC, edit_id DESC) = 1
    """
    return f"FROM main.raw_order_items ANTI JOIN ({edits}) USING (order_id, order_item_id) UNION ALL BY NAME ({edits})"


def item_loads_sql(
    run_times: tuple[str, ...], lookback_days: int = 0, with_edits: bool = False
) -> str:
    """Return SQL for the item table after an incremental load at each of `run_times`."""
    ctes = [f"stored_0 AS (FROM ({ENRICHED_ITEMS}) WHERE false)"]
    for run_no, run_time in enumerate(run_times, 1):
        items = (
            _edited_items_sql(run_time) if with_edits else "FROM main.raw_order_items"
        )
        source_sql = over(
            ENRICHED_ITEMS,
            raw_orders=orders_arrived_before_sql(run_time),
            raw_order_items=items,
        )
        watermark = f"(SELECT max(order_purchase_timestamp) - INTERVAL {lookback_days} DAYS FROM stored_{run_no - 1})"
        ctes += [
            f"batch_{run_no} AS (FROM ({source_sql}) WHERE {watermark} IS NULL OR order_purchase_timestamp > {watermark})",
            f"stored_{run_no} AS (FROM stored_{run_no - 1} ANTI JOIN batch_{run_no} USING (order_item_key)"
            f" UNION ALL FROM batch_{run_no})",
        ]
    return f"WITH {', '.join(ctes)} SELECT * FROM stored_{len(run_times)}"


def scd2_history_sql(snapshots: dict[str, str], tracked: str) -> str:
    """Return SQL for the customer SCD Type 2 history, given snapshot queries keyed by run time."""
    snapshots_sql = " UNION ALL ".join(
        f"SELECT *, TIMESTAMP '{run_time}' AS seen_at FROM ({sql})"
        for run_time, sql in snapshots.items()
    )
    return f"""
    SELECT * EXCLUDE (seen_at), md5(customer_unique_id || '-' || seen_at) AS scd_id, seen_at AS updated_at,
        seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY customer_unique_id ORDER BY seen_at) AS valid_to
    FROM (
        FROM ({snapshots_sql}) WHERE customer_unique_id IS NOT NULL
        QUALIFY [{tracked}] IS DISTINCT FROM lag([{tracked}]) OVER (PARTITION BY customer_unique_id ORDER BY seen_at)
    )
    """


INCREMENTAL_ITEMS = item_loads_sql((FIRST_RUN, SECOND_RUN, END_OF_TIME))
ITEMS_WITH_LOOKBACK = item_loads_sql(
    (FIRST_RUN, SECOND_RUN, END_OF_TIME), lookback_days=30, with_edits=True
)

ITEMS_PAST_WATERMARK = f"""
WITH loaded AS ({over(ENRICHED_ITEMS, raw_orders=orders_arrived_before_sql(SECOND_RUN))})
SELECT * FROM ({ENRICHED_ITEMS})
WHERE order_purchase_timestamp > ALL (SELECT order_purchase_timestamp AS t FROM loaded WHERE t IS NOT NULL)
"""

SKIPPED_ORDERS = f"""
WITH seen AS (
    SELECT order_id, order_purchase_timestamp, count(*) AS item_rows,
        CASE WHEN arrived_at < '{FIRST_RUN}' THEN 1 WHEN arrived_at < '{SECOND_RUN}' THEN 2 ELSE 3 END AS run_no
    FROM raw_orders JOIN raw_order_items USING (order_id) GROUP BY ALL
), skipped AS (
    SELECT *, (SELECT max(order_purchase_timestamp) FROM seen WHERE run_no < this.run_no) AS high_water_mark
    FROM seen this ANTI JOIN ({INCREMENTAL_ITEMS}) USING (order_id)
)
SELECT order_id, run_no, high_water_mark, order_purchase_timestamp,
    CASE order_purchase_timestamp = high_water_mark WHEN true THEN 'tied' WHEN false THEN 'late' ELSE 'no_time' END
        AS reason,
    item_rows
FROM skipped
"""

BACKFILLED_MONTHS = f"""
WITH both_ways AS (
    SELECT *, false AS corrected FROM ({ENRICHED_ITEMS})
    UNION ALL SELECT *, true FROM ({over(ENRICHED_ITEMS, raw_order_items=_edited_items_sql(END_OF_TIME))})
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS row_count,
    sum(item_total)::DECIMAL(21, 2) AS items_total, corrected AS was_rebuilt
FROM both_ways WHERE corrected = ifnull(purchase_month BETWEEN '2024-03-01' AND '2024-08-01', false) GROUP BY ALL
"""

CORRECTED_ORDER_LINES = f"""
WITH sound AS (
    FROM (SELECT DISTINCT * FROM raw_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
)
SELECT * EXCLUDE (edit_id, edited_at, arrived_at) FROM (FROM sound UNION ALL BY NAME FROM order_item_edits)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY arrived_at >= '{SECOND_RUN}' DESC, arrived_at >= '{FIRST_RUN}' DESC, edited_at DESC, edit_id DESC)
"""

LOCATION_HISTORY = scd2_history_sql(
    {
        FIRST_RUN: over(
            CURRENT_LOCATIONS, raw_orders=orders_arrived_before_sql(FIRST_RUN)
        ),
        SECOND_RUN: over(
            CURRENT_LOCATIONS, raw_orders=orders_arrived_before_sql(SECOND_RUN)
        ),
        LAST_RUN: over(
            CURRENT_LOCATIONS,
            raw_orders=orders_arrived_before_sql(LAST_RUN),
            raw_customers=EDITED_CUSTOMERS,
        ),
    },
    tracked="customer_city, customer_state",
)

TIER_HISTORY = scd2_history_sql(
    {
        run_time: over(CHURN_TIERS, raw_orders=orders_arrived_before_sql(run_time))
        for run_time in (FIRST_RUN, SECOND_RUN, LAST_RUN)
    },
    tracked="churn_risk_tier",
)

ORDERS_WITH_KNOWN_LOCATION = f"""
SELECT order_id, o.customer_unique_id, order_purchase_timestamp, valid_from, h.customer_city AS known_city,
    h.customer_state AS known_state,
    CASE WHEN valid_from IS NOT NULL THEN
        [o.customer_city, o.customer_state] IS DISTINCT FROM [h.customer_city, h.customer_state] END AS has_moved
FROM ({DATED_ORDERS}) o
ASOF LEFT JOIN ({LOCATION_HISTORY}) h ON o.person = h.customer_unique_id AND o.bought_at >= h.valid_from
"""

CORRECTED_DIM_CUSTOMERS = over(DIM_CUSTOMERS, raw_customers=EDITED_CUSTOMERS)

TIER_CHANGES = f"""
SELECT customer_unique_id,
    CASE WHEN old_tier IS NULL THEN 'insert' WHEN new_tier IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_tier, new_tier
FROM ({over(CHURN_TIERS, raw_orders=orders_arrived_before_sql("2024-12-01"))}) earlier(customer_unique_id, old_tier)
FULL JOIN ({over(CHURN_TIERS, raw_customers=EDITED_CUSTOMERS)}) later(customer_unique_id, new_tier)
    USING (customer_unique_id)
WHERE old_tier IS DISTINCT FROM new_tier
"""

LOOKBACK_COVERAGE = """
WITH needs AS (
    SELECT (1 + greatest(epoch_us(arrived_at) - epoch_us(order_purchase_timestamp), 0) // 86400000000)::INT AS days
    FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT days AS lookback_days, count(*) AS orders,
    (SELECT count(*) FROM needs later WHERE later.days > needs.days) AS orders_at_risk,
    (SELECT avg((other.days <= needs.days)::INT) FROM needs other) AS coverage
FROM needs GROUP BY days
"""
