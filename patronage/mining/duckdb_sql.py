"""Brute-force DuckDB reference queries that give the expected results for the mining job tests."""

from patronage.models.duckdb_sql import DIM_CUSTOMERS, VALID_ORDERS, over

IDENTITIES = """
WITH RECURSIVE owners AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM (FROM main.raw_customers UNION ALL BY NAME FROM customer_edits) WHERE person IS NOT NULL
), reachable(person, other) AS (
    SELECT person, person FROM owners
    UNION
    SELECT reachable.person, b.person
    FROM reachable JOIN owners a ON a.person = reachable.other JOIN owners b USING (customer_id)
)
SELECT person AS customer_unique_id, min(other) AS identity_id, count(*) AS identity_size FROM reachable GROUP BY 1
"""

_CHECKOUTS_BY_IDENTITY = f"""
SELECT c.* REPLACE (identity_id AS customer_unique_id)
FROM main.raw_customers c LEFT JOIN identities USING (customer_unique_id)
"""

IDENTITY_DIMENSION = f"""
SELECT * RENAME (customer_unique_id AS identity_id)
FROM ({over(DIM_CUSTOMERS, identities=IDENTITIES, raw_customers=_CHECKOUTS_BY_IDENTITY)})
"""

_PAGERANK_STEPS = ", ".join(f"""
    ranks_{step} AS MATERIALIZED (
        SELECT target AS product_id, count(*) AS partners,
            0.15 / (SELECT count(*) FROM ranks_0) + 0.85 * sum(centrality * pull) AS centrality
        FROM links JOIN ranks_{step - 1} USING (product_id) GROUP BY target
    )
    """ for step in range(1, 21))

COPURCHASE_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS target,
        count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER (PARTITION BY a.product_id) AS pull
    FROM raw_order_items a JOIN raw_order_items b USING (order_id) WHERE a.product_id <> b.product_id GROUP BY 1, 2
), ranks_0 AS MATERIALIZED (SELECT product_id, 1 / count(*) OVER () AS centrality FROM links GROUP BY 1),
{_PAGERANK_STEPS}
SELECT * FROM ranks_20
"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE bought AS MATERIALIZED (
    SELECT DISTINCT customer_unique_id AS person, product_category_name AS category
    FROM ({VALID_ORDERS}) JOIN raw_order_items USING (order_id) JOIN raw_products USING (product_id)
    WHERE person IS NOT NULL AND category IS NOT NULL
), weighted AS MATERIALIZED (
    SELECT *, count(DISTINCT person) OVER () AS baskets, count(*) OVER (PARTITION BY category) / baskets AS own
    FROM bought
), subsets(person, baskets, members, chance) AS (
    SELECT person, baskets, [category], own FROM weighted
    UNION ALL
    SELECT person, subsets.baskets, list_append(members, category), chance * own
    FROM subsets JOIN weighted USING (person) WHERE category > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, '|') AS categories, len(members)::INT AS set_size, count(*) AS persons,
    count(*) / baskets AS support, support / min(chance) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members, baskets HAVING count(*) >= 3 AND count(*) * 500 >= baskets
"""
