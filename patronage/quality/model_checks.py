"""Data quality check definitions for the models."""

from collections.abc import Collection

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.functions.rules import CHURN_TIERS, ORDER_STATUSES, RFM_SEGMENTS, SCORES
from patronage.quality import checks
from patronage.quality.suite import Check, ColumnCheck, RuleCheck

# Primary key of each model that has one; must be non-null and unique.
PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_reviews": "order_id",
    "stg_products": "product_id",
    "stg_sellers": "seller_id",
    "stg_category_translation": "product_category_name",
    "geo_centroids": "geolocation_zip_code_prefix",
    "customer_orders": "order_id",
    "order_payments_summary": "order_id",
    "customer_location_current": CUSTOMER_UNIQUE_ID,
    "order_items_enriched": "order_item_key",
    "dim_customers": CUSTOMER_UNIQUE_ID,
    "customer_rfm": CUSTOMER_UNIQUE_ID,
    "customer_churn_risk": CUSTOMER_UNIQUE_ID,
    "customer_ltv": CUSTOMER_UNIQUE_ID,
}

# (model, column, parent model): values must be non-null and exist in the parent.
FOREIGN_KEYS = (
    ("stg_orders", "customer_id", "stg_customers"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("stg_order_items", "product_id", "stg_products"),
    ("stg_order_items", "seller_id", "stg_sellers"),
    ("stg_order_payments", "order_id", "stg_orders"),
    ("customer_rfm", CUSTOMER_UNIQUE_ID, "dim_customers"),
    ("customer_churn_risk", CUSTOMER_UNIQUE_ID, "dim_customers"),
    ("customer_ltv", CUSTOMER_UNIQUE_ID, "dim_customers"),
)

# (model, column) pairs that must be non-null.
NOT_NULL_COLUMNS = sorted(
    {
        *PRIMARY_KEYS.items(),
        *(key[:2] for key in FOREIGN_KEYS),
        ("stg_customers", CUSTOMER_UNIQUE_ID),
        ("customer_orders", CUSTOMER_UNIQUE_ID),
    }
)

# (model, column, accepted values)
ACCEPTED_VALUES = (
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_reviews", "review_score", SCORES),
    ("customer_rfm", "r_score", SCORES),
    ("customer_rfm", "f_score", SCORES),
    ("customer_rfm", "m_score", SCORES),
    ("customer_rfm", "rfm_segment", RFM_SEGMENTS),
    ("customer_churn_risk", "churn_risk_tier", CHURN_TIERS),
)

MODEL_CHECKS: tuple[Check, ...] = (
    *(ColumnCheck(model, column, "not_null") for model, column in NOT_NULL_COLUMNS),
    *(ColumnCheck(model, column, "unique") for model, column in PRIMARY_KEYS.items()),
    *(
        ColumnCheck(model, column, "relationships", parent=parent)
        for model, column, parent in FOREIGN_KEYS
    ),
    *(
        ColumnCheck(model, column, "accepted_values", allowed)
        for model, column, allowed in ACCEPTED_VALUES
    ),
    RuleCheck(
        "customer_ltv", "non_negative_ltv", checks.non_negative_ltv, ("customer_ltv",)
    ),
    RuleCheck(
        "customer_ltv",
        "mart_coverage",
        checks.mart_coverage,
        ("customer_rfm", "customer_churn_risk", "customer_ltv"),
        compared_key=CUSTOMER_UNIQUE_ID,
    ),
    # Payments are sometimes recorded before a late price change, so a few mismatches are expected.
    RuleCheck(
        "order_payments_summary",
        "payment_reconciliation",
        checks.payment_reconciliation,
        ("stg_order_items", "order_payments_summary"),
        severity="warn",
    ),
)


def get_runnable_checks(
    models: Collection[str], available: Collection[str]
) -> list[Check]:
    """Return the checks for `models` whose inputs are all in `available`."""
    return [
        check
        for check in MODEL_CHECKS
        if check.model in models and set(check.inputs) <= set(available)
    ]
