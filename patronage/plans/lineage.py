"""Model lineage: the definition, dependencies and build order of each published model."""

from collections.abc import Collection

from patronage.models import marts, orders, staging

ITEMS_MODEL = "order_items_enriched"
HISTORY_MODEL = "customer_location_snapshot"

# Single-source staging views: model -> (view definition, logical source name).
STAGING_VIEWS = {
    "stg_customers": (staging.customers, "customers"),
    "stg_orders": (staging.orders, "orders"),
    "stg_order_items": (staging.order_items, "order_items"),
    "stg_order_payments": (staging.order_payments, "order_payments"),
    "stg_order_reviews": (staging.order_reviews, "order_reviews"),
    "stg_products": (staging.products, "products"),
    "stg_sellers": (staging.sellers, "sellers"),
    "stg_category_translation": (staging.category_translation, "category_translation"),
    "geo_centroids": (staging.geo_centroids, "geolocation"),
}

# Views built on upstream models.
INTERMEDIATE_VIEWS = {
    "customer_orders": orders.customer_orders,
    "order_payments_summary": orders.payments_summary,
    "customer_location_current": orders.current_locations,
}

# Grouping key of each aggregate view.
GROUP_KEYS = {
    **{
        model: view.group_by
        for model, (view, _) in STAGING_VIEWS.items()
        if view.group_by
    },
    **{
        model: view.group_by
        for model, view in INTERMEDIATE_VIEWS.items()
        if view.group_by
    },
}

# Full-refresh tables: model -> (build function, required customer features).
MARTS = {
    "dim_customers": (marts.dim_customers, marts.DIMENSION_FEATURES),
    "customer_rfm": (marts.customer_rfm, marts.RFM_FEATURES),
    "customer_churn_risk": (marts.customer_churn_risk, marts.CHURN_FEATURES),
    "customer_ltv": (marts.customer_ltv, marts.LTV_FEATURES),
}

DESCRIPTIONS = {
    **{model: view.description for model, (view, _) in STAGING_VIEWS.items()},
    **{model: view.description for model, view in INTERMEDIATE_VIEWS.items()},
    ITEMS_MODEL: "One row per unit sold in a known order, with its category, seller state and purchase time.",
    HISTORY_MODEL: "One row per person and period in which their city and state stayed the same.",
    "dim_customers": "One row per person, with their order history, latest address and spend.",
    "customer_rfm": "One row per person with a real purchase, with quintile scores and a segment.",
    "customer_churn_risk": "One row per person, with signs of churn and a rule-based risk tier.",
    "customer_ltv": "One row per person, with what they have spent and an estimate from their pace of buying.",
}

# Upstream models that must succeed before each model is built.
PARENTS = {
    "customer_orders": ("stg_orders", "stg_customers"),
    "order_payments_summary": ("stg_order_payments",),
    ITEMS_MODEL: (
        "stg_order_items",
        "stg_orders",
        "stg_products",
        "stg_sellers",
        "stg_category_translation",
    ),
    "customer_location_current": ("customer_orders",),
    HISTORY_MODEL: ("customer_location_current",),
    "dim_customers": ("customer_location_current", "order_payments_summary"),
    "customer_rfm": ("customer_orders", "order_payments_summary"),
    "customer_churn_risk": ("customer_orders", "stg_order_reviews"),
    "customer_ltv": ("dim_customers", "customer_churn_risk"),
}

# A model's parents are in earlier stages; the inputs of its checks are in the same stage or earlier.
STAGES = (
    tuple(STAGING_VIEWS),
    ("customer_orders", "order_payments_summary"),
    ("customer_location_current",),
    (
        ITEMS_MODEL,
        HISTORY_MODEL,
        "dim_customers",
        "customer_rfm",
        "customer_churn_risk",
    ),
    ("customer_ltv",),
)

MODELS = tuple(model for stage in STAGES for model in stage)
VIEWS = (*STAGING_VIEWS, *INTERMEDIATE_VIEWS)
TABLES = tuple(model for model in MODELS if model not in VIEWS)


def with_ancestors(models: Collection[str]) -> list[str]:
    """Return the given models and all their upstream dependencies, in build order."""
    if unknown_models := set(models) - set(MODELS):
        raise ValueError(f"There are no models called {sorted(unknown_models)}.")
    required_models = set(models)
    for model in reversed(MODELS):
        if model in required_models:
            required_models.update(PARENTS.get(model, ()))
    return [model for model in MODELS if model in required_models]
