"""Model column descriptions for the data dictionary."""

COLUMN_DESCRIPTIONS = {
    "customer_id": "The checkout. It is issued anew for each order.",
    "customer_unique_id": "The person behind one or more checkouts.",
    "customer_zip_code_prefix": "The first five digits of the delivery address's zip code.",
    "customer_city": "The city of the delivery address, as it was typed.",
    "customer_state": "The state of the delivery address, as it was typed.",
    "order_id": "The order.",
    "order_status": "How far the order has come, or that it was canceled or unavailable.",
    "order_purchase_timestamp": "When the order was placed.",
    "order_approved_at": "When its payment was approved.",
    "order_delivered_carrier_date": "When it was handed to the carrier.",
    "order_delivered_customer_date": "When it reached the customer.",
    "order_estimated_delivery_date": "The start of the day for which delivery was promised.",
    "is_delivered_late": "Whether it arrived after the promised time; null if either time is missing.",
    "order_item_id": "The line's number within its order, from 1.",
    "order_item_key": "A hash of the order and the line number.",
    "purchase_month": "The month of the purchase, by which the table is partitioned.",
    "product_id": "The product.",
    "seller_id": "The seller.",
    "shipping_limit_date": "The seller's deadline for handing the item to the carrier.",
    "price": "The price of the unit.",
    "freight_value": "The freight charged for the unit.",
    "item_total": "Price plus freight; null if either is missing.",
    "payment_sequential": "The payment's number within its order, from 1.",
    "payment_type": "The means of payment.",
    "payment_installments": "The number of installments chosen.",
    "payment_value": "The amount paid; negative for a refund.",
    "total_payment_value": "The sum of the order's payments.",
    "distinct_payment_types": "How many different means of payment the order used.",
    "max_installments": "The most installments of any of the order's payments.",
    "review_id": "The review. One review may cover several orders.",
    "review_score": "The rating, from 1 (worst) to 5.",
    "review_creation_date": "When the review was opened.",
    "review_answer_timestamp": "When the customer answered it.",
    "product_category_name": "The product's category, in the local language.",
    "product_category_name_english": "The category in English; null if the lookup lacks it.",
    "product_weight_g": "The product's weight in grams.",
    "product_length_cm": "The product's length in centimetres.",
    "product_height_cm": "The product's height in centimetres.",
    "product_width_cm": "The product's width in centimetres.",
    "seller_zip_code_prefix": "The first five digits of the zip code that the seller ships from.",
    "seller_city": "The city that the seller ships from.",
    "seller_state": "The state that the seller ships from.",
    "geolocation_zip_code_prefix": "The first five digits of a zip code.",
    "geolocation_lat": "The mean latitude of the prefix's points, in degrees.",
    "geolocation_lng": "The mean longitude of the prefix's points, in degrees.",
    "geolocation_city": "The first of the prefix's city names by code point.",
    "geolocation_state": "The first of the prefix's state names by code point.",
    "scd_id": "A hash that identifies the version.",
    "updated_at": "The time of the run that opened the version.",
    "valid_from": "When the version began.",
    "valid_to": "When the next version began; null while this one holds.",
    "closed_on": "The day on which the version ended, or `open`, by which the table is partitioned.",
    "first_order_date": "The time of the person's first order of any status.",
    "last_order_date": "The time of the person's latest order of any status.",
    "lifetime_order_count": "The person's orders of any status.",
    "lifetime_spend": "What the person has paid for orders of any status; 0 if nothing.",
    "recency_days": "Calendar days from the person's latest order to the day after the latest of anyone's.",
    "frequency": "The person's real purchases, that is, orders neither canceled nor unavailable.",
    "monetary": "What the person has paid for real purchases; null if nothing.",
    "r_score": "The quintile of recency; 5 is the most recent.",
    "f_score": "The quintile of frequency; 5 is the most frequent.",
    "m_score": "The quintile of monetary value; 5 is the highest.",
    "rfm_segment": "The segment that the three scores place the person in.",
    "order_frequency": "The person's orders of any status.",
    "avg_days_between_orders": "The mean calendar days between consecutive orders; null without two dated ones.",
    "is_one_time_buyer": "Whether the person has exactly one order.",
    "avg_review_score": "The mean score of the person's reviewed orders; null without any.",
    "pct_orders_delivered_late": "The share, from 0 to 1, of all the person's orders that arrived late.",
    "last_order_status": "The status of the person's latest order.",
    "churn_risk_tier": "High, Medium or Low, from recency and whether the person has ordered more than once.",
    "historical_ltv": "What the person has spent so far.",
    "estimated_ltv": "What the person's pace of buying would bring over a repeat buyer's mean lifespan.",
}

# Overrides for columns that have a more specific definition in a particular model.
COLUMN_DESCRIPTION_OVERRIDES = {
    (
        "customer_rfm",
        "last_order_date",
    ): "The time of the person's latest real purchase.",
    (
        "customer_rfm",
        "recency_days",
    ): "Calendar days from that purchase to the day after the latest order of anyone.",
}


def meaning(model: str, column: str) -> str | None:
    """Return the description of a model's column, or None if it is undocumented."""
    return COLUMN_DESCRIPTION_OVERRIDES.get(
        (model, column), COLUMN_DESCRIPTIONS.get(column)
    )
