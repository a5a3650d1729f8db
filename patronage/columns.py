"""Column names shared across jobs."""

# A new `customer_id` is generated at each checkout. `customer_unique_id` identifies the customer across orders.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
TOTAL_PAYMENT_VALUE = "total_payment_value"

CITY = "customer_city"
STATE = "customer_state"
ZIP_PREFIX = "customer_zip_code_prefix"
ADDRESS_COLUMNS = (CITY, STATE, ZIP_PREFIX)

ORDER_LINE_KEY = ("order_id", "order_item_id")

# Order lifecycle stages, in sequence, mapped to their timestamp columns.
ORDER_STAGES = {
    "purchased": PURCHASED_AT,
    "approved": "order_approved_at",
    "handed_over": SHIPPED_AT,
    "delivered": DELIVERED_AT,
}
