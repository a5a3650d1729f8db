"""The data model: staging views, order and item facts, per-customer features and the customer marts."""
