"""Reports built on the models: segments, retention, backtests, sales and logistics.

Unpartitioned windows are only applied to aggregates whose row count is bounded by the date range, never to
order-level or customer-level data.
"""
