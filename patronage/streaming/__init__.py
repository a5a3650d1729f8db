"""Structured Streaming jobs that incrementally update the tables in a namespace.

Records can arrive months late and must not be dropped, so no job uses a watermark. Results are independent
of arrival order and micro-batch boundaries, and each micro-batch reads only the partitions it affects.
"""
