"""Approximate aggregations using fixed-size sketches, built per task and merged without shuffling input rows."""
