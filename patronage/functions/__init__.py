"""Column expressions for business rules, parsing, keys, timestamps, geospatial data and text."""
