"""Data I/O: explicit schemas, CSV and Parquet readers, stored tables and namespaces."""
