"""End-to-end pipelines: model builds in dependency order and the daily refresh from raw files."""
