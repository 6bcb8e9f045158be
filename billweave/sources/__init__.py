"""Data sources and sinks: Parquet, CSV exports, SQL databases and stored tables."""
