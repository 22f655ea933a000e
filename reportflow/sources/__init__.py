"""Data sources and sinks: inboxes, Parquet tables and databases."""
