"""Data sources and sinks: Parquet tables, text exports, SQL databases and the outbox."""
