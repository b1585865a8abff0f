"""Data sources and sinks: the landing folder, Parquet tables and the store."""
