"""Data sources and sinks: Parquet tables, export files and landing folders."""
