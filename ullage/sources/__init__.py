"""Data sources and sinks: exports, topics and month-partitioned Parquet tables."""
