"""Data sinks: Parquet destinations that can be safely rewritten."""
