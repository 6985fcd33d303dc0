"""Data sources and sinks: schema definitions, Parquet and CSV I/O, and published tables."""
