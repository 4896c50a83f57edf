"""Table sources and sinks: named Parquet tables, versioned checkpoints, HTTP fetch."""
