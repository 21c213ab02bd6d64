"""Sources and sinks: declared-schema readers and the versioned Parquet store."""
