"""audience_pulse: polled audience time series on Spark.

Turns a landed log of raw API responses into a clean sample table, keeps the
registry of watched entities, and reports activity relative to audience size,
in batch and as Structured Streaming jobs.

Subpackages:
    functions   column helpers (time buckets, labels, percentages, strict JSON)
    sources     declared-schema readers and the versioned Parquet store
    operators   DataFrame -> DataFrame transformations
    plans       jobs that read a folder of tables and run the operators
    streaming   Structured Streaming forms of ingest and the reports
"""

__version__ = "0.1.0"
