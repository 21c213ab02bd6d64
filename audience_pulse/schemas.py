"""Declared schemas of every stored table.

Readers always pass these schemas instead of inferring them, so a file with a
missing or extra column fails loudly rather than silently changing a report.
"""

from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("accounts_active", T.LongType()),
    T.StructField("public_traffic", T.BooleanType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("quarantine", T.BooleanType()),
    T.StructField("accounts_active_is_fuzzed", T.BooleanType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

CLASSIFIED = T.StructType(RESPONSES.fields + [T.StructField("outcome", T.StringType())])

COLLECTOR_SETTINGS = T.StructType([
    T.StructField("collector", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "watchlist": WATCHLIST,
    "entities": ENTITIES,
    "samples": SAMPLES,
    "responses": RESPONSES,
    "collector_settings": COLLECTOR_SETTINGS,
}

SAMPLE_COLUMNS = [f.name for f in SAMPLES.fields]
MEASURE_COLUMNS = SAMPLE_COLUMNS[3:]
RESPONSE_COLUMNS = [f.name for f in RESPONSES.fields]
CLASSIFIED_COLUMNS = [f.name for f in CLASSIFIED.fields]
ENTITY_COLUMNS = [f.name for f in ENTITIES.fields]

# Response outcomes, in the precedence the collector applies them.
OUTCOMES = ["server_error", "parse_error", "gone", "missing_data", "ok"]
