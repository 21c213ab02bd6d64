"""Status and settings: sample count, latest sample and folded key/value settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse.functions import local_datetime_ms


def sample_count(samples: DataFrame) -> DataFrame:
    """One row: the number of stored samples, registered or not."""
    return samples.agg(F.count(F.lit(1)).alias("total_records"))


def _latest_registered(entities: DataFrame, samples: DataFrame):
    """(total_records, last) from one aggregate over one scan.

    ``last`` is the registered sample with the highest sample_id, as a struct;
    samples without a registry row count towards the total but cannot be last.
    Counting and picking the latest sample happen per entity first (combined
    map-side), so only one row per entity meets the registry.
    """
    values = ("ts_ms", "accounts_active", "subscribers")
    per_entity = samples.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("sample_id").alias("latest_id"),
        *[F.max_by(c, "sample_id").alias(c) for c in values])
    tagged = per_entity.join(entities.select("entity_id", "name"), "entity_id", "left")
    return tagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.max_by(F.struct("name", *values), F.when(F.col("name").isNotNull(), F.col("latest_id"))).alias("last"),
    )


def latest_sample(entities: DataFrame, samples: DataFrame, tz: str = "UTC") -> DataFrame:
    """The registered sample inserted last (highest sample_id, not latest time)."""
    last = _latest_registered(entities, samples)
    return last.where(F.col("last").isNotNull()).select(
        F.col("last.name").alias("name"),
        local_datetime_ms("last.ts_ms", tz).alias("dt"),
        F.col("last.accounts_active").alias("accounts_active"),
        F.col("last.subscribers").alias("subscribers"))


def collection_status(entities: DataFrame, samples: DataFrame, tz: str = "UTC") -> DataFrame:
    """Exactly one row: total sample count and the latest registered sample,
    computed from one snapshot.  An empty or unregistered store gives a count
    and NULL ``last_`` columns."""
    agg = _latest_registered(entities, samples)
    return flatten_status(agg, tz)


def flatten_status(agg: DataFrame, tz: str) -> DataFrame:
    return agg.select(
        F.col("total_records"),
        F.col("last.name").alias("last_name"),
        local_datetime_ms("last.ts_ms", tz).alias("last_dt"),
        F.col("last.accounts_active").alias("last_accounts_active"),
        F.col("last.subscribers").alias("last_subscribers"))


def collection_status_document(entities: DataFrame, samples: DataFrame, tz: str = "UTC") -> DataFrame:
    """The status as one JSON text, ``{"total_records": n, "last_check": {...}}``,
    for serving to clients; NULL fields are written out, not dropped."""
    agg = _latest_registered(entities, samples)
    last = F.when(F.col("last").isNotNull(), F.struct(
        F.col("last.name").alias("name"), local_datetime_ms("last.ts_ms", tz).alias("dt"),
        F.col("last.accounts_active").alias("accounts_active"), F.col("last.subscribers").alias("subscribers")))
    doc = F.struct(F.col("total_records"), last.alias("last_check"))
    return agg.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("status"))


def fold_key_values(df: DataFrame, by: tuple = (), keys: list | None = None,
                    key: str = "key", value: str = "value", name: str = "settings") -> DataFrame:
    """Fold key/value rows into one map per group; ``keys`` limits it to some keys.

    Repeated copies of a (group, key) row are collapsed first.  The entries are
    sorted by key so the map is the same however the rows were partitioned.
    """
    rows = df.select(*by, key, value)
    if keys is not None:
        rows = rows.where(F.col(key).isin(*keys))
    rows = rows.dropDuplicates([*by, key])
    entries = F.array_sort(F.collect_list(F.struct(F.col(key).alias("key"), F.col(value).alias("value"))))
    if by:
        return rows.groupBy(*by).agg(F.map_from_entries(entries).alias(name))
    return rows.agg(F.map_from_entries(entries).alias(name))


def collector_settings_map(settings: DataFrame) -> DataFrame:
    """One row per collector with all its settings as a map of text values."""
    return fold_key_values(settings, by=("collector",))


SAMPLE_COUNT_SQL = "SELECT count(*) AS total_records FROM samples"

_LAST_SQL = """
SELECT e.name, strftime(timezone('America/New_York', to_timestamp(s.ts_ms // 1000)), '%Y-%m-%d %H:%M:%S') AS dt,
       s.accounts_active, s.subscribers
FROM samples s JOIN entities e USING (entity_id)
ORDER BY s.sample_id DESC LIMIT 1
"""

LATEST_SAMPLE_SQL = _LAST_SQL

COLLECTION_STATUS_SQL = f"""
WITH last AS ({_LAST_SQL})
SELECT (SELECT count(*) FROM samples) AS total_records,
       last.name AS last_name, last.dt AS last_dt,
       last.accounts_active AS last_accounts_active, last.subscribers AS last_subscribers
FROM (SELECT 1) AS one LEFT JOIN last ON true
"""

COLLECTOR_SETTINGS_MAP_SQL = """
SELECT collector, map_from_entries(list(struct_pack(key := key, value := value) ORDER BY key)) AS settings
FROM (SELECT DISTINCT collector, key, value FROM collector_settings)
GROUP BY collector
"""
