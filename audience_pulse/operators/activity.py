"""Relative-activity reports: active users as a percentage of audience size.

Every report aggregates samples by ``entity_id`` first and joins the registry
afterwards.  Partial aggregation before the shuffle keeps a hot entity (one
that holds a large share of the samples) from landing in one task, and the
join then touches one row per entity instead of one per sample.  Ids and
names are both unique in the registry, so grouping by id is the same as
grouping by name.

Ratios are ratios of means: ``100 * mean(accounts_active) / mean(subscribers)``
with each mean over its own non-NULL values, never a mean of per-sample ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_pulse.functions import (
    floor_div, hour_start_s, local_datetime, local_datetime_ms, mean, percent,
)

MS_PER_HOUR = 3_600_000


def hour_cutoff_ms(since_s: int) -> int:
    """Smallest ts_ms whose UTC hour start is at or after ``since_s``.

    The cutoff applies to the bucket start, so a mid-hour cutoff drops that
    whole hour.  Filtering the raw column lets Parquet skip row groups.
    """
    return -(-since_s // 3600) * MS_PER_HOUR


def activity_aggregates(samples: DataFrame, keys: list) -> DataFrame:
    """Per-group sums and counts from which every activity ratio is derived."""
    return samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("subscribers").alias("subscribers_min"),
        F.max("subscribers").alias("subscribers_max"),
        mean("subscribers").alias("subscribers_mean"),
        mean("accounts_active").alias("active_mean"),
        F.min("accounts_active").alias("accounts_active_min"),
        F.max("accounts_active").alias("accounts_active_max"),
    )


def _ratio_columns(stats: DataFrame) -> list:
    s = F.col("subscribers_mean")
    return [
        percent("active_mean", s).alias("active"),
        percent("accounts_active_min", s).alias("active_min"),
        percent("accounts_active_max", s).alias("active_max"),
    ]


def relative_activity_unordered(entities: DataFrame, samples: DataFrame) -> DataFrame:
    return _relative_activity(entities, activity_aggregates(samples, ["entity_id"]))


def _relative_activity(entities: DataFrame, stats: DataFrame) -> DataFrame:
    joined = stats.join(entities.select("entity_id", "name"), "entity_id")
    return joined.select(
        "name",
        F.col("subscribers_min").cast("bigint").alias("subscribers_min"),
        F.col("subscribers_max").cast("bigint").alias("subscribers_max"),
        *_ratio_columns(joined),
    )


def relative_activity(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Per entity: audience range and mean, lowest and highest active users as a
    percentage of mean audience; most active first, NULL last, ties by name.

    Entities without samples and samples without a registry row give no row;
    inactive entities are included.
    """
    return relative_activity_of(entities, activity_aggregates(samples, ["entity_id"]))


def relative_activity_of(entities: DataFrame, stats: DataFrame) -> DataFrame:
    """relative_activity from one row per entity with the columns of ``activity_aggregates``."""
    return _relative_activity(entities, stats).orderBy(F.col("active").desc_nulls_last(), F.col("name").asc())


def relative_activity_range(entities: DataFrame, samples: DataFrame,
                            from_ms: int, to_ms: int) -> DataFrame:
    """relative_activity over samples with from_ms <= ts_ms < to_ms."""
    kept = samples.where((F.col("ts_ms") >= F.lit(from_ms)) & (F.col("ts_ms") < F.lit(to_ms)))
    return relative_activity(entities, kept)


def relative_activity_unfuzzed(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """relative_activity without samples whose active count is marked approximate."""
    kept = samples.where(~F.coalesce(F.col("accounts_active_is_fuzzed"), F.lit(False)))
    return relative_activity(entities, kept)


def sample_activity(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per registered sample with its own active percentage."""
    return samples.join(entities.select("entity_id", "name"), "entity_id").select(
        "sample_id", "name", "ts_ms", percent("accounts_active", "subscribers").alias("active"))


def activity_series(entities: DataFrame, samples: DataFrame, name: str, tz: str = "UTC") -> DataFrame:
    """The per-sample series of one entity (exact, case-sensitive name), with a
    local-time label; ordered by sample_id."""
    # Names are unique, so the chosen side holds at most one row.
    chosen = F.broadcast(entities.where(F.col("name") == F.lit(name)).select("entity_id"))
    return (samples.join(chosen, "entity_id", "left_semi")
            .select("sample_id",
                    local_datetime_ms("ts_ms", tz).alias("dt"),
                    percent("accounts_active", "subscribers").alias("active"))
            .orderBy("sample_id"))


def named_activity_series(entities: DataFrame, samples: DataFrame, names: list, tz: str = "UTC") -> DataFrame:
    """activity_series for several names in one pass: (name, sample_id, dt, active)."""
    # The chosen side holds at most one registry row per listed name.
    chosen = F.broadcast(entities.where(F.col("name").isin(*names)).select("entity_id", "name"))
    return samples.join(chosen, "entity_id").select(
        "name", "sample_id", local_datetime_ms("ts_ms", tz).alias("dt"),
        percent("accounts_active", "subscribers").alias("active"))


def hourly_activity_by_id(samples: DataFrame, since_s: int | None = None) -> DataFrame:
    """(entity_id, dt_hour, samples, active) for every entity and UTC hour."""
    if since_s is not None:
        samples = samples.where(F.col("ts_ms") >= F.lit(hour_cutoff_ms(since_s)))
    stats = activity_aggregates(samples.withColumn("dt_hour", hour_start_s("ts_ms")),
                                ["entity_id", "dt_hour"])
    return stats.select("entity_id", "dt_hour", "samples",
                        percent("active_mean", "subscribers_mean").alias("active"))


def hourly_activity(entities: DataFrame, samples: DataFrame, since_s: int | None = None) -> DataFrame:
    """Relative activity of every registered entity per UTC hour, long form."""
    hourly = hourly_activity_by_id(samples, since_s)
    return hourly.join(entities.select("entity_id", "name"), "entity_id").select(
        "name", "dt_hour", "active")


def hourly_activity_of(entities: DataFrame, stats: DataFrame) -> DataFrame:
    """hourly_activity from one row per entity and hour with the columns of ``activity_aggregates``."""
    return stats.join(entities.select("entity_id", "name"), "entity_id").select(
        "name", "dt_hour", percent("active_mean", "subscribers_mean").alias("active"))


def hour_spine(samples: DataFrame, since_s: int | None = None, tz: str = "UTC") -> DataFrame:
    """Every UTC hour holding a sample of any entity, with its local-time label.

    Labels may repeat when clocks go back; the hours stay separate rows.
    """
    if since_s is not None:
        samples = samples.where(F.col("ts_ms") >= F.lit(hour_cutoff_ms(since_s)))
    hours = samples.select(hour_start_s("ts_ms").alias("dt_hour")).distinct()
    return hours.select("dt_hour", local_datetime("dt_hour", tz).alias("dt"))


def _check_column_names(names: list) -> None:
    folded = [n.lower() for n in names]
    if len(set(folded)) != len(folded):
        raise ValueError("names must differ ignoring case, since they become column names")
    if {"dt", "dt_hour"} & set(folded):
        raise ValueError("names may not be 'dt' or 'dt_hour'")


def hourly_comparison(entities: DataFrame, samples: DataFrame, names: list,
                      since_s: int | None = None, tz: str = "UTC") -> DataFrame:
    """Wide table: the hour spine with one column per chosen name holding its
    hourly activity, NULL where it has no sample that hour.

    One scan of the samples feeds both the spine and the pivot; the chosen
    names are a short list, so their registry rows are broadcast.
    """
    _check_column_names(names)
    if since_s is not None:
        samples = samples.where(F.col("ts_ms") >= F.lit(hour_cutoff_ms(since_s)))
    chosen = F.broadcast(entities.where(F.col("name").isin(*names)).select("entity_id", "name"))
    tagged = samples.withColumn("dt_hour", hour_start_s("ts_ms")).join(chosen, "entity_id", "left")
    wide = tagged.groupBy("dt_hour").pivot("name", names).agg(
        percent(mean("accounts_active"), mean("subscribers")))
    return wide.select(
        "dt_hour", local_datetime("dt_hour", tz).alias("dt"),
        *[F.col(f"`{n}`").alias(n) for n in names]).orderBy("dt_hour")


def top_entities_by_hour(entities: DataFrame, samples: DataFrame, n: int = 10,
                         since_s: int | None = None) -> DataFrame:
    """The ``n`` most active entities by relative_activity, with their hourly series.

    The ranking uses all samples; the cutoff applies to the hourly rows only.
    The top-n is a distributed take-ordered, and the n chosen ids are broadcast.
    """
    ranked = relative_activity(entities, samples).limit(n)
    top = ranked.select(
        F.row_number().over(Window.orderBy(F.col("active").desc_nulls_last(), F.col("name")))
        .cast("int").alias("rank"), "name")
    ids = F.broadcast(top.join(entities.select("entity_id", "name"), "name"))
    chosen = samples.join(ids.select("entity_id"), "entity_id", "left_semi")
    hourly = hourly_activity_by_id(chosen, since_s)
    return hourly.join(ids, "entity_id").select("rank", "name", "dt_hour", "active")


# The same results as DuckDB SQL over views named after the tables, used by the tests.
_MEAN_S = "(sum(s.subscribers)::DOUBLE / count(s.subscribers))"
_MEAN_A = "(sum(s.accounts_active)::DOUBLE / count(s.accounts_active))"

RELATIVE_ACTIVITY_SQL = f"""
SELECT e.name,
       min(s.subscribers) AS subscribers_min,
       max(s.subscribers) AS subscribers_max,
       100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active,
       100.0::DOUBLE * min(s.accounts_active) / nullif({_MEAN_S}, 0) AS active_min,
       100.0::DOUBLE * max(s.accounts_active) / nullif({_MEAN_S}, 0) AS active_max
FROM samples s JOIN entities e USING (entity_id)
GROUP BY e.entity_id, e.name
ORDER BY active DESC NULLS LAST, e.name
"""

RELATIVE_ACTIVITY_RANGE_SQL = RELATIVE_ACTIVITY_SQL.replace(
    "GROUP BY", "WHERE s.ts_ms >= 1760918400000 AND s.ts_ms < 1762128000000\nGROUP BY")

RELATIVE_ACTIVITY_UNFUZZED_SQL = RELATIVE_ACTIVITY_SQL.replace(
    "GROUP BY", "WHERE s.accounts_active_is_fuzzed IS NOT TRUE\nGROUP BY")

SAMPLE_ACTIVITY_SQL = """
SELECT s.sample_id, e.name, s.ts_ms,
       100.0::DOUBLE * s.accounts_active / nullif(s.subscribers, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
"""

ACTIVITY_SERIES_SQL = """
SELECT s.sample_id,
       strftime(timezone('America/New_York', to_timestamp(s.ts_ms // 1000)), '%Y-%m-%d %H:%M:%S') AS dt,
       100.0::DOUBLE * s.accounts_active / nullif(s.subscribers, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
WHERE e.name = 'quiet.orchard'
ORDER BY s.sample_id
"""

NAMED_ACTIVITY_SERIES_SQL = """
SELECT e.name, s.sample_id,
       strftime(timezone('America/New_York', to_timestamp(s.ts_ms // 1000)), '%Y-%m-%d %H:%M:%S') AS dt,
       100.0::DOUBLE * s.accounts_active / nullif(s.subscribers, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
WHERE e.name IN ('PixelHarbor', 'quiet.orchard', 'MapleCircuit', 'tinyfalcons', 'UrbanSynth',
                 '2ndBreakfastClub', 'OrbitChess', 'gardenlore')
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT e.name, (s.ts_ms // 3600000) * 3600 AS dt_hour,
       100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
WHERE (s.ts_ms // 3600000) * 3600 >= 1760961630
GROUP BY e.name, dt_hour
"""

HOURLY_ACTIVITY_ALL_HOURS_SQL = f"""
SELECT e.name, (s.ts_ms // 3600000) * 3600 AS dt_hour,
       100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
GROUP BY e.name, dt_hour
"""

TRENDING_WINDOWS_SQL = f"""
SELECT e.name, (s.ts_ms // 3600000) * 3600 - 3600 * k.range AS window_start, count(*) AS samples,
       100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active
FROM samples s JOIN entities e USING (entity_id) CROSS JOIN range(0, 24) AS k
GROUP BY e.name, window_start
"""

HOUR_SPINE_SQL = """
SELECT DISTINCT (ts_ms // 3600000) * 3600 AS dt_hour,
       strftime(timezone('America/New_York', to_timestamp((ts_ms // 3600000) * 3600)), '%Y-%m-%d %H:%M:%S') AS dt
FROM samples
WHERE (ts_ms // 3600000) * 3600 >= 1760961630
"""

TOP_ENTITIES_BY_HOUR_SQL = f"""
WITH ranked AS (
  SELECT e.entity_id, e.name,
         100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active
  FROM samples s JOIN entities e USING (entity_id)
  GROUP BY e.entity_id, e.name
), top AS (
  SELECT entity_id, name,
         CAST(row_number() OVER (ORDER BY active DESC NULLS LAST, name) AS INTEGER) AS rank
  FROM ranked
  QUALIFY rank <= 10
)
SELECT t.rank, t.name, (s.ts_ms // 3600000) * 3600 AS dt_hour,
       100.0::DOUBLE * {_MEAN_A} / nullif({_MEAN_S}, 0) AS active
FROM samples s JOIN top t USING (entity_id)
WHERE (s.ts_ms // 3600000) * 3600 >= 1760961630
GROUP BY t.rank, t.name, dt_hour
"""


def total_activity(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """People active across all registered entities at each full UTC hour, up to the latest sample.

    An entity counts with its latest measured sample, for less than a day.  Of the samples
    before an hour only the last can matter, so each entity is first reduced to a row per
    hour, also a hot one; that row then stands for the hours until the next, 24 at most.
    """
    measured = samples.where(F.col("subscribers").isNotNull() & F.col("accounts_active").isNotNull())
    hour = -floor_div(-F.col("ts_ms"), MS_PER_HOUR)
    latest = measured.groupBy("entity_id", hour.alias("hour")).agg(
        F.max(F.struct("ts_ms", "sample_id", "subscribers", "accounts_active")).alias("s"))
    latest = latest.join(entities.select("entity_id"), "entity_id", "left_semi")
    following = F.lead("hour").over(Window.partitionBy("entity_id").orderBy("hour"))
    latest = latest.withColumn("last", F.least(following, F.col("hour") + 24) - 1)  # LEAST passes over a NULL.
    hours = latest.select(F.explode(F.sequence("hour", "last")).alias("hour"), "s").groupBy("hour").agg(
        F.count("*").alias("entities"), F.sum(F.col("s.subscribers").cast("decimal(28,0)")).alias("subscribers"),
        F.sum(F.col("s.accounts_active").cast("decimal(28,0)")).alias("active"), F.max("s.ts_ms").alias("newest"))
    # One row per hour is left here, so a single task finds the latest sample of all.
    hours = hours.withColumn("newest", F.max("newest").over(Window.partitionBy(F.lit(0))))
    return hours.where(F.col("hour") * MS_PER_HOUR <= F.col("newest")).select(
        (F.col("hour") * 3600).alias("dt_hour"), "entities", F.col("subscribers").cast("decimal(38,0)").alias("subscribers"),
        F.col("active").cast("decimal(38,0)").alias("active"), percent("active", F.col("subscribers")).alias("active_pct"))


TOTAL_ACTIVITY_SQL = """
WITH measured AS (
  SELECT s.* FROM samples s JOIN entities USING (entity_id) WHERE subscribers IS NOT NULL AND accounts_active IS NOT NULL
), hours AS (
  SELECT unnest(range(min(ts_ms) // 3600000, max(ts_ms) // 3600000 + 1)) AS hour FROM measured
), counted AS (
  SELECT hour, entity_id, arg_max(struct_pack(s := subscribers, a := accounts_active), (ts_ms, sample_id)) AS v
  FROM hours JOIN measured ON ts_ms <= hour * 3600000 AND ts_ms > hour * 3600000 - 86400000
  GROUP BY hour, entity_id
)
SELECT hour * 3600 AS dt_hour, count(*) AS entities, sum(v.s) AS subscribers, sum(v.a) AS active,
  CAST(100 * sum(v.a) AS DOUBLE) / nullif(CAST(sum(v.s) AS DOUBLE), 0) AS active_pct
FROM counted GROUP BY hour
"""
