"""Daily roll-ups, league tables, growth and activity rhythms.

All of them aggregate by entity id (plus a day or hour key) before joining the
registry for names, as the relative-activity reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_pulse.functions import local_hour_of_day, percent, utc_day, utc_hour_of_day, utc_weekday
from audience_pulse.operators.activity import activity_aggregates
from audience_pulse.operators.samples import time_order
from audience_pulse.operators.sequence import global_row_number
from audience_pulse.session import written


def _names(entities: DataFrame) -> DataFrame:
    return entities.select("entity_id", "name")


def daily_rollup(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Per entity and UTC day: samples, audience range and mean, mean active
    users and relative activity."""
    stats = activity_aggregates(samples.withColumn("day", utc_day("ts_ms")), ["entity_id", "day"])
    return stats.join(_names(entities), "entity_id").select(
        "name", "day", "samples", "subscribers_min", "subscribers_max", "subscribers_mean",
        "active_mean", percent("active_mean", "subscribers_mean").alias("active"))


def daily_activity_rank(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Each day's league table by relative activity (ties by name); unique ranks.

    A day's table has one row per entity sampled that day.  It is ranked in
    blocks of similar activity, so a large registry spreads over many tasks.
    """
    rows = daily_rollup(entities, samples).where(F.col("active").isNotNull())
    rows = written(rows.select("day", "name", "active", (-F.col("active")).alias("_falling")), "daily-activity")
    ranked = global_row_number(rows, "_falling", [F.col("_falling"), F.col("name")], "rank", within=["day"])
    return ranked.select("day", "name", "active", F.col("rank").cast("int").alias("rank"))


def rank_movers(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Rank change between each entity's first and last ranked day."""
    ranks = daily_activity_rank(entities, samples)
    per = ranks.groupBy("name").agg(
        F.min("day").alias("first_day"), F.min_by("rank", "day").alias("first_rank"),
        F.max("day").alias("last_day"), F.max_by("rank", "day").alias("last_rank"),
        F.count(F.lit(1)).alias("days_ranked"))
    return per.where(F.col("days_ranked") >= F.lit(2)).select(
        "name", "first_day", "first_rank", "last_day", "last_rank", "days_ranked",
        (F.col("first_rank") - F.col("last_rank")).cast("int").alias("moved"))


def subscriber_growth(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Audience change between each entity's first and last measured sample
    (by time, ties by id)."""
    measured = samples.where(F.col("subscribers").isNotNull())
    per = measured.groupBy("entity_id").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.min_by("subscribers", time_order()).alias("first_subscribers"),
        F.max("ts_ms").alias("last_ts_ms"), F.max_by("subscribers", time_order()).alias("last_subscribers"))
    change = F.col("last_subscribers") - F.col("first_subscribers")
    return per.join(_names(entities), "entity_id").select(
        "name", "first_ts_ms", "first_subscribers", "last_ts_ms", "last_subscribers",
        change.alias("change"), percent(change, "first_subscribers").alias("growth_pct"))


def top_growth(entities: DataFrame, samples: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` entities that gained the most audience (ties by name)."""
    order = [F.col("change").desc(), F.col("name").asc()]
    top = subscriber_growth(entities, samples).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", "change", "growth_pct")


def activity_vs_size(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Relative activity of entities grouped by order of magnitude of mean audience."""
    stats = activity_aggregates(samples, ["entity_id"]).join(_names(entities), "entity_id")
    rows = stats.select("subscribers_mean", percent("active_mean", "subscribers_mean").alias("active")).where(
        (F.col("subscribers_mean") >= F.lit(1.0)) & F.col("active").isNotNull())
    sized = rows.withColumn("size_class", F.floor(F.log10("subscribers_mean")).cast("int"))
    return sized.groupBy("size_class").agg(
        F.count(F.lit(1)).alias("entities"), F.avg("active").alias("active_mean"),
        F.min("active").alias("active_min"), F.max("active").alias("active_max"))


def activity_by_hour_of_day(entities: DataFrame, samples: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each entity's relative activity per local hour of day."""
    keyed = samples.withColumn("hour_of_day", local_hour_of_day("ts_ms", tz))
    stats = activity_aggregates(keyed, ["entity_id", "hour_of_day"])
    return stats.join(_names(entities), "entity_id").select(
        "name", "hour_of_day", "samples", percent("active_mean", "subscribers_mean").alias("active"))


def peak_hour(entities: DataFrame, samples: DataFrame, tz: str = "UTC") -> DataFrame:
    """The local hour at which each entity is relatively most active (ties to the earlier hour)."""
    hours = activity_by_hour_of_day(entities, samples, tz).where(F.col("active").isNotNull())
    best = F.max_by(F.struct("hour_of_day", "active", "samples"),
                    F.struct(F.col("active"), -F.col("hour_of_day")))
    per = hours.groupBy("name").agg(best.alias("b"))
    return per.select("name", F.col("b.hour_of_day").alias("peak_hour"), F.col("b.active").alias("active"),
                      F.col("b.samples").alias("samples"))


def weekday_hour_profile(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Each entity's relative activity per UTC weekday (1 = Monday) and hour."""
    keyed = samples.withColumn("weekday", utc_weekday("ts_ms")).withColumn("hour", utc_hour_of_day("ts_ms"))
    stats = activity_aggregates(keyed, ["entity_id", "weekday", "hour"])
    return stats.join(_names(entities), "entity_id").select(
        "name", "weekday", "hour", "samples", percent("active_mean", "subscribers_mean").alias("active"))


_DAY = "CAST(to_timestamp(s.ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE)"
_MS = "(sum(s.subscribers)::DOUBLE / count(s.subscribers))"
_MA = "(sum(s.accounts_active)::DOUBLE / count(s.accounts_active))"

DAILY_ROLLUP_SQL = f"""
SELECT e.name, {_DAY} AS day, count(*) AS samples, min(s.subscribers) AS subscribers_min,
       max(s.subscribers) AS subscribers_max, {_MS} AS subscribers_mean, {_MA} AS active_mean,
       100.0::DOUBLE * {_MA} / nullif({_MS}, 0) AS active
FROM samples s JOIN entities e USING (entity_id)
GROUP BY e.name, day
"""

DAILY_ACTIVITY_RANK_SQL = f"""
SELECT day, name, active, CAST(row_number() OVER (PARTITION BY day ORDER BY active DESC, name) AS INTEGER) AS rank
FROM ({DAILY_ROLLUP_SQL}) WHERE active IS NOT NULL
"""

RANK_MOVERS_SQL = f"""
SELECT name, min(day) AS first_day, arg_min(rank, day) AS first_rank, max(day) AS last_day,
       arg_max(rank, day) AS last_rank, count(*) AS days_ranked,
       CAST(arg_min(rank, day) - arg_max(rank, day) AS INTEGER) AS moved
FROM ({DAILY_ACTIVITY_RANK_SQL}) GROUP BY name HAVING count(*) >= 2
"""

SUBSCRIBER_GROWTH_SQL = """
SELECT e.name, arg_min(s.ts_ms, (s.ts_ms, s.sample_id)) AS first_ts_ms,
       arg_min(s.subscribers, (s.ts_ms, s.sample_id)) AS first_subscribers,
       arg_max(s.ts_ms, (s.ts_ms, s.sample_id)) AS last_ts_ms,
       arg_max(s.subscribers, (s.ts_ms, s.sample_id)) AS last_subscribers,
       arg_max(s.subscribers, (s.ts_ms, s.sample_id)) - arg_min(s.subscribers, (s.ts_ms, s.sample_id)) AS change,
       100.0::DOUBLE * (arg_max(s.subscribers, (s.ts_ms, s.sample_id)) - arg_min(s.subscribers, (s.ts_ms, s.sample_id)))
         / nullif(arg_min(s.subscribers, (s.ts_ms, s.sample_id)), 0) AS growth_pct
FROM samples s JOIN entities e USING (entity_id)
WHERE s.subscribers IS NOT NULL
GROUP BY e.name
"""

TOP_GROWTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY change DESC, name) AS INTEGER) AS rank, name, change, growth_pct
FROM ({SUBSCRIBER_GROWTH_SQL}) ORDER BY change DESC, name LIMIT 20
"""

ACTIVITY_VS_SIZE_SQL = f"""
WITH r AS (
  SELECT {_MS} AS s_mean, 100.0::DOUBLE * {_MA} / nullif({_MS}, 0) AS active
  FROM samples s JOIN entities e USING (entity_id) GROUP BY e.entity_id)
SELECT CAST(floor(log10(s_mean)) AS INTEGER) AS size_class, count(*) AS entities, avg(active) AS active_mean,
       min(active) AS active_min, max(active) AS active_max
FROM r WHERE s_mean >= 1 AND active IS NOT NULL GROUP BY size_class
"""

ACTIVITY_BY_HOUR_OF_DAY_SQL = f"""
SELECT e.name, CAST(hour(timezone('America/New_York', to_timestamp(s.ts_ms // 1000))) AS INTEGER) AS hour_of_day,
       count(*) AS samples, 100.0::DOUBLE * {_MA} / nullif({_MS}, 0) AS active
FROM samples s JOIN entities e USING (entity_id) GROUP BY e.name, hour_of_day
"""

PEAK_HOUR_SQL = f"""
SELECT name, arg_max(hour_of_day, (active, -hour_of_day)) AS peak_hour, max(active) AS active,
       arg_max(samples, (active, -hour_of_day)) AS samples
FROM ({ACTIVITY_BY_HOUR_OF_DAY_SQL}) WHERE active IS NOT NULL GROUP BY name
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT e.name, CAST(isodow(to_timestamp(s.ts_ms // 1000) AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST((s.ts_ms // 3600000) % 24 AS INTEGER) AS hour, count(*) AS samples,
       100.0::DOUBLE * {_MA} / nullif({_MS}, 0) AS active
FROM samples s JOIN entities e USING (entity_id) GROUP BY e.name, weekday, hour
"""
