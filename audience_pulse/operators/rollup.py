"""Hourly totals of samples, which can be added up.

Means can't be merged, but counts, sums and extremes can.  One row per entity and UTC
hour holds them, so the totals of new samples join those of all earlier ones without a
look at the samples behind them, and the activity reports follow from the totals alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_pulse.functions import exact_sum, hour_start_s
from audience_pulse.operators import activity

KEYS = ["entity_id", "dt_hour"]
MEASURES = {"subscribers": "subscribers", "active": "accounts_active"}

TOTALS = T.StructType([
    *[T.StructField(c, T.LongType()) for c in (*KEYS, "samples")],
    *[T.StructField(f"{m}_{part}", T.DecimalType(38, 0) if part == "sum" else T.LongType())
      for m in MEASURES for part in ("n", "sum", "min", "max")]])


def hourly_totals(samples: DataFrame) -> DataFrame:
    """(entity_id, dt_hour, samples, ...): per entity, registered or not, and UTC hour of ``ts_ms``, the number of
    samples and the count, sum, minimum and maximum of each measure's non-NULL values."""
    parts = [p for name, column in MEASURES.items() for p in (
        F.count(column).alias(f"{name}_n"), exact_sum(column).cast("decimal(38,0)").alias(f"{name}_sum"),
        F.min(column).alias(f"{name}_min"), F.max(column).alias(f"{name}_max"))]
    return samples.groupBy("entity_id", hour_start_s("ts_ms").alias("dt_hour")).agg(F.count(F.lit(1)).alias("samples"), *parts)


def add_up(totals: DataFrame, keys: list, *more) -> DataFrame:
    """Totals merged to one row for each value of ``keys``, with any further aggregates."""
    parts = [p for name in MEASURES for p in (
        F.sum(f"{name}_n").alias(f"{name}_n"), F.sum(f"{name}_sum").cast("decimal(38,0)").alias(f"{name}_sum"),
        F.min(f"{name}_min").alias(f"{name}_min"), F.max(f"{name}_max").alias(f"{name}_max"))]
    return totals.groupBy(*keys).agg(F.sum("samples").alias("samples"), *parts, *more)


def _statistics(totals: DataFrame) -> DataFrame:
    """Totals in the form of ``activity.activity_aggregates``."""
    mean = {name: F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_n")) for name in MEASURES}
    return totals.withColumns({"subscribers_mean": mean["subscribers"], "active_mean": mean["active"],
                               "accounts_active_min": F.col("active_min"), "accounts_active_max": F.col("active_max")})


def relative_activity(entities: DataFrame, totals: DataFrame) -> DataFrame:
    """The flagship report (see ``activity.relative_activity``) from hourly totals."""
    return activity.relative_activity_of(entities, _statistics(add_up(totals, ["entity_id"])))


def hourly_activity(entities: DataFrame, totals: DataFrame, since_s: int | None = None) -> DataFrame:
    """Relative activity per registered entity and UTC hour (see ``activity.hourly_activity``) from hourly totals."""
    if since_s is not None:
        totals = totals.where(F.col("dt_hour") >= F.lit(since_s))
    return activity.hourly_activity_of(entities, _statistics(totals))


HOURLY_TOTALS_SQL = """
SELECT entity_id, CAST(floor(ts_ms / 3600000.0) AS BIGINT) * 3600 AS dt_hour, count(*) AS samples,
       count(subscribers) AS subscribers_n, CAST(sum(subscribers) AS DECIMAL(38,0)) AS subscribers_sum,
       min(subscribers) AS subscribers_min, max(subscribers) AS subscribers_max,
       count(accounts_active) AS active_n, CAST(sum(accounts_active) AS DECIMAL(38,0)) AS active_sum,
       min(accounts_active) AS active_min, max(accounts_active) AS active_max
FROM samples GROUP BY 1, 2
"""
