"""Report jobs: each reads the tables under ``tables_dir`` and returns a DataFrame.

Parameters default to the values the daily reports use; pass others by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_pulse.operators import activity, status
from audience_pulse.session import apply_required_conf
from audience_pulse.sources.tables import Tables

REPORT_TZ = "America/New_York"
HOURLY_SINCE_S = 1760961630          # 2025-10-20 12:00:30 UTC
RANGE_FROM_MS = 1760918400000        # 2025-10-20 00:00 UTC, inclusive
RANGE_TO_MS = 1762128000000          # 2025-11-03 00:00 UTC, exclusive
SERIES_NAME = "quiet.orchard"
COMPARED_NAMES = ["PixelHarbor", "quiet.orchard", "MapleCircuit", "tinyfalcons",
                  "UrbanSynth", "2ndBreakfastClub", "OrbitChess", "gardenlore"]


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables under ``tables_dir``, with the session settings results depend on."""
    apply_required_conf(spark)
    return Tables(spark, tables_dir)


def relative_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per entity, audience range and active users as a percentage of mean audience, most active first."""
    t = open_tables(spark, tables_dir)
    return activity.relative_activity(t.entities, t.samples)


def relative_activity_range_report(spark: SparkSession, tables_dir: str,
                                   from_ms: int = RANGE_FROM_MS, to_ms: int = RANGE_TO_MS) -> DataFrame:
    """The flagship report over samples with from_ms <= ts_ms < to_ms, for comparing periods."""
    t = open_tables(spark, tables_dir)
    return activity.relative_activity_range(t.entities, t.samples, from_ms, to_ms)


def relative_activity_unfuzzed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report without samples whose active count is marked approximate."""
    t = open_tables(spark, tables_dir)
    return activity.relative_activity_unfuzzed(t.entities, t.samples)


def sample_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered sample: its own active users as a percentage of its audience."""
    t = open_tables(spark, tables_dir)
    return activity.sample_activity(t.entities, t.samples)


def activity_series_report(spark: SparkSession, tables_dir: str, name: str = SERIES_NAME,
                           tz: str = REPORT_TZ) -> DataFrame:
    """The per-sample series of one entity (exact name) with local-time labels in ``tz``."""
    t = open_tables(spark, tables_dir)
    return activity.activity_series(t.entities, t.samples, name, tz)


def hourly_activity_report(spark: SparkSession, tables_dir: str,
                           since_s: int | None = HOURLY_SINCE_S) -> DataFrame:
    """Relative activity of every registered entity per UTC hour from ``since_s`` (whole hours)."""
    t = open_tables(spark, tables_dir)
    return activity.hourly_activity(t.entities, t.samples, since_s)


def hour_spine_report(spark: SparkSession, tables_dir: str, since_s: int | None = HOURLY_SINCE_S,
                      tz: str = REPORT_TZ) -> DataFrame:
    """Every UTC hour with a sample of any entity from ``since_s``, labelled in ``tz``."""
    t = open_tables(spark, tables_dir)
    return activity.hour_spine(t.samples, since_s, tz)


def hourly_comparison_report(spark: SparkSession, tables_dir: str, names: list | None = None,
                             since_s: int | None = HOURLY_SINCE_S, tz: str = REPORT_TZ) -> DataFrame:
    """The hour spine with one column of hourly activity per chosen name."""
    t = open_tables(spark, tables_dir)
    return activity.hourly_comparison(t.entities, t.samples, names or COMPARED_NAMES, since_s, tz)


def top_entities_by_hour_report(spark: SparkSession, tables_dir: str, n: int = 10,
                                since_s: int | None = HOURLY_SINCE_S) -> DataFrame:
    """The ``n`` most active entities (flagship order) with their hourly series from ``since_s``."""
    t = open_tables(spark, tables_dir)
    return activity.top_entities_by_hour(t.entities, t.samples, n, since_s)


def sample_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored samples, registered or not."""
    return status.sample_count(open_tables(spark, tables_dir).samples)


def latest_sample_report(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """The registered sample inserted last (highest id), labelled in ``tz``."""
    t = open_tables(spark, tables_dir)
    return status.latest_sample(t.entities, t.samples, tz)


def collection_status_report(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """One status row: sample count and the latest registered sample."""
    t = open_tables(spark, tables_dir)
    return status.collection_status(t.entities, t.samples, tz)


def collector_settings_map_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collector's settings folded into one map."""
    return status.collector_settings_map(open_tables(spark, tables_dir).collector_settings)


def collection_status_document_report(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """The status row as one JSON document."""
    t = open_tables(spark, tables_dir)
    return status.collection_status_document(t.entities, t.samples, tz)


def named_activity_series_report(spark: SparkSession, tables_dir: str, names: list | None = None,
                                 tz: str = REPORT_TZ) -> DataFrame:
    """The per-sample series of several named entities in one pass."""
    t = open_tables(spark, tables_dir)
    return activity.named_activity_series(t.entities, t.samples, names or COMPARED_NAMES, tz)


def total_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People active across all registered entities at each full hour."""
    t = open_tables(spark, tables_dir)
    return activity.total_activity(t.entities, t.samples)
