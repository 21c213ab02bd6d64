"""Ingest health: outages, outcomes per day and entity, lateness and poll shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import utc_day
from audience_pulse.operators.responses import keep_outcomes
from audience_pulse.operators.samples import consecutive_pairs
from audience_pulse.operators.sequence import gap_sessions, max_before
from audience_pulse.session import checkpoint_dir


def outage_windows(classified: DataFrame, pause_ms: int = 120_000,
                   num_blocks: int | None = None) -> DataFrame:
    """Periods in which server errors paused collection, across all entities.

    Each server error pauses collection for ``pause_ms``; pauses that overlap
    or touch merge.  One row per window: its first error time, its last error
    time plus the pause, and the number of errors.  ``classified`` needs
    ``response_id``, ``ts_ms`` and ``outcome``, one row per response.
    """
    errors = keep_outcomes(classified.select("response_id", "ts_ms", "outcome"), ["server_error"])
    return outage_windows_of_errors(errors, pause_ms, num_blocks)


def outage_windows_of_errors(errors: DataFrame, pause_ms: int = 120_000,
                             num_blocks: int | None = None) -> DataFrame:
    """outage_windows from the distinct server errors (response_id, ts_ms) alone."""
    sessions = gap_sessions(errors, "ts_ms", "response_id", pause_ms, num_blocks=num_blocks)
    return sessions.groupBy("session_id").agg(
        F.min("ts_ms").alias("start_ms"),
        (F.max("ts_ms") + F.lit(pause_ms)).alias("end_ms"),
        F.count(F.lit(1)).alias("errors")).select("start_ms", "end_ms", "errors")


def merge_windows(windows: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Outage windows (start_ms, end_ms, errors) that may overlap or touch, merged where they do.

    So windows found over parts of the errors give those over all of them.
    """
    order = [F.col("start_ms"), F.col("end_ms")]
    rows = max_before(windows, "start_ms", order, "end_ms", "_ended", num_blocks)
    apart = F.col("_ended").isNull() | (F.col("start_ms") > F.col("_ended"))
    rows = max_before(rows.withColumn("_begins", F.when(apart, F.col("start_ms"))), "start_ms", order, "_begins", "_begun", num_blocks)
    return rows.groupBy(F.coalesce("_begins", "_begun").alias("start_ms")).agg(
        F.max("end_ms").alias("end_ms"), F.sum("errors").alias("errors"))


def outcome_daily_counts(classified: DataFrame) -> DataFrame:
    """Responses and distinct entities per UTC day and outcome."""
    return classified.groupBy(utc_day("ts_ms").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("entity_id").alias("entities"))


def entity_outcome_summary(classified: DataFrame) -> DataFrame:
    """Per entity: responses, count per outcome, failure share and time span."""
    counts = [F.count(F.when(F.col("outcome") == F.lit(o), F.lit(1))).alias(o) for o in schemas.OUTCOMES]
    agg = classified.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("responses"), *counts,
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    failure = F.lit(100.0) * (F.col("responses") - F.col("ok")) / F.col("responses")
    return agg.select("entity_id", "responses", "ok", "server_error", "parse_error", "gone",
                      "missing_data", failure.alias("failure_pct"), "first_ts_ms", "last_ts_ms")


def late_responses(responses: DataFrame, threshold_ms: int = 600_000,
                   num_blocks: int | None = None) -> DataFrame:
    """Responses that arrived more than ``threshold_ms`` behind the latest
    time already seen in landing order (response_id)."""
    distinct = responses.select("response_id", "entity_id", "ts_ms").dropDuplicates(["response_id"])
    high = max_before(distinct, "response_id", [F.col("response_id")], "ts_ms", "high_ms", num_blocks,
                      bounds_from=responses)
    late = high.withColumn("lateness_ms", F.col("high_ms") - F.col("ts_ms"))
    return late.where(F.col("lateness_ms") > F.lit(threshold_ms)).select(
        "response_id", "entity_id", "ts_ms", "high_ms", "lateness_ms")


def poll_intervals(responses: DataFrame, long_ms: int = 3_600_000) -> DataFrame:
    """Per entity, the time between consecutive distinct responses (by ts_ms,
    ties by response_id): count, shortest, approximate median, longest, and how
    many exceed ``long_ms``; shows whether the polling order reaches every
    entity regularly."""
    distinct = responses.select("response_id", "entity_id", "ts_ms").dropDuplicates(["response_id"])
    pairs = consecutive_pairs(distinct, id_col="response_id")
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return pairs.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("intervals"), F.min(gap).alias("min_ms"),
        F.percentile_approx(gap, 0.5, 10_000).alias("median_ms"), F.max(gap).alias("max_ms"),
        F.count(F.when(gap > F.lit(long_ms), F.lit(1))).alias("long_intervals"))


def poll_share_heavy_hitters(responses: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Entities with at least ``threshold`` of all distinct responses.

    Counts come from one pass with map-side combining; the per-entity counts
    (one row per entity) are written to the checkpoint folder so the total and
    the filter read that small table instead of the log again.  The counts are
    exact, so they are within any error allowance.
    """
    checkpoint_dir(responses.sparkSession)
    per_entity = (responses.select("response_id", "entity_id").dropDuplicates(["response_id"])
                  .groupBy("entity_id").agg(F.count(F.lit(1)).alias("responses"))
                  .checkpoint(eager=True))
    total = per_entity.agg(F.sum("responses")).first()[0] or 0
    return per_entity.where(F.col("responses") >= F.lit(threshold * total)).select("entity_id", "responses")

