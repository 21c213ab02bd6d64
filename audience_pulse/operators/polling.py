"""Sharing one sweep of the poll queue among collectors that each keep their own request interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse.operators.sequence import global_row_number
from audience_pulse.operators.status import collector_settings_map

#: Milliseconds between two requests of a collector that doesn't set any.
DEFAULT_INTERVAL_MS = 1100

#: A collector's chances are made in runs of so many, so that a fast one's don't come from one task.
RUN = 100_000


def request_intervals(settings: DataFrame) -> DataFrame:
    """(collector, interval_ms): each collector's own request interval, or the default where it has no positive number."""
    value = F.col("settings")["request_interval_ms"]
    own = F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("bigint"))
    return collector_settings_map(settings).select(
        "collector", F.when(own > 0, own).otherwise(F.lit(DEFAULT_INTERVAL_MS)).cast("bigint").alias("interval_ms"))


def poll_plan(queue: DataFrame, settings: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Who polls which entity of `queue` (entity_id, name, position), and when, from a common start.

    Every collector can poll once per interval.  These chances, in order of time and then
    of collector, go to the queue's positions, so the sweep ends as early as the intervals
    allow.  Without collectors there is no plan.
    """
    collectors = request_intervals(settings)
    count, rate = collectors.agg(F.count("*"), F.sum(1 / F.col("interval_ms"))).first()
    # By then each collector has lost less than one chance to rounding, so there are enough for the queue.
    until = int((queue.count() + count) / rate) + 1 if count else 0
    runs = collectors.withColumn("last", F.floor(F.lit(until) / F.col("interval_ms"))).where("last > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("last") - 1) / RUN))).alias("run")).repartition("collector", "run")
    first = F.col("run") * RUN + 1
    chances = runs.select("collector", "interval_ms", F.explode(F.sequence(first, F.least("last", first + (RUN - 1)))).alias("turn"))
    chances = chances.select("collector", (F.col("turn") * F.col("interval_ms")).alias("due_ms"))
    numbered = global_row_number(chances, "due_ms", [F.col("due_ms"), F.col("collector")], "position", num_blocks)
    return queue.join(numbered, "position").select("entity_id", "name", "position", "collector", "due_ms")
