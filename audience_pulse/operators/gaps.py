"""What happened while an entity had no sample for more than an hour.

Nothing here compares every gap with every outage or response.  A response belongs to the
gap after the last good response before it, found in hour buckets so that a hot entity
spreads over many tasks.  The outage time inside a gap is the difference of two readings
of one running total, looked up by the hours of the gap's ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_pulse.functions import MS_PER_HOUR, floor_div
from audience_pulse.operators.health import outage_windows
from audience_pulse.operators.samples import consecutive_pairs
from audience_pulse.session import written

FAILURES = ["server_error", "parse_error", "gone", "missing_data"]


def failures_after(outcomes: DataFrame) -> DataFrame:
    """(entity_id, gap_start_ms, server_error, parse_error, gone, missing_data): failed responses counted by the
    time of the last ok response before them.

    Those before an entity's first ok response, or at the very time of one, aren't counted.
    """
    ok_time = F.when(F.col("outcome") == F.lit("ok"), F.col("ts_ms"))
    rows = outcomes.select("entity_id", "ts_ms", "outcome", ok_time.alias("ok_ms"), floor_div("ts_ms", MS_PER_HOUR).alias("hour"))
    # Rows of equal time see each other, whatever their order.
    so_far = Window.partitionBy("entity_id", "hour").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("entity_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("entity_id", "hour").agg(F.max("ok_ms").alias("last"))
    hours = written(hours.select("entity_id", "hour", F.max("last").over(earlier).alias("before")), "last-ok")
    failed = rows.withColumn("within", F.max("ok_ms").over(so_far)).where(F.col("ok_ms").isNull())
    failed = failed.join(hours, ["entity_id", "hour"]).withColumn("gap_start_ms", F.coalesce("within", "before"))
    counts = [F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in FAILURES]
    return failed.where(F.col("gap_start_ms") < F.col("ts_ms")).groupBy("entity_id", "gap_start_ms").agg(*counts)


def _hourly_outages(windows: DataFrame) -> DataFrame:
    """(hour, before_ms, pauses): every hour from the first outage to the end of the last, with the outage time before
    it and the pauses inside it.  Windows don't overlap and last as long as a pause at least, so an hour has few."""
    first, last = floor_div("start_ms", MS_PER_HOUR), floor_div("end_ms", MS_PER_HOUR)
    pieces = windows.withColumn("hour", F.explode(F.sequence(first, last)))
    begin = F.greatest("start_ms", F.col("hour") * MS_PER_HOUR)
    end = F.least("end_ms", (F.col("hour") + 1) * MS_PER_HOUR)
    pauses = pieces.groupBy("hour").agg(F.collect_list(F.struct(begin.alias("begin"), end.alias("end"))).alias("pauses"),
                                        F.sum(end - begin).alias("ms"))
    hours = windows.agg(F.min(first).alias("first"), F.max(last).alias("last")).where("first is not null")
    hours = hours.select(F.explode(F.sequence("first", "last")).alias("hour")).join(pauses, "hour", "left")
    # One row per hour of the log, so one task sums them up.
    before = F.sum("ms").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    return hours.select("hour", F.coalesce(before, F.lit(0)).alias("before_ms"), F.coalesce("pauses", F.array()).alias("pauses"))


def _paused_until(time: Column, before_ms: Column, pauses: Column) -> Column:
    """Outage time before ``time``, given the row of its hour."""
    return F.aggregate(pauses, before_ms, lambda total, p: total + F.greatest(F.lit(0), F.least(time, p["end"]) - p["begin"]))


def with_outage_time(spans: DataFrame, windows: DataFrame) -> DataFrame:
    """``spans`` (gap_start_ms, gap_end_ms, ...) with ``outage_ms``: how much of each lies inside the windows."""
    span = windows.agg(F.min("start_ms"), F.max("end_ms")).first()
    if span[0] is None:
        return spans.withColumn("outage_ms", F.lit(0).cast("bigint"))
    hours = written(_hourly_outages(windows), "outage-hours")
    for name in ("gap_start_ms", "gap_end_ms"):
        # Nothing changes before the first outage and after the last one.
        time = F.least(F.greatest(F.col(name), F.lit(span[0])), F.lit(span[1]))
        spans = spans.withColumns({"_time": time, "hour": floor_div(time, MS_PER_HOUR)}).join(hours, "hour")
        spans = spans.withColumn(f"_{name}", _paused_until(F.col("_time"), F.col("before_ms"), F.col("pauses")))
        spans = spans.drop("hour", "_time", "before_ms", "pauses")
    return spans.withColumn("outage_ms", F.col("_gap_end_ms") - F.col("_gap_start_ms")).drop("_gap_start_ms", "_gap_end_ms")


def gap_causes(outcomes: DataFrame, min_gap_ms: int = MS_PER_HOUR, pause_ms: int = 120_000) -> DataFrame:
    """Per hole of more than ``min_gap_ms`` between an entity's ok responses: failed responses by outcome, and how long
    server errors of any entity paused collection meanwhile.

    ``outcomes`` has (response_id, entity_id, ts_ms, outcome), one row per response; it is read several times.
    A gap without any failure and outage was never polled.
    """
    ok = outcomes.where(F.col("outcome") == F.lit("ok"))
    pairs = consecutive_pairs(ok, id_col="response_id").where(F.col("ts_ms") - F.col("prev_ts_ms") > F.lit(min_gap_ms))
    gaps = written(pairs.select("entity_id", F.col("prev_ts_ms").alias("gap_start_ms"), F.col("ts_ms").alias("gap_end_ms")), "gaps")
    windows = written(outage_windows(outcomes, pause_ms), "outages")
    counted = with_outage_time(gaps, windows).join(failures_after(outcomes), ["entity_id", "gap_start_ms"], "left")
    return counted.select("entity_id", "gap_start_ms", "gap_end_ms",
                          *[F.coalesce(o, F.lit(0)).alias(o) for o in FAILURES], F.col("outage_ms").cast("bigint").alias("outage_ms"))
