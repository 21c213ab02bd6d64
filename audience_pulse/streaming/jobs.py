"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into a table whose writes are keyed
by the micro-batch id (see ``sources.store``), so a micro-batch replayed after
a failure rewrites its own output instead of adding to it.  Together with the
checkpoint, which records offsets and aggregation state, a stopped job resumes
where it left off and never counts a row twice.

* Aggregating reports (hourly, relative activity, trending windows, status)
  keep their state in Spark's state store and emit changed rows in update
  mode; readers take each key's latest row.  Event-time windows carry a
  watermark so that state for closed windows is dropped.
* Ingest runs the batch routing on each micro-batch, reading the registry
  version written by the previous micro-batch.
* Suppression and outage windows keep small tables of their own, which each
  micro-batch reads as the one before left them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from audience_pulse import schemas
from audience_pulse.functions import exact_sum, percent, ts_of_epoch_ms
from audience_pulse.operators import health, responses, samples as sample_ops, status, suppression
from audience_pulse.plans import ingest as batch_ingest
from audience_pulse.session import new_work_dir, scratch, written
from audience_pulse.sources.store import ChangelogTable, SegmentedTable, VersionedTable

EVENT_TIME = "_event_time"


def start(df: DataFrame, mode: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start ``df`` with a foreachBatch sink and a checkpoint.

    ``available_now`` processes everything present and stops (batch-style
    runs and tests); otherwise the query runs continuously.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _event_time(df: DataFrame, lateness: str) -> DataFrame:
    return df.withColumn(EVENT_TIME, ts_of_epoch_ms("ts_ms")).withWatermark(EVENT_TIME, lateness)


def _sums() -> list:
    return [exact_sum("subscribers").alias("sum_subscribers"), F.count("subscribers").alias("n_subscribers"),
            exact_sum("accounts_active").alias("sum_active"), F.count("accounts_active").alias("n_active")]


def _mean_of(total: str, n: str) -> F.Column:
    return F.try_divide(F.col(total).cast("double"), F.col(n))


def _active_from_sums() -> F.Column:
    return percent(_mean_of("sum_active", "n_active"), _mean_of("sum_subscribers", "n_subscribers"))


SUMS = [T.StructField("sum_subscribers", T.DecimalType(30, 0)), T.StructField("n_subscribers", T.LongType()),
        T.StructField("sum_active", T.DecimalType(30, 0)), T.StructField("n_active", T.LongType())]

# ------------------------------------------------------------ hourly activity

HOURLY_CHANGES = T.StructType([T.StructField("name", T.StringType()), T.StructField("dt_hour", T.LongType()),
                               *SUMS])


def hourly_activity_stream(samples: DataFrame, entities: DataFrame, out: ChangelogTable, checkpoint: str,
                           lateness: str = "12 hours", final_only: bool = False, **trigger) -> StreamingQuery:
    """Per-entity hourly sums in one-hour tumbling windows.

    By default every changed hour is written each micro-batch (all hours kept
    current).  With ``final_only`` an hour is written once, when the watermark
    passes its end and it can no longer change; hours still open when a run
    stops are written by a later run.
    """
    joined = _event_time(samples, lateness).join(entities.select("entity_id", "name"), "entity_id")
    agg = joined.groupBy(F.window(EVENT_TIME, "1 hour"), "name").agg(*_sums())
    rows = agg.select("name", F.unix_seconds(F.col("window.start")).alias("dt_hour"),
                      "sum_subscribers", "n_subscribers", "sum_active", "n_active")
    mode = "append" if final_only else "update"
    return start(rows, mode, checkpoint, lambda df, bid: out.write_batch(df, bid), **trigger)


def hourly_activity_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, root, HOURLY_CHANGES, ["name", "dt_hour"])


def hourly_activity_view(out: ChangelogTable) -> DataFrame:
    return out.current().select("name", "dt_hour", _active_from_sums().alias("active"))


# ----------------------------------------------------------- trending windows

TRENDING_CHANGES = T.StructType([T.StructField("name", T.StringType()), T.StructField("dt_hour", T.LongType()),
                                 T.StructField("samples", T.LongType()), *SUMS])

WINDOW_HOURS = 24


def trending_entities_stream(samples: DataFrame, entities: DataFrame, out: ChangelogTable, checkpoint: str,
                             lateness: str = "12 hours", final_only: bool = False, **trigger) -> StreamingQuery:
    """Hourly sums for 24-hour windows that start every hour.

    A sample changes one hour here, not the 24 windows that hold it; windows are added up from
    their hours when they are read.  With ``final_only`` an hour counts once it has closed.
    """
    joined = _event_time(samples, lateness).join(entities.select("entity_id", "name"), "entity_id")
    agg = joined.groupBy(F.window(EVENT_TIME, "1 hour"), "name").agg(F.count(F.lit(1)).alias("samples"), *_sums())
    rows = agg.select("name", F.unix_seconds(F.col("window.start")).alias("dt_hour"), "samples",
                      "sum_subscribers", "n_subscribers", "sum_active", "n_active")
    mode = "append" if final_only else "update"
    return start(rows, mode, checkpoint, lambda df, bid: out.write_batch(df, bid), **trigger)


def trending_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, root, TRENDING_CHANGES, ["name", "dt_hour"])


def trending_view(out: ChangelogTable) -> DataFrame:
    """Every window with a sample, from the current hours."""
    hour = F.col("dt_hour")
    starts = F.explode(F.sequence(hour - 3600 * (WINDOW_HOURS - 1), hour, F.lit(3600).cast("bigint")))
    sums = ["samples", *[f.name for f in SUMS]]
    windows = out.current().withColumn("window_start", starts).groupBy("name", "window_start").agg(*[F.sum(c).alias(c) for c in sums])
    return windows.select("name", "window_start", "samples", _active_from_sums().alias("active"))


# ---------------------------------------------------------- relative activity

RELATIVE_CHANGES = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("subscribers_min", T.LongType()),
    T.StructField("subscribers_max", T.LongType()), T.StructField("active_min_count", T.LongType()),
    T.StructField("active_max_count", T.LongType()), *SUMS])


def relative_activity_stream(samples: DataFrame, entities: DataFrame, out: ChangelogTable, checkpoint: str,
                             **trigger) -> StreamingQuery:
    """Per-entity audience range and activity sums, one state row per entity."""
    joined = samples.join(entities.select("entity_id", "name"), "entity_id")
    agg = joined.groupBy("name").agg(
        F.min("subscribers").alias("subscribers_min"), F.max("subscribers").alias("subscribers_max"),
        F.min("accounts_active").alias("active_min_count"), F.max("accounts_active").alias("active_max_count"),
        *_sums())
    return start(agg, "update", checkpoint, lambda df, bid: out.write_batch(df, bid), **trigger)


def relative_activity_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, root, RELATIVE_CHANGES, ["name"])


def relative_activity_view(out: ChangelogTable) -> DataFrame:
    cur = out.current()
    s = _mean_of("sum_subscribers", "n_subscribers")
    return cur.select(
        "name", "subscribers_min", "subscribers_max", _active_from_sums().alias("active"),
        percent("active_min_count", s).alias("active_min"), percent("active_max_count", s).alias("active_max"),
    ).orderBy(F.col("active").desc_nulls_last(), F.col("name"))


# ---------------------------------------------------------- collection status

STATUS_CHANGES = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("last", T.StructType([T.StructField("name", T.StringType()), T.StructField("ts_ms", T.LongType()),
                                        T.StructField("accounts_active", T.LongType()),
                                        T.StructField("subscribers", T.LongType())]))])


def collection_status_stream(samples: DataFrame, entities: DataFrame, out: ChangelogTable, checkpoint: str,
                             **trigger) -> StreamingQuery:
    """The status row (count and latest registered sample) kept current."""
    tagged = samples.join(entities.select("entity_id", "name"), "entity_id", "left")
    agg = tagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.max_by(F.struct("name", "ts_ms", "accounts_active", "subscribers"),
                 F.when(F.col("name").isNotNull(), F.col("sample_id"))).alias("last"))
    return start(agg, "complete", checkpoint, lambda df, bid: out.write_batch(df, bid), **trigger)


def collection_status_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, root, STATUS_CHANGES, [])


def collection_status_view(out: ChangelogTable, tz: str = "UTC") -> DataFrame:
    return status.flatten_status(out.current(), tz)


# ------------------------------------------------------------ entity snapshot

def entity_snapshot_upsert(samples: DataFrame, out: ChangelogTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge each micro-batch into a current-state table keyed by entity_id.

    Only entities that have a sample in the micro-batch are written.  The sample with the
    highest id counts, so arrival order and replays do not change the result.
    """
    return start(samples, "append", checkpoint, lambda df, bid: out.write_batch(sample_ops.latest_per_entity(df), bid), **trigger)


def entity_snapshot_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, root, schemas.SAMPLES, ["entity_id"], newest_by="sample_id")


# ---------------------------------------------------------------- suppression

SUPPRESSED = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("entity_id", T.LongType()),
                           T.StructField("ts_ms", T.LongType()), T.StructField("outcome", T.StringType())])
FIRST_GONE = T.StructType([T.StructField("entity_id", T.LongType()), T.StructField("first_gone_response_id", T.LongType())])


def suppress_after_gone_stream(classified: DataFrame, out: SegmentedTable, checkpoint: str,
                               **trigger) -> StreamingQuery:
    """Suppression after each entity's first 'not found', without a registry.

    What must be remembered is one id per gone entity.  It is kept as a table beside ``out``
    that each micro-batch joins and adds to, so a hot entity's rows stay spread out.
    """
    spark = classified.sparkSession
    gone = ChangelogTable(spark, f"{out.root}/_first_gone", FIRST_GONE, ["entity_id"])

    def keep(batch: DataFrame, batch_id: int) -> None:
        with scratch(spark):
            rows = written(batch, "classified")
            known = gone.current(before=batch_id)
            new = suppression.first_gone(rows).select("entity_id", "first_gone_response_id").join(known, "entity_id", "left_anti")
            gone.write_batch(new, batch_id)
            cut = written(known.unionByName(new), "first-gone")
            kept = rows.join(cut, "entity_id", "left").where(
                F.col("first_gone_response_id").isNull() | (F.col("response_id") <= F.col("first_gone_response_id")))
            out.append(kept, batch_id)

    return start(classified.select("response_id", "entity_id", "ts_ms", "outcome"), "append", checkpoint, keep, **trigger)


def suppressed_table(spark: SparkSession, root: str) -> SegmentedTable:
    return SegmentedTable(spark, root, SUPPRESSED)


def suppressed_view(out: SegmentedTable) -> DataFrame:
    """Kept rows, one per response_id (repeated deliveries collapse here)."""
    return out.read().dropDuplicates(["response_id"])


# ------------------------------------------------------------- outage windows

SERVER_ERRORS = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("ts_ms", T.LongType())])
WINDOWS = T.StructType([T.StructField(c, T.LongType()) for c in ("start_ms", "end_ms", "errors")])


class OutageStream:
    """Outage windows kept current while responses arrive.

    Each micro-batch merges the windows of its new errors into the kept ones, which may join
    older windows when an error comes late.  Readers see that table and no errors.  The ids of
    landed errors are kept only to recognise repeated deliveries.
    """

    def __init__(self, spark: SparkSession, root: str, pause_ms: int = 120_000):
        self.spark = spark
        self.pause_ms = pause_ms
        self.errors = SegmentedTable(spark, f"{root}/errors", SERVER_ERRORS, ["date"])
        self.windows = VersionedTable(spark, f"{root}/windows", WINDOWS)
        if self.windows.latest() is None:
            self.windows.write(spark.createDataFrame([], WINDOWS), 0)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch(self.spark):
            errors = written(batch.dropDuplicates(["response_id"]), "errors")
            landed = self.errors.read([i for i in self.errors.committed() if i < batch_id])
            fresh = written(batch_ingest.new_rows(errors, landed, "response_id"), "new-errors")
            if fresh.isEmpty():
                return
            self.errors.append(fresh, batch_id)
            before = self.windows.read(self.windows.latest_at_most(batch_id))
            found = health.outage_windows_of_errors(fresh.select("response_id", "ts_ms"), self.pause_ms)
            # Windows are longer than a pause and apart, so a year has few enough for one task.
            self.windows.write(health.merge_windows(before.unionByName(found), num_blocks=1), batch_id + 1)

    def start(self, responses_stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        errors = responses_stream.where(responses.is_server_error()).select("response_id", "ts_ms")
        return start(errors, "append", checkpoint, self.process, **trigger)


# --------------------------------------------------------------------- ingest

class IngestStream:
    """Continuous ingest: each micro-batch is routed like the batch job.

    Layout under ``root``: ``registry`` (version 0 is the registry at first
    start; micro-batch ``b`` writes version ``b + 1``), ``samples`` and
    ``dead_letters`` (segment ``b + 1`` per micro-batch).  At first start the
    existing sample table, if given, is copied once into the store as segment
    0.  A micro-batch removes its work folders when it is done.
    """

    def __init__(self, spark: SparkSession, root: str, initial_entities: DataFrame,
                 base_samples: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = batch_ingest.registry_table(spark, f"{self.root}/registry")
        self.store = batch_ingest.SampleStore.at(spark, f"{self.root}/samples")
        self.dead = batch_ingest.dead_letter_table(spark, f"{self.root}/dead_letters")
        if self.registry.latest() is None:
            self.registry.write(initial_entities, 0)
        if base_samples is not None:
            self.store.start_with(base_samples)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entities = self.registry.read(self.registry.latest_at_most(batch_id))
        with scratch(self.spark):
            batch_ingest.ingest(batch, entities, self.store, self.dead, self.registry, new_work_dir(self.spark, "ingest"),
                                segment=batch_id + 1, registry_version=batch_id + 1)

    def start(self, responses_stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return start(responses_stream, "append", checkpoint, self.process, **trigger)

    def appended_samples(self) -> DataFrame:
        """Samples added by the stream (segment 0, the starting table, excluded)."""
        added = [i for i in self.store.segments.committed() if i > 0]
        return self.store.segments.read(added)
