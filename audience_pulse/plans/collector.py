"""A collector's store, carried through its runs, and what is made from it.

The store is one folder with the registry, the samples, the dead letters and the hourly
totals.  Each part has commits of its own and is matched by id, so a run that stopped
halfway is simply repeated, and a repeated run writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import activity, registry, rollup, status
from audience_pulse.plans import ingest
from audience_pulse.plans.reports import COMPARED_NAMES, HOURLY_SINCE_S, REPORT_TZ, SERIES_NAME
from audience_pulse.session import new_work_dir, scratch
from audience_pulse.sources.store import ChangelogTable, Publication


class HourlyRollup(ChangelogTable):
    """Hourly totals of a sample store, one batch of totals per segment of samples.

    Reading adds the batches up; folding them into a base keeps their number small.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, rollup.TOTALS, rollup.KEYS)

    def _latest(self, rows: DataFrame) -> DataFrame:
        merged = rollup.add_up(rows, self.keys, F.max("batch_id").alias("batch_id"))
        return merged.select(*[f.name for f in self.schema.fields])

    def follow(self, store: ingest.SampleStore) -> DataFrame:
        """Add the totals of all samples that came since the last time, and return the whole table.

        Batch 0 is the store's base table, batch k + 1 its segment k.  Those added before aren't read again.
        """
        done = set(self.committed()) | set(range((self.bases.latest() if self.bases.latest() is not None else -1) + 1))
        if store.base is not None and 0 not in done:
            self.write_batch(rollup.hourly_totals(store.base), 0)
        for segment in store.segments.committed():
            if segment + 1 not in done:
                self.write_batch(rollup.hourly_totals(store.segments.read([segment])), segment + 1)
        return self.current()


class CollectorStore:
    """The store under ``root``; the first run creates it from ``entities`` and ``samples``, later ones open it."""

    def __init__(self, spark: SparkSession, root: str, entities: DataFrame | None = None, samples: DataFrame | None = None):
        self.spark = spark
        self.history = ingest.registry_table(spark, f"{root}/registry")
        self.samples = ingest.SampleStore.at(spark, f"{root}/samples")
        self.dead_letters = ingest.dead_letter_table(spark, f"{root}/dead_letters")
        self.totals = HourlyRollup(spark, f"{root}/hourly_totals")
        if samples is not None:
            self.samples.start_with(samples)
        if self.history.latest() is None:
            self.history.write(spark.createDataFrame([], schemas.ENTITIES) if entities is None else entities)

    def run(self, watchlist: DataFrame, delivery: DataFrame) -> None:
        """One cycle: register newly listed names, store what ``delivery`` brings, deactivate entities that are gone."""
        with scratch(self.spark):
            known = self.history.read()
            if not registry.listed_names(watchlist).join(known, "name", "left_anti").isEmpty():
                self.history.write(registry.watchlist_sync(known, watchlist))
            ingest.ingest(delivery, self.history.read(), self.samples, self.dead_letters, self.history, new_work_dir(self.spark, "cycle"))

    def take_over(self, entities: DataFrame, samples: DataFrame) -> None:
        """Bring in the tables of a collector that ran elsewhere; ids stay as they are.

        Samples that are stored already are left out, and an entity of a known id takes the given
        name and state, so a later export brings only what has changed since.
        """
        known = self.history.read()
        entities = entities.select(*schemas.ENTITY_COLUMNS)
        if not entities.subtract(known).isEmpty():
            self.history.write(known.join(entities, "entity_id", "left_anti").unionByName(entities))
        ingest.append_samples(samples, self.samples)

    def named_samples(self) -> DataFrame:
        """All samples with their entity's name and state, NULL where the registry lacks it."""
        return self.samples.read().join(self.history.read(), "entity_id", "left").select(
            *schemas.SAMPLE_COLUMNS, "name", "is_active")

    def poll_queue(self) -> DataFrame:
        """Which entities to poll next, the longest neglected first."""
        return registry.poll_queue(self.history.read(), self.samples.read())

    def hourly_totals(self) -> DataFrame:
        """Totals of all samples by entity and hour, brought up to date from the new ones."""
        return self.totals.follow(self.samples)


def merge_collectors(collectors: list[tuple[DataFrame, DataFrame]], out: CollectorStore) -> DataFrame:
    """Write several collectors, each a registry and its samples, as one store; returns its samples with their names.

    Each collector's samples become one segment, so an interrupted merge can be repeated.  Their ids must differ between
    collectors.  Samples that their collector's registry doesn't know keep apart: they get negative ids, without a name.
    """
    ids = registry.merged_ids([entities for entities, _ in collectors])
    version = out.history.write(ids.select(*schemas.ENTITY_COLUMNS).distinct())
    for k, (_, samples) in enumerate(collectors):
        own = ids.where(F.col("source") == k).select(F.col("old_id").alias("entity_id"), F.col("entity_id").alias("_merged"))
        unknown = -(F.col("entity_id") * len(collectors) + k) - 1
        renamed = samples.join(own, "entity_id", "left").withColumn("entity_id", F.coalesce("_merged", unknown))
        out.samples.segments.append(renamed.withColumn("date", ingest.utc_day("ts_ms")), k)
    names = out.history.read(version)
    return out.samples.read().join(names, "entity_id", "left").select(
        "sample_id", "entity_id", "name", "is_active", *schemas.SAMPLE_COLUMNS[2:])


def publish_reports(entities: DataFrame, samples: DataFrame, out: Publication, series: str = SERIES_NAME,
                    compared: list = COMPARED_NAMES, since_s: int = HOURLY_SINCE_S, tz: str = REPORT_TZ) -> DataFrame:
    """Publish the reports for charts and the status together, all from the given state of the tables.

    A DataFrame keeps the files it found when it was opened, so later samples count in no report.  Returns
    (report, row_count, last_sample_id) as read back.
    """
    reports = {
        "relative_activity": activity.relative_activity(entities, samples),
        "activity_series": activity.activity_series(entities, samples, series, tz),
        "hourly_comparison": activity.hourly_comparison(entities, samples, compared, since_s, tz),
        "collection_status": status.collection_status(entities, samples, tz),
    }
    state = samples.agg(F.max("sample_id").alias("last_sample_id"))
    number = out.publish({**reports, "state": state})
    rows = None
    for name in reports:
        count = out.read(name, number).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))
        rows = count if rows is None else rows.union(count)
    return rows.join(F.broadcast(out.read("state", number)))  # one row
