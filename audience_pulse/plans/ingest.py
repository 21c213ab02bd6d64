"""Jobs that write: ingest, sample appends, compaction and registry versions.

Ingest routes every landed response once:

    read log -> classify and extract (one parse, map-only) -> collapse copies
    -> suppress after 'not found' -> new samples | dead letters | registry

The classified log is written once to the job's work folder, and so is the
part of it that survives suppression, so the consumers read narrow tables
instead of parsing the log or re-running the suppression join, and a lost
executor costs a re-read, not a re-parse.  New samples and dead letters
are anti-joined by id against what is already stored, within their range of ids.
The registry is written last: if a run stops before that, rerunning it reads
the same registry and writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import utc_day
from audience_pulse.operators import registry, responses, suppression
from audience_pulse.operators.samples import sample_faults
from audience_pulse.sources.store import SegmentedTable, VersionedTable


@dataclass
class SampleStore:
    """A sample table: an optional read-only base plus committed segments."""

    segments: SegmentedTable
    base: DataFrame | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str, base: DataFrame | None = None) -> "SampleStore":
        return cls(SegmentedTable(spark, root, schemas.SAMPLES, ["date"]), base)

    def read(self, below: int | None = None) -> DataFrame:
        """Base rows plus committed segments (only those numbered below ``below``)."""
        ids = [i for i in self.segments.committed() if below is None or i < below]
        stored = self.segments.read(ids)
        return stored if self.base is None else self.base.select(*schemas.SAMPLE_COLUMNS).unionByName(stored)

    def start_with(self, samples: DataFrame) -> None:
        """Copy ``samples`` into the empty store as segment 0, by date and spread over all tasks."""
        if 0 not in self.segments.committed():
            dated = samples.select(*schemas.SAMPLE_COLUMNS).withColumn("date", utc_day("ts_ms"))
            self.segments.append(dated.repartitionByRange("date", "entity_id", "ts_ms"), 0)


def dead_letter_table(spark: SparkSession, root: str) -> SegmentedTable:
    return SegmentedTable(spark, root, schemas.CLASSIFIED, ["date"])


def registry_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schemas.ENTITIES)


def new_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """``rows`` with their ``date``, without those whose key is stored already, under whatever time.

    Only ids within the range of the new ones are read.  Ids are given in landing order,
    so their range skips most row groups of a large store.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    stored = existing.where(F.col(key).between(F.lit(low), F.lit(high))).select(key)
    return rows.withColumn("date", utc_day("ts_ms")).join(stored, key, "left_anti")


def classify_once(responses_df: DataFrame, work_dir: str, parse_partitions: int | None = None) -> DataFrame:
    """The log classified and typed in one pass, copies collapsed, written to
    ``work_dir`` and read back.  ``parse_partitions`` deals the log out anew
    before parsing, for logs that lie in a few large files."""
    spark = responses_df.sparkSession
    if parse_partitions:
        responses_df = responses_df.repartition(parse_partitions, "response_id")
    narrow = responses.narrow_classified(responses_df).distinct()
    path = f"{work_dir}/classified"
    narrow.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ok_samples(narrow: DataFrame) -> DataFrame:
    """Sample rows of the ok responses of a classified log from ``classify_once``."""
    return narrow.where(F.col("outcome") == F.lit("ok")).select(
        F.col("response_id").alias("sample_id"), "entity_id", "ts_ms", *responses.MEASURED_FIELDS)


@dataclass
class IngestResult:
    samples: DataFrame
    dead_letters: DataFrame
    registry: DataFrame
    sample_segment: int
    registry_version: int


def ingest(responses_df: DataFrame, entities: DataFrame, store: SampleStore, dead: SegmentedTable,
           registry_out: VersionedTable, work_dir: str, segment: int | None = None,
           registry_version: int | None = None) -> IngestResult:
    """Route one landed log into new samples, dead letters and a registry version.

    ``segment`` and ``registry_version`` name what this run writes; a rerun
    with the same numbers compares only against what was stored before them,
    so it rewrites the same rows.  Without numbers, a run that finds nothing new
    leaves the stores as they are.
    """
    spark = responses_df.sparkSession
    classified = classify_once(responses_df, work_dir)
    kept_path = f"{work_dir}/kept"
    suppression.suppress_after_gone(classified, entities).write.mode("overwrite").parquet(kept_path)
    kept = spark.read.parquet(kept_path)
    seg = store.segments.next_segment() if segment is None else segment
    fresh = new_rows(ok_samples(kept), store.read(below=seg), "sample_id")
    store.segments.append(fresh, seg)
    letters = kept.where(F.col("outcome").isin(*responses.DEAD_LETTER_OUTCOMES)).select(*schemas.CLASSIFIED_COLUMNS)
    earlier = [i for i in dead.committed() if i < seg]
    fresh_letters = new_rows(letters, dead.read(earlier), "response_id")
    dead.append(fresh_letters, seg)
    version = registry_out.latest() if registry_version is None else None
    if version is None or registry.has_gone(entities, classified):
        version = registry_out.write(registry.deactivate_gone(entities, classified), registry_version)
    return IngestResult(store.segments.read([seg]), dead.read([seg]), registry_out.read(version), seg, version)


def append_samples(new_samples: DataFrame, store: SampleStore, segment: int | None = None) -> DataFrame:
    """Append samples whose id is not stored yet as one committed segment;
    returns the whole store after the append.  No deduplication by value."""
    fresh = new_rows(new_samples.select(*schemas.SAMPLE_COLUMNS), store.read(), "sample_id")
    store.segments.append(fresh, segment)
    return store.read()


def compact_samples(samples: DataFrame, out: VersionedTable, num_partitions: int | None = None) -> DataFrame:
    """Rewrite samples as a new version partitioned by UTC date and sorted by
    (entity_id, ts_ms, sample_id) within each date.

    Range partitioning on (date, entity_id, ts_ms, sample_id) gives each task
    one sorted slice, so a hot entity or a busy day is split over many tasks
    and files, and each file is written sorted.  Readers switch to the new
    version only after its commit marker exists.
    """
    dated = samples.select(*schemas.SAMPLE_COLUMNS).withColumn("date", utc_day("ts_ms"))
    order = ["date", "entity_id", "ts_ms", "sample_id"]
    n = num_partitions or int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = dated.repartitionByRange(n, *order)
    version = out.write(ranged, partition_by=["date"], sort_within=order)
    return out.read(version)


def repair_samples(responses_df: DataFrame, entities: DataFrame, store: VersionedTable, work_dir: str) -> DataFrame:
    """Check the newest version of a sample store against the log it was made from, and write it anew if it has faults.

    Returns the faults (see ``sample_faults``), with entity and time as in the log where it has the id.
    They are written before the new version, and readers keep the old one until that is complete.
    """
    spark = responses_df.sparkSession
    log = classify_once(responses_df, work_dir)
    ok_samples(suppression.suppress_after_gone(log, entities)).write.mode("overwrite").parquet(f"{work_dir}/due")
    due = spark.read.schema(schemas.SAMPLES).parquet(f"{work_dir}/due")
    logged = log.select(F.col("response_id").alias("sample_id"), F.struct("entity_id", "ts_ms").alias("logged"))
    named = sample_faults(store.read(), due).join(logged, "sample_id", "left")
    as_logged = lambda c: F.when(F.col("logged").isNotNull(), F.col(f"logged.{c}")).otherwise(F.col(c)).alias(c)
    named.select("sample_id", as_logged("entity_id"), as_logged("ts_ms"), "fault").write.mode("overwrite").parquet(f"{work_dir}/faults")
    faults = spark.read.parquet(f"{work_dir}/faults")
    if not faults.isEmpty():
        compact_samples(due, store)
    return faults


def sync_registry(watchlist: DataFrame, current: DataFrame, out: VersionedTable) -> DataFrame:
    """Write the next registry version with newly listed names added."""
    version = out.write(registry.watchlist_sync(current, watchlist))
    return out.read(version)


def deactivate_registry(classified: DataFrame, current: DataFrame, out: VersionedTable) -> DataFrame:
    """Write the next registry version with gone entities inactive."""
    version = out.write(registry.deactivate_gone(current, classified))
    return out.read(version)


def refresh_registry(watchlist: DataFrame, classified: DataFrame, current: DataFrame,
                     out: VersionedTable) -> DataFrame:
    """Register new names, deactivate gone entities, and write one new version."""
    version = out.write(registry.registry_refresh(current, watchlist, classified))
    return out.read(version)
