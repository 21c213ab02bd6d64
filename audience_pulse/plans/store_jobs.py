"""Writing jobs over a folder of tables.

The tables under ``tables_dir`` are the starting state (registry, sample store,
landed log).  Each run adds to what earlier runs left in the folder ``store`` and
returns what it wrote, read back from storage.  Without ``store``, it writes into
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_pulse import schemas
from audience_pulse.operators import registry, responses, suppression
from audience_pulse.plans import ingest
from audience_pulse.plans.collector import HourlyRollup, publish_reports
from audience_pulse.plans.reports import open_tables
from audience_pulse.session import new_work_dir
from audience_pulse.sources.store import Publication, VersionedTable


def ingest_responses_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Batch ingest of the landed log; returns the new samples."""
    t = open_tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest")
    entities, history = _registry(spark, t.entities, store or work)
    samples = ingest.SampleStore.at(spark, f"{store or work}/samples", base=t.samples)
    dead = ingest.dead_letter_table(spark, f"{store or work}/dead_letters")
    return ingest.ingest(t.responses, entities, samples, dead, history, work).samples


def dead_letters_store_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write the dead letters of the landed log as a table keyed by response_id
    and return it."""
    t = open_tables(spark, tables_dir)
    work = new_work_dir(spark, "dead-letters")
    kept = suppression.suppress_after_gone(ingest.classify_once(t.responses, work), t.entities)
    table = ingest.dead_letter_table(spark, f"{store or work}/dead_letters")
    fresh = ingest.new_rows(suppression.dead_letters(kept), table.read(), "response_id")
    seg = table.append(fresh)
    return table.read([seg])


def append_samples_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Append the samples newly extracted from the log to the store; returns the store."""
    t = open_tables(spark, tables_dir)
    work = new_work_dir(spark, "append")
    kept = suppression.suppress_after_gone(ingest.classify_once(t.responses, work), t.entities)
    samples = ingest.SampleStore.at(spark, f"{store or work}/samples", base=t.samples)
    return ingest.append_samples(ingest.ok_samples(kept), samples)


def samples_compaction_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rewrite the sample store into sorted date partitions; returns the new version."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "compaction")
    out = VersionedTable(spark, f"{work}/samples", schemas.SAMPLES)
    return ingest.compact_samples(t.samples, out).select(*schemas.SAMPLE_COLUMNS)


def _registry(spark: SparkSession, initial: DataFrame, root: str) -> tuple[DataFrame, VersionedTable]:
    """The current registry, ``initial`` before the first version, and its history under ``root``."""
    history = ingest.registry_table(spark, f"{root}/registry")
    return (initial if history.latest() is None else history.read()), history


def watchlist_sync_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    current, history = _registry(spark, t.entities, store or new_work_dir(spark, "watchlist-sync"))
    return ingest.sync_registry(t.watchlist, current, history)


def deactivate_gone_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    narrow = responses.classify_parsed(t.responses).select("entity_id", "outcome")
    current, history = _registry(spark, t.entities, store or new_work_dir(spark, "deactivate"))
    return ingest.deactivate_registry(narrow, current, history)


def registry_refresh_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    narrow = responses.classify_parsed(t.responses).select("entity_id", "outcome")
    current, history = _registry(spark, t.entities, store or new_work_dir(spark, "registry-refresh"))
    return ingest.refresh_registry(t.watchlist, narrow, current, history)


def registry_changes_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Run one registry refresh and report what it changed against the current registry."""
    root = store or new_work_dir(spark, "registry-changes")
    before, _ = _registry(spark, open_tables(spark, tables_dir).entities, root)
    return registry.registry_changes(before, registry_refresh_job(spark, tables_dir, root))


def hourly_rollup_refresh_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the landed log and bring the kept hourly totals up to date from the new samples; returns all totals."""
    t = open_tables(spark, tables_dir)
    root = store or new_work_dir(spark, "hourly-totals")
    samples = ingest.SampleStore.at(spark, f"{root}/samples", base=t.samples)
    totals = HourlyRollup(spark, f"{root}/hourly_totals")
    totals.follow(samples)
    entities, history = _registry(spark, t.entities, root)
    ingest.ingest(t.responses, entities, samples, ingest.dead_letter_table(spark, f"{root}/dead_letters"), history,
                  new_work_dir(spark, "ingest"))
    return totals.follow(samples)


def publish_reports_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Publish the chart reports and the status from one state of the tables; returns what was published."""
    t = open_tables(spark, tables_dir)
    return publish_reports(t.entities, t.samples, Publication(spark, store or new_work_dir(spark, "publication")))
