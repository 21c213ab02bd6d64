"""Streaming jobs over a folder of tables, run until the input is processed.

Each run reads a table under ``tables_dir`` as a stream (new files of the
table's folder), processes everything available, and returns the output table
as a DataFrame.  Checkpoint and output lie in the folder ``store``, so a later
run with the same folder goes on where this one stopped; each job needs a folder
of its own.  Without ``store``, they lie in a fresh folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_pulse.operators import responses
from audience_pulse.plans.reports import REPORT_TZ, open_tables
from audience_pulse.session import new_work_dir
from audience_pulse.sources.tables import read_responses, read_samples_stream, table_path
from audience_pulse.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_samples_stream(spark, table_path(tables_dir, "samples"))


def hourly_activity_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Hourly relative activity per entity, kept current while samples arrive."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "hourly-stream")
    out = jobs.hourly_activity_table(spark, f"{work}/out")
    _run(jobs.hourly_activity_stream(_samples(spark, tables_dir), t.entities, out, f"{work}/checkpoint"))
    return jobs.hourly_activity_view(out)


def trending_entities_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Relative activity per entity over 24-hour windows sliding by an hour, kept current."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "trending-stream")
    out = jobs.trending_table(spark, f"{work}/out")
    _run(jobs.trending_entities_stream(_samples(spark, tables_dir), t.entities, out, f"{work}/checkpoint"))
    return jobs.trending_view(out)


def relative_activity_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The flagship report kept current while samples arrive."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "relative-stream")
    out = jobs.relative_activity_table(spark, f"{work}/out")
    _run(jobs.relative_activity_stream(_samples(spark, tables_dir), t.entities, out, f"{work}/checkpoint"))
    return jobs.relative_activity_view(out)


def collection_status_stream_job(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ, store: str | None = None) -> DataFrame:
    """The status row kept current while samples arrive."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "status-stream")
    out = jobs.collection_status_table(spark, f"{work}/out")
    _run(jobs.collection_status_stream(_samples(spark, tables_dir), t.entities, out, f"{work}/checkpoint"))
    return jobs.collection_status_view(out, tz)


def entity_snapshot_upsert_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """A table of each entity's latest sample (by id), upserted per micro-batch."""
    open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "snapshot-stream")
    out = jobs.entity_snapshot_table(spark, f"{work}/out")
    _run(jobs.entity_snapshot_upsert(_samples(spark, tables_dir), out, f"{work}/checkpoint"))
    return out.current().select("entity_id", "sample_id", "ts_ms", "subscribers", "accounts_active",
                             "public_traffic", "created_utc", "quarantine", "accounts_active_is_fuzzed")


def suppress_after_gone_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Responses up to each entity's first 'not found', remembered between micro-batches."""
    open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "suppress-stream")
    out = jobs.suppressed_table(spark, f"{work}/out")
    stream = read_responses(spark, table_path(tables_dir, "responses"), streaming=True)
    classified = responses.classify_responses(stream, dedupe=False)
    _run(jobs.suppress_after_gone_stream(classified, out, f"{work}/checkpoint"))
    return jobs.suppressed_view(out)


def outage_windows_stream_job(spark: SparkSession, tables_dir: str, pause_ms: int = 120_000, store: str | None = None) -> DataFrame:
    """Outage windows, kept current while responses arrive."""
    open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "outage-stream")
    out = jobs.OutageStream(spark, f"{work}/out", pause_ms)
    stream = read_responses(spark, table_path(tables_dir, "responses"), streaming=True)
    _run(out.start(stream, f"{work}/checkpoint"))
    return out.windows.read()


def ingest_responses_stream_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Continuous ingest of the response log; returns the samples it appended."""
    t = open_tables(spark, tables_dir)
    work = store or new_work_dir(spark, "ingest-stream")
    ingest = jobs.IngestStream(spark, f"{work}/store", t.entities, base_samples=t.samples)
    stream = read_responses(spark, table_path(tables_dir, "responses"), streaming=True)
    _run(ingest.start(stream, f"{work}/checkpoint"))
    return ingest.appended_samples()
