"""Streams equal the batch jobs, however the input is split and when restarted."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from audience_pulse import schemas
from audience_pulse.operators import activity, health, responses as RS, samples as S, status
from audience_pulse.plans import ingest as I
from audience_pulse.sources.tables import Tables, read_responses, read_samples_stream
from audience_pulse.streaming import jobs as J


def _split(src, dest, key, parts):
    table = pq.read_table(src).sort_by(key)
    os.makedirs(dest, exist_ok=True)
    n = table.num_rows
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        pq.write_table(chunk, os.path.join(dest, f"part-{i:03d}.parquet"))


def _feed(tmp_path, data_root, name, key, parts=4, scale="sf0.01"):
    """Split a table into ``parts`` files; return (incoming folder, staging folder)."""
    staging = tmp_path / f"{name}-all"
    _split(f"{data_root}/{scale}/{name}.parquet", str(staging), key, parts)
    incoming = tmp_path / f"{name}-in"
    incoming.mkdir()
    return incoming, staging


def _deliver(staging, incoming, names):
    """Copy files in order with strictly increasing modification times, since
    the file source takes the oldest files first and each entity's rows must
    arrive in id order."""
    for n in names:
        shutil.copy(staging / n, incoming / n)
        stamp = 1_700_000_000 + int(n.split("-")[1].split(".")[0])
        os.utime(incoming / n, (stamp, stamp))


def _run_twice(start_query, staging, incoming):
    """Deliver half the files, run, then the rest and run again from the checkpoint."""
    names = sorted(os.listdir(staging))
    _deliver(staging, incoming, names[: len(names) // 2])
    q = start_query()
    q.awaitTermination()
    assert q.exception() is None
    _deliver(staging, incoming, names[len(names) // 2:])
    q = start_query()
    q.awaitTermination()
    assert q.exception() is None


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def test_hourly_and_relative_activity_streams(spark, data_root, tables, tmp_path):
    incoming, staging = _feed(tmp_path, data_root, "samples", "sample_id")
    hourly = J.hourly_activity_table(spark, str(tmp_path / "hourly"))
    rel = J.relative_activity_table(spark, str(tmp_path / "rel"))
    stat = J.collection_status_table(spark, str(tmp_path / "status"))
    trend = J.trending_table(spark, str(tmp_path / "trend"))

    def stream():
        return read_samples_stream(spark, str(incoming), max_files_per_trigger=1)

    _run_twice(lambda: J.hourly_activity_stream(stream(), tables.entities, hourly, str(tmp_path / "c1")),
               staging, incoming)
    assert _rows(J.hourly_activity_view(hourly)) == _rows(activity.hourly_activity(tables.entities, tables.samples))
    shutil.rmtree(incoming)
    incoming.mkdir()
    for tbl, starter, ck in ((rel, J.relative_activity_stream, "c2"), (stat, J.collection_status_stream, "c3"),
                             (trend, J.trending_entities_stream, "c4")):
        for f in os.listdir(incoming):
            os.remove(incoming / f)
        _run_twice(lambda: starter(stream(), tables.entities, tbl, str(tmp_path / ck)), staging, incoming)
    assert _rows(J.relative_activity_view(rel)) == _rows(activity.relative_activity(tables.entities, tables.samples))
    assert _rows(J.collection_status_view(stat)) == _rows(status.collection_status(tables.entities, tables.samples))
    pdf = tables.samples.toPandas().merge(tables.entities.toPandas(), on="entity_id")
    got = {(r.name, r.window_start): r.samples for r in J.trending_view(trend).collect()}
    want = {}
    for name, ts in zip(pdf["name"], pdf["ts_ms"]):
        h = (ts // 3600000) * 3600
        for k in range(24):
            want[(name, h - 3600 * k)] = want.get((name, h - 3600 * k), 0) + 1
    assert got == want


def test_entity_snapshot_upsert(spark, data_root, tables, tmp_path):
    incoming, staging = _feed(tmp_path, data_root, "samples", "ts_ms", parts=5)
    out = J.entity_snapshot_table(spark, str(tmp_path / "snap"))
    _run_twice(lambda: J.entity_snapshot_upsert(read_samples_stream(spark, str(incoming), 1), out,
                                                str(tmp_path / "ck")), staging, incoming)
    assert _rows(out.current()) == _rows(S.latest_per_entity(tables.samples).select(*schemas.SAMPLE_COLUMNS))
    one = tables.samples.orderBy("sample_id").limit(1)
    out.write_batch(one, 9)
    assert out.read([9]).count() == 1
    assert _rows(out.current()) == _rows(S.latest_per_entity(tables.samples).select(*schemas.SAMPLE_COLUMNS))


def test_suppression_and_outage_streams(spark, data_root, tables, tmp_path):
    incoming, staging = _feed(tmp_path, data_root, "responses", "response_id", parts=5)
    out = J.suppressed_table(spark, str(tmp_path / "sup"))
    outages = J.OutageStream(spark, str(tmp_path / "out"))

    def stream():
        return read_responses(spark, str(incoming), streaming=True, max_files_per_trigger=1)

    _run_twice(lambda: J.suppress_after_gone_stream(RS.classify_responses(stream(), dedupe=False), out,
                                                    str(tmp_path / "c1")), staging, incoming)
    for f in os.listdir(incoming):
        os.remove(incoming / f)
    _run_twice(lambda: outages.start(stream(), str(tmp_path / "c2")), staging, incoming)
    classified = {r.response_id: r for r in RS.classify_responses(tables.responses).collect()}
    first = {}
    for rid in sorted(classified):
        r = classified[rid]
        if r.outcome == "gone" and r.entity_id not in first:
            first[r.entity_id] = rid
    want = {rid for rid, r in classified.items() if rid <= first.get(r.entity_id, rid)}
    got = J.suppressed_view(out)
    assert got.count() == len(want)
    assert {r.response_id for r in got.collect()} == want
    batch = health.outage_windows(RS.classify_responses(tables.responses))
    assert _rows(outages.windows.read()) == _rows(batch)
    rows = tables.responses.where(RS.is_server_error()).select("response_id", "ts_ms")
    outages.process(rows, 50)
    assert outages.windows.latest() < 50 and _rows(outages.windows.read()) == _rows(batch)


def test_suppression_replay_keeps_what_it_remembered(spark, tmp_path):
    out = J.suppressed_table(spark, str(tmp_path / "out"))
    incoming = tmp_path / "in"
    rows = [[(1, 7, 0, "ok"), (2, 7, 0, "gone"), (3, 7, 0, "ok")], [(4, 7, 0, "gone"), (5, 8, 0, "ok")]]
    for k, part in enumerate(rows):
        spark.createDataFrame(part, J.SUPPRESSED).coalesce(1).write.mode("append").parquet(str(incoming))
        for attempt in range(2):  # the second attempt repeats the micro-batch
            commit = tmp_path / "ck" / "commits" / str(k)
            if attempt:
                os.remove(commit)
                crc = commit.with_name(f".{k}.crc")
                if crc.exists():
                    os.remove(crc)
            stream = spark.readStream.schema(J.SUPPRESSED).parquet(str(incoming))
            J.suppress_after_gone_stream(stream, out, str(tmp_path / "ck")).awaitTermination()
            assert sorted(r.response_id for r in J.suppressed_view(out).collect()) == [[1, 2], [1, 2, 5]][k]


def test_late_errors_join_outage_windows(spark, tmp_path):
    outages = J.OutageStream(spark, str(tmp_path / "out"), pause_ms=10)
    for batch_id, times in enumerate([[0, 40], [20, 21], [31, 10], [11]]):
        rows = [(100 * batch_id + t, t) for t in times]
        outages.process(spark.createDataFrame([*rows, rows[0]], J.SERVER_ERRORS), batch_id)
    assert _rows(outages.windows.read()) == [(0, 50, 7)]


def test_ingest_stream_equals_batch(spark, data_root, tables, tmp_path):
    incoming, staging = _feed(tmp_path, data_root, "responses", "response_id", parts=4)
    ingest = J.IngestStream(spark, str(tmp_path / "store"), tables.entities, base_samples=tables.samples)
    _run_twice(lambda: ingest.start(read_responses(spark, str(incoming), streaming=True, max_files_per_trigger=1),
                                    str(tmp_path / "ck")), staging, incoming)
    store = I.SampleStore.at(spark, str(tmp_path / "batch-samples"), base=tables.samples)
    batch = I.ingest(tables.responses, tables.entities, store, I.dead_letter_table(spark, str(tmp_path / "bd")),
                     I.registry_table(spark, str(tmp_path / "br")), str(tmp_path / "bw"))
    assert _rows(ingest.appended_samples()) == _rows(batch.samples)
    assert _rows(ingest.dead.read()) == _rows(batch.dead_letters)
    assert _rows(ingest.registry.read()) == _rows(batch.registry)
    last = ingest.registry.latest() - 1
    last_file = sorted(os.listdir(staging))[-1]
    ingest.process(read_responses(spark, str(staging / last_file)), last)
    assert _rows(ingest.appended_samples()) == _rows(batch.samples)
    assert _rows(ingest.registry.read()) == _rows(batch.registry)


def test_rows_beyond_the_lateness_allowance_are_dropped(spark, tables, tmp_path):
    incoming = tmp_path / "in"
    incoming.mkdir()
    base = 1760000000000
    entity = tables.entities.first().entity_id

    def write(name, rows):
        table = pa.Table.from_pylist([dict(zip(schemas.SAMPLE_COLUMNS, r)) for r in rows],
                                     schema=pa.schema([("sample_id", pa.int64()), ("entity_id", pa.int64()),
                                                       ("ts_ms", pa.int64()), ("subscribers", pa.int64()),
                                                       ("accounts_active", pa.int64()), ("public_traffic", pa.bool_()),
                                                       ("created_utc", pa.int64()), ("quarantine", pa.bool_()),
                                                       ("accounts_active_is_fuzzed", pa.bool_())]))
        pq.write_table(table, str(incoming / name))

    out = J.hourly_activity_table(spark, str(tmp_path / "out"))

    def run():
        q = J.hourly_activity_stream(read_samples_stream(spark, str(incoming), 1), tables.entities, out,
                                     str(tmp_path / "ck"), lateness="1 hour")
        q.awaitTermination()

    write("a.parquet", [(1, entity, base, 100, 10, None, None, None, None),
                        (2, entity, base + 5 * 3600000, 100, 20, None, None, None, None)])
    run()
    write("b.parquet", [(3, entity, base + 5 * 3600000 + 1, 100, 40, None, None, None, None)])
    run()
    write("c.parquet", [(4, entity, base + 60000, 100, 90, None, None, None, None)])
    run()
    got = {r.dt_hour: r.active for r in J.hourly_activity_view(out).collect()}
    first_hour = (base // 3600000) * 3600
    assert got[first_hour] == pytest.approx(10.0)
    assert got[first_hour + 5 * 3600] == pytest.approx(30.0)


def test_final_only_hours_are_closed_and_exact(spark, data_root, tables, tmp_path):
    incoming, staging = _feed(tmp_path, data_root, "samples", "ts_ms", parts=4)
    out = J.hourly_activity_table(spark, str(tmp_path / "final"))
    _run_twice(lambda: J.hourly_activity_stream(read_samples_stream(spark, str(incoming), 1), tables.entities, out,
                                                str(tmp_path / "ck"), final_only=True), staging, incoming)
    got = {(r.name, r.dt_hour): r.active for r in J.hourly_activity_view(out).collect()}
    batch = {(r.name, r.dt_hour): r.active for r in activity.hourly_activity(tables.entities, tables.samples).collect()}
    last_hour = max(h for _, h in batch)
    assert got and set(got) <= set(batch)
    for key, value in got.items():
        assert value == pytest.approx(batch[key]) if value is not None else batch[key] is None
    missing = set(batch) - set(got)
    assert all(h > last_hour - 13 * 3600 for _, h in missing)


@pytest.mark.parametrize("job,sql", [
    ("hourly_activity_stream_job", "HOURLY_ACTIVITY_ALL_HOURS_SQL"),
    ("trending_entities_stream_job", "TRENDING_WINDOWS_SQL"),
    ("entity_snapshot_upsert_job", "LATEST_PER_ENTITY_SQL"),
])
def test_stream_jobs_match_sql(spark, data_root, job, sql):
    from audience_pulse.plans import stream_jobs
    from tests.oracle import assert_same
    base = f"{data_root}/sf0.01"
    text = getattr(activity, sql, None) or getattr(S, sql)
    assert_same(getattr(stream_jobs, job)(spark, base), base, text)
