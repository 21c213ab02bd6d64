"""The collector's store over several runs, hourly totals, gap causes, merging and publishing."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import activity, gaps, registry, responses, rollup
from audience_pulse.plans import collector, ingest, store_jobs
from audience_pulse.sources.store import Publication
from audience_pulse.sources.tables import Tables, read_watchlist_text
from tests.oracle import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_hourly_totals_match_sql_and_reports(data_root, tables):
    totals = rollup.hourly_totals(tables.samples)
    assert_same(totals, f"{data_root}/sf0.001", rollup.HOURLY_TOTALS_SQL)
    assert rows_of_spark(rollup.relative_activity(tables.entities, totals)) == rows_of_spark(
        activity.relative_activity(tables.entities, tables.samples))
    since = 1760961630
    assert Counter(rows_of_spark(rollup.hourly_activity(tables.entities, totals, since))) == Counter(rows_of_spark(
        activity.hourly_activity(tables.entities, tables.samples, since)))


def test_totals_follow_the_store_without_old_samples(spark, data_root, tables, tmp_path):
    store = ingest.SampleStore.at(spark, str(tmp_path / "samples"))
    totals = collector.HourlyRollup(spark, str(tmp_path / "totals"))
    half = tables.samples.agg(F.percentile_approx("sample_id", 0.5)).first()[0]
    store.start_with(tables.samples.where(F.col("sample_id") <= half))
    totals.follow(store)
    ingest.append_samples(tables.samples.where(F.col("sample_id") > half), store)
    shutil.move(store.segments.segment_path(0), tmp_path / "away")
    expected = Counter(rollup.hourly_totals(tables.samples).collect())
    assert Counter(totals.follow(store).collect()) == expected
    before = totals.committed()
    totals.compact()
    assert Counter(totals.follow(store).collect()) == expected and totals.committed() == before


def test_hourly_rollup_refresh(spark, data_root, tables, tmp_path):
    first = Counter(store_jobs.hourly_rollup_refresh_job(spark, f"{data_root}/sf0.001", str(tmp_path)).collect())
    again = Counter(store_jobs.hourly_rollup_refresh_job(spark, f"{data_root}/sf0.001", str(tmp_path)).collect())
    store = ingest.SampleStore.at(spark, str(tmp_path / "samples"), base=tables.samples)
    assert first == again == Counter(rollup.hourly_totals(store.read()).collect())


def plain_gap_causes(rows, gap_ms, pause_ms):
    """All gaps compared with all responses and outages."""
    errors = sorted(ts for _, _, ts, outcome in rows if outcome == "server_error")
    windows = []
    for ts in errors:
        if windows and ts <= windows[-1][1]:
            windows[-1][1] = ts + pause_ms
        else:
            windows.append([ts, ts + pause_ms])
    for entity in {e for _, e, _, _ in rows}:
        own = [(ts, o) for _, e, ts, o in rows if e == entity]
        ok = sorted(ts for ts, o in own if o == "ok")
        for a, b in zip(ok, ok[1:]):
            if b - a > gap_ms:
                inside = Counter(o for ts, o in own if a < ts < b)
                lost = sum(max(0, min(b, end) - max(a, begin)) for begin, end in windows)
                yield (entity, a, b, *(inside[o] for o in gaps.FAILURES), lost)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gap_causes(spark, data_root, folder):
    outcomes = responses.outcomes(Tables(spark, f"{data_root}/{folder}").responses).cache()
    found = gaps.gap_causes(outcomes)
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
    rows = [tuple(r) for r in outcomes.collect()]
    assert Counter(map(tuple, found.collect())) == Counter(plain_gap_causes(rows, 3_600_000, 120_000))


def test_gap_causes_at_equal_times_and_without_outages(spark):
    hour = 3_600_000
    rows = [(1, 1, 0, "ok"), (2, 1, 0, "gone"), (3, 1, 5, "gone"), (4, 1, 3 * hour, "gone"), (5, 1, 3 * hour, "ok"), (6, 1, 9 * hour, "gone")]
    frame = spark.createDataFrame(rows, "response_id long, entity_id long, ts_ms long, outcome string")
    assert [tuple(r) for r in gaps.gap_causes(frame).collect()] == [(1, 0, 3 * hour, 0, 0, 1, 0, 0)]
    assert gaps.gap_causes(frame.limit(0)).count() == 0


def run_cycles(spark, tables, root, cuts):
    for low, high in zip([-1, *cuts], [*cuts, 2 ** 62]):
        store = collector.CollectorStore(spark, root, tables.entities, tables.samples)
        store.run(tables.watchlist, tables.responses.where(F.col("response_id").between(low + 1, high)))
    return store


def test_cycle_does_not_depend_on_the_cuts(spark, tables, tmp_path):
    ids = tables.responses.approxQuantile("response_id", [0.2, 0.5, 0.6], 0.01)
    store = run_cycles(spark, tables, str(tmp_path / "a"), [int(i) for i in ids])
    whole = run_cycles(spark, tables, str(tmp_path / "b"), [])
    queue = store.poll_queue().collect()
    assert Counter(queue) == Counter(whole.poll_queue().collect())
    assert Counter(store.samples.read().collect()) == Counter(whole.samples.read().collect())
    assert Counter(store.dead_letters.read().collect()) == Counter(whole.dead_letters.read().collect())
    named = registry.watchlist_sync(tables.entities, tables.watchlist)
    expected = registry.deactivate_gone(named, responses.outcomes(tables.responses))
    assert Counter(store.history.read().collect()) == Counter(expected.collect())
    written = [t.committed() for t in (store.history, store.samples.segments, store.dead_letters)]
    store.run(tables.watchlist, tables.responses)
    assert [t.committed() for t in (store.history, store.samples.segments, store.dead_letters)] == written
    assert Counter(store.poll_queue().collect()) == Counter(queue)
    assert Counter(store.hourly_totals().collect()) == Counter(rollup.hourly_totals(store.samples.read()).collect())


def test_watchlist_file_lines(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(b"\xef\xbb\xbfone\r\ntwo\rthree\n\n#four\r\n five ")
    names = registry.parse_watchlist(read_watchlist_text(spark, str(tmp_path / "list.txt"))).orderBy("line_no")
    assert [tuple(r) for r in names.collect()] == [(1, "one"), (2, "two"), (3, "three"), (6, "five")]


def test_merged_collectors(spark, tmp_path):
    def collector_of(entities, samples):
        rows = [(i, e, 1000 * i, 100, n, None, None, None, None) for i, e, n in samples]
        return spark.createDataFrame(entities, schemas.ENTITIES), spark.createDataFrame(rows, schemas.SAMPLES)

    one = collector_of([(1, "a", True), (2, "b", True)], [(1, 1, 10), (2, 2, 20), (3, 9, 30)])
    two = collector_of([(1, "b", False), (2, "A", True)], [(4, 1, 40), (5, 2, 50), (6, 9, 60)])
    store = collector.CollectorStore(spark, str(tmp_path / "merged"))
    merged = {r.sample_id: r for r in collector.merge_collectors([one, two], store).collect()}
    assert [merged[k].name for k in range(1, 7)] == ["a", "b", None, "b", "A", None]
    assert [merged[k].is_active for k in range(1, 7)] == [True, False, None, False, True, None]
    assert merged[2].entity_id == merged[4].entity_id and len({r.entity_id for r in merged.values()}) == 5
    again = collector.merge_collectors([one, two], store)
    assert Counter(again.collect()) == Counter(merged.values())


def test_publication_appears_whole(spark, tables, tmp_path, monkeypatch):
    folder = str(tmp_path / "samples")
    tables.samples.write.parquet(folder)
    samples = spark.read.schema(schemas.SAMPLES).parquet(folder)
    tables.samples.withColumn("sample_id", F.col("sample_id") + 10 ** 9).write.mode("append").parquet(folder)
    out = Publication(spark, str(tmp_path / "out"))
    found = {r.report: (r.row_count, r.last_sample_id) for r in collector.publish_reports(tables.entities, samples, out).collect()}
    last = tables.samples.agg(F.max("sample_id")).first()[0]
    assert len(found) == 4 and {v[1] for v in found.values()} == {last} and found["collection_status"][0] == 1
    assert out.read("collection_status").first().total_records == tables.samples.count()
    reports = out.read("relative_activity").collect()
    monkeypatch.setattr(out, "_commit", lambda number: 1 / 0)  # a crash before the commit
    with pytest.raises(ZeroDivisionError):
        collector.publish_reports(tables.entities, samples.limit(0), out)
    assert out.latest() == 0 and Counter(out.read("relative_activity").collect()) == Counter(reports)
    monkeypatch.undo()
    empty = collector.publish_reports(tables.entities, tables.samples.limit(0), out).collect()
    assert {(r.report, r.row_count, r.last_sample_id) for r in empty} == {
        ("relative_activity", 0, None), ("activity_series", 0, None), ("hourly_comparison", 0, None), ("collection_status", 1, None)}
