"""Watch list and registry maintenance."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import registry as G, responses as RS
from audience_pulse.sources.tables import Tables, read_watchlist_text

BLANKS = "\t\n\x0b\x0c\r    　﻿"


def test_watchlist_lines(spark):
    # Made-up watch-list lines: comments, blanks, padding, a '#' inside a name.
    lines = ["# c", "", " alpha ", "  # c", "Alpha", "alpha", "a#b", "﻿\tbeta \r", "　", "é"]
    wl = spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], schemas.WATCHLIST)
    got = [tuple(r) for r in G.parse_watchlist(wl).orderBy("line_no").collect()]
    assert got == [(3, "alpha"), (5, "Alpha"), (6, "alpha"), (7, "a#b"), (8, "beta"), (10, "é")]
    empty = spark.createDataFrame([], schemas.ENTITIES)
    new = [tuple(r) for r in G.register_entities(empty, wl).orderBy("entity_id").collect()]
    assert new == [(1, "alpha", True), (2, "Alpha", True), (3, "a#b", True), (4, "beta", True), (5, "é", True)]


def test_parse_matches_python(spark, data_root):
    for scale in ("sf0.01", "sf0.1", "odd"):
        rows = pq.read_table(f"{data_root}/{scale}/watchlist.parquet").to_pylist()
        want = set()
        for r in rows:
            name = r["line"].strip(BLANKS)
            if name and not name.startswith("#"):
                want.add((r["line_no"], name))
        got = {tuple(r) for r in G.parse_watchlist(Tables(spark, f"{data_root}/{scale}").watchlist).collect()}
        assert got == want


def test_register_sync_and_refresh(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    entities, wl = t.entities, t.watchlist
    new = G.register_entities(entities, wl)
    names = {r.name for r in entities.collect()}
    listed = {}
    for r in G.parse_watchlist(wl).collect():
        listed[r.name] = min(listed.get(r.name, r.line_no), r.line_no)
    fresh = sorted((ln, n) for n, ln in listed.items() if n not in names)
    top = entities.agg(F.max("entity_id")).first()[0]
    assert [(r.entity_id, r.name) for r in new.orderBy("entity_id").collect()] == [
        (top + i + 1, n) for i, (_, n) in enumerate(fresh)]
    synced = G.watchlist_sync(entities, wl)
    assert synced.count() == entities.count() + len(fresh)
    again = G.watchlist_sync(synced, wl)
    assert sorted(again.collect()) == sorted(synced.collect())
    classified = RS.classify_responses(t.responses)
    once = G.deactivate_gone(entities, classified)
    assert sorted(G.deactivate_gone(once, classified).collect()) == sorted(once.collect())
    refreshed = G.registry_refresh(entities, wl, classified)
    assert sorted(G.registry_refresh(refreshed, wl, classified).collect()) == sorted(refreshed.collect())
    gone = {r.entity_id for r in classified.where("outcome = 'gone'").collect()}
    for r in refreshed.collect():
        before = {e.entity_id: e.is_active for e in entities.collect()}.get(r.entity_id, True)
        assert r.is_active == (before and r.entity_id not in gone)


def test_inactive_name_listed_again_stays_inactive(spark):
    entities = spark.createDataFrame([(1, "alpha", False)], schemas.ENTITIES)
    wl = spark.createDataFrame([(1, "alpha"), (2, "beta")], schemas.WATCHLIST)
    got = sorted(tuple(r) for r in G.watchlist_sync(entities, wl).collect())
    assert got == [(1, "alpha", False), (2, "beta", True)]


def test_diff_and_case_conflicts(spark, sf001):
    t = Tables(spark, sf001)
    diff = {r.name: (r.status, r.entity_id, r.first_line_no) for r in G.watchlist_diff(t.entities, t.watchlist).collect()}
    listed = {r.name for r in G.parse_watchlist(t.watchlist).collect()}
    registered = {r.name for r in t.entities.collect()}
    assert {n for n, v in diff.items() if v[0] == "new"} == listed - registered
    assert {n for n, v in diff.items() if v[0] == "unlisted"} == registered - listed
    ids = {r.name: r.entity_id for r in t.entities.collect()}
    assert all(v[1:] == (ids[n], None) for n, v in diff.items() if v[0] == "unlisted")
    conflicts = G.name_case_conflicts(t.entities).collect()
    folded = {}
    for r in t.entities.collect():
        folded.setdefault(r.name.lower(), []).append(r.entity_id)
    assert {r.entity_id for r in conflicts} == {e for ids in folded.values() if len(ids) > 1 for e in ids}


def test_poll_queue_positions(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    last = {}
    for r in t.samples.select("entity_id", "ts_ms").collect():
        last[r.entity_id] = max(last.get(r.entity_id, r.ts_ms), r.ts_ms)
    active = [(r.entity_id, r.name) for r in t.entities.collect() if r.is_active]
    order = sorted(active, key=lambda x: (last.get(x[0]) is not None, last.get(x[0], 0), x[0]))
    want = [(e, n, last.get(e), i + 1) for i, (e, n) in enumerate(order)]
    for blocks in (1, 4):
        got = sorted((tuple(r) for r in G.poll_queue(t.entities, t.samples, blocks).collect()), key=lambda r: r[3])
        assert got == want


def test_watchlist_text_file(spark, tmp_path):
    path = tmp_path / "subs.txt"
    path.write_text("﻿# list\nalpha\n\n beta \n", encoding="utf-8")
    lines = read_watchlist_text(spark, str(path))
    got = [tuple(r) for r in G.parse_watchlist(lines).orderBy("line_no").collect()]
    assert got == [(2, "alpha"), (4, "beta")]


def test_registry_changes(spark):
    before = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", False)], schemas.ENTITIES)
    after = spark.createDataFrame([(1, "a", False), (2, "b", True), (3, "c", False), (4, "d", True)],
                                  schemas.ENTITIES)
    got = sorted(tuple(r) for r in G.registry_changes(before, after).collect())
    assert got == [(1, "a", "deactivated"), (4, "d", "added")]
    assert G.registry_changes(after, after).count() == 0


def test_registry_changes_job_reports_the_refresh(spark, data_root):
    from audience_pulse.plans import store_jobs
    t = Tables(spark, f"{data_root}/sf0.01")
    changes = {r.change for r in store_jobs.registry_changes_job(spark, f"{data_root}/sf0.01").collect()}
    assert changes <= {"added", "deactivated"}
    added = store_jobs.registry_changes_job(spark, f"{data_root}/sf0.01").where("change = 'added'").count()
    assert added == G.register_entities(t.entities, t.watchlist).count()
