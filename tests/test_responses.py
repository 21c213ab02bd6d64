"""Response classification, extraction and suppression against brute-force Python."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import health, responses as RS, suppression
from audience_pulse.sources.tables import Tables
from tests import brute


def _distinct_rows(base):
    rows = pq.read_table(f"{base}/responses.parquet").to_pylist()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["response_id"], r)
    return by_id


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    return base, Tables(spark, base), _distinct_rows(base)


def test_classification_matches_brute_force(logs):
    base, t, by_id = logs
    got = {r.response_id: r.outcome for r in RS.classify_responses(t.responses).collect()}
    want = {rid: brute.outcome(r["status"], r["content_type"], r["body"])[0] for rid, r in by_id.items()}
    assert len(got) == len(by_id)
    bad = [(rid, got[rid], want[rid], by_id[rid]["body"][:80] if by_id[rid]["body"] else None)
           for rid in want if got[rid] != want[rid]]
    assert not bad, bad[:5]


def test_extraction_matches_brute_force(logs):
    base, t, by_id = logs
    got = {tuple(r) for r in RS.extract_samples(RS.classify_parsed(RS.dedupe_responses(t.responses))).collect()}
    want = set()
    for rid, r in by_id.items():
        o, v = brute.outcome(r["status"], r["content_type"], r["body"])
        if o == brute.OK:
            want.add(brute.sample_of(rid, r["entity_id"], r["ts_ms"], v))
    assert got == want


def test_field_quality_matches_brute_force(logs):
    base, t, by_id = logs
    got = {(r.field, r.state): r.responses
           for r in RS.field_extraction_quality(RS.classify_parsed(RS.dedupe_responses(t.responses))).collect()}
    want = Counter()
    for rid, r in by_id.items():
        o, v = brute.outcome(r["status"], r["content_type"], r["body"])
        if o == brute.OK:
            want.update(brute.field_states(v))
    assert got == dict(want)


def test_suppression_and_dead_letters(logs):
    base, t, by_id = logs
    active = {r.entity_id for r in t.entities.collect() if r.is_active}
    classified = {rid: brute.outcome(r["status"], r["content_type"], r["body"])[0] for rid, r in by_id.items()}
    first_gone = {}
    for rid in sorted(by_id):
        e = by_id[rid]["entity_id"]
        if e in active and classified[rid] == brute.GONE and e not in first_gone:
            first_gone[e] = rid
    kept = {rid for rid, r in by_id.items()
            if r["entity_id"] in active and rid <= first_gone.get(r["entity_id"], rid)}
    got = suppression.suppress_after_gone(RS.classify_responses(t.responses), t.entities)
    assert {r.response_id for r in got.select("response_id").collect()} == kept
    dl = suppression.dead_letters(got).collect()
    assert {r.response_id for r in dl} == {rid for rid in kept if classified[rid] in ("parse_error", "missing_data")}
    for r in dl:
        assert r.body == by_id[r.response_id]["body"]


def test_edge_bodies(spark):
    # Made-up response bodies covering each rule.
    cases = [
        (200, "application/json", '{"data":{}}', "ok"),
        (200, "application/json", '{"data":3}', "ok"),
        (200, "application/json", '{"data":{"created_utc":1.5e3}}', "ok"),
        (200, "application/json", '{"error":404}', "gone"),
        (200, "application/json", '{"error":"404"}', "gone"),
        (500, "application/json", '{"error":404}', "server_error"),
        (404, "application/json", "{}", "missing_data"),
        (200, "application/json", '{"data":null}', "missing_data"),
        (200, "application/json", "[]", "missing_data"),
        (200, "application/json", "null", "missing_data"),
        (200, "application/json", "7", "missing_data"),
        (200, "application/json", "", "parse_error"),
        (200, "application/json", None, "parse_error"),
        (200, "application/json", "{'data':{}}", "parse_error"),
        (200, "application/json", '{"data":{}} x', "parse_error"),
        (200, "application/json", "1] [2", "parse_error"),
        (200, "text/html", "<html>busy</html>", "server_error"),
        (200, "text/html; charset=UTF-8", "<html>busy</html>", "parse_error"),
        (200, "TEXT/HTML", '{"data":{}}', "ok"),
        (200, "application/json", '{"data":{"subscribers":1},"data":null}', "missing_data"),
        (200, None, '  {"data":{"x":1}}\n', "ok"),
    ]
    df = spark.createDataFrame([(i, 1, 0, s, ct, b) for i, (s, ct, b, _) in enumerate(cases)], schemas.RESPONSES)
    got = {r.response_id: r.outcome for r in RS.classify_responses(df).collect()}
    assert [got[i] for i in range(len(cases))] == [c[3] for c in cases]
    s = RS.extract_samples(RS.classify_parsed(df)).where(F.col("sample_id") == 2).first()
    assert s.created_utc == 1500


def test_outage_windows_merge_touching_pauses(spark):
    df = spark.createDataFrame([(1, 1, 0, 503, None, None), (2, 2, 120000, 503, None, None),
                                (3, 1, 241000, 503, None, None), (4, 1, 5000, 200, None, "{}")],
                               schemas.RESPONSES)
    got = sorted(tuple(r) for r in health.outage_windows(RS.classify_responses(df), 120000, 3).collect())
    assert got == [(0, 240000, 2), (241000, 361000, 1)]


def test_outage_windows_match_brute_force(logs):
    base, t, by_id = logs
    errs = sorted(r["ts_ms"] for rid, r in by_id.items()
                  if brute.outcome(r["status"], r["content_type"], r["body"])[0] == brute.SERVER)
    want = []
    for ts in errs:
        if want and ts <= want[-1][1]:
            want[-1] = (want[-1][0], ts + 120000, want[-1][2] + 1)
        else:
            want.append((ts, ts + 120000, 1))
    for blocks in (1, 5):
        got = sorted(tuple(r) for r in health.outage_windows(RS.classify_responses(t.responses), 120000,
                                                             blocks).collect())
        assert got == want


def test_late_responses_match_brute_force(logs):
    base, t, by_id = logs
    high = None
    want = set()
    for rid in sorted(by_id):
        ts = by_id[rid]["ts_ms"]
        if high is not None and high - ts > 600000:
            want.add((rid, by_id[rid]["entity_id"], ts, high, high - ts))
        high = ts if high is None else max(high, ts)
    for blocks in (1, 7):
        assert {tuple(r) for r in health.late_responses(t.responses, 600000, blocks).collect()} == want


def test_heavy_hitters_exact(logs):
    base, t, by_id = logs
    counts = Counter(r["entity_id"] for r in by_id.values())
    total = sum(counts.values())
    got = {r.entity_id: r.responses for r in health.poll_share_heavy_hitters(t.responses, 0.01).collect()}
    assert got == {e: c for e, c in counts.items() if c >= 0.01 * total}


def test_outcome_reports_match_brute_force(logs):
    import datetime
    base, t, by_id = logs
    classified = RS.classify_responses(t.responses)
    outcome = {rid: brute.outcome(r["status"], r["content_type"], r["body"])[0] for rid, r in by_id.items()}
    daily = {}
    for rid, r in by_id.items():
        day = datetime.datetime.fromtimestamp(r["ts_ms"] // 1000, datetime.timezone.utc).date()
        n, ents = daily.get((day, outcome[rid]), (0, set()))
        ents.add(r["entity_id"])
        daily[(day, outcome[rid])] = (n + 1, ents)
    got = {(r.day, r.outcome): (r.responses, r.entities) for r in health.outcome_daily_counts(classified).collect()}
    assert got == {k: (n, len(e)) for k, (n, e) in daily.items()}
    summary = {r.entity_id: r for r in health.entity_outcome_summary(classified).collect()}
    per = {}
    for rid, r in by_id.items():
        per.setdefault(r["entity_id"], []).append((outcome[rid], r["ts_ms"]))
    assert set(summary) == set(per)
    for e, rows in per.items():
        s = summary[e]
        counts = Counter(o for o, _ in rows)
        assert s.responses == len(rows)
        assert (s.ok, s.server_error, s.parse_error, s.gone, s.missing_data) == tuple(
            counts.get(o, 0) for o in ("ok", "server_error", "parse_error", "gone", "missing_data"))
        assert s.failure_pct == pytest.approx(100.0 * (len(rows) - counts.get("ok", 0)) / len(rows))
        assert (s.first_ts_ms, s.last_ts_ms) == (min(ts for _, ts in rows), max(ts for _, ts in rows))


def test_gone_entities_match_brute_force(logs):
    base, t, by_id = logs
    outcome = {rid: brute.outcome(r["status"], r["content_type"], r["body"])[0] for rid, r in by_id.items()}
    registry = {r.entity_id: (r.name, r.is_active) for r in t.entities.collect()}
    want = {}
    for e in {r["entity_id"] for r in by_id.values()}:
        rows = sorted((rid, by_id[rid]["ts_ms"], outcome[rid]) for rid in by_id if by_id[rid]["entity_id"] == e)
        gone = [x for x in rows if x[2] == "gone"]
        if not gone:
            continue
        g = gone[0]
        oks = [ts for rid, ts, o in rows if o == "ok" and rid < g[0]]
        later = [x for x in rows if x[0] > g[0]]
        name, active = registry.get(e, (None, None))
        want[e] = (e, name, active, g[0], g[1], max(oks) if oks else None, len(later),
                   sum(1 for x in later if x[2] == "ok"))
    got = {r.entity_id: tuple(r) for r in suppression.gone_entities(RS.classify_responses(t.responses),
                                                                     t.entities).collect()}
    assert got == want


def test_dead_letter_summary_adds_up(logs, spark):
    base, t, by_id = logs
    letters = suppression.dead_letters(suppression.suppress_after_gone(RS.classify_responses(t.responses),
                                                                       t.entities))
    summary = suppression.dead_letter_summary(letters).collect()
    assert sum(r.responses for r in summary) == letters.count()
    assert {(r.outcome, r.content_type) for r in summary} == {
        (r.outcome, r.content_type) for r in letters.select("outcome", "content_type").collect()}
