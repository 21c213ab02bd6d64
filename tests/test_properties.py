"""Properties: classification agrees with Python's strict JSON rules on
generated bodies, and results do not depend on how rows are partitioned."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st

from audience_pulse import schemas
from audience_pulse.operators import activity, responses as RS, samples as S, sequence
from audience_pulse.sources.tables import Tables
from tests import brute

_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.floats(allow_nan=False, allow_infinity=False, width=32),
                     st.text(alphabet="0123456789 +-.eE4abc", max_size=6))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["data", "error", "subscribers", "x"]), inner,
                                                 max_size=3)), max_leaves=6)
_fields = st.dictionaries(st.sampled_from(["subscribers", "accounts_active", "public_traffic", "created_utc",
                                           "quarantine", "accounts_active_is_fuzzed", "active_user_count"]),
                          _scalars, max_size=7)
_bodies = st.one_of(
    st.builds(lambda d, e: json.dumps({"data": d} if e is None else {"data": d, "error": e}), _fields,
              st.one_of(st.none(), st.sampled_from([404, "404", " 404", 404.0, 403, "4.04e2"]))),
    _values.map(json.dumps),
    st.builds(lambda v, junk: json.dumps(v) + junk, _values, st.sampled_from([" x", "}", ",", " ", "\n", "]"])),
    st.builds(lambda v: json.dumps(v).replace('"', "'"), _values),
    st.builds(lambda a, b: '{"data":' + json.dumps(a) + ',"data":' + json.dumps(b) + "}", _fields, _values),
    st.text(max_size=8),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([200, 200, 404, 500]),
                          st.sampled_from(["application/json", "text/html", None]), _bodies),
                min_size=1, max_size=30))
def test_generated_bodies_match_python(spark, rows):
    df = spark.createDataFrame([(i, 1, 0, s, ct, b) for i, (s, ct, b) in enumerate(rows)], schemas.RESPONSES)
    got = {r.response_id: r.outcome for r in RS.classify_responses(df).collect()}
    samples = {r.sample_id: tuple(r)[3:] for r in RS.extract_samples(RS.classify_parsed(df)).collect()}
    for i, (status, ct, body) in enumerate(rows):
        outcome, value = brute.outcome(status, ct, body)
        assert got[i] == outcome, (body, got[i], outcome)
        if outcome == "ok":
            assert samples[i] == brute.sample_of(i, 1, 0, value)[3:], body


def test_results_do_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    results = []
    for parts in (1, 7):
        samples = t.samples.repartition(parts)
        results.append((
            sorted(activity.relative_activity(t.entities, samples).collect()),
            sorted(S.sample_gaps(samples).collect()),
            sorted(S.dedupe_samples(samples).collect()),
            sorted(sequence.global_row_number(samples.select("sample_id", "ts_ms"), "ts_ms",
                                              [samples.ts_ms, samples.sample_id], "pos", parts).collect()),
        ))
    assert results[0] == results[1]


def test_wide_hourly_unpivots_to_long_form(spark, data_root):
    from audience_pulse.plans.reports import COMPARED_NAMES
    t = Tables(spark, f"{data_root}/sf0.01")
    wide = activity.hourly_comparison(t.entities, t.samples, COMPARED_NAMES, None, "UTC").collect()
    cells = {(n, r["dt_hour"]): r[n] for r in wide for n in COMPARED_NAMES if r[n] is not None}
    long = {(r.name, r.dt_hour): r.active
            for r in activity.hourly_activity(t.entities, t.samples).where(
                activity.F.col("name").isin(*COMPARED_NAMES)).collect() if r.active is not None}
    assert cells == long
    spine = {r.dt_hour for r in activity.hour_spine(t.samples).collect()}
    assert {r["dt_hour"] for r in wide} == spine


def test_activity_range_law(spark, data_root):
    for scale in ("sf0.01", "odd"):
        t = Tables(spark, f"{data_root}/{scale}")
        for r in activity.relative_activity(t.entities, t.samples).collect():
            if r.active is not None:
                assert r.active_min <= r.active + 1e-9 and r.active <= r.active_max + 1e-9


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from audience_pulse.operators import samples as SO, status as ST, trends as TR
    from audience_pulse.plans import quality as Q, reports as R, stream_jobs as SJ
    from tests.oracle import assert_same
    base = f"{data_root}/sf0.01"
    cases = [(R.activity_series_report, activity.ACTIVITY_SERIES_SQL), (R.hour_spine_report, activity.HOUR_SPINE_SQL),
             (R.collection_status_report, ST.COLLECTION_STATUS_SQL), (Q.daily_rollup_job, TR.DAILY_ROLLUP_SQL),
             (Q.weekday_hour_profile_job, TR.WEEKDAY_HOUR_PROFILE_SQL),
             (Q.collection_coverage_job, SO.COLLECTION_COVERAGE_SQL),
             (SJ.hourly_activity_stream_job, activity.HOURLY_ACTIVITY_SQL.replace(
                 "WHERE (s.ts_ms // 3600000) * 3600 >= 1760961630\n", ""))]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for job, sql in cases:
            assert_same(job(spark, base), base, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
