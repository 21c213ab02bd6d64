"""Sample-store checks and trend reports against SQL that states their results."""

import pytest

from audience_pulse.operators import samples as S, trends as TR
from audience_pulse.plans import quality as Q
from tests.oracle import assert_same

CASES = [
    (Q.orphan_samples_job, S.ORPHAN_SAMPLES_SQL),
    (Q.dedupe_samples_job, S.DEDUPE_SAMPLES_SQL),
    (Q.duplicate_samples_job, S.DUPLICATE_SAMPLES_SQL),
    (Q.created_utc_conflicts_job, S.CREATED_UTC_CONFLICTS_SQL),
    (Q.sample_gaps_job, S.SAMPLE_GAPS_SQL),
    (Q.collection_coverage_job, S.COLLECTION_COVERAGE_SQL),
    (Q.sample_null_profile_job, S.SAMPLE_NULL_PROFILE_SQL),
    (Q.entity_snapshot_job, S.ENTITY_SNAPSHOT_SQL),
    (Q.daily_rollup_job, TR.DAILY_ROLLUP_SQL),
    (Q.daily_activity_rank_job, TR.DAILY_ACTIVITY_RANK_SQL),
    (Q.rank_movers_job, TR.RANK_MOVERS_SQL),
    (Q.subscriber_growth_job, TR.SUBSCRIBER_GROWTH_SQL),
    (Q.top_growth_job, TR.TOP_GROWTH_SQL),
    (Q.activity_vs_size_job, TR.ACTIVITY_VS_SIZE_SQL),
    (Q.activity_by_hour_of_day_job, TR.ACTIVITY_BY_HOUR_OF_DAY_SQL),
    (Q.peak_hour_job, TR.PEAK_HOUR_SQL),
    (Q.weekday_hour_profile_job, TR.WEEKDAY_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), base, sql)


def test_dedupe_samples_is_idempotent(spark, sf001):
    from audience_pulse.sources.tables import Tables
    once = S.dedupe_samples(Tables(spark, sf001).samples)
    twice = S.dedupe_samples(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_gaps_do_not_depend_on_bucket_size(spark, sf001):
    from audience_pulse.sources.tables import Tables
    samples = Tables(spark, sf001).samples
    hour = {tuple(r) for r in S.consecutive_pairs(samples).collect()}
    minute = {tuple(r) for r in S.consecutive_pairs(samples, 60_000).collect()}
    day = {tuple(r) for r in S.consecutive_pairs(samples, 86_400_000).collect()}
    assert hour == minute == day
    assert len(hour) == samples.count() - samples.select("entity_id").distinct().count()


def test_audience_milestones_match_pandas(spark, data_root):
    from audience_pulse.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    pdf = t.samples.toPandas().merge(t.entities.toPandas(), on="entity_id")
    pdf = pdf[pdf["subscribers"].notna() & (pdf["subscribers"] >= 1)].sort_values(["ts_ms", "sample_id"])
    want = {}
    for r in pdf.itertuples():
        level = 0
        while 10 ** level <= r.subscribers:
            want.setdefault((r.name, level), (int(r.ts_ms), int(r.sample_id), int(r.subscribers)))
            level += 1
    got = {(r.name, r.level): (r.first_ts_ms, r.first_sample_id, r.subscribers)
           for r in S.audience_milestones(t.entities, t.samples).collect()}
    assert got == want


def test_poll_intervals_match_pandas(spark, data_root):
    from audience_pulse.operators import health
    from audience_pulse.sources.tables import Tables
    t = Tables(spark, f"{data_root}/sf0.01")
    pdf = t.responses.select("response_id", "entity_id", "ts_ms").dropDuplicates(["response_id"]).toPandas()
    pdf = pdf.sort_values(["entity_id", "ts_ms", "response_id"])
    pdf["gap"] = pdf.groupby("entity_id")["ts_ms"].diff()
    gaps = pdf.dropna(subset=["gap"])
    got = {r.entity_id: r for r in health.poll_intervals(t.responses).collect()}
    assert set(got) == set(gaps["entity_id"])
    for e, g in gaps.groupby("entity_id")["gap"]:
        r = got[e]
        assert (r.intervals, r.min_ms, r.max_ms, r.long_intervals) == (len(g), g.min(), g.max(), (g > 3600000).sum())
        xs = sorted(g)
        assert sum(x < r.median_ms for x in xs) <= 0.51 * len(xs) and sum(x <= r.median_ms for x in xs) >= 0.49 * len(xs)


def test_audience_milestones_match_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert_same(Q.audience_milestones_job(spark, base), base, S.AUDIENCE_MILESTONES_SQL)
