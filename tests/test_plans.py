"""Physical plans: pushdown, single scans and no Python in batch jobs."""

import pytest

from audience_pulse.plans import quality as Q, reports as R


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_cutoff_reaches_the_scan(spark, sf001):
    plan = _plan(R.hourly_activity_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts_ms), GreaterThanOrEqual(ts_ms,1760965200000)" in plan


def test_range_filter_reaches_the_scan(spark, sf001):
    plan = _plan(R.relative_activity_range_report(spark, sf001))
    assert "GreaterThanOrEqual(ts_ms,1760918400000), LessThan(ts_ms,1762128000000)" in plan


def test_wide_hourly_report_scans_samples_once(spark, sf001):
    df = R.hourly_comparison_report(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("samples.parquet") == 1


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(R.relative_activity_report(spark, sf001))
    assert "ReadSchema: struct<entity_id:bigint,subscribers:bigint,accounts_active:bigint>" in plan


BATCH_JOBS = [R.relative_activity_report, R.hourly_comparison_report, R.top_entities_by_hour_report,
              R.collection_status_report, Q.classify_responses_job, Q.extract_samples_job,
              Q.outage_windows_job, Q.late_responses_job, Q.sample_gaps_job, Q.poll_queue_job,
              Q.activity_anomalies_job, Q.duplicate_samples_job, Q.daily_activity_rank_job]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_have_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_body_is_parsed_once_per_row(spark, sf001):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        for df in (Q.extract_samples_job(spark, sf001), Q.classify_responses_job(spark, sf001),
                   Q.field_extraction_quality_job(spark, sf001)):
            assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


GROUPED_REPORTS = [R.collection_status_report, R.latest_sample_report, Q.entity_snapshot_job, Q.subscriber_growth_job,
                   Q.sample_gaps_job, Q.poll_intervals_job, Q.audience_milestones_job]


@pytest.mark.parametrize("job", GROUPED_REPORTS, ids=[j.__name__ for j in GROUPED_REPORTS])
def test_groups_of_samples_are_hashed_not_sorted(spark, sf001, job):
    assert "SortAggregate(key=[entity_id" not in _plan(job(spark, sf001))
