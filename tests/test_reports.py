"""Reports against SQL that states their results, plus hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import activity, status
from audience_pulse.plans import reports as R
from tests.oracle import assert_same

CASES = [
    (R.relative_activity_report, activity.RELATIVE_ACTIVITY_SQL, True),
    (R.relative_activity_range_report, activity.RELATIVE_ACTIVITY_RANGE_SQL, True),
    (R.relative_activity_unfuzzed_report, activity.RELATIVE_ACTIVITY_UNFUZZED_SQL, True),
    (R.sample_activity_report, activity.SAMPLE_ACTIVITY_SQL, False),
    (R.activity_series_report, activity.ACTIVITY_SERIES_SQL, True),
    (R.hourly_activity_report, activity.HOURLY_ACTIVITY_SQL, False),
    (R.hour_spine_report, activity.HOUR_SPINE_SQL, False),
    (R.top_entities_by_hour_report, activity.TOP_ENTITIES_BY_HOUR_SQL, False),
    (R.total_activity_report, activity.TOTAL_ACTIVITY_SQL, False),
    (R.sample_count_report, status.SAMPLE_COUNT_SQL, False),
    (R.latest_sample_report, status.LATEST_SAMPLE_SQL, False),
    (R.collection_status_report, status.COLLECTION_STATUS_SQL, False),
    (R.collector_settings_map_report, status.COLLECTOR_SETTINGS_MAP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, job, sql, ordered, scale):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), base, sql, ordered=ordered)


T0 = 1704067200000  # 2024-01-01 00:00 UTC


@pytest.fixture(scope="module")
def hand(spark):
    entities = spark.createDataFrame(
        [(1, "alpha", True), (2, "beta.io", True), (3, "gamma", False), (4, "delta", True), (5, "zero", True)],
        schemas.ENTITIES)
    rows = [(1, 1, 0, 100, 10), (2, 2, 1100, 1000, 50), (3, 1, 3599999, 300, 10), (4, 3, 3600000, 50, 25),
            (5, 1, 7200000, 200, None), (6, 5, 7201100, 0, 7), (7, 2, 14400000, 1000, 150),
            (8, 1, 1800000, 200, 40), (9, 99, 18000000, 10, 1)]
    samples = spark.createDataFrame(
        [(i, e, T0 + off, s, a, None, None, None, None) for i, e, off, s, a in rows], schemas.SAMPLES)
    return entities, samples


def test_relative_activity_hand_worked(hand):
    entities, samples = hand
    got = [tuple(r) for r in activity.relative_activity(entities, samples).collect()]
    assert [g[0] for g in got] == ["gamma", "alpha", "beta.io", "zero"]
    assert got[1][1:3] == (100, 300)
    assert got[1][3] == pytest.approx(10.0) and got[1][4] == pytest.approx(5.0)
    assert got[1][5] == pytest.approx(20.0)
    assert got[3][3:] == (None, None, None)
    for _, _, _, a, lo, hi in got[:3]:
        assert lo <= a <= hi


def test_hourly_comparison_keeps_empty_hours(hand):
    entities, samples = hand
    wide = activity.hourly_comparison(entities, samples, ["alpha", "beta.io", "delta"], None, "UTC")
    got = [tuple(r) for r in wide.collect()]
    assert [g[0] for g in got] == [1704067200, 1704070800, 1704074400, 1704081600, 1704085200]
    assert got[0][2:] == (pytest.approx(10.0), pytest.approx(5.0), None)
    assert got[1][2:] == (None, None, None)
    assert got[3][3] == pytest.approx(15.0)
    later = activity.hourly_comparison(entities, samples, ["alpha"], 1704067201, "UTC")
    assert later.count() == 4


def test_hourly_comparison_rejects_clashing_names(hand):
    entities, samples = hand
    with pytest.raises(ValueError):
        activity.hourly_comparison(entities, samples, ["Alpha", "alpha"])
    with pytest.raises(ValueError):
        activity.hourly_comparison(entities, samples, ["dt"])


def test_activity_series_and_status(hand):
    entities, samples = hand
    series = [tuple(r) for r in activity.activity_series(entities, samples, "alpha", "UTC").collect()]
    assert [s[0] for s in series] == [1, 3, 5, 8]
    assert series[1][1] == "2024-01-01 00:59:59"
    assert series[2][2] is None
    assert status.sample_count(samples).first()[0] == 9
    last = status.latest_sample(entities, samples, "UTC").collect()
    assert [tuple(r) for r in last] == [("alpha", "2024-01-01 00:30:00", 40, 200)]
    top = activity.top_entities_by_hour(entities, samples, 2).select("rank", "name").distinct()
    assert sorted(tuple(r) for r in top.collect()) == [(1, "gamma"), (2, "alpha")]


def test_status_of_empty_and_unregistered_store(spark, hand):
    entities, samples = hand
    empty = samples.where(F.lit(False))
    assert [tuple(r) for r in status.collection_status(entities, empty).collect()] == [
        (0, None, None, None, None)]
    orphans = samples.where(F.col("entity_id") == 99)
    assert [tuple(r) for r in status.collection_status(entities, orphans).collect()] == [
        (1, None, None, None, None)]
    assert status.latest_sample(entities, orphans).count() == 0


def test_labels_across_daylight_saving(spark):
    samples = spark.createDataFrame(
        [(1, 1, 1730610000000, 1, 1, None, None, None, None),
         (2, 1, 1730613600000, 1, 1, None, None, None, None)], schemas.SAMPLES)
    spine = activity.hour_spine(samples, None, "America/New_York").orderBy("dt_hour").collect()
    assert [tuple(r) for r in spine] == [(1730610000, "2024-11-03 01:00:00"),
                                         (1730613600, "2024-11-03 01:00:00")]


def test_reports_ignore_session_time_zone(spark, hand):
    entities, samples = hand
    before = activity.activity_series(entities, samples, "alpha", "America/New_York").collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = activity.activity_series(entities, samples, "alpha", "America/New_York").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_status_document(hand):
    import json
    entities, samples = hand
    doc = json.loads(status.collection_status_document(entities, samples).first()[0])
    assert doc == {"total_records": 9, "last_check": {"name": "alpha", "dt": "2024-01-01 00:30:00",
                                                      "accounts_active": 40, "subscribers": 200}}
    empty = json.loads(status.collection_status_document(entities, samples.where("false")).first()[0])
    assert empty == {"total_records": 0, "last_check": None}


def test_named_series_matches_sql(spark, data_root):
    from audience_pulse.operators.activity import NAMED_ACTIVITY_SERIES_SQL
    base = f"{data_root}/sf0.01"
    assert_same(R.named_activity_series_report(spark, base), base, NAMED_ACTIVITY_SERIES_SQL)
