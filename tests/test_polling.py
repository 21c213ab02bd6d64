"""The shared polling plan against a simulation that lets every collector poll as soon as it can."""

import heapq

import pytest

from audience_pulse import schemas
from audience_pulse.operators import polling
from audience_pulse.plans import quality as Q
from audience_pulse.sources.tables import table_path


def simulated(intervals, size):
    chances = [(interval, name) for name, interval in intervals.items()]
    heapq.heapify(chances)
    plan = []
    while chances and len(plan) < size:
        due, name = heapq.heappop(chances)
        plan.append((len(plan) + 1, name, due))
        heapq.heappush(chances, (due + intervals[name], name))
    return plan


def planned(plan):
    return sorted((r.position, r.collector, r.due_ms) for r in plan.collect())


@pytest.mark.parametrize("size", [0, 1, 997])
def test_plan_is_the_earliest_possible(spark, monkeypatch, size):
    monkeypatch.setattr(polling, "RUN", 50)
    values = {"a": "300", "b": "200", "c": None, "d": "0", "e": "12x", "f": "-5", "g": "100000000"}
    rows = [(name, "request_interval_ms", value) for name, value in values.items()] + [("h", "version", "1"), ("a", "request_interval_ms", "300")]
    settings = spark.createDataFrame(rows, schemas.COLLECTOR_SETTINGS)
    queue = spark.range(1, size + 1).selectExpr("id + 7 AS entity_id", "concat('n', id) AS name", "id AS position")
    intervals = {"a": 300, "b": 200, "g": 100_000_000} | dict.fromkeys("cdefh", 1100)
    assert planned(polling.poll_plan(queue, settings)) == simulated(intervals, size)
    assert polling.poll_plan(queue, settings.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_covers_the_queue(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    queue = {(r.entity_id, r.name, r.position) for r in Q.poll_queue_job(spark, folder).collect()}
    plan = Q.poll_plan_job(spark, folder)
    intervals = polling.request_intervals(spark.read.parquet(table_path(folder, "collector_settings"))).collect()
    assert {(r.entity_id, r.name, r.position) for r in plan.collect()} == queue
    assert planned(plan) == simulated({r.collector: r.interval_ms for r in intervals}, len(queue))
