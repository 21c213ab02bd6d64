"""Versioned store, batch ingest, appends and compaction."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.operators import registry as G, responses as RS, suppression
from audience_pulse.plans import ingest as I
from audience_pulse.sources.store import SegmentedTable, VersionedTable
from audience_pulse.sources.tables import Tables


def test_uncommitted_versions_are_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "reg"), schemas.ENTITIES)
    v0 = table.write(spark.createDataFrame([(1, "a", True)], schemas.ENTITIES))
    spark.createDataFrame([(2, "b", True)], schemas.ENTITIES).write.parquet(table.path(1))
    assert table.latest() == v0 == 0
    assert [tuple(r) for r in table.read().collect()] == [(1, "a", True)]
    seg = SegmentedTable(spark, str(tmp_path / "seg"), schemas.ENTITIES)
    df = spark.createDataFrame([(1, "a", True)], schemas.ENTITIES)
    seg.append(df, 0)
    seg.append(df, 0)
    assert seg.read().count() == 1


def test_ingest_matches_operators_and_is_idempotent(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    store = I.SampleStore.at(spark, str(tmp_path / "samples"), base=t.samples)
    dead = I.dead_letter_table(spark, str(tmp_path / "dead"))
    reg = I.registry_table(spark, str(tmp_path / "registry"))
    first = I.ingest(t.responses, t.entities, store, dead, reg, str(tmp_path / "w1"))
    classified = RS.classify_responses(t.responses)
    kept = suppression.suppress_after_gone(classified, t.entities)
    expected = RS.extract_samples(kept).join(t.samples.select("sample_id"), "sample_id", "left_anti")
    assert sorted(first.samples.collect()) == sorted(expected.select(*schemas.SAMPLE_COLUMNS).collect())
    assert sorted(first.dead_letters.collect()) == sorted(suppression.dead_letters(kept).collect())
    assert sorted(first.registry.collect()) == sorted(G.deactivate_gone(t.entities, classified).collect())
    second = I.ingest(t.responses, first.registry, store, dead, reg, str(tmp_path / "w2"))
    assert second.samples.count() == 0 and second.dead_letters.count() == 0
    assert store.read().count() == t.samples.count() + first.samples.count()
    before = sorted(first.samples.collect())
    replay = I.ingest(t.responses, t.entities, store, dead, reg, str(tmp_path / "w3"),
                      segment=first.sample_segment, registry_version=first.registry_version)
    assert sorted(replay.samples.collect()) == before


def test_append_keeps_existing_rows(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    store = I.SampleStore.at(spark, str(tmp_path / "samples"), base=t.samples)
    new = t.samples.limit(10).withColumn("sample_id", F.col("sample_id") + F.lit(1))
    after = I.append_samples(new.unionByName(t.samples.limit(5)), store)
    again = I.append_samples(new, store)
    base = t.samples.count()
    fresh = new.join(t.samples.select("sample_id"), "sample_id", "left_anti").count()
    assert after.count() == base + fresh == again.count()
    assert after.select("sample_id").distinct().count() == after.count()


def test_compaction_round_trip_and_pruning(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/odd")
    out = VersionedTable(spark, str(tmp_path / "compact"), schemas.SAMPLES)
    got = I.compact_samples(t.samples, out, 4)
    assert sorted(got.select(*schemas.SAMPLE_COLUMNS).collect()) == sorted(t.samples.collect())
    files = list((tmp_path / "compact" / "v=0").rglob("*.parquet"))
    assert files and all("date=" in str(f.parent.name) for f in files)
    for f in files:
        rows = pq.read_table(f).to_pylist()
        keys = [(r["entity_id"], r["ts_ms"], r["sample_id"]) for r in rows]
        assert keys == sorted(keys)
    pruned = got.where(F.col("date") == F.lit("2025-10-05").cast("date"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_changelog_compaction_keeps_current_values(spark, tmp_path):
    from pyspark.sql import types as T
    from audience_pulse.sources.store import ChangelogTable
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = ChangelogTable(spark, str(tmp_path / "log"), schema, ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    before = sorted(tuple(r) for r in log.current().collect())
    assert before == [("a", 2), ("b", 1)]
    assert log.compact() == 1
    log.write_batch(spark.createDataFrame([("b", 3)], schema), 2)
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2), ("b", 3)]
    assert log.compact() == 2
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2), ("b", 3)]


def test_new_rows_are_matched_by_id_alone(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/sf0.01")
    store = I.SampleStore.at(spark, str(tmp_path / "s"))
    store.start_with(t.samples)
    few = t.samples.orderBy("sample_id").limit(3)
    plan = I.new_rows(few, store.read(), "sample_id")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sample_id" in plan
    another_day = few.withColumn("ts_ms", F.col("ts_ms") + 3 * 86_400_000)
    assert I.new_rows(few, store.read(), "sample_id").count() == 0
    assert I.append_samples(another_day, store).count() == t.samples.count()
    assert I.append_samples(another_day.limit(0), store).count() == t.samples.count()


def test_response_log_round_trips_as_json_lines_and_as_stream(spark, data_root, tmp_path):
    from audience_pulse.sources.tables import read_responses
    src = f"{data_root}/odd/responses.parquet"
    batch = read_responses(spark, src)
    assert batch.schema == schemas.RESPONSES
    batch.write.json(str(tmp_path / "jsonl"))
    again = read_responses(spark, str(tmp_path / "jsonl"), fmt="json")
    assert sorted(again.collect()) == sorted(batch.collect())
    assert again.where("body = ''").count() == batch.where("body = ''").count() > 0
    out = SegmentedTable(spark, str(tmp_path / "streamed"), schemas.RESPONSES)
    q = (read_responses(spark, src, streaming=True).writeStream
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True)
         .foreachBatch(lambda df, bid: out.append(df, bid)).start())
    q.awaitTermination()
    assert sorted(out.read().collect()) == sorted(batch.collect())


def test_command_line_runner(spark, data_root, tmp_path):
    from audience_pulse.__main__ import main
    out = str(tmp_path / "ra")
    main(["reports.relative_activity_report", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).count() == Tables(spark, f"{data_root}/sf0.001").entities.join(
        Tables(spark, f"{data_root}/sf0.001").samples.select("entity_id").distinct(), "entity_id").count()
