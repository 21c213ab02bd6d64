"""Jobs that go on with the folder an earlier run left."""

import os
import shutil
from collections import Counter

from audience_pulse.plans import store_jobs, stream_jobs


def test_second_ingest_adds_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    assert store_jobs.ingest_responses_job(spark, sf001, store).count() > 0
    assert store_jobs.ingest_responses_job(spark, sf001, store).count() == 0
    assert store_jobs.registry_changes_job(spark, sf001, store).where("change = 'deactivated'").count() == 0


def test_stream_resumes_with_new_files(spark, sf001, tmp_path):
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    os.makedirs(tables)
    for name in ("watchlist", "entities", "responses", "collector_settings"):
        shutil.copy(f"{sf001}/{name}.parquet", tables)
    samples = spark.read.parquet(f"{sf001}/samples.parquet")
    samples.where("xxhash64(sample_id) >= 0").write.parquet(f"{tables}/samples.parquet")
    first = stream_jobs.relative_activity_stream_job(spark, tables, store).collect()
    samples.where("xxhash64(sample_id) < 0").write.mode("append").parquet(f"{tables}/samples.parquet")
    resumed = stream_jobs.relative_activity_stream_job(spark, tables, store).collect()
    assert Counter(resumed) == Counter(stream_jobs.relative_activity_stream_job(spark, sf001).collect()) != Counter(first)
