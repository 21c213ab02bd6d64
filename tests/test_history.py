"""Taking over a collector's exported tables, and repairing a sample store from the log."""

from collections import Counter

from audience_pulse import schemas
from audience_pulse.operators.samples import sample_faults
from audience_pulse.plans import ingest
from audience_pulse.plans.collector import CollectorStore
from audience_pulse.sources import exports
from audience_pulse.sources.store import VersionedTable
from audience_pulse.sources.tables import Tables

HEADER = ",".join(exports.SAMPLE_COLUMNS) + "\n"


def test_exports_are_taken_over_once(spark, tmp_path):
    """Names and counts are made up, with the characters that comma-separated text handles worst."""
    registry, samples = tmp_path / "registry.csv", tmp_path / "samples.csv"
    registry.write_bytes('id,name,is_active\n1," a ""b"", c\r\nd\\",1\n2,"",1\n3,plain,1\n'.encode())
    samples.write_text(HEADER + "1,1,1000,50,n/a,1,7,0,\n2,9,2000,,12.5,,,,1\n")
    store = CollectorStore(spark, str(tmp_path / "store"))

    def take_over():
        store.take_over(exports.read_registry_export(spark, str(registry)), exports.read_samples_export(spark, str(samples)))
        return {r.sample_id: tuple(r)[1:] for r in store.named_samples().collect()}

    first = {1: (1, 1000, 50, None, True, 7, False, None, ' a "b", c\r\nd\\', True), 2: (9, 2000, None, None, None, None, None, True, None, None)}
    assert take_over() == first
    assert {r.entity_id: r.name for r in store.history.read().collect()} == {1: ' a "b", c\r\nd\\', 2: "", 3: "plain"}
    written = store.history.committed(), store.samples.segments.committed()
    assert take_over() == first and (store.history.committed(), store.samples.segments.committed()) == written
    registry.write_text("id,name,is_active\n3,plain,0\n")
    samples.write_text(HEADER + "1,1,1000,50,n/a,1,7,0,\n3,3,3000,5,4,0,7,0,0\n")
    assert take_over() == first | {3: (3, 3000, 5, 4, False, 7, False, False, "plain", False)}
    assert store.samples.segments.read([1]).count() == 1 and store.history.read().count() == 3


def test_sample_faults(spark):
    row = lambda i, n=5, entity=1: (i, entity, 10 * i, n, None, True, None, None, None)
    stored = spark.createDataFrame([row(1), row(2), row(2), row(3, 6), row(4, None), row(6), row(7, None), row(8, 5, 2)], schemas.SAMPLES)
    due = spark.createDataFrame([row(1), row(2), row(3), row(4), row(5), row(7, None), row(8)], schemas.SAMPLES)
    assert {tuple(r) for r in sample_faults(stored, due).collect()} == {
        (2, 1, 20, "repeated"), (3, 1, 30, "changed"), (4, 1, 40, "changed"), (5, 1, 50, "missing"), (6, 1, 60, "unexpected"), (8, 1, 80, "changed")}
    assert sample_faults(due, due).count() == 0 and sample_faults(stored.limit(0), due).count() == 7


def test_repaired_store_holds_the_samples_due(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/odd")
    store = VersionedTable(spark, str(tmp_path / "samples"), schemas.SAMPLES)
    store.write(tables.samples)
    before = store.read().count()
    faults = ingest.repair_samples(tables.responses, tables.entities, store, str(tmp_path / "first"))
    assert faults.count() > 0 and store.read(0).count() == before
    repaired = Counter(store.read().collect())
    again = ingest.repair_samples(tables.responses.union(tables.responses), tables.entities, store, str(tmp_path / "second"))
    assert again.count() == 0 and store.committed() == [0, 1] and set(repaired.values()) == {1}
