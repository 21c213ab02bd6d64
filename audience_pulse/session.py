"""Session set-up and the shared work folder.

Jobs that write (ingest, registry versions, compaction, streams) put their
output under a folder that every executor can reach.  On a cluster that is the
folder named by ``spark.checkpoint.dir``; only a local session without that
setting gets a fresh private folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: repeated JSON keys keep their last value, and
# adaptive execution re-plans joins (broadcast only below the measured size
# threshold, skew splitting for hot entities) and coalesces small partitions.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "audience_pulse", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings without which results would differ (see REQUIRED_CONF)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a new private folder; a cluster session
    without one is an error, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="audience-pulse-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder name under the checkpoint folder for one run of one job; the first write creates it."""
    path = f"{checkpoint_dir(spark)}/audience_pulse/{label}-{uuid.uuid4().hex[:12]}"
    if _scratch.get() is not None:
        _scratch.get().append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders made inside, once all that reads them is done.

    Jobs that run again and again use this around steps that end in a stored table.
    """
    made = []
    token = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(token)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in map(hadoop, made):
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that joins know its size
    and can split a hot key on the other side."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
