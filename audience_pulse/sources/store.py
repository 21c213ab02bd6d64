"""Parquet tables that are updated without rewriting in place.

Plain Parquet has no transactions, so updates never overwrite what readers may
be reading:

* ``VersionedTable`` keeps whole versions side by side (``v=<n>/``).  A new
  version is written next to the old ones, and readers pick the newest one.
* ``SegmentedTable`` is append-only: each append is a new segment folder
  (``segment=<n>/``), optionally partitioned by a column such as ``date``.

Either way a version or segment becomes visible only once its commit marker
(``_commits/<n>``) exists, and the marker is written after the data.  A crash
mid-write leaves an uncommitted folder that readers ignore, and rewriting the
same id replaces it, so a retried write is idempotent.  Markers are written and
listed with Spark itself, so the store works on any file system Spark can reach.
There is assumed to be a single writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_MARKER = T.StructType([T.StructField("id", T.LongType())])


class _Committed:
    """Commit markers under ``<root>/_commits``.

    A marker is an empty file named by its id, created and listed through the
    Hadoop FileSystem of the session (HDFS, object stores or local disk), so
    committing and listing run no Spark job.  Where that API is not reachable
    the markers are one-row JSON folders written and read with Spark.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        except AttributeError:
            return None, None
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def committed(self) -> list[int]:
        fs, folder = self._fs(f"{self.root}/_commits")
        if fs is not None:
            if not fs.exists(folder):
                return []
            names = [st.getPath().getName() for st in fs.listStatus(folder)]
            return sorted(int(n) for n in names if n.isdigit())
        try:
            marks = (self.spark.read.schema(_MARKER).option("recursiveFileLookup", "true")
                     .json(f"{self.root}/_commits"))
            return sorted({r.id for r in marks.collect() if r.id is not None})
        except AnalysisException:
            return []

    def _commit(self, ident: int) -> None:
        fs, marker = self._fs(f"{self.root}/_commits/{ident}")
        if fs is not None:
            fs.create(marker, True).close()
            return
        row = self.spark.createDataFrame([(ident,)], _MARKER)
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/_commits/{ident}")


class VersionedTable(_Committed):
    """Whole-table versions; readers see the newest committed one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        super().__init__(spark, root)
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.schema(self.schema).parquet(self.path(v))

    def latest_at_most(self, version: int) -> int | None:
        older = [v for v in self.committed() if v <= version]
        return older[-1] if older else None

    def write(self, df: DataFrame, version: int | None = None, partition_by: list | None = None,
              sort_within: list | None = None) -> int:
        """Write ``df`` as a new version (next number unless given) and commit it."""
        if version is None:
            current = self.latest()
            version = 0 if current is None else current + 1
        out = df.select(*[f.name for f in self.schema.fields] + (partition_by or []))
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(version))
        self._commit(version)
        return version


class SegmentedTable(_Committed):
    """An append-only table made of committed segments."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: list | None = None):
        super().__init__(spark, root)
        self.schema = schema
        self.partition_by = partition_by or []

    def segment_path(self, segment: int) -> str:
        return f"{self.root}/segment={segment}"

    def next_segment(self) -> int:
        ids = self.committed()
        return ids[-1] + 1 if ids else 0

    def append(self, df: DataFrame, segment: int | None = None) -> int:
        """Write ``df`` as one segment and commit it; rewriting a segment id
        replaces that segment, so a retried append writes nothing twice.
        Without rows there is nothing to commit."""
        seg = self.next_segment() if segment is None else segment
        cols = [f.name for f in self.schema.fields] + self.partition_by
        writer = df.select(*cols).write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.segment_path(seg))
        if not self.read([seg]).isEmpty():
            self._commit(seg)
        return seg

    def read(self, segments: list[int] | None = None) -> DataFrame:
        ids = self.committed() if segments is None else segments
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        fields = list(self.schema.fields)
        read_schema = T.StructType(fields + [T.StructField("segment", T.LongType())]
                                   + [T.StructField(c, T.DateType()) for c in self.partition_by])
        df = (self.spark.read.schema(read_schema).option("basePath", self.root)
              .parquet(*[self.segment_path(i) for i in ids]))
        return df.select(*[f.name for f in fields])


class ChangelogTable(SegmentedTable):
    """Keyed rows written per micro-batch; the current value of a key is its
    row from the latest batch (merge on read).

    Each micro-batch writes only the rows it changed, as segment ``batch_id``;
    a replayed batch rewrites the same segment, so it adds nothing twice.
    ``compact`` folds all segments up to a batch into one base version, after
    which readers start from that base instead of every older segment.

    With ``newest_by``, the current row of a key is the one with the highest value
    of that column instead, whichever batch brought it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list,
                 compact_every: int | None = 100, newest_by: str = "batch_id"):
        super().__init__(spark, root, T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
        self.keys = keys
        self.value_schema = schema
        self.compact_every = compact_every
        self.newest_by = newest_by
        self.bases = VersionedTable(spark, f"{self.root}/_base", self.schema)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows; every ``compact_every``
        batches the table is folded into a new base."""
        self.append(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            self.compact()

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        if not self.keys:
            latest = rows.agg(F.max_by(F.struct(*values), F.col(self.newest_by)).alias("v"))
            return latest.where(F.col("v").isNotNull()).select(*[F.col(f"v.{c}").alias(c) for c in values])
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(self.newest_by)).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def _rows(self, before: int | None = None) -> DataFrame:
        base = self.bases.latest() if before is None else self.bases.latest_at_most(before - 1)
        newer = [i for i in self.committed() if (base is None or i > base) and (before is None or i < before)]
        rows = self.read(newer)
        return rows if base is None else self.bases.read(base).unionByName(rows)

    def current(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that batch ``before`` found."""
        latest = self._latest(self._rows(before))
        return latest.select(*[f.name for f in self.value_schema.fields])

    def compact(self) -> int | None:
        """Fold every committed segment into a base version named after the
        newest batch folded; returns that batch id."""
        ids = self.committed()
        if not ids:
            return None
        upto = ids[-1]
        base = self.bases.latest()
        if base is not None and base >= upto:
            return base
        folded = self._latest(self._rows().where(F.col("batch_id") <= F.lit(upto)))
        self.bases.write(folded, upto)
        return upto


class Publication(_Committed):
    """Several tables that appear together.

    Each publication is a folder with one table per name.  Its commit marker is written
    after the last of them, and until then readers keep the publication before.
    """

    def latest(self) -> int | None:
        done = self.committed()
        return done[-1] if done else None

    def publish(self, tables: dict[str, DataFrame]) -> int:
        current = self.latest()
        number = 0 if current is None else current + 1
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{self.root}/publication={number}/{name}")
        self._commit(number)
        return number

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """A table of the newest publication, or of the one given."""
        number = self.latest() if number is None else number
        if number is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/publication={number}/{name}")
