"""Readers for the stored tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) under ``base_dir``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def stream_reader(spark: SparkSession, schema, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ``path``: a folder that receives new files, or a
    single local file (read as its folder filtered to that file name)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_responses(spark: SparkSession, path: str, streaming: bool = False,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed response log, as a batch or a streaming DataFrame.

    Values are returned exactly as stored: repeated deliveries, NULL and empty
    bodies and every character of the content type stay as they are.  The
    schema is declared, never inferred, so a stream and a batch read of the
    same files give the same rows.
    """
    if streaming:
        return stream_reader(spark, schemas.RESPONSES, path, fmt, max_files_per_trigger)
    return spark.read.schema(schemas.RESPONSES).format(fmt).load(path)


def read_samples_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The sample table read as a stream of newly arriving files."""
    return stream_reader(spark, schemas.SAMPLES, path, fmt, max_files_per_trigger)


def read_watchlist_text(spark: SparkSession, path: str) -> DataFrame:
    """A watch-list text file as ``(line_no, line)`` rows, numbered from 1.

    Lines end at a line feed, a carriage return or both.
    The file is read whole per file so that line numbers are exact; a watch
    list is a hand-edited file of at most a few hundred thousand lines.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split(F.col("value"), "\r\n?|\n", -1)).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, d).samples``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
