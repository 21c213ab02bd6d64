"""Reading the corpus tables, and intermediate tables on shared storage."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_pulse.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
BLANKS = " \t\n\x0b\f\r"


@cache
def share_code(context: SparkContext) -> None:
    """Send this package to the Python workers, once per application."""
    package = Path(__file__).parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='code-')}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    share_code(spark.sparkContext)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df`, written to the shared work folder and read back.

    Later steps then read files that outlive any executor, and Spark plans their
    joins by real sizes.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(f"{path}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")


#: Bits of a map of hashes.
MAP_BITS = 27


def hash_map(hashes: DataFrame) -> np.ndarray:
    """A map with one bit for each value of the first bits of 64-bit hashes, set for those of the only column.

    Its 16 MB let tasks pass over most other rows, however many hashes there are.  Some
    others pass as well, so a join must follow where that matters.
    """
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - MAP_BITS) + 1
    parts = hashes.groupBy(F.call_function("bitmap_bucket_number", slot).alias("part")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", slot)).alias("bits"))
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for part, found in parts.toLocalIterator():  # Parts count from 1.
        bits[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def on_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.translate(text, UPPER, LOWER)


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from learning: one in `parts`, by a checksum of its id; never without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))
