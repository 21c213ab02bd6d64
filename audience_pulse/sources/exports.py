"""Tables that a collector's own database exported as comma-separated text.

Each file starts with a header line.  Text may stand in double quotes, with quotes inside
doubled, an empty field is NULL, and flags are 1 or 0.  The database stores what the API
sent without checks, so a count can hold any text; one that is no integer becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Exported columns in the order of the columns of `schemas.ENTITIES` and `schemas.SAMPLES`.
REGISTRY_COLUMNS = ["id", "name", "is_active"]
SAMPLE_COLUMNS = ["id", "sub_id", "timestamp", "subscribers", "accounts_active", "public_traffic", "created_utc", "quarantine",
                  "accounts_active_is_fuzzed"]

# Stands for a quoted empty text, which Spark would otherwise read as NULL.
_EMPTY = "\x00"


def integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def flag(text: Column) -> Column:
    return integer(text) != 0


def read_registry_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported registry.  Names keep every character, line ends included, so each file is read by one task."""
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", emptyValue=_EMPTY)
    entity_id, name, active = [F.col(c) for c in REGISTRY_COLUMNS]
    return raw.select(integer(entity_id).alias("entity_id"), F.when(name == _EMPTY, "").otherwise(name).alias("name"),
                      flag(active).alias("is_active"))


def read_samples_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported samples; large files are split among tasks."""
    raw = spark.read.csv(path, header=True, quote='"', escape='"')
    kinds = {"public_traffic": flag, "quarantine": flag, "accounts_active_is_fuzzed": flag}
    names = {"id": "sample_id", "sub_id": "entity_id", "timestamp": "ts_ms"}
    return raw.select(*[kinds.get(c, integer)(F.col(c)).alias(names.get(c, c)) for c in SAMPLE_COLUMNS])
