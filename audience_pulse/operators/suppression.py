"""What the collector acts on after an entity answers 'not found'.

The first 'gone' response of an entity (lowest response_id) is the last one
acted on: it deactivates the entity, and later responses are dropped.  The
per-entity first-gone ids are a small aggregate (one row per gone entity);
joining it back lets adaptive execution broadcast it when it is small and
split the hot entity's rows otherwise, instead of a window over each entity's
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import utc_day
from audience_pulse.operators.responses import DEAD_LETTER_OUTCOMES, keep_outcomes
from audience_pulse.session import written


def first_gone(classified: DataFrame) -> DataFrame:
    """(entity_id, first_gone_response_id, first_gone_ts_ms) per entity with a gone row."""
    gone = keep_outcomes(classified.select("entity_id", "response_id", "ts_ms", "outcome"), ["gone"])
    return gone.groupBy("entity_id").agg(
        F.min("response_id").alias("first_gone_response_id"),
        F.min_by("ts_ms", "response_id").alias("first_gone_ts_ms"))


def suppress_after_gone(classified: DataFrame, entities: DataFrame) -> DataFrame:
    """Rows of registered active entities up to and including each entity's
    first gone response; order is by response_id, not time."""
    active = entities.where(F.col("is_active")).select("entity_id").distinct()
    cut = written(active.join(first_gone(classified), "entity_id", "left").select(
        "entity_id", "first_gone_response_id"), "first-gone")
    joined = classified.join(cut, "entity_id")
    out = joined.where(F.col("first_gone_response_id").isNull()
                       | (F.col("response_id") <= F.col("first_gone_response_id")))
    return out.select(*[c for c in classified.columns])


def dead_letters(suppressed: DataFrame) -> DataFrame:
    """Responses that could not become samples, with the raw body as stored.

    Only ids, time, status, content type, body and outcome are kept; no
    request or header data."""
    return keep_outcomes(suppressed.select(*schemas.CLASSIFIED_COLUMNS), DEAD_LETTER_OUTCOMES)


def gone_entities(classified: DataFrame, entities: DataFrame) -> DataFrame:
    """Entities that answered 'not found': when it first happened, the last ok
    before it, and how many responses (and ok ones) came after."""
    fg = written(first_gone(classified), "first-gone")
    rows = classified.select("entity_id", "response_id", "ts_ms", "outcome").join(fg, "entity_id")
    is_ok = F.col("outcome") == F.lit("ok")
    before = F.col("response_id") < F.col("first_gone_response_id")
    after = F.col("response_id") > F.col("first_gone_response_id")
    stats = rows.groupBy("entity_id", "first_gone_response_id", "first_gone_ts_ms").agg(
        F.max(F.when(is_ok & before, F.col("ts_ms"))).alias("last_ok_ts_ms"),
        F.count(F.when(after, F.lit(1))).alias("later_responses"),
        F.count(F.when(after & is_ok, F.lit(1))).alias("later_ok"))
    return stats.join(entities.select("entity_id", "name", "is_active"), "entity_id", "left").select(
        "entity_id", "name", "is_active", "first_gone_response_id", "first_gone_ts_ms",
        "last_ok_ts_ms", "later_responses", "later_ok")


def dead_letter_summary(letters: DataFrame) -> DataFrame:
    """Dead letters per UTC day, outcome and content type: how many, from how
    many entities, and over which time span; a new body format shows up here
    as a new (content type, outcome) group."""
    return letters.groupBy(utc_day("ts_ms").alias("day"), "outcome", "content_type").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("entity_id").alias("entities"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
