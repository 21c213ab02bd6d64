"""The registry of watched entities and the watch list that feeds it.

The registry only grows: listing a name registers it once with the next id in
first-seen order; removing a line never deletes an entity, and listing an
inactive name again does not reactivate it.  Entities that answer 'not found'
are soft-deleted (``is_active`` false) and keep their history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import strip_blank
from audience_pulse.operators.responses import keep_outcomes
from audience_pulse.operators.sequence import global_row_number
from audience_pulse.session import written


def parse_watchlist(watchlist: DataFrame) -> DataFrame:
    """(line_no, name) for every line that is neither blank nor a comment.

    Names are the line stripped of white space, separators and byte-order
    marks at both ends; a '#' after the first non-blank character is part of
    the name.  Case and inner characters are unchanged (no normalization).
    """
    cleaned = watchlist.select("line_no", strip_blank("line").alias("name"))
    return cleaned.where((F.col("name") != F.lit("")) & ~F.col("name").startswith("#"))


def listed_names(watchlist: DataFrame) -> DataFrame:
    """(name, first_line_no): each distinct listed name and its first line."""
    return parse_watchlist(watchlist).groupBy("name").agg(F.min("line_no").alias("first_line_no"))


def max_entity_id(entities: DataFrame) -> int:
    """Largest registered id; 0 for an empty registry."""
    return entities.agg(F.max("entity_id")).first()[0] or 0


def register_entities(entities: DataFrame, watchlist: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """New registry rows for listed names the registry lacks (exact comparison).

    Ids continue after the largest existing id, in order of each name's first
    line; new rows are active.  Existing rows are not part of the output.
    """
    new = listed_names(watchlist).join(entities.select("name"), "name", "left_anti")
    base = max_entity_id(entities)
    numbered = global_row_number(new, "first_line_no", [F.col("first_line_no"), F.col("name")], "_rank", num_blocks)
    return numbered.select(
        (F.lit(base) + F.col("_rank")).cast("bigint").alias("entity_id"), "name",
        F.lit(True).alias("is_active"))


def watchlist_sync(entities: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The next registry: every existing row unchanged plus the newly listed names."""
    return entities.select(*schemas.ENTITY_COLUMNS).unionByName(register_entities(entities, watchlist))


def deactivate_gone(entities: DataFrame, classified: DataFrame) -> DataFrame:
    """The whole registry with ``is_active`` false for every entity with a gone response."""
    gone = keep_outcomes(classified.select("entity_id", "outcome"), ["gone"])
    gone_ids = gone.select(F.col("entity_id").alias("_gone_id")).distinct()
    joined = entities.join(gone_ids, entities["entity_id"] == gone_ids["_gone_id"], "left")
    return joined.select("entity_id", "name",
                         (F.col("is_active") & F.col("_gone_id").isNull()).alias("is_active"))


def has_gone(entities: DataFrame, classified: DataFrame) -> bool:
    """Whether any active entity has a gone response."""
    gone = keep_outcomes(classified.select("entity_id", "outcome"), ["gone"])
    return not entities.where(F.col("is_active")).join(gone, "entity_id", "left_semi").isEmpty()


def registry_refresh(entities: DataFrame, watchlist: DataFrame, classified: DataFrame) -> DataFrame:
    """One maintenance cycle: register new names, then deactivate gone entities."""
    return deactivate_gone(watchlist_sync(entities, watchlist), classified)


def watchlist_diff(entities: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Names on exactly one side: 'new' (listed, not registered) and 'unlisted'
    (registered, not listed)."""
    listed = listed_names(watchlist)
    registered = entities.select("entity_id", "name")
    new = listed.join(registered, "name", "left_anti").select(
        "name", F.lit("new").alias("status"), F.lit(None).cast("bigint").alias("entity_id"),
        F.col("first_line_no").cast("bigint"))
    unlisted = registered.join(listed.select("name"), "name", "left_anti").select(
        "name", F.lit("unlisted").alias("status"), "entity_id",
        F.lit(None).cast("bigint").alias("first_line_no"))
    return new.unionByName(unlisted)


def name_case_conflicts(entities: DataFrame) -> DataFrame:
    """Registered names that differ only by letter case, with the size of each group."""
    folded = entities.select("entity_id", "name", F.lower("name").alias("folded"))
    groups = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= F.lit(2))
    return folded.join(groups, "folded").select("entity_id", "name", "folded", "group_size")


def poll_queue(entities: DataFrame, samples: DataFrame, num_blocks: int | None = None) -> DataFrame:
    """Active entities in polling order: never sampled first, then the longest
    since their last sample, then by id; ``position`` is 1..n without gaps.

    The queue is written once, so samples are aggregated once.  Entities without
    a sample are numbered by id on their own, as they have no time to spread them.
    """
    last = samples.groupBy("entity_id").agg(F.max("ts_ms").alias("last_ts_ms"))
    active = entities.where(F.col("is_active")).select("entity_id", "name")
    queue = written(active.join(last, "entity_id", "left"), "poll-queue")
    never, sampled = queue.where(F.col("last_ts_ms").isNull()), queue.where(F.col("last_ts_ms").isNotNull())
    first = global_row_number(never, "entity_id", [F.col("entity_id")], "position", num_blocks)
    then = global_row_number(sampled, "last_ts_ms", [F.col("last_ts_ms"), F.col("entity_id")], "position", num_blocks)
    then = then.withColumn("position", F.col("position") + F.lit(never.count()))
    return first.unionByName(then).select("entity_id", "name", "last_ts_ms", "position")


def merged_ids(registries: list[DataFrame]) -> DataFrame:
    """(source, old_id, entity_id, name, is_active): the rows of several registries under common ids.

    A name, compared exactly, has one id.  Ids are 1 to n, by the smallest id that any
    registry gave the name.  An entity that is inactive anywhere is inactive.
    """
    rows = [r.select(F.lit(k).alias("source"), F.col("entity_id").alias("old_id"), "name", "is_active") for k, r in enumerate(registries)]
    listed = reduce(DataFrame.union, rows)
    names = written(listed.groupBy("name").agg(F.min("old_id").alias("_first"), F.bool_and("is_active").alias("is_active")), "names")
    numbered = global_row_number(names, "_first", [F.col("_first"), F.col("name")], "entity_id")
    return listed.drop("is_active").join(numbered, "name").select("source", "old_id", "entity_id", "name", "is_active")


def registry_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two registry versions, one row per changed entity:
    'added', 'deactivated', 'reactivated', 'renamed' or 'removed' (the
    registry rules only ever add and deactivate, so the others flag a fault)."""
    b = before.select("entity_id", F.col("name").alias("name_before"), F.col("is_active").alias("active_before"))
    a = after.select("entity_id", F.col("name").alias("name_after"), F.col("is_active").alias("active_after"))
    joined = b.join(a, "entity_id", "full")
    change = (F.when(F.col("name_before").isNull(), F.lit("added"))
              .when(F.col("name_after").isNull(), F.lit("removed"))
              .when(F.col("name_before") != F.col("name_after"), F.lit("renamed"))
              .when(F.col("active_before") & ~F.col("active_after"), F.lit("deactivated"))
              .when(~F.col("active_before") & F.col("active_after"), F.lit("reactivated")))
    return joined.select("entity_id", F.coalesce("name_after", "name_before").alias("name"),
                         change.alias("change")).where(F.col("change").isNotNull())
