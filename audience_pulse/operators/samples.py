"""Checks and clean-up of the sample store.

Groupings here are by entity, day or value tuple, which a hot entity or a
large group of replayed copies can dominate.  Every one is a ``groupBy`` with
map-side combining, joined back where rows are needed, never a window over a
whole group.  Order within an entity is handled in hour buckets (see
``sample_gaps``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import MS_PER_HOUR, floor_div, utc_day, utc_hour_of_day

COPY_KEY = ["entity_id", "ts_ms", *schemas.MEASURE_COLUMNS]


def time_order() -> Column:
    """One number that orders samples by time, then id (ids aren't negative).

    Aggregates ordered by it hash their groups; ordered by a struct they would sort all rows.
    """
    wide = "decimal(19,0)"
    return (F.col("ts_ms").cast(wide) * F.lit(10 ** 18).cast(wide) * 10 + F.col("sample_id")).cast("decimal(38,0)")


def orphan_samples(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Per entity_id with samples but no registry row: count, time and id range."""
    per_entity = samples.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.min("sample_id").alias("first_sample_id"), F.max("sample_id").alias("last_sample_id"))
    return per_entity.join(entities.select("entity_id"), "entity_id", "left_anti")


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """The store without replayed copies: per group of samples equal in entity,
    time and all six measures (NULL equal to NULL), the lowest sample_id."""
    kept = samples.groupBy(*COPY_KEY).agg(F.min("sample_id").alias("sample_id"))
    return kept.select(*schemas.SAMPLE_COLUMNS)


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Every non-original copy with the id of its original."""
    originals = samples.groupBy(*COPY_KEY).agg(F.min("sample_id").alias("original_sample_id"))
    o = originals.alias("o")
    s = samples.alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"o.{c}")) for c in COPY_KEY])
    joined = s.join(o, cond)
    return joined.where(F.col("s.sample_id") != F.col("o.original_sample_id")).select(
        F.col("s.sample_id").alias("sample_id"), F.col("o.original_sample_id").alias("original_sample_id"),
        F.col("s.entity_id").alias("entity_id"), F.col("s.ts_ms").alias("ts_ms"))


def sample_faults(stored: DataFrame, due: DataFrame) -> DataFrame:
    """(sample_id, entity_id, ts_ms, fault) for each id under which `stored` differs from `due`, whose ids are unique.

    The fault is the first that applies: 'unexpected' (stored but not due), 'missing' (due but not
    stored), 'repeated' (stored more than once) or 'changed' (another value; NULL equals NULL).
    """
    values = schemas.SAMPLE_COLUMNS[1:]
    found = stored.groupBy("sample_id").agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(f"stored_{c}") for c in values])
    both = found.join(due.select(*schemas.SAMPLE_COLUMNS, F.lit(True).alias("is_due")), "sample_id", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in values])
    fault = (F.when(F.col("is_due").isNull(), "unexpected").when(F.col("copies").isNull(), "missing")
             .when(F.col("copies") > 1, "repeated").when(~same, "changed"))
    of_due = lambda c: F.when(F.col("is_due"), F.col(c)).otherwise(F.col(f"stored_{c}")).alias(c)
    return both.select("sample_id", of_due("entity_id"), of_due("ts_ms"), fault.alias("fault")).where("fault is not null")


def created_utc_conflicts(samples: DataFrame) -> DataFrame:
    """Entities reporting two or more creation times, with range and most common value."""
    per_value = samples.where(F.col("created_utc").isNotNull()).groupBy("entity_id", "created_utc").agg(
        F.count(F.lit(1)).alias("n"))
    per_entity = per_value.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("created_utc").alias("min_created_utc"),
        F.max("created_utc").alias("max_created_utc"),
        F.max_by("created_utc", F.struct(F.col("n"), -F.col("created_utc"))).alias("mode_created_utc"))
    return per_entity.where(F.col("distinct_values") >= F.lit(2))


def consecutive_pairs(samples: DataFrame, bucket_ms: int = MS_PER_HOUR, id_col: str = "sample_id") -> DataFrame:
    """Each row with the one before it in its entity's (ts_ms, id) order.

    Output columns are named for samples (``prev_sample_id``, ``sample_id``)
    whatever ``id_col`` is.

    Rows are ordered within (entity, time bucket), so a hot entity spreads over
    many tasks; the first row of each bucket is linked to the last row of the
    entity's previous non-empty bucket through a table of one row per
    (entity, bucket).
    """
    s = samples.select("entity_id", "ts_ms", F.col(id_col).alias("sample_id")).withColumn(
        "_b", floor_div("ts_ms", bucket_ms))
    w = Window.partitionBy("entity_id", "_b").orderBy("ts_ms", "sample_id")
    inner = (s.withColumn("prev_ts_ms", F.lag("ts_ms").over(w))
             .withColumn("prev_sample_id", F.lag("sample_id").over(w))
             .where(F.col("prev_sample_id").isNotNull())
             .select("entity_id", "prev_ts_ms", "prev_sample_id", "ts_ms", "sample_id"))
    ends = s.groupBy("entity_id", "_b").agg(
        F.min("ts_ms").alias("ts_ms"), F.min_by("sample_id", time_order()).alias("sample_id"),
        F.max("ts_ms").alias("last_ts_ms"), F.max_by("sample_id", time_order()).alias("last_sample_id"))
    wb = Window.partitionBy("entity_id").orderBy("_b")
    linked = ends.withColumns({"prev_ts_ms": F.lag("last_ts_ms").over(wb), "prev_sample_id": F.lag("last_sample_id").over(wb)})
    boundary = linked.where(F.col("prev_sample_id").isNotNull())
    return inner.unionByName(boundary.select(*inner.columns))


def sample_gaps(samples: DataFrame, min_gap_ms: int = MS_PER_HOUR) -> DataFrame:
    """Consecutive samples of one entity more than ``min_gap_ms`` apart."""
    pairs = consecutive_pairs(samples)
    gap = F.col("ts_ms") - F.col("prev_ts_ms")
    return pairs.where(gap > F.lit(min_gap_ms)).select(
        "entity_id", F.col("prev_ts_ms").alias("gap_start_ms"), F.col("ts_ms").alias("gap_end_ms"),
        gap.alias("gap_ms"), F.col("prev_sample_id").alias("before_sample_id"),
        F.col("sample_id").alias("after_sample_id"))


def collection_coverage(samples: DataFrame) -> DataFrame:
    """Per entity and UTC day: samples, distinct hours with a sample, time span.

    Hours are collected as a 24-bit mask, which combines map-side like a sum.
    """
    keyed = samples.withColumn("_hour", utc_hour_of_day("ts_ms"))
    hour_bit = F.expr("shiftleft(1, _hour)")
    agg = keyed.groupBy("entity_id", utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.bit_or(hour_bit).alias("_hours"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    return agg.select("entity_id", "day", "samples", F.bit_count("_hours").cast("int").alias("hours_covered"),
                      "first_ts_ms", "last_ts_ms")


def sample_null_profile(samples: DataFrame) -> DataFrame:
    """Per UTC day: samples, NULL count of each measured column, zero audiences."""
    nulls = [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"null_{c}") for c in schemas.MEASURE_COLUMNS]
    return samples.groupBy(utc_day("ts_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), *nulls,
        F.count(F.when(F.col("subscribers") == F.lit(0), F.lit(1))).alias("zero_subscribers"))


def entity_snapshot(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """Each registered entity with its most recently inserted sample (highest id)."""
    latest = latest_per_entity(samples)
    return entities.join(latest, "entity_id").select(
        "entity_id", "name", "is_active", *[c for c in schemas.SAMPLE_COLUMNS if c != "entity_id"])


def latest_per_entity(samples: DataFrame) -> DataFrame:
    """Per entity_id, all columns of its sample with the highest sample_id."""
    cols = [c for c in schemas.SAMPLE_COLUMNS if c != "entity_id"]
    return samples.groupBy("entity_id").agg(*[F.max_by(c, "sample_id").alias(c) for c in cols])


def audience_milestones(entities: DataFrame, samples: DataFrame) -> DataFrame:
    """For each registered entity and power of ten 10^level (level 0 and up),
    the first sample (by time, ties by id) whose audience reached it.

    Samples are first reduced to one per entity and highest level reached; only
    those are expanded to the levels below (at most 19 for a BIGINT audience).
    """
    def first_per_level(rows: DataFrame) -> DataFrame:
        return rows.groupBy("entity_id", "level").agg(
            *[F.min_by(c, time_order()).alias(c) for c in ("ts_ms", "sample_id", "subscribers")])

    # The number of digits gives the level exactly, where a logarithm may be off by one.
    digits = F.length(F.col("subscribers").cast("string"))
    top = first_per_level(samples.where(F.col("subscribers") >= F.lit(1)).withColumn("level", digits - 1))
    first = first_per_level(top.withColumn("level", F.explode(F.sequence(F.lit(0), F.col("level")))))
    return first.join(entities.select("entity_id", "name"), "entity_id").select(
        "name", "level", F.col("ts_ms").alias("first_ts_ms"), F.col("sample_id").alias("first_sample_id"), "subscribers")


ORPHAN_SAMPLES_SQL = """
SELECT entity_id, count(*) AS samples, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       min(sample_id) AS first_sample_id, max(sample_id) AS last_sample_id
FROM samples WHERE entity_id NOT IN (SELECT entity_id FROM entities)
GROUP BY entity_id
"""

_COPY = "entity_id, ts_ms, subscribers, accounts_active, public_traffic, created_utc, quarantine, accounts_active_is_fuzzed"

DEDUPE_SAMPLES_SQL = f"""
SELECT sample_id, {_COPY} FROM (
  SELECT *, min(sample_id) OVER (PARTITION BY {_COPY}) AS original FROM samples)
WHERE sample_id = original
"""

DUPLICATE_SAMPLES_SQL = f"""
SELECT sample_id, original AS original_sample_id, entity_id, ts_ms FROM (
  SELECT *, min(sample_id) OVER (PARTITION BY {_COPY}) AS original FROM samples)
WHERE sample_id <> original
"""

CREATED_UTC_CONFLICTS_SQL = """
WITH v AS (SELECT entity_id, created_utc, count(*) AS n FROM samples
           WHERE created_utc IS NOT NULL GROUP BY ALL)
SELECT entity_id, count(*) AS distinct_values, min(created_utc) AS min_created_utc,
       max(created_utc) AS max_created_utc, arg_max(created_utc, (n, -created_utc)) AS mode_created_utc
FROM v GROUP BY entity_id HAVING count(*) >= 2
"""

SAMPLE_GAPS_SQL = """
SELECT entity_id, prev_ts AS gap_start_ms, ts_ms AS gap_end_ms, ts_ms - prev_ts AS gap_ms,
       prev_id AS before_sample_id, sample_id AS after_sample_id
FROM (SELECT entity_id, ts_ms, sample_id,
             lag(ts_ms) OVER (PARTITION BY entity_id ORDER BY ts_ms, sample_id) AS prev_ts,
             lag(sample_id) OVER (PARTITION BY entity_id ORDER BY ts_ms, sample_id) AS prev_id
      FROM samples)
WHERE ts_ms - prev_ts > 3600000
"""

COLLECTION_COVERAGE_SQL = """
SELECT entity_id, CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS samples,
       CAST(count(DISTINCT (ts_ms // 3600000) % 24) AS INTEGER) AS hours_covered,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM samples GROUP BY ALL
"""

SAMPLE_NULL_PROFILE_SQL = """
SELECT CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS samples,
       count(*) - count(subscribers) AS null_subscribers,
       count(*) - count(accounts_active) AS null_accounts_active,
       count(*) - count(public_traffic) AS null_public_traffic,
       count(*) - count(created_utc) AS null_created_utc,
       count(*) - count(quarantine) AS null_quarantine,
       count(*) - count(accounts_active_is_fuzzed) AS null_accounts_active_is_fuzzed,
       count(*) FILTER (WHERE subscribers = 0) AS zero_subscribers
FROM samples GROUP BY ALL
"""

ENTITY_SNAPSHOT_SQL = """
SELECT e.entity_id, e.name, e.is_active, s.sample_id, s.ts_ms, s.subscribers, s.accounts_active,
       s.public_traffic, s.created_utc, s.quarantine, s.accounts_active_is_fuzzed
FROM entities e JOIN samples s USING (entity_id)
QUALIFY row_number() OVER (PARTITION BY e.entity_id ORDER BY s.sample_id DESC) = 1
"""

SAMPLES_COPY_SQL = """
SELECT sample_id, entity_id, ts_ms, subscribers, accounts_active, public_traffic, created_utc, quarantine,
       accounts_active_is_fuzzed
FROM samples
"""

LATEST_PER_ENTITY_SQL = """
SELECT entity_id, sample_id, ts_ms, subscribers, accounts_active, public_traffic, created_utc, quarantine,
       accounts_active_is_fuzzed
FROM samples
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY sample_id DESC) = 1
"""

AUDIENCE_MILESTONES_SQL = """
SELECT e.name, CAST(l.range AS INTEGER) AS level,
       arg_min(s.ts_ms, (s.ts_ms, s.sample_id)) AS first_ts_ms,
       arg_min(s.sample_id, (s.ts_ms, s.sample_id)) AS first_sample_id,
       arg_min(s.subscribers, (s.ts_ms, s.sample_id)) AS subscribers
FROM samples s JOIN entities e USING (entity_id) CROSS JOIN range(0, 19) AS l
WHERE s.subscribers >= CAST(10 AS BIGINT) ** l.range
GROUP BY e.name, l.range
"""
