"""Jobs over the response log, the registry and the sample store.

Each reads the tables under ``tables_dir`` and returns a DataFrame.  The
classified log is derived once per job and shared by its branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_pulse.operators import analytics, gaps, health, polling, registry, responses, samples as sample_ops
from audience_pulse.operators import suppression, trends
from audience_pulse.plans.ingest import classify_once
from audience_pulse.plans.reports import COMPARED_NAMES, REPORT_TZ, open_tables
from audience_pulse.session import new_work_dir, written
from audience_pulse.sources.tables import read_responses, table_path


def classified_log(spark: SparkSession, responses_df: DataFrame, label: str) -> DataFrame:
    """The classified log (all stored columns plus outcome), written once to a
    fresh work folder and read back, for jobs that use it in several branches."""
    path = f"{new_work_dir(spark, label)}/classified"
    responses.classify_responses(responses_df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- response log

def read_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed response log with its declared schema, values unchanged."""
    open_tables(spark, tables_dir)
    return read_responses(spark, table_path(tables_dir, "responses"))


def dedupe_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per response_id. Repeated deliveries are identical in every column, so a hash distinct
    over all columns keeps one of each; map-side combining drops most copies before the shuffle."""
    return responses.dedupe_responses(open_tables(spark, tables_dir).responses)


def classify_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct response_id with its stored columns and ``outcome``."""
    return responses.classify_responses(open_tables(spark, tables_dir).responses)


def extract_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sample rows from the ``ok`` responses: sample_id is the response_id."""
    t = open_tables(spark, tables_dir)
    return responses.extract_samples(responses.classify_parsed(t.responses)).dropDuplicates(["sample_id"])


def field_extraction_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each measured field of ok bodies: how many are absent, null, valid (give a value) or invalid
    (present but unusable)."""
    return responses.field_extraction_quality(responses.classify_parsed(open_tables(spark, tables_dir).responses))


def suppress_after_gone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of registered active entities up to and including each entity's first gone response; order
    is by response_id, not time."""
    t = open_tables(spark, tables_dir)
    return suppression.suppress_after_gone(classified_log(spark, t.responses, "suppress"), t.entities)


def gone_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities that answered 'not found': when it first happened, the last ok before it, and how many
    responses (and ok ones) came after."""
    t = open_tables(spark, tables_dir)
    narrow = classify_once(t.responses, new_work_dir(spark, "gone-entities"))
    return suppression.gone_entities(narrow, t.entities)


def dead_letter_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per UTC day, outcome and content type: how many, from how many entities, and over
    which time span; a new body format shows up here as a new (content type, outcome) group."""
    t = open_tables(spark, tables_dir)
    narrow = classify_once(t.responses, new_work_dir(spark, "dead-letter-summary"))
    return suppression.dead_letter_summary(
        suppression.dead_letters(suppression.suppress_after_gone(narrow, t.entities)))


def outage_windows_job(spark: SparkSession, tables_dir: str, pause_ms: int = 120_000) -> DataFrame:
    """Periods in which server errors paused collection; only status and content type are read."""
    t = open_tables(spark, tables_dir)
    return health.outage_windows_of_errors(responses.server_errors(t.responses), pause_ms)


def gap_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hole in an entity's series: failed polls by outcome, and time lost to outages."""
    outcomes = written(responses.outcomes(open_tables(spark, tables_dir).responses), "outcomes")
    return gaps.gap_causes(outcomes)


def outcome_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and distinct entities per UTC day and outcome."""
    return health.outcome_daily_counts(responses.outcomes(open_tables(spark, tables_dir).responses))


def entity_outcome_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: responses, count per outcome, failure share and time span."""
    return health.entity_outcome_summary(responses.outcomes(open_tables(spark, tables_dir).responses))


def late_responses_job(spark: SparkSession, tables_dir: str, threshold_ms: int = 600_000) -> DataFrame:
    """Responses that arrived more than ``threshold_ms`` behind the latest time already seen in landing
    order (response_id)."""
    return health.late_responses(open_tables(spark, tables_dir).responses, threshold_ms)


def poll_intervals_job(spark: SparkSession, tables_dir: str, long_ms: int = 3_600_000) -> DataFrame:
    """Per entity, the time between consecutive distinct responses (by ts_ms, ties by response_id):
    count, shortest, approximate median, longest, and how many exceed ``long_ms``; shows whether the
    polling order reaches every entity regularly."""
    return health.poll_intervals(open_tables(spark, tables_dir).responses, long_ms)


def audience_milestones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registered entity and power of ten 10^level (level 0 and up), the first sample (by
    time, ties by id) whose audience reached it."""
    t = open_tables(spark, tables_dir)
    return sample_ops.audience_milestones(t.entities, t.samples)


def poll_share_heavy_hitters_job(spark: SparkSession, tables_dir: str, threshold: float = 0.01) -> DataFrame:
    """Entities with at least ``threshold`` of all distinct responses."""
    return health.poll_share_heavy_hitters(open_tables(spark, tables_dir).responses, threshold)


# ------------------------------------------------------------------ registry

def parse_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, name) for every line that is neither blank nor a comment."""
    return registry.parse_watchlist(open_tables(spark, tables_dir).watchlist)


def register_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registry rows for listed names the registry lacks (exact comparison)."""
    t = open_tables(spark, tables_dir)
    return registry.register_entities(t.entities, t.watchlist)


def watchlist_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names on exactly one side: 'new' (listed, not registered) and 'unlisted' (registered, not
    listed)."""
    t = open_tables(spark, tables_dir)
    return registry.watchlist_diff(t.entities, t.watchlist)


def name_case_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered names that differ only by letter case, with the size of each group."""
    return registry.name_case_conflicts(open_tables(spark, tables_dir).entities)


def poll_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active entities in polling order: never sampled first, then the longest since their last sample,
    then by id; ``position`` is 1..n without gaps."""
    t = open_tables(spark, tables_dir)
    return registry.poll_queue(t.entities, t.samples)


def poll_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which collector polls which active entity in the next sweep, and when, each at its own request interval."""
    t = open_tables(spark, tables_dir)
    return polling.poll_plan(registry.poll_queue(t.entities, t.samples), t.collector_settings)


# -------------------------------------------------------------- sample store

def entity_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered entity with its most recently inserted sample (highest id)."""
    t = open_tables(spark, tables_dir)
    return sample_ops.entity_snapshot(t.entities, t.samples)


def orphan_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity_id with samples but no registry row: count, time and id range."""
    t = open_tables(spark, tables_dir)
    return sample_ops.orphan_samples(t.entities, t.samples)


def duplicate_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-original copy with the id of its original."""
    return sample_ops.duplicate_samples(open_tables(spark, tables_dir).samples)


def dedupe_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without replayed copies: per group of samples equal in entity, time and all six
    measures (NULL equal to NULL), the lowest sample_id."""
    return sample_ops.dedupe_samples(open_tables(spark, tables_dir).samples)


def created_utc_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities reporting two or more creation times, with range and most common value."""
    return sample_ops.created_utc_conflicts(open_tables(spark, tables_dir).samples)


def sample_gaps_job(spark: SparkSession, tables_dir: str, min_gap_ms: int = 3_600_000) -> DataFrame:
    """Consecutive samples of one entity more than ``min_gap_ms`` apart."""
    return sample_ops.sample_gaps(open_tables(spark, tables_dir).samples, min_gap_ms)


def collection_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and UTC day: samples, distinct hours with a sample, time span."""
    return sample_ops.collection_coverage(open_tables(spark, tables_dir).samples)


def sample_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: samples, NULL count of each measured column, zero audiences."""
    return sample_ops.sample_null_profile(open_tables(spark, tables_dir).samples)


# ------------------------------------------------------------------- trends

def daily_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and UTC day: samples, audience range and mean, mean active users and relative
    activity."""
    t = open_tables(spark, tables_dir)
    return trends.daily_rollup(t.entities, t.samples)


def daily_activity_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's league table by relative activity (ties by name); unique ranks."""
    t = open_tables(spark, tables_dir)
    return trends.daily_activity_rank(t.entities, t.samples)


def rank_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change between each entity's first and last ranked day."""
    t = open_tables(spark, tables_dir)
    return trends.rank_movers(t.entities, t.samples)


def subscriber_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience change between each entity's first and last measured sample (by time, ties by id)."""
    t = open_tables(spark, tables_dir)
    return trends.subscriber_growth(t.entities, t.samples)


def top_growth_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` entities that gained the most audience (ties by name)."""
    t = open_tables(spark, tables_dir)
    return trends.top_growth(t.entities, t.samples, n)


def activity_vs_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative activity of entities grouped by order of magnitude of mean audience."""
    t = open_tables(spark, tables_dir)
    return trends.activity_vs_size(t.entities, t.samples)


def activity_by_hour_of_day_job(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """Each entity's relative activity per local hour of day."""
    t = open_tables(spark, tables_dir)
    return trends.activity_by_hour_of_day(t.entities, t.samples, tz)


def peak_hour_job(spark: SparkSession, tables_dir: str, tz: str = REPORT_TZ) -> DataFrame:
    """The local hour at which each entity is relatively most active (ties to the earlier hour)."""
    t = open_tables(spark, tables_dir)
    return trends.peak_hour(t.entities, t.samples, tz)


def weekday_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's relative activity per UTC weekday (1 = Monday) and hour."""
    t = open_tables(spark, tables_dir)
    return trends.weekday_hour_profile(t.entities, t.samples)


# ---------------------------------------------------------------- analytics

def activity_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-sample activity per entity."""
    t = open_tables(spark, tables_dir)
    return analytics.activity_percentiles_approx(t.entities, t.samples)


def distinct_entities_daily_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact samples and approximate distinct entities (HyperLogLog++) per UTC day."""
    return analytics.distinct_entities_daily_approx(open_tables(spark, tables_dir).samples)


def activity_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples whose activity is more than ``z_limit`` population standard deviations from the entity's
    mean for that UTC hour of day."""
    t = open_tables(spark, tables_dir)
    return analytics.activity_anomalies(t.entities, t.samples)


def activity_similarity_job(spark: SparkSession, tables_dir: str, names: list | None = None) -> DataFrame:
    """Pearson correlation of hourly activity for every pair of the chosen registered names, over the
    hours where both have a value."""
    t = open_tables(spark, tables_dir)
    return analytics.activity_similarity(t.entities, t.samples, names or COMPARED_NAMES)


def activity_profile_clusters_job(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Cluster entities by the shape of their daily rhythm (k-means on the 24-hour profile normalised
    by overall activity)."""
    t = open_tables(spark, tables_dir)
    return analytics.activity_profile_clusters(t.entities, t.samples, k)


def subscriber_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each entity's daily mean audience over the last ``holdout_days`` days that hold
    samples, from earlier days only."""
    t = open_tables(spark, tables_dir)
    return analytics.subscriber_forecast(t.entities, t.samples)
