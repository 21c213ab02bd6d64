"""From raw responses to outcomes and typed samples.

Each body is parsed once (see ``functions.json.strict_json``) and every later
test and field lookup reads that one parsed value.  Server errors are decided
from status and content type alone and are not parsed at all.

Outcomes, first matching rule wins:

1. ``server_error``: status >= 500, or content type exactly ``text/html``.
2. ``parse_error``: body NULL, or not exactly one strict JSON value.
3. ``gone``: an object whose top-level ``error`` is the number 404, or a string
   reading as that number; the HTTP status is ignored.
4. ``missing_data``: not an object, or ``data`` absent or null.
5. ``ok``: anything else, including an empty or non-object ``data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_pulse import schemas
from audience_pulse.functions import (
    count_value, field_state, flag_value, strip_blank, variant_type,
)
from audience_pulse.functions.json import is_number, starts_as_object, strict_from_wrapped, wrapped_json

PARSED = "_parsed"
COUNT_FIELDS = ["subscribers", "accounts_active", "created_utc"]
FLAG_FIELDS = ["public_traffic", "quarantine", "accounts_active_is_fuzzed"]
MEASURED_FIELDS = ["subscribers", "accounts_active", "public_traffic", "created_utc",
                   "quarantine", "accounts_active_is_fuzzed"]
DEAD_LETTER_OUTCOMES = ["parse_error", "missing_data"]

# A JSON string reads as a number when, stripped of white space, it is a
# decimal number with optional sign, fraction and exponent.
_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id.  Repeated deliveries are identical in every
    column, so a hash distinct over all columns keeps one of each; map-side
    combining drops most copies before the shuffle."""
    return responses.distinct()


def is_server_error(status="status", content_type="content_type") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    return (s >= F.lit(500)) | F.coalesce(ct == F.lit("text/html"), F.lit(False))


def _is_404(error: Column) -> Column:
    t = variant_type(error)
    as_number = is_number(t) & (F.try_variant_get(error, "$", "double") == F.lit(404.0))
    text = strip_blank(F.try_variant_get(error, "$", "string"))
    as_text = (t == F.lit("STRING")) & text.rlike(_NUMERIC_TEXT) & (text.try_cast("double") == F.lit(404.0))
    return as_number | as_text


def outcome_of(parsed: Column, server_error: Column, body="body") -> Column:
    data = F.try_variant_get(parsed, "$.data", "variant")
    obj = starts_as_object(body)
    gone = obj & F.coalesce(_is_404(F.try_variant_get(parsed, "$.error", "variant")), F.lit(False))
    missing = ~obj | data.isNull() | F.is_variant_null(data)
    return (F.when(server_error, F.lit("server_error"))
            .when(parsed.isNull(), F.lit("parse_error"))
            .when(gone, F.lit("gone"))
            .when(missing, F.lit("missing_data"))
            .otherwise(F.lit("ok")))


def with_parsed(responses: DataFrame) -> DataFrame:
    """Add the parsed body (NULL for server errors, which are never parsed).

    The parse is its own column so that the checks after it reuse it rather
    than parse again.
    """
    server = is_server_error()
    wrapped = responses.withColumn("_wrapped", F.when(~server, wrapped_json("body")))
    return wrapped.withColumn(PARSED, strict_from_wrapped("_wrapped", "body")).drop("_wrapped")


def classify_parsed(responses: DataFrame) -> DataFrame:
    """Responses plus ``outcome``, keeping the parsed body for field lookups."""
    parsed = with_parsed(responses)
    return parsed.withColumn("outcome", outcome_of(F.col(PARSED), is_server_error()))


def keep_outcomes(classified: DataFrame, outcomes: list) -> DataFrame:
    """The rows whose outcome is one of ``outcomes``.

    Written as a generator (0 or 1 row out per row in) rather than a filter:
    Catalyst pushes a filter on ``outcome`` below the projection that parses
    the body and repeats the parse once per reference in the condition, while
    a generator reads the projected columns as they are.
    """
    row = F.struct(*[F.col(c) for c in classified.columns])
    picked = F.when(F.col("outcome").isin(*outcomes), F.array(row)).otherwise(F.array())
    return classified.select(F.inline(picked))


def server_errors(responses: DataFrame) -> DataFrame:
    """(response_id, entity_id, ts_ms) of the distinct server-error responses.

    The server-error rule looks only at status and content type, so no body
    is read or parsed.
    """
    return (responses.where(is_server_error()).select("response_id", "entity_id", "ts_ms")
            .dropDuplicates(["response_id"]))


def classify_responses(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct response_id with its stored columns and ``outcome``.

    Select rows by outcome with ``keep_outcomes`` (see there) unless the
    result has been written out first."""
    if dedupe:
        responses = dedupe_responses(responses)
    return classify_parsed(responses).select(*schemas.CLASSIFIED_COLUMNS)


def outcomes(responses: DataFrame) -> DataFrame:
    """(response_id, entity_id, ts_ms, outcome), one row per response.  Copies are dropped
    after classification, so no body is shuffled."""
    return classify_parsed(responses).select("response_id", "entity_id", "ts_ms", "outcome").dropDuplicates(["response_id"])


def measured_fields(parsed: Column) -> list:
    """Typed columns of the six measured fields of ``data``."""
    cols = {}
    for f in COUNT_FIELDS:
        cols[f] = count_value(F.try_variant_get(parsed, f"$.data.{f}", "variant")).alias(f)
    for f in FLAG_FIELDS:
        cols[f] = flag_value(F.try_variant_get(parsed, f"$.data.{f}", "variant")).alias(f)
    return [cols[f] for f in MEASURED_FIELDS]


def _ensure_parsed(classified: DataFrame) -> DataFrame:
    return classified if PARSED in classified.columns else with_parsed(classified)


def extract_samples(classified: DataFrame) -> DataFrame:
    """Typed sample rows from the ``ok`` responses: sample_id is the response_id."""
    typed = _ensure_parsed(classified).select(
        F.col("response_id").alias("sample_id"), "entity_id", "ts_ms", "outcome", *measured_fields(F.col(PARSED)))
    return keep_outcomes(typed, ["ok"]).drop("outcome")


def field_extraction_quality(classified: DataFrame) -> DataFrame:
    """For each measured field of ok bodies: how many are absent, null,
    valid (give a value) or invalid (present but unusable).

    Copies of a response are dropped here, when only the states of its fields are left."""
    parsed = _ensure_parsed(classified)
    typed = dict(zip(MEASURED_FIELDS, measured_fields(F.col(PARSED))))
    states = [F.struct(F.lit(f).alias("field"),
                       field_state(F.try_variant_get(F.col(PARSED), f"$.data.{f}", "variant"), typed[f]).alias("state"))
              for f in MEASURED_FIELDS]
    per_row = parsed.select("response_id", "outcome", F.array(*states).alias("states"))
    ok = keep_outcomes(per_row, ["ok"]).dropDuplicates(["response_id"])
    exploded = ok.select(F.explode("states").alias("fs")).select("fs.field", "fs.state")
    return exploded.groupBy("field", "state").agg(F.count(F.lit(1)).alias("responses"))


def narrow_classified(responses: DataFrame) -> DataFrame:
    """Classification plus typed fields in one pass, keeping the body only
    where it is needed (dead letters).  Rows are not deduplicated; copies are
    identical, so dedupe after this projection shuffles narrow rows only."""
    c = classify_parsed(responses)
    keep_body = F.col("outcome").isin(*DEAD_LETTER_OUTCOMES)
    return c.select(
        "response_id", "entity_id", "ts_ms", "status", "content_type",
        F.when(keep_body, F.col("body")).alias("body"), "outcome",
        *measured_fields(F.col(PARSED)))
