"""Strict JSON parsing of response bodies and typed field extraction.

Spark's ``try_parse_json`` is strict about quoting, numbers and control
characters, but stops after the first complete value and ignores what follows.
To reject trailing text we parse ``[body, h]`` where ``h`` is the 64-bit hash
of the body: the text is exactly one JSON value only if the array parses and
holds two elements, the second equal to ``h``.  A body can only fake that by
containing its own hash.  One parse per row serves both the check and all
later field lookups.

Repeated keys keep their last value when ``spark.sql.variant.allowDuplicateKeys``
is true (see ``audience_pulse.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that are JSON numbers.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrapped_json(body="body") -> Column:
    """``[body, h]`` parsed as VARIANT, or NULL; see ``strict_from_wrapped``."""
    b = _c(body)
    return F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), F.xxhash64(b).cast("string"), F.lit("]")))


def strict_from_wrapped(wrapped, body="body") -> Column:
    """The body value from ``wrapped_json`` if the body is exactly one JSON value."""
    w = _c(wrapped)
    ok = ((F.try_variant_get(w, "$[1]", "bigint") == F.xxhash64(_c(body)))
          & F.try_variant_get(w, "$[2]", "variant").isNull())
    return F.when(ok, F.try_variant_get(w, "$[0]", "variant"))


def strict_json(body="body") -> Column:
    """The body as VARIANT if it is exactly one RFC 8259 value, else NULL.

    Within a larger projection prefer ``wrapped_json`` as its own column
    followed by ``strict_from_wrapped``, so the parse is not repeated.
    """
    return strict_from_wrapped(wrapped_json(body), body)


def starts_as_object(body="body") -> Column:
    """True when the text's first non-blank character is '{'; for a valid
    JSON text that means its value is an object."""
    return _c(body).rlike(r"^[ \t\r\n]*\{")


def variant_type(v) -> Column:
    """Type name of a variant value ('OBJECT<...>', 'STRING', 'VOID' for null)."""
    return F.schema_of_variant(_c(v))


def is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def is_object(v) -> Column:
    return variant_type(v).startswith("OBJECT")


def count_value(field) -> Column:
    """A count from a JSON field: numbers by value with the fraction truncated,
    strings holding an optionally signed decimal integer; anything else NULL."""
    f = _c(field)
    t = variant_type(f)
    as_text = F.try_variant_get(f, "$", "string")
    return (F.when(is_number(t), F.try_variant_get(f, "$", "bigint"))
            .when((t == "STRING") & as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("bigint")))


def flag_value(field) -> Column:
    """A flag from a JSON field: true/false, or the numbers 1/0; anything else NULL."""
    f = _c(field)
    t = variant_type(f)
    num = F.try_variant_get(f, "$", "double")
    return (F.when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
            .when(is_number(t) & (num == 1.0), F.lit(True))
            .when(is_number(t) & (num == 0.0), F.lit(False)))


def field_state(field, value) -> Column:
    """'absent', 'null', 'valid' or 'invalid' for a looked-up field and its typed value."""
    f = _c(field)
    return (F.when(f.isNull(), F.lit("absent"))
            .when(F.is_variant_null(f), F.lit("null"))
            .when(_c(value).isNotNull(), F.lit("valid"))
            .otherwise(F.lit("invalid")))
