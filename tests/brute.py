"""Brute-force Python versions of the response rules, row by row, used to
check the Spark jobs on small tables."""

import json
import math
import re

SERVER, PARSE, GONE, MISSING, OK = "server_error", "parse_error", "gone", "missing_data", "ok"
_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_NUM_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_BLANK = "\t\n\x0b\x0c\r  ﻿                　"


def _reject_constant(name):
    raise ValueError(name)


def strict_load(body):
    """The value of a body that is exactly one strict JSON value, else raise."""
    if body is None:
        raise ValueError("null body")
    return json.loads(body, parse_constant=_reject_constant)


def outcome(status, content_type, body):
    if status >= 500 or content_type == "text/html":
        return SERVER, None
    try:
        v = strict_load(body)
    except (ValueError, RecursionError):
        return PARSE, None
    if isinstance(v, dict) and "error" in v:
        e = v["error"]
        if isinstance(e, (int, float)) and not isinstance(e, bool) and e == 404:
            return GONE, v
        if isinstance(e, str):
            t = e.strip(_BLANK)
            if _NUM_TEXT.fullmatch(t) and float(t) == 404.0:
                return GONE, v
    if not isinstance(v, dict) or v.get("data") is None:
        return MISSING, v
    return OK, v


def count_of(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x if -2**63 <= x < 2**63 else None
    if isinstance(x, float):
        if math.isnan(x) or math.isinf(x):
            return None
        t = math.trunc(x)
        return t if -2**63 <= t < 2**63 else None
    if isinstance(x, str) and _INT_TEXT.fullmatch(x):
        t = int(x)
        return t if -2**63 <= t < 2**63 else None
    return None


def flag_of(x):
    if isinstance(x, bool):
        return x
    if isinstance(x, (int, float)) and x in (0, 1):
        return x == 1
    return None


FIELDS = [("subscribers", count_of), ("accounts_active", count_of), ("public_traffic", flag_of),
          ("created_utc", count_of), ("quarantine", flag_of), ("accounts_active_is_fuzzed", flag_of)]


def sample_of(response_id, entity_id, ts_ms, v):
    data = v.get("data")
    values = []
    for name, conv in FIELDS:
        x = data.get(name) if isinstance(data, dict) else None
        values.append(None if x is None else conv(x))
    return (response_id, entity_id, ts_ms, *values)


def field_states(v):
    data = v.get("data")
    out = []
    for name, conv in FIELDS:
        if not isinstance(data, dict) or name not in data:
            out.append((name, "absent"))
        elif data[name] is None:
            out.append((name, "null"))
        else:
            out.append((name, "valid" if conv(data[name]) is not None else "invalid"))
    return out
