"""Column helpers: time buckets, local-time labels, percentages, text cleaning
and strict JSON field extraction."""

from audience_pulse.functions.columns import (
    MS_PER_DAY, MS_PER_HOUR, epoch_seconds, floor_div, hour_start_s, local_datetime,
    local_datetime_ms, local_hour_of_day, local_ntz, exact_sum, mean, percent, strip_blank,
    ts_of_epoch_ms, utc_day, utc_hour_of_day, utc_ntz, utc_weekday,
)
from audience_pulse.functions.json import (
    count_value, field_state, flag_value, is_object, strict_json, variant_type,
)

__all__ = [
    "MS_PER_DAY", "MS_PER_HOUR", "epoch_seconds", "floor_div", "hour_start_s", "local_datetime",
    "local_datetime_ms", "local_hour_of_day", "local_ntz", "exact_sum", "mean", "percent", "strip_blank",
    "ts_of_epoch_ms", "utc_day", "utc_hour_of_day", "utc_ntz", "utc_weekday",
    "count_value", "field_state", "flag_value", "is_object", "strict_json", "variant_type",
]
