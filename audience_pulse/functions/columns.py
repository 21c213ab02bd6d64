"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are epoch milliseconds in BIGINT columns; nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Characters stripped from both ends of a watch-list line: tab, line feed,
# vertical tab, form feed, carriage return, line and paragraph separators,
# every space separator (category Zs) and the byte-order mark.
BLANKS = ("\t\n\x0b\f\r\u2028\u2029 \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u202f\u205f\u3000\ufeff")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(col, n: int) -> Column:
    """Floor of col / n for a BIGINT column and a positive constant n.

    ``col - pmod(col, n)`` is an exact multiple of n, so the division is exact.
    """
    c = _c(col)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def hour_start_s(ts_ms="ts_ms") -> Column:
    """Start of the UTC hour holding ts_ms, in epoch seconds."""
    return floor_div(ts_ms, MS_PER_HOUR) * F.lit(3600)


def epoch_seconds(ts_ms="ts_ms") -> Column:
    """floor(ts_ms / 1000) as BIGINT."""
    return floor_div(ts_ms, 1000)


def utc_ntz(epoch_s) -> Column:
    """The UTC wall-clock time of an epoch-seconds value, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _c(epoch_s), F.expr(EPOCH_NTZ))


def local_ntz(epoch_s, tz: str) -> Column:
    """The wall-clock time in ``tz`` of an epoch-seconds value, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz(epoch_s))


def local_datetime(epoch_s, tz: str = "UTC") -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' of the wall-clock time in ``tz``."""
    return F.date_format(local_ntz(epoch_s, tz), "yyyy-MM-dd HH:mm:ss")


def local_datetime_ms(ts_ms="ts_ms", tz: str = "UTC") -> Column:
    """local_datetime of a millisecond time, milliseconds truncated first."""
    return local_datetime(epoch_seconds(ts_ms), tz)


def local_hour_of_day(ts_ms="ts_ms", tz: str = "UTC") -> Column:
    """Wall-clock hour (0 to 23) in ``tz`` of a millisecond time."""
    return F.hour(local_ntz(epoch_seconds(ts_ms), tz)).cast("int")


def utc_day(ts_ms="ts_ms") -> Column:
    """UTC calendar date of a millisecond time, as DATE."""
    return F.date_from_unix_date(floor_div(ts_ms, MS_PER_DAY).cast("int"))


def utc_hour_of_day(ts_ms="ts_ms") -> Column:
    """UTC hour of day, 0 to 23."""
    return floor_div(F.pmod(_c(ts_ms), F.lit(MS_PER_DAY)), MS_PER_HOUR).cast("int")


def utc_weekday(ts_ms="ts_ms") -> Column:
    """UTC weekday, 1 (Monday) to 7 (Sunday); 1970-01-01 was a Thursday."""
    return (F.pmod(floor_div(ts_ms, MS_PER_DAY) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def percent(num, den) -> Column:
    """100 * num / den as DOUBLE; NULL when den is 0 or either side is NULL."""
    return F.try_divide(F.lit(100.0) * _c(num), _c(den).cast("double"))


def exact_sum(col) -> Column:
    """Exact sum of a BIGINT column as DECIMAL(30,0): no overflow even when one
    group holds hundreds of billions of large values, and the same result
    however rows are split across partitions."""
    return F.sum(_c(col).cast("decimal(20,0)"))


def mean(col) -> Column:
    """Mean of the non-NULL values: the exact sum, converted to DOUBLE once,
    over the count."""
    c = _c(col)
    return F.try_divide(exact_sum(c).cast("double"), F.count(c))


def strip_blank(col) -> Column:
    """Remove white space, line and paragraph separators and byte-order marks
    from both ends of a text."""
    return F.trim(_c(col), F.lit(BLANKS))


def ts_of_epoch_ms(ts_ms="ts_ms") -> Column:
    """TIMESTAMP instant of an epoch-milliseconds column (for event-time windows)."""
    return F.timestamp_millis(_c(ts_ms))
