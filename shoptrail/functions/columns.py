"""Small Column helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole seconds, truncated toward zero (bigint)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    # The remainder takes the dividend's sign, so this truncates toward zero.
    return ((micros - micros % MICROS_PER_SECOND) / MICROS_PER_SECOND).cast("long")


def content_sum(*columns: str) -> Column:
    """A sum of row hashes, which any other rows would change. As a decimal it has room for any number of rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def hour_key(ts: Column) -> Column:
    """The UTC hour containing ts, as a timestamp."""
    return F.date_trunc("hour", ts)
