"""Column expressions shared by every transform; all are Spark built-ins."""

from shoptrail.functions.parsing import (
    is_blank,
    iso_instant,
    numeric_double,
    strict_record,
    truncated_int,
)
from shoptrail.functions.columns import content_sum, guarded_ratio, hour_key, whole_seconds_between

__all__ = [
    "is_blank",
    "iso_instant",
    "numeric_double",
    "strict_record",
    "truncated_int",
    "content_sum",
    "guarded_ratio",
    "hour_key",
    "whole_seconds_between",
]
