"""Column expressions shared by the operators; all run inside the JVM."""

from tabclass.functions.expressions import (
    linear_logit,
    sigmoid,
    strip_trailing_dot,
    trim_blanks,
    unix_day,
    utc_date,
    utc_hour_start,
)
from tabclass.functions.hashing import unit_hash

__all__ = [
    "linear_logit",
    "sigmoid",
    "strip_trailing_dot",
    "trim_blanks",
    "unit_hash",
    "unix_day",
    "utc_date",
    "utc_hour_start",
]
