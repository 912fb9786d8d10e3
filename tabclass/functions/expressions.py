"""Scalar column expressions: scoring, missing values, labels and time keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)); very negative z gives 0.0 rather than an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def linear_logit(intercept: float, weights: Mapping[str, float]) -> Column:
    """b + sum of w_t * column_t, binding each weight to its column by name."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * _col(name).cast("double")
    return z


# ASCII white space removed from both ends of text values.
BLANKS = " \t\n\r\f\u000b"


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is kept as stored."""
    return F.trim(_col(c), F.lit(BLANKS))


def strip_trailing_dot(c: Column | str) -> Column:
    """Trim white space, then drop one trailing '.'."""
    return F.regexp_replace(trim_blanks(c), r"\.$", "")


def unix_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 UTC, independent of the session time zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(unix_day(ts).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """First instant of the UTC hour holding the timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
