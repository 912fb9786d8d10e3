"""How far the distributions of columns have moved between periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.operators.metrics import materialize
from tabclass.operators.ordered import ROWS_PER_BUCKET, ordered_scan


def feature_drift(
    df: DataFrame, period: str, numeric: Sequence[str], text: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """(period, feature, n_rows, drift) of each period against the earliest one; drift lies in 0..1.

    For text, drift is half the sum of the absolute differences between the levels' shares of rows, a
    missing value being a level.  For numbers, it is the largest difference between the shares of rows
    with a value up to v, over all v; missing values only count as rows.

    Rows are first counted by value, so the rest of the work depends on the number of distinct values.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("feature"),
                 (F.lit(None) if name in numeric else F.col(f"`{name}`")).cast("string").alias("level"),
                 (F.col(f"`{name}`") if name in numeric else F.lit(None)).cast("double").alias("value"))
        for name in [*numeric, *text]
    ])
    counts = df.select(F.col(f"`{period}`").alias("period"), F.inline(pairs))
    counts = materialize(counts.groupBy("period", "feature", "level", "value").agg(F.count("*").alias("n")))
    totals = counts.groupBy("period", "feature").agg(F.sum("n").alias("n_rows"))
    first = totals.groupBy("feature").agg(
        F.min("period").alias("first"), F.min_by("n_rows", "period").alias("first_rows")
    )

    own = counts.join(totals, ["period", "feature"]).select(
        "period", "feature", "level", "value", (F.col("n") / F.col("n_rows")).alias("share")
    )
    before = (
        counts.join(first, "feature").where(F.col("period") == F.col("first"))
        .select("feature", "level", "value", (-F.col("n") / F.col("first_rows")).alias("share"))
        .join(totals.select("period", "feature"), "feature")
        .select("period", "feature", "level", "value", "share")
    )
    moved = materialize(
        own.union(before).groupBy("period", "feature", "level", "value").agg(F.sum("share").alias("share"))
    )
    is_text = F.col("feature").isin(*text)
    levels = moved.where(is_text).groupBy("period", "feature").agg((F.sum(F.abs("share")) / 2).alias("drift"))
    values = moved.where(~is_text & F.col("value").isNotNull())
    steps = ordered_scan(
        values, ["period", "feature"], ["value"], sums=["share"], descending=False, rows_per_bucket=rows_per_bucket
    )
    steps = steps.groupBy("period", "feature").agg(F.max(F.abs("cum_share")).alias("drift"))
    return totals.join(levels.union(steps), ["period", "feature"], "left").select(
        F.col("period").alias(period), "feature", "n_rows", F.coalesce("drift", F.lit(0.0)).alias("drift")
    )
