"""Profiling and inspection of a table: one aggregate per question, not one scan per column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.operators.ordered import global_rank

_FLOATING = (T.FloatType, T.DoubleType)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, _FLOATING):
        return _c(name).isNull() | F.isnan(_c(name))
    return _c(name).isNull()


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, non_null and missing.

    All columns are counted in a single aggregate; the per-column rows are then
    made by ``stack`` from that one row.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)]
    one = df.agg(*aggs)
    entries = ", ".join(
        f"{i + 1}, '{c.replace(chr(39), chr(39) * 2)}', "
        f"'{df.schema[c].dataType.simpleString()}', _m{i}"
        for i, c in enumerate(names)
    )
    stacked = one.selectExpr(
        "_rows", f"stack({len(names)}, {entries}) AS (position, column_name, data_type, missing)"
    )
    return stacked.select(
        F.col("position").cast("int"),
        "column_name",
        "data_type",
        (F.col("_rows") - F.col("missing")).cast("long").alias("non_null"),
        F.col("missing").cast("long"),
    )


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n_rows and ``<column>_missing`` for each named column, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing(df, c)).alias(f"{c}_missing") for c in columns],
    )


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key (a top-n per partition, then a merge)."""
    return df.orderBy(_c(key).asc()).limit(n)


def tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the largest key, numbered ``ord`` 1..n in ascending key order."""
    last = df.orderBy(_c(key).desc()).limit(n)
    # At most n rows remain, so an unpartitioned window is bounded by n.
    return last.withColumn("ord", F.row_number().over(Window.orderBy(_c(key).asc())).cast("int"))


def distinct_in_order(df: DataFrame, value: str, key: str) -> DataFrame:
    """Distinct values (NULL included) with the smallest key holding each, numbered ``ord``.

    ``groupBy`` keeps NULL as a group of its own; the numbering is a distributed
    rank over the distinct values, never a single-task sort.
    """
    firsts = df.groupBy(_c(value)).agg(F.min(_c(key)).alias(f"first_{key}"))
    ranked = global_rank(firsts, [f"first_{key}"])
    return ranked.select(_c(value), _c(f"first_{key}"), F.col("rank").cast("int").alias("ord"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and n_rows for each named table, as one lazy union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("long")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error (Spark alone would ignore it)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return df.drop(*columns)


def not_equal(column: str, value) -> Column:
    """``column != value`` that keeps rows where the column is missing."""
    return ~_c(column).eqNullSafe(F.lit(value))


def recode(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Replace values of one column all at once (1->1, 2->0 swaps nothing twice); others stay."""
    expr = _c(column)
    for old, new in mapping.items():
        expr = F.when(_c(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr.cast(df.schema[column].dataType))


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is missing (NULL, or NaN for floating point)."""
    return df.where(missing(df, column))
