"""Feature encoding: label codes, level indicators, sparse one-hot, scaling, assembly.

Indicators and scaling have a ``fit`` step that runs one aggregate job and keeps
only what the output's columns need on the driver -- level names and moments --
and a ``transform`` that is a single projection.  Codes and sparse positions come
from a table of ranked values that is joined back, so a vocabulary may be as large
as the data.  Values are sorted in the column's own type: numbers numerically, text
by code point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.operators.ordered import sorted_positions

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _NUMERIC)


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, n_rows) for every level of every column, NULL included.

    One pass: the columns are stacked into (name, value-as-text) pairs and
    counted with map-side combining.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("level"))
            for c in columns
        ]
    )
    stacked = df.select(F.explode(pairs).alias("_p")).select("_p.*")
    return stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n_rows"))


def _parse(level: str, dtype: T.DataType):
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return float(level)
    if isinstance(dtype, _NUMERIC):
        return int(level)
    return level


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-NULL levels of each column, in one job.

    Each becomes a column of the output; :func:`one_hot_positions` suits columns of too many levels for that.
    """
    counts = level_counts(df, columns).where(F.col("level").isNotNull())
    levels: dict[str, list] = {c: [] for c in columns}
    for r in counts.select("column_name", "level").collect():
        levels[r.column_name].append(_parse(r.level, df.schema[r.column_name].dataType))
    return {c: sorted(v) for c, v in levels.items()}


def level_name(column: str, level) -> str:
    """Indicator column name: ``column_level`` (floats keep their decimal point, e.g. age_22.0)."""
    return f"{column}_{level!r}" if isinstance(level, float) else f"{column}_{level}"


@dataclass
class Dummies:
    """0/1 indicator per (column, level); a NULL or unseen value gives all zeros."""

    levels: dict[str, list]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Dummies":
        return cls(fit_levels(df, columns))

    def labels(self) -> list[str]:
        """``column_level`` of every indicator, as spelled in the data."""
        return [level_name(c, v) for c, vs in self.levels.items() for v in vs]

    def names(self, taken: Sequence[str] = ()) -> list[str]:
        """Column names: the labels, numbered from 2 where one differs from an earlier name only in case."""
        used, names = {n.lower() for n in taken}, []
        for label in self.labels():
            name, number = label, 2
            while name.lower() in used:
                name, number = f"{label}_{number}", number + 1
            used.add(name.lower())
            names.append(name)
        return names

    def indicators(self, names: Sequence[str] | None = None) -> list[Column]:
        pairs = [(c, v) for c, vs in self.levels.items() for v in vs]
        return [
            F.coalesce((_c(c) == F.lit(v)).cast("int"), F.lit(0)).alias(name)
            for (c, v), name in zip(pairs, names or self.names())
        ]

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*[_c(k) for k in keep], *self.indicators(self.names(keep)))

    def scaler(self, df: DataFrame, numeric: Sequence[str], names: Sequence[str]) -> "Standardizer":
        """Scaling of numeric columns and of the indicators, called ``names``, by the rows of ``df``.

        An indicator's moments follow from its level's share of the rows, so none is made for them.
        """
        scaler, n = Standardizer.fit(df, numeric), df.count()
        counts = level_counts(df, list(self.levels)).where(F.col("level").isNotNull()).collect()
        counted = {(r.column_name, _parse(r.level, df.schema[r.column_name].dataType)): r.n_rows for r in counts}
        for (column, level), name in zip([(c, v) for c, vs in self.levels.items() for v in vs], names):
            rows = counted.get((column, level), 0)
            scaler.means[name] = rows / n if n else 0.0
            scaler.scales[name] = math.sqrt(rows * (n - rows)) / n if 0 < rows < n else 1.0
        return scaler


def dummies_auto(df: DataFrame) -> DataFrame:
    """Every text column becomes indicators; other columns come first, unchanged."""
    text = [c for c in df.columns if is_text(df, c)]
    other = [c for c in df.columns if c not in text]
    return Dummies.fit(df, text).transform(df, keep=other)


def label_encode(df: DataFrame, normalised: Column, code_col: str) -> DataFrame:
    """Codes 0..K-1 for the sorted distinct values of ``normalised`` (NULL stays NULL)."""
    keyed = df.withColumn("_value", normalised)
    values = keyed.select("_value").na.drop().distinct()
    codes = sorted_positions(values, [F.col("_value")], "_code")
    return keyed.join(codes, "_value", "left").select(*[_c(c) for c in df.columns], F.col("_code").cast("int").alias(code_col))


def one_hot_positions(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Sparse one-hot: ``active`` holds, per column, offset + rank of the row's level.

    Each column's distinct values (NULL last, as a level) are ranked in the
    column's own type; offsets are the level counts of the earlier columns and
    ``width`` is the total.  One sort of all columns' levels, column by column, gives
    offset and rank in one number.  Levels join back by value (null-safe); Spark
    broadcasts a vocabulary only when its measured size allows.
    """
    slots = [f"_v{i}" for i in range(len(columns))]
    # one struct per column, which holds that column's value in its own slot
    levels = F.array(*[
        F.struct(
            F.lit(i).alias("_column"),
            *[(_c(c) if i == j else F.lit(None).cast(df.schema[c].dataType)).alias(slot)
              for j, (c, slot) in enumerate(zip(columns, slots))],
        )
        for i in range(len(columns))
    ])
    distinct = df.select(F.inline(levels)).distinct()
    ranked = sorted_positions(distinct, [F.col("_column"), *[F.col(slot).asc_nulls_last() for slot in slots]], "_rank")
    width = ranked.count()
    out = df.select(_c(key), *[_c(c) for c in columns])
    for i, (c, slot) in enumerate(zip(columns, slots)):
        vocabulary = ranked.where(F.col("_column") == i).select(slot, F.col("_rank").cast("int").alias(f"_r{i}"))
        out = out.join(vocabulary, _c(c).eqNullSafe(F.col(slot))).drop(slot)
    active = F.array(*[F.col(f"_r{i}") for i in range(len(columns))])
    return out.select(_c(key), active.alias("active"), F.lit(width).cast("int").alias("width"))


@dataclass
class Standardizer:
    """(x - mean) / population deviation, fitted on the rows given; deviation 0 becomes 1."""

    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        aggs = []
        for i, c in enumerate(columns):
            x = _c(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        means, scales = {}, {}
        for i, c in enumerate(columns):
            m, s = row[f"m{i}"], row[f"s{i}"]
            means[c] = 0.0 if m is None else float(m)
            scales[c] = 1.0 if (s is None or s == 0.0 or math.isnan(s)) else float(s)
        return cls(means, scales)

    def column(self, name: str, alias: str | None = None) -> Column:
        expr = (_c(name).cast("double") - F.lit(self.means[name])) / F.lit(self.scales[name])
        return expr.alias(alias or name)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), suffix: str = "") -> DataFrame:
        return df.select(
            *[_c(k) for k in keep], *[self.column(c, c + suffix) for c in self.means]
        )


def assemble(columns: Sequence[str]) -> Column:
    """Ordered numeric columns as one ARRAY<DOUBLE>."""
    return F.array(*[_c(c).cast("double") for c in columns])
