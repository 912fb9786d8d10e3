"""Typed reading of CSV files that keeps every row it can't parse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.operators.quality import REASON

# Fields that mean "missing"; '?' is a value.
NA_TOKENS = ("", "NA", "NaN")
TEXT, ROW = "quarantine_text", "quarantine_row"
MALFORMED = "_malformed_row"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType,
    na_tokens: tuple[str, ...] = NA_TOKENS,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with a header line into the columns and types of ``schema``.

    Columns are found by their names in the header, whatever their order.  Fields that are exactly one
    of ``na_tokens``, quoted or not, become NULL before typing, so ``NA`` in a column of numbers is no
    error.  Text stays as it is, with its outer blanks, quotes and line breaks.

    A row is whole or marked: where a field doesn't fit its column's type, ``quarantine_reason`` names
    the first such column, ``quarantine_text`` holds its text and ``quarantine_row`` the row's fields as
    they were.  A row with more or fewer fields than the header has the reason ``fields`` and its raw
    line as text.  In good rows all three are NULL.

    Fields may hold line breaks, for which Spark reads each file in one task: deliver large tables as
    many files, or turn ``line_breaks`` off to have files split.
    """
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", line_breaks)
        .option("columnNameOfCorruptRecord", MALFORMED)
    )
    header = reader.csv(path).columns
    missing = [name for name in struct.names if name not in header]
    if missing:
        raise ValueError(f"no column {missing} in the header of {path}")
    raw = reader.schema(", ".join(f"`{name}` STRING" for name in [*header, MALFORMED])).csv(path)

    def text(name: str) -> Column:
        field = F.col(f"`{name}`")
        return F.when(~field.isin(*na_tokens), field)

    def typed(field: T.StructField) -> Column:
        return text(field.name).try_cast(field.dataType)

    checks = [("fields", F.col(MALFORMED).isNull(), F.col(MALFORMED))] + [
        (field.name, text(field.name).isNull() | typed(field).isNotNull(), F.col(f"`{field.name}`"))
        for field in struct if not isinstance(field.dataType, T.StringType)
    ]

    def first_bad(column: int) -> Column:
        found = F.lit(None).cast("string")
        return reduce(lambda rest, check: F.when(check[1], rest).otherwise(
            F.lit(check[0]) if column == 0 else check[2]), reversed(checks), found)

    whole = F.struct(*[F.col(f"`{name}`") for name in header])
    good = reduce(lambda all_, check: all_ & check[1], checks, F.lit(True))
    return raw.select(
        *[typed(field).alias(field.name) for field in struct],
        first_bad(0).alias(REASON), first_bad(2).alias(TEXT), F.when(~good, whole).alias(ROW),
    )
