"""Running totals, ranks and neighbours in key order, at any scale.

A window ordered over a whole group (``Window.partitionBy(model).orderBy(score)``)
sends the group to one task; a hot group holding a third of the table would then
sit in a single task.  Instead the rows are cut into buckets along the order
key, using global quantile cut points, so that no bucket holds more than about
``rows_per_bucket`` rows whatever the group sizes:

1. cut points come from ``approxQuantile`` on the first order column and are
   applied with a binary search (``Bucketizer``);
2. per (group, bucket) totals, first and last rows form a small table whose
   size is bounded by groups x buckets;
3. a window over that small table gives each bucket its offset (sum of the
   buckets before it) and the edge rows of its neighbours;
4. the row-level window runs within (group, bucket) only, and the offsets are
   added back.

The cut points only affect balance, never the result: buckets are monotone in
the order key, so running sums and neighbours are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.session import ensure_checkpoint_dir

BUCKET = "_bucket"
# Rows per bucket: one window partition stays a few hundred MB at most.
ROWS_PER_BUCKET = 4_000_000
# Cut points are looked for in ranges 2**RANGE_BITS times finer at each count.
RANGE_BITS = 12


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def add_order_buckets(
    df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``_bucket``, an integer that never decreases as ``order_col`` grows.

    Runs one count and, for more than one bucket, one quantile sketch.  The input
    should be checkpointed or cached, since it is read again afterwards.  The
    order column must not be NULL or NaN.
    """
    n = df.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    if n_buckets == 1:
        return df.withColumn(BUCKET, F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(order_col, probs, min(1e-3, 0.25 / n_buckets))
    inner = sorted({c for c in cuts if math.isfinite(c)})
    splits = [-math.inf, *inner, math.inf]
    keyed = df.withColumn("_order_key", _c(order_col).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_order_key", outputCol="_bucket_d", handleInvalid="keep"
    ).transform(keyed)
    return bucketed.withColumn(BUCKET, F.col("_bucket_d").cast("int")).drop(
        "_order_key", "_bucket_d"
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    right_renamed = right.select(*[_c(k).alias(f"_r_{k}") for k in keys], *[
        _c(c) for c in right.columns if c not in keys
    ])
    cond = None
    for k in keys:
        e = _c(k).eqNullSafe(F.col(f"`_r_{k}`"))
        cond = e if cond is None else cond & e
    joined = left.join(right_renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    descending: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Walk each group of ``by`` in ``order`` and add, per row:

    - ``cum_<c>`` for c in ``sums``: total of c over the group's rows up to and
      including this one;
    - ``prev_<c>`` / ``next_<c>`` for c in ``prev`` / ``nxt``: the value on the
      previous / next row of the group (NULL at the ends).

    ``order`` must be unique within a group.  ``df`` should be checkpointed or
    cached by the caller when it is expensive, because it is read more than once.
    """
    by = list(by)
    order = list(order)
    b = df if BUCKET in df.columns else add_order_buckets(df, order[0], rows_per_bucket)

    order_struct = F.struct(*[_c(o) for o in order])
    first_fn, last_fn = (F.max_by, F.min_by) if descending else (F.min_by, F.max_by)
    aggs: list[Column] = [F.sum(_c(c)).alias(f"_tot_{c}") for c in sums]
    if nxt:
        aggs.append(first_fn(F.struct(*[_c(c) for c in nxt]), order_struct).alias("_first"))
    if prev:
        aggs.append(last_fn(F.struct(*[_c(c) for c in prev]), order_struct).alias("_last"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    summary = b.groupBy(*[_c(k) for k in by], _c(BUCKET)).agg(*aggs)

    bucket_order = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    w_b = Window.partitionBy(*[_c(k) for k in by]).orderBy(bucket_order)
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    edge_cols: list[Column] = [
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums
    ]
    if nxt:
        edge_cols.append(F.lead("_first").over(w_b).alias("_next_first"))
    if prev:
        edge_cols.append(F.lag("_last").over(w_b).alias("_prev_last"))
    edges = summary.select(*[_c(k) for k in by], _c(BUCKET), *edge_cols)

    joined = _null_safe_join(b, edges, [*by, BUCKET])

    row_order = [_c(o).desc() if descending else _c(o).asc() for o in order]
    w = Window.partitionBy(*[_c(k) for k in by], _c(BUCKET)).orderBy(*row_order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out: list[Column] = [
        (F.col(f"_off_{c}") + F.sum(_c(c)).over(upto)).alias(f"cum_{c}") for c in sums
    ]
    # The marker column tells "no neighbour inside this bucket" from a NULL value.
    for c in nxt:
        out.append(
            F.when(F.lead(F.lit(1)).over(w).isNull(), F.col(f"_next_first.`{c}`"))
            .otherwise(F.lead(_c(c)).over(w))
            .alias(f"next_{c}")
        )
    for c in prev:
        out.append(
            F.when(F.lag(F.lit(1)).over(w).isNull(), F.col(f"_prev_last.`{c}`"))
            .otherwise(F.lag(_c(c)).over(w))
            .alias(f"prev_{c}")
        )
    keep = [c for c in b.columns]
    return joined.select(*[_c(c) for c in keep], *out)


def global_rank(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``rank``: 1, 2, ... in ascending ``order`` within each ``by`` group.

    ``order`` must be unique within a group.  The ranking never gathers a group
    into one task (see the module notes).
    """
    ones = df.withColumn("_one", F.lit(1))
    ranked = ordered_scan(
        ones, by, order, sums=["_one"], descending=False, rows_per_bucket=rows_per_bucket
    )
    return ranked.withColumn("rank", F.col("cum__one").cast("long")).drop(
        "_one", "cum__one", BUCKET
    )


def sorted_positions(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Add the place 0, 1, ... of every row in ``order``, a LONG, for columns of any type.

    Spark sorts by ranges of the order, spread over tasks; a row's place is its place within its task's
    range plus the rows of the ranges before.  The sorted rows are written to the checkpoint folder, so
    that both are taken from the same ranges.  ``order`` must tell all rows apart.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    within = F.lit((1 << 33) - 1)  # Spark's ids hold the task above the lower 33 bits
    ranges = numbered.groupBy(F.shiftright("_place", 33).alias("_range")).agg(F.count("*").alias("_rows"))
    # one row per sorting task
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    placed = numbered.withColumn("_range", F.shiftright("_place", 33)).join(F.broadcast(offsets), "_range")
    return placed.select(*[_c(c) for c in df.columns], (F.col("_before") + F.col("_place").bitwiseAND(within)).alias(col))


def keys_at(df: DataFrame, number: Column, key: str, places: Iterable[int]) -> dict[int, tuple]:
    """The (number, key) at each of ``places`` (from 0) when ordered by both.

    ``number`` is a whole number and ``key`` tells rows apart; rows where one is null are left out, and so
    are places past the last row.  The table is never sorted: rows are counted in up to 4096 ranges of the
    number, then in ever finer ranges where a place lies, until these hold few rows.  Only their keys are
    fetched.
    """
    keys = df.select(number.cast("long").alias("number"), _c(key).alias("key")).na.drop().persist()
    try:
        rows, low, high = keys.agg(F.count("*"), F.min("number"), F.max("number")).first()
        # of each place: the range that it lies in, its place there, and the range's rows
        found = {place: (None, place, rows) for place in places if 0 <= place < rows}
        if not found:
            return {}
        # numbers in one range differ in their lowest ``shift`` bits only
        inside, shift = keys, (low ^ high).bit_length() if (low < 0) == (high < 0) else 64
        while True:
            finer = min(shift, RANGE_BITS)
            shift -= finer
            part = F.shiftright("number", shift)
            counts = sorted((r["part"], r["count"]) for r in inside.groupBy(part.alias("part")).count().collect())
            for place, (outer, rest, _) in found.items():
                for inner, size in counts:
                    if outer is None or inner >> finer == outer:
                        if rest < size:
                            found[place] = (inner, rest, size)
                            break
                        rest -= size
            inside = keys.where(part.isin([inner for inner, _, _ in found.values()]))
            if shift == 0 or all(size <= 1 << RANGE_BITS for _, _, size in found.values()):
                break
        members: dict[int, list[tuple]] = {}
        for row in inside.collect():
            members.setdefault(row["number"] >> shift, []).append(tuple(row))
        return {place: sorted(members[inner])[rest] for place, (inner, rest, _) in found.items()}
    finally:
        keys.unpersist()
