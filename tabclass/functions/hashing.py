"""Repeatable per-row uniform numbers.

``u(seed, key)`` is the first 13 hex digits (52 bits) of ``md5("seed:key")``
read as an integer and divided by 2**52, so it is uniform on [0, 1).  It depends
only on the seed and the row's key, never on row order, partitioning or the
other rows, which makes splits and folds repeatable and stable when rows are
added.  The same value is easy to compute in any SQL engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = 4503599627370496.0


def unit_hash(seed: int | str, key: Column | str) -> Column:
    """Uniform [0, 1) number from ``md5(f"{seed}:{key}")``; key as decimal text."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(_TWO_POW_52)
