"""Small query or test texts, taken to the driver in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def item_blocks(items: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """Blocks of rows of ``items`` (item_id, text) with about ``most_bytes`` of text each.

    A block is fetched when the one before is done with, so that any number of items can be worked
    through.  Items without text are left out; if there are no others, there is one block without rows.
    """
    items = items.select("item_id", "text").where(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / most_bytes))
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
