"""A filter for 64-bit hashes: a few others pass, but none of its own is lost."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def collect_bits(slots: DataFrame, size: int = BITS) -> np.ndarray:
    """The filter of all rows (slot, bits), 64 bits a slot: ``size`` bits however many rows there are."""
    united = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    numbers = np.zeros(size // 64, np.int64)
    numbers[united["slot"].to_numpy()] = united["bits"].to_numpy()
    return numbers.view(np.uint8)


def has_bit(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes % np.uint64(8 * len(bits))
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
