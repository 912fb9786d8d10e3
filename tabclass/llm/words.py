"""Hashing the words of many texts at once, straight from an Arrow batch's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: the blank and the characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# All ASCII characters but letters and digits.
NOT_ALNUM = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """Words of consecutive texts: 64-bit hashes, byte positions, and where each text's words begin."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts
    data: np.ndarray
    bounds: np.ndarray  # byte positions of the texts, one more entry than texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# A fixed random number for each byte, and the same with one for A-Z and a-z.
CASED_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_CODES = CASED_CODES.copy()
BYTE_CODES[65:91] = BYTE_CODES[97:123]


def hash_spans(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, byte_codes: np.ndarray = BYTE_CODES
) -> np.ndarray:
    """Hashes of the bytes from ``begins`` to before ``ends``; spans are in order and don't overlap.

    Each byte's code is multiplied by an odd random number of its place in the span, and the products
    are summed, so which bytes stand where decides, however long a span is.
    """
    if not len(begins):
        return np.empty(0, np.uint64)
    starts = np.zeros(len(data), np.int64)
    starts[begins] = begins
    places = np.arange(len(data)) - np.maximum.accumulate(starts)
    longest = int((ends - begins).max())
    np.minimum(places, longest, out=places)  # bytes between the spans
    factors = mix(np.arange(1, longest + 2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes[data] * factors[places], out=sums[1:])
    return mix(sums[ends] - sums[begins])


def find_words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end: runs of bytes that are no ``breaks``, within one text."""
    inside = ~breaks[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begin[edges] = inside[edges]
    end[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    return np.flatnonzero(begin), np.flatnonzero(end) + 1


def hash_words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE) -> Words:
    """Hash the words of texts; case of A-Z doesn't count."""
    begins, ends = find_words(data, bounds, breaks)
    return Words(hash_spans(data, begins, ends), begins, ends, np.searchsorted(begins, bounds), data, bounds)


def text_batches(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, bounds) of consecutive texts, about ``most_bytes`` at a time; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(words.first)
    starts = np.cumsum(np.concatenate(([0], np.maximum(counts - size + 1, counts > 0))))
    row = np.repeat(np.arange(len(counts)), np.diff(starts))
    place = np.arange(starts[-1]) - starts[row] + words.first[row]
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    out = np.zeros(len(place), np.uint64)
    for step in range(size):
        there = place + step < words.first[row + 1]
        out = mix(out + np.uint64(step + 1)) + np.where(there, padded[place + step], np.uint64(0))
    return mix(out), starts


class TokenIds:
    """Token ids of words by the words' hashes, in flat arrays: a small part of what a dict would take."""

    def __init__(self) -> None:
        self.codes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.zeros(1, np.uint32)

    def __len__(self) -> int:
        return len(self.codes)

    def lacks(self, codes: np.ndarray) -> np.ndarray:
        """Which of the hashes are not known."""
        if not len(self):
            return np.ones(len(codes), bool)
        return self.codes[np.minimum(self.codes.searchsorted(codes), len(self) - 1)] != codes

    def add(self, codes: np.ndarray, found: list[bytes]) -> None:
        """Enter new ascending hashes with the little-endian 32-bit ids of each."""
        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        begins = np.cumsum(sizes, dtype=np.int64) - sizes + len(self.ids)
        place = self.codes.searchsorted(codes)
        self.codes = np.insert(self.codes, place, codes)
        self.begins, self.sizes = np.insert(self.begins, place, begins), np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), "<u4")))

    def line_up(self, codes: np.ndarray, each: np.ndarray, room: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(ids, stops) of the words ``codes[each]``, one after the other, with ``room`` for more ids after each."""
        place = self.codes.searchsorted(codes)
        own = self.sizes[place][each] + room
        stops = np.concatenate(([0], np.cumsum(own, dtype=np.int64)))
        places = np.repeat(self.begins[place][each] - stops[:-1], own) + np.arange(stops[-1])
        return self.ids.take(places, mode="clip"), stops
