"""Best-two-fit packing of tokenized documents into sequences of a fixed capacity."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.storage import written
from tabclass.llm.words import NOT_ALNUM, TokenIds, find_words, hash_spans, text_batches


# Words whose characters all become lower-case letters one by one: Latin without the dotted capital I.
PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")


class WordEncoder:
    """Ids of texts under a vocabulary that never joins words across white space.

    Texts are hashed into words all at once, and the tokenizer runs once for each different word.
    Plain words go straight to its merges in lower case, all others take its whole way.  A final full
    stop or comma is a word of its own.  Up to ``most_words`` are kept.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: spell(chr(code))[0][0] for code in range(0xC0, 0x180)}
        self.marks = np.zeros(256, np.uint32)
        for mark in b".,":
            self.marks[mark] = self.tokenizer.model.tokenize(chr(mark))[0].id
        self.known = TokenIds()
        self.most_words = most_words

    def ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Encode words, given with their hashes in ascending order."""
        letters, plain = self.letters, PLAIN.fullmatch
        found, rest = [b""] * len(words), []
        for place, word in enumerate(words):
            if word.isascii() and word.isalpha():
                found[place] = self.ids(word.lower())
            elif plain(word):
                found[place] = self.ids(word.lower().translate(letters))
            else:
                rest.append(place)
        others = self.tokenizer.encode_batch_fast([words[place] for place in rest], add_special_tokens=False)
        for place, other in zip(rest, others):
            found[place] = array("I", other.ids).tobytes()
        self.known.add(codes, found)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Little-endian unsigned 32-bit ids of each text."""
        out = [pa.array([], pa.large_binary())]
        for data, bounds in text_batches(texts, 1 << 19):
            begins, ends = find_words(data, bounds)
            # A mark after a plain letter or a digit stands alone.  In UTF-8, Latin-1's letters are 0xC3
            # and a second byte; two of those are signs.
            size, before = ends - begins, data[np.maximum(ends - 2, 0)]
            latin = (size > 2) & (data[np.maximum(ends - 3, 0)] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
            marked = (size > 1) & (self.marks[data[ends - 1]] > 0) & (~NOT_ALNUM[before] & (before < 0x80) | latin)
            ends -= marked
            codes, place, each = np.unique(hash_spans(data, begins, ends), return_index=True, return_inverse=True)
            if len(self.known) > self.most_words:
                self.known = TokenIds()
            new, raw = self.known.lacks(codes), data.tobytes()
            spans = zip(begins[place[new]].tolist(), ends[place[new]].tolist())
            self.learn(codes[new], [raw[a:b].decode() for a, b in spans])
            ids, stops = self.known.line_up(codes, each, marked)
            ids[stops[1:][marked] - 1] = self.marks[data[ends[marked]]]
            offsets = stops[np.searchsorted(begins, bounds)] * 4
            out.append(pa.Array.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            ))
        return pa.concat_arrays(out).cast(pa.binary())


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return WordEncoder(path)


def word_ids(text: Column, tokenizer_path: str, rows_at_once: int = 1000) -> Column:
    """Token ids of a whole text as little-endian unsigned 32-bit numbers; null counts as empty."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                yield encoder.encode(batch.slice(start, rows_at_once))

    return encode(text)


def best_two_fit(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Fill sequences from ``counts`` (items of each length): (how many alike, [(length, times)]).

    Each sequence takes the longest item that fits, again and again.  If room is left, its shortest
    item gives way to the two unpacked items that fill the widened gap best, if they fill it better.
    A filling is repeated for as long as the items allow, which is what packing one sequence after
    the other would do, so the work depends on the number of lengths and not of items.
    """
    left = Counter({length: n for length, n in counts.items() if n > 0})
    there = sum(1 << length for length in left)  # bit n: an item of length n is left

    def longest(most: int, lengths: int) -> int:
        return (lengths & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    while there:
        filling: Counter[int] = Counter()
        gap, free = capacity, there
        while (length := longest(gap, free)) > 0:
            times = min(gap // length, left[length] - filling[length])
            filling[length] += times
            gap -= times * length
            free &= ~(1 << length)
        if gap and filling:
            shortest = min(filling)
            free = sum(1 << n for n in filling if left[n] == filling[n])
            free, wide, pair = there & ~free, gap + shortest, (shortest,)
            first = longest(wide, free)
            while first > 0 and 2 * first > sum(pair) and sum(pair) < wide:
                others = free if left[first] - filling[first] > 1 else free & ~(1 << first)
                second = longest(min(first, wide - first), others)
                if second > 0 and first + second > sum(pair):
                    pair = (first, second)
                first = longest(first - 1, free)
            if len(pair) == 2:
                filling[shortest] -= 1
                filling.update(pair)
                filling = +filling
        alike = min(left[length] // times for length, times in filling.items())
        for length, times in filling.items():
            left[length] -= alike * times
            if not left[length]:
                there &= ~(1 << length)
        yield alike, sorted(filling.items(), reverse=True)


def pack(items: DataFrame, capacity: int, order: list[str], rows_at_once: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: items of a ``length`` from 1 to ``capacity`` fill sequences.

    Items of one length are alike to the packing, so the driver sees only how many there are of each
    length (``capacity`` numbers at most), and items take the planned places by their rank.  A length
    that many items share is ranked in parts of about ``rows_at_once``.  ``order`` names columns that
    fix the ranks; items alike in them share their places in any order.  ``items`` is read twice.
    """
    counts = {row["length"]: row["count"] for row in items.groupBy("length").count().collect()}
    keys, places, sequences = [], [], 0
    ranks: Counter[int] = Counter()
    for alike, filling in best_two_fit(counts, capacity):
        offset = 0
        for length, times in filling:
            keys.append((length << 48) + ranks[length])
            places.append((ranks[length], times, sequences, offset))
            ranks[length] += alike * times
            offset += length * times
        sequences += alike
    by_key = np.argsort(np.array(keys, np.int64))
    keys_sorted = np.array(keys, np.int64)[by_key]
    plan = np.array(places, np.int64).reshape(-1, 4)[by_key]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        first, times, sequence, offset = plan[np.searchsorted(keys_sorted, (length << 48) + rank, "right") - 1].T
        row, column = np.divmod(rank - first, times)
        return pd.DataFrame({"sequence_id": sequence + row, "offset": offset + column * length})

    parts = math.ceil(max(counts.values(), default=1) / rows_at_once)
    dealt = items.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    below = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(below), F.lit(0)).alias("_base")
    )
    within = Window.partitionBy("length", "_part").orderBy(*order)
    return (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "_part"])
        .withColumn("_place", place(F.col("length"), F.col("_rank") + F.col("_base")))
        .select(*items.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize every document, end it with ``end_id``, and pack all into few sequences.

    Only documents longer than ``capacity`` are cut, into pieces of that length and a last one.  A
    document without text is its end id alone.  Returns a row per piece with its place and the
    CRC-32 of its ids.
    """
    end = F.lit(end_id.to_bytes(4, "little"))
    length = (F.octet_length("ids") / 4).cast("long")

    def piece(number: Column) -> Column:
        start = number * capacity
        return F.struct(
            number.cast("int").alias("piece"),
            start.cast("long").alias("start"),
            F.least(length - start, F.lit(capacity)).cast("long").alias("length"),
            F.crc32(F.substring("ids", start * 4 + 1, F.lit(capacity * 4))).alias("ids_crc32"),
        )

    pieces = (
        documents.select("doc_id", F.concat(word_ids(F.col("text"), tokenizer_path), end).alias("ids"))
        .select("doc_id", F.transform(
            F.sequence(F.lit(0), ((length - 1) / capacity).cast("int")), piece).alias("pieces"))
        # No document is without a piece.  Plain inline would add a filter that tokenizes all texts again.
        .select("doc_id", F.inline_outer("pieces"))
    )
    return pack(written(pieces, "packing"), capacity, ["doc_id", "piece", "ids_crc32"])


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
