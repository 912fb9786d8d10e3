"""Collocations: phrases whose words stand together more often than their frequencies suggest.

A phrase can only be frequent if all shorter phrases in it are.  So phrases are counted by length: first
words, then the pairs of frequent words, then the triples of frequent pairs, and so on.  Each task adds
up its own occurrences and passes on hashes and counts; the words of a phrase are only looked up in the
texts once it is known to be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.llm.hash_bits import collect_bits, has_bit
from tabclass.llm.storage import written
from tabclass.llm.words import find_words, hash_spans, mix, text_batches

# Bytes between words, and those that also end a piece: . , ; : ! ? and the characters 10 to 13.
MARKS = np.zeros(256, bool)
MARKS[[*b".,;:!?", 10, 11, 12, 13]] = True
BREAKS = MARKS.copy()
BREAKS[[9, 32]] = True


# Turns separators into blanks and A-Z into a-z.
PLAIN = bytes(32 if BREAKS[byte] else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))

# Counts are added up in 1024 groups of hashes, by their first 10 bits.
GROUP_SHIFT = np.uint64(54)

# Share of the texts in which frequent phrases are looked up first.
FIRST_SHARE = 0.05


class Chunk(NamedTuple):
    """The words of a few texts."""

    codes: np.ndarray  # hashes, which differ between languages
    left: np.ndarray  # words left in the piece, this one included
    begins: np.ndarray
    data: bytes
    text: np.ndarray  # which text a word is of
    langs: pa.Array  # the language of each text

    def phrase(self, place: int, size: int) -> str:
        end = self.begins[place + size] if place + size < len(self.begins) else len(self.data)
        words = self.data[self.begins[place] : end].translate(PLAIN).split(b" ")
        return b" ".join(word for word in words if word).decode("utf-8", "replace")


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        salt, row = batch["lang_code"].to_numpy().view(np.uint64), 0
        for data, bounds in text_batches(batch["text"]):
            own = slice(row, row + len(bounds) - 1)
            row = own.stop
            begins, ends = find_words(data, bounds, BREAKS)
            text = np.searchsorted(bounds, begins, "right") - 1
            # Words are in one piece if they are of one text and no mark stands between them.
            piece = np.cumsum(MARKS[data])[begins] + text
            last = np.flatnonzero(np.diff(piece, append=-1))
            left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(begins)) + 1
            yield Chunk(
                mix(hash_spans(data, begins, ends) + salt[own][text]), left, begins, data.tobytes(), text,
                batch["lang"].slice(own.start, len(bounds) - 1),
            )


def phrases(chunk: Chunk, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and first words of the phrases of 1, 2, ... words, up to one more than there are filters.

    A phrase is left out if a shorter one in it doesn't pass the filter of its length.
    """
    codes = chunk.codes.copy()
    at = np.arange(len(codes))
    yield codes, at
    for size, bits in enumerate(filters, 1):
        stays = np.zeros(len(codes) + 1, bool)
        stays[at[has_bit(bits, codes[at])]] = True
        at = np.flatnonzero(stays[:-1] & stays[1:] & (chunk.left > size))
        codes[at] = mix(codes[at] * np.uint64(0x9E3779B97F4A7C15) + chunk.codes[at + size])
        yield codes[at], at


def pack(codes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, high bytes first: those are mostly 0, which compresses well."""
    return np.diff(codes, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel()
    return np.cumsum(steps.astype(np.uint64), dtype=np.uint64)


def count_phrases(texts: DataFrame, filters: list[np.ndarray], support: int, shard_words: int) -> DataFrame:
    """(code, times) of all phrases with one word more than there are filters that occur ``support`` times.

    A task adds up the phrases of about ``shard_words`` words at a time.
    """

    def shard(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, times = np.unique(np.concatenate(held), return_counts=True)
        group = (codes >> GROUP_SHIFT).astype(np.int32)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(codes)])]
        return pa.RecordBatch.from_pydict({
            "group": group[starts],
            "codes": pa.array([pack(codes[part]) for part in parts], pa.binary()),
            "times": pa.array([times[part].astype(np.int32).tobytes() for part in parts], pa.binary()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        words = 0
        for chunk in read_chunks(batches):
            *_, (codes, _) = phrases(chunk, filters)
            held.append(codes)
            words += len(codes)
            if words >= shard_words:
                yield shard(held)
                held, words = [], 0
        if words:
            yield shard(held)

    def add(group: pa.Table) -> pa.Table:
        codes = np.concatenate([unpack(data) for data in group["codes"].to_pylist()])
        times = np.concatenate([np.frombuffer(data, np.int32) for data in group["times"].to_pylist()])
        order = np.argsort(codes)
        codes = codes[order]
        starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        sums = np.add.reduceat(times[order], starts, dtype=np.int64)
        frequent = sums >= support
        return pa.table({"code": codes[starts][frequent].view(np.int64), "times": sums[frequent]})

    shards = texts.mapInArrow(count, "group int, codes binary, times binary")
    return shards.groupBy("group").applyInArrow(add, "code long, times long")


def code_bits(codes: DataFrame) -> np.ndarray:
    """The filter of all ``code`` values, with 16 to 32 bits for each but at most 32 MB."""
    size = min(1 << max((16 * codes.count()).bit_length(), 10), 1 << 28)
    bit = F.col("code").bitwiseAND(F.lit(size - 1))
    return collect_bits(codes.select(
        F.shiftright(bit, 6).cast("int").alias("slot"), F.expr("shiftleft(1L, cast(code & 63 as int))").alias("bits")
    ), size)


def spell(texts: DataFrame, filters: list[np.ndarray], wanted: np.ndarray | None = None) -> DataFrame:
    """(code, lang, phrase, words): the phrases that pass the filters of their length, and ``wanted`` if given.

    A task spells a phrase once.  Rows without a phrase hold the number of words in a language.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        totals: Counter[str] = Counter()
        for chunk in read_chunks(batches):
            langs = chunk.langs.to_pylist()
            for text, words in enumerate(np.bincount(chunk.text, minlength=len(langs)).tolist()):
                totals[langs[text]] += words
            rows = []
            for size, (codes, places) in enumerate(phrases(chunk, filters[:-1]), 1):
                passed = has_bit(filters[size - 1], codes)
                if wanted is not None:
                    passed &= has_bit(wanted, codes)
                codes, first = np.unique(codes[passed], return_index=True)
                for code, place in zip(codes.view(np.int64).tolist(), places[passed][first].tolist()):
                    if code not in seen:
                        seen.add(code)
                        rows.append((code, langs[chunk.text[place]], chunk.phrase(place, size)))
            if rows:
                codes, names, spelled = zip(*rows)
                yield pa.RecordBatch.from_pydict({
                    "code": pa.array(codes, pa.int64()), "lang": pa.array(names, pa.string()),
                    "phrase": pa.array(spelled, pa.string()), "words": pa.nulls(len(rows), pa.int64()),
                })
        yield pa.RecordBatch.from_pydict({
            "code": pa.nulls(len(totals), pa.int64()), "lang": pa.array(totals.keys(), pa.string()),
            "phrase": pa.nulls(len(totals), pa.string()), "words": pa.array(totals.values(), pa.int64()),
        })

    return texts.mapInArrow(look_up, "code long, lang string, phrase string, words long")


def frequent_phrases(
    documents: DataFrame, support: int = 100, longest: int = 5, shard_words: int = 3_000_000
) -> DataFrame:
    """(lang, phrase, size, times): exact counts of all phrases of 1 to ``longest`` words, by language.

    Words are runs of characters other than blanks and tabs, in lower case for A-Z; phrases don't cross
    the marks . , ; : ! ? or line breaks, and are joined by single blanks.  Only phrases that occur
    ``support`` times are returned, and for each language a row of size 0 with the number of its words.
    Null languages count as ``und``; null and empty texts have no words.

    Most frequent phrases are found again in a small random share of the texts, so that few tasks spell
    the same one.  All texts are then searched for the others.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_code"), F.col("text").alias("text"))
    filters: list[np.ndarray] = []
    counts = []
    for size in range(1, longest + 1):
        found = written(count_phrases(texts, filters, support, shard_words), "phrase_counts")
        counts.append(found.select("code", F.lit(size).alias("size"), "times"))
        filters.append(code_bits(found))
        if not filters[-1].any():
            break
    counted = reduce(DataFrame.union, counts)
    first = written(spell(texts.sample(FIRST_SHARE, seed=0), filters).where("phrase IS NOT NULL"), "phrases")
    others = code_bits(counted.join(first, "code", "left_anti").select("code"))
    rest = written(spell(texts, filters, others), "phrases")
    spelled = first.union(rest.where("phrase IS NOT NULL")).groupBy("code").agg(
        F.max("lang").alias("lang"), F.max("phrase").alias("phrase")
    )
    totals = rest.where("phrase IS NULL").groupBy("lang").agg(F.sum("words").alias("times"))
    return counted.join(spelled, "code").select("lang", "phrase", "size", "times").union(
        totals.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("size"), "times")
    )


def part_of(words: str, first: Column | int, size: Column | int) -> Column:
    """``size`` words from place ``first`` on, from 1, as one phrase."""
    return F.array_join(F.slice(words, first, size), " ")


def collocations(
    documents: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, inside_percent: int = 100
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much they exceed chance.

    A phrase that occurs a times is cut in two parts that occur l and r times among n words; its score
    is floor(1000 a n / (l r)) for the cut where that is lowest, the first of such cuts.  A phrase is
    left out if ``inside_percent`` of its occurrences lie in one longer frequent phrase.  Equal scores
    go by a, then by the phrase's bytes.  See ``frequent_phrases`` for words, nulls and empty texts.
    """
    frequent = written(frequent_phrases(documents, support, longest), "phrases")
    counts = frequent.where("size > 0").select("lang", "phrase", "times")
    longer = frequent.where("size > 1").select("lang", "phrase", "size", "times", F.split("phrase", " ").alias("words"))

    # A longer phrase that holds nearly all occurrences has one of one word more that does, too.
    whole = (
        longer.where("size > 2")
        .select("lang", "times", F.explode(F.array(
            part_of("words", 1, F.col("size") - 1), part_of("words", 2, F.col("size") - 1))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("times").alias("within"))
    )
    kept = longer.join(whole, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < inside_percent * F.col("times"))
    )
    cuts = kept.select(
        "lang", "phrase", F.col("times").alias("a"),
        F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
            k.alias("k"), part_of("words", 1, k).alias("head"), part_of("words", k + 1, F.col("size")).alias("tail"),
        ))).alias("cut"),
    ).select("lang", "phrase", "a", "cut.*")
    totals = frequent.where("size = 0").select("lang", F.col("times").alias("n"))
    score = F.expr(
        "(cast(a as decimal(18, 0)) * cast(n as decimal(15, 0)) * 1000BD) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    # First the best of each of many parts, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    ).where(F.col("rank") <= top)
    return (
        best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
