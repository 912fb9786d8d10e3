"""Exact similarity join of texts on their word n-grams, by token-combination prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.components import connected_components
from tabclass.llm.hash_bits import BITS, collect_bits, has_bit
from tabclass.llm.storage import written
from tabclass.llm.words import hash_words, mix, shingles, text_batches

# Cells that count n-grams by hash, the parts in which they are summed, and how many texts they can count.
CELLS, PARTS, MOST_TEXTS = 1 << 24, 64, (1 << 16) - 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; none for a text without words."""
    for data, bounds in text_batches(texts):
        found, starts = shingles(hash_words(data, bounds), size)
        for start, stop in zip(starts[:-1], starts[1:]):
            yield np.unique(found[start:stop])


class Frequencies(NamedTuple):
    """How many texts have an n-gram in each cell, on a scale of eight steps a doubling."""

    classes: np.ndarray
    often: int  # from this class on, clearly more texts than usual

    def of(self, found: np.ndarray) -> np.ndarray:
        return self.classes[found % np.uint64(CELLS)]


def classed(counts: np.ndarray) -> np.ndarray:
    return np.floor(8 * np.log2(counts + 1)).astype(np.uint8)


def count_cells(texts: DataFrame, size: int) -> Frequencies:
    """Frequencies of n-grams by their hashes, counted over all texts.

    However many there are, the result has the same size.  With more texts more n-grams share a cell, and
    the line between rare and frequent rises, which costs time and never links.
    """

    def packed(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Which cells are filled, one bit each, and the counts of those."""
        pack = zstandard.ZstdCompressor(level=1).compress
        for part, piece in enumerate(cells.reshape(PARTS, -1)):
            filled = piece > 0
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()),
                "filled": [pack(np.packbits(filled).tobytes())], "counts": [pack(piece[filled].tobytes())],
            })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, counted = np.zeros(CELLS, np.uint16), 0
        for batch in batches:
            for found in shingle_sets(batch["text"], size):
                if counted == MOST_TEXTS:
                    yield from packed(cells)
                    cells[:], counted = 0, 0
                cells[found % np.uint64(CELLS)] += 1  # once for each text
                counted += 1
        yield from packed(cells)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, filled, counts in zip(*(batch[name].to_pylist() for name in ("part", "filled", "counts"))):
                cells = sums.setdefault(part, np.zeros(CELLS // PARTS, np.int64))
                cells[np.unpackbits(np.frombuffer(unpack(filled), np.uint8)).view(bool)] += np.frombuffer(
                    unpack(counts), np.uint16
                )
        for part, cells in sums.items():
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "total": [int(cells.sum())], "cells": [classed(cells).tobytes()],
            })

    schema = "part int, total long, cells binary"
    counts = texts.mapInArrow(count, "part int, filled binary, counts binary")
    rows = sorted(counts.repartition(PARTS, "part").mapInArrow(add, schema).collect())
    classes = np.frombuffer(b"".join(row["cells"] for row in rows), np.uint8) if rows else np.zeros(CELLS, np.uint8)
    usual = sum(row["total"] for row in rows) / CELLS
    return Frequencies(classes, int(classed(np.array(usual + 6 * usual**0.5 + 16))))


def prefix(found: np.ndarray, frequencies: Frequencies, percent: int) -> tuple[np.ndarray, int, int]:
    """Signatures of a set, of which it shares one at least with every set similar enough.

    Tokens have one order for all sets: the rarest first, equally frequent ones by hash.  So texts that
    share only a common passage meet in none, unless they hold little else.  A similar set lacks x
    tokens and adds y where x + t y <= (1 - t) n.  Rare tokens are signatures alone, and a missing one
    costs one signature.  Frequent tokens count in pairs of neighbours, of which a missing token breaks
    two and an added one breaks one.  So the prefix is long enough once the rare ones and half the
    pairs are more than (1 - t) n.  Returns the signatures and how many are single and paired.
    """
    classes = frequencies.of(found)
    order = np.argsort(classes, kind="stable")
    found, rare = found[order], int((classes < frequencies.often).sum())
    budget = (100 - percent) * len(found)
    single = found[:rare][: budget // 100 + 1]
    pairs = 0
    if 100 * len(single) <= budget:
        pairs = (2 * (budget - 100 * len(single))) // 100 + 1
    common = found[rare:][: pairs + 1] if pairs else found[:0]
    paired = mix(common[:-1] * np.uint64(0x9E3779B97F4A7C15) + common[1:])
    one = np.uint64(1)
    return np.concatenate((single & ~one, paired | one)), len(single), len(paired)


def parities(found: np.ndarray) -> np.ndarray:
    """1,024 bits in 16 numbers: whether an odd number of n-grams falls on each.

    Two sets differ in as many n-grams at least as their bits differ in places.
    """
    odd = np.bincount((found >> np.uint64(54)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(documents: DataFrame, frequencies: Frequencies, size: int, percent: int) -> DataFrame:
    """(doc_id, n, digest, parities, signatures, how many are single and paired) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found in shingle_sets(batch["text"], size):
                signs, single, paired = prefix(found, frequencies, percent)
                digest = blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), digest, signs.view(np.int64), single, paired, parities(found)))
            ends = np.cumsum([0] + [len(row[2]) for row in rows])
            signs = np.concatenate([row[2] for row in rows]) if rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n": pa.array([row[0] for row in rows], pa.int64()),
                "digest": pa.array([row[1] for row in rows], pa.binary()),
                "signs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signs)),
                "single": pa.array([row[3] for row in rows], pa.int32()),
                "paired": pa.array([row[4] for row in rows], pa.int32()),
                "odd": pa.array([row[5] for row in rows], pa.list_(pa.int64())),
            })

    return documents.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n long, digest binary, signs array<long>, single int, paired int, odd array<long>"
    )


def possible(percent: int) -> Column:
    """Whether sets a and b can be similar, given their sizes and how many signatures they share.

    Counts on the set whose prefix ends first, which may be either.
    """
    least = F.ceil(percent * (F.col("a.n") + F.col("b.n")) / F.lit(100 + percent))

    def spared(own: str, other: str) -> Column:
        lacks, adds = F.col(f"{own}.n") - least, F.col(f"{other}.n") - least
        gone = F.col(f"{own}.single") - F.col("same_single")
        broken = F.col(f"{own}.paired") - F.col("same_paired")
        return (lacks >= 0) & (adds >= 0) & (gone <= lacks) & (broken <= 2 * (lacks - gone) + adds)

    return spared("a", "b") | spared("b", "a")


def room(n: Column, other: Column, percent: int) -> Column:
    """Most n-grams that a set of ``n`` lacks in a similar one of ``other``."""
    return n - F.ceil(percent * (n + other) / F.lit(100 + percent))


def alike(one: str, other: str, percent: int, numbers: int = 16) -> Column:
    """Whether the parities of two sets, in so many numbers, differ in no more places than similar sets can."""
    differ = sum(F.bit_count(F.col(f"{one}.odd")[i].bitwiseXOR(F.col(f"{other}.odd")[i])) for i in range(numbers))
    sizes = F.col(f"{one}.n"), F.col(f"{other}.n")
    return differ <= room(*sizes, percent) + room(*reversed(sizes), percent)


def slot_and_bit(code: Column) -> tuple[Column, Column]:
    """Where a 64-bit hash stands in a filter of ``BITS`` bits: the number and the bit in it."""
    place = F.pmod(code, F.lit(BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return F.shiftright(place, 6).cast("int"), bit


def named_in(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose doc_id is in some pair (a, b), and few others; at most 2 ** 20 numbers are broadcast."""
    slot, bit = slot_and_bit(F.xxhash64("doc_id"))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    named = ids.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    found = rows.join(F.broadcast(named), slot == F.col("slot")).where(F.col("bits").bitwiseAND(bit) != 0)
    return found.select(*rows.columns)


def plausible(pairs: DataFrame, signed: DataFrame, condition: Column) -> DataFrame:
    """The pairs (a, b) of document ids whose rows in ``signed``, then named a and b, meet a condition."""
    pairs = written(pairs, "jaccard-pairs")
    info = named_in(signed.select("doc_id", "n", "single", "paired", "odd"), pairs)
    info = info.select("doc_id", F.struct("doc_id", "n", "single", "paired", "odd").alias("info"))
    return (
        pairs.join(info.select(F.col("doc_id").alias("a"), F.col("info").alias("of_a")), "a")
        .join(info.select(F.col("doc_id").alias("b"), F.col("info").alias("of_b")), "b")
        .select(F.col("of_a").alias("a"), F.col("of_b").alias("b"), *[c for c in pairs.columns if c not in ("a", "b")])
        .where(condition)
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    )


def verified(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids that are similar, by their whole sets.

    Only texts of ``pairs`` are read into sets, which are larger than the texts.
    """
    pairs = written(pairs, "jaccard-possible")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # sets are larger than texts
                part = batch.slice(at, 500)
                found = [x.view(np.int64) for x in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"], "found": pa.array(found, pa.list_(pa.int64()))}
                )

    whole = written(
        named_in(documents.select("doc_id", "text"), pairs).mapInArrow(read, "doc_id long, found array<long>"),
        "jaccard-sets",
    )
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(whole.select(F.col("doc_id").alias("a"), F.col("found").alias("of_a")), "a")
        .join(whole.select(F.col("doc_id").alias("b"), F.col("found").alias("of_b")), "b")
        .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def meetings(placed: DataFrame, condition: Column) -> DataFrame:
    """The pairs (a, b) of sets x and y that share a signature and meet a condition.

    ``placed`` has a row for each signature ``sign`` of a set, with the set's smallest ones in ``least``.
    Near copies share many signatures but need to meet in one only: the least of all, where both lists
    have it.  Pairs whose lists have nothing in common are given for each signature they share.
    """
    least = F.array_min(F.array_intersect("x.least", "y.least"))
    same = (F.col("x.sign") == F.col("y.sign")) & (F.col("x.doc_id") < F.col("y.doc_id"))
    return (
        placed.alias("x")
        .join(placed.alias("y"), same & condition & F.coalesce(least == F.col("x.sign"), F.lit(True)))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def similar_groups(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text).

    Texts link where their sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` / 100
    or more; a component is named by its smallest doc_id.  Case of A-Z and the kind of white space don't
    count.  A text with fewer words is one n-gram; null and empty texts have none and link with nothing.
    Rows should not share a doc_id; where they do, their links are those of one of them.

    Equal sets are one from the start.  Then each signature's sets are compared with one of them, the
    most usual, which settles large groups of near copies in few comparisons.  Only sets that share a
    signature and are still apart are compared with each other, so no link is lost.
    """
    texts = documents.select("doc_id", "text")
    frequencies = count_cells(texts.select("text"), size)
    signed = written(signatures(texts, frequencies, size, percent), "jaccard-signatures")
    filled = signed.where("n > 0")
    names = filled.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    members = written(
        signed.select("doc_id", "n", "digest").join(names, "digest", "left"), "jaccard-members"
    )
    first = members.where("doc_id = set_id").select("doc_id").distinct()

    # Most signatures stand alone.  A filter of fixed size drops them before any text's are moved.
    repeated = filled.select(F.explode("signs").alias("sign")).groupBy("sign").count().where("count > 1")
    slot, bit = slot_and_bit(F.col("sign"))
    bits = collect_bits(repeated.select(slot.alias("slot"), bit.alias("bits")))

    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["signs"].flatten().to_numpy()
            kept = has_bit(bits, values.view(np.uint64))
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(batch["signs"]))))
            ends = np.concatenate(([0], np.cumsum(kept)))[ends]
            signs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[kept]))
            few = pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "signs": signs})
            yield few.filter(pa.array(np.diff(ends) > 0))

    few = filled.select("doc_id", "signs").mapInArrow(maybe_repeated, "doc_id long, signs array<long>")
    signs = written(
        few.join(first, "doc_id", "left_semi").select("doc_id", F.explode("signs").alias("sign")), "jaccard-signs"
    )
    # Most signatures have two or three sets: it is cheaper to bring them together once than to combine them first.
    signs = signs.repartition("sign")
    several = signs.groupBy("sign").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    met = written(signs.join(several, "sign").select("sign", "doc_id"), "jaccard-met")
    paired = F.sum(F.col("sign").bitwiseAND(1)).alias("same_paired")
    single = F.sum(1 - F.col("sign").bitwiseAND(1)).alias("same_single")

    def fit(one: str, other: str) -> Column:
        """Whether the sets' sizes and the n-grams that either has alone leave room for a link.

        Of two sets, the one whose prefix ends first misses what it has alone in the whole other set;
        the other one's may stand behind that end.  Either may be first, so room on one side is enough.
        """
        of_one = room(F.col(f"{one}n"), F.col(f"{other}n"), percent)
        of_other = room(F.col(f"{other}n"), F.col(f"{one}n"), percent)
        spared = (F.col(f"{one}alone") <= of_one) | (F.col(f"{other}alone") <= of_other)
        return (of_one >= 0) & (of_other >= 0) & spared

    # Rare n-grams of a set's prefix that are in no other set's prefix.
    alone = filled.join(met.groupBy("doc_id").agg(single), "doc_id").select(
        "doc_id", "n", (F.col("single") - F.col("same_single")).alias("alone")
    )
    shared = met.join(alone, "doc_id").repartition("sign")
    usual = shared.groupBy("sign").agg(F.min(F.struct("alone", "doc_id", "n")).alias("usual"))
    shared = written(shared.join(usual, "sign"), "jaccard-shared")
    to_usual = (
        shared.where((F.col("doc_id") != F.col("usual.doc_id")) & fit("", "usual."))
        .groupBy(F.col("usual.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .agg(single, paired)
    )
    to_usual = plausible(to_usual, filled, possible(percent) & alike("a", "b", percent))
    near = connected_components(verified(to_usual, texts, size, percent))
    near = near.select(F.col("node").alias("doc_id"), "component")

    placed = shared.drop("usual").join(near, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    apart = placed.groupBy("sign").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(apart.where("low != high"), "sign").drop("low", "high")
    # Half the parities, each of two places together, leave few pairs to the whole ones.
    half = F.array(*[F.col("odd")[i].bitwiseXOR(F.col("odd")[i + 8]) for i in range(8)])
    placed = (
        placed.groupBy("doc_id", "component", "n", "alone").agg(F.array_sort(F.collect_list("sign")).alias("signs"))
        .join(filled.select("doc_id", half.alias("odd")), "doc_id")
        .select(F.explode("signs").alias("sign"), "doc_id", "component", "n", "alone", "odd",
                F.slice("signs", 1, 8).alias("least"))
    )
    placed = written(placed, "jaccard-apart")
    between = meetings(placed, (F.col("x.component") != F.col("y.component")) & fit("x.", "y.")
                       & alike("x", "y", percent, numbers=8)).distinct()
    more = verified(plausible(between, filled, alike("a", "b", percent)), texts, size, percent)
    component = near.select(F.col("doc_id").alias("a"), F.col("component").alias("of_a"))
    more = more.join(component, "a", "left").join(
        component.select(F.col("a").alias("b"), F.col("of_a").alias("of_b")), "b", "left"
    ).select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    last = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("last"))

    return (
        members.join(near.withColumnRenamed("doc_id", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id", "doc_id"))
        .join(last, "component", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("last", "component").alias("component_id"))
    )
