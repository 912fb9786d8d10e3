"""Language-model scores by deleted interpolation of word n-gram estimates.

A word's probability mixes its relative frequency after the previous word, its relative frequency
anywhere, and an equal share for every word.  The mixture depends on how often the previous word was
seen, and is learned by expectation-maximisation on documents held out from those counts.

Texts are read once into blocks of about a million tokens.  Each block asks for the counts of its
distinct words and pairs, which are summed over all blocks in ranges of their hashes and sent back, so
nothing is shuffled per token and no table of all words has to fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.storage import written
from tabclass.llm.words import hash_words, mix, text_batches

END = np.uint64(0x9D39247E33776D41)  # the token after each text's last word, and before its first
UNSEEN, COUNTED, WEIGHING = 0, 1, 2  # a document teaches nothing, counts, or mixture weights too
BUCKETS, STEPS = 64, 8  # context-frequency buckets; steps a doubling when weights are learned

BLOCK = "block long, kind int, doc_ids binary, roles binary, ends binary, words binary, tokens binary"


def packed(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, the bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def packed_sorted(hashes: np.ndarray) -> bytes:
    return packed(np.diff(hashes, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def pair_hashes(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; texts begin after an end token."""
    before = np.concatenate(([END], tokens[:-1]))
    before[ends[:-1]] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def encode_blocks(documents: DataFrame, role: Column, block_tokens: int = 1 << 20) -> DataFrame:
    """Rows of about ``block_tokens`` tokens each, written to the shared folder.

    ``role`` says what a document teaches; those that teach the weights have blocks of their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: dict[bool, list] = {False: [], True: []}

        def block(kind: bool) -> pa.RecordBatch:
            nonlocal number
            number += 1
            doc_ids, roles, sizes, tokens = (np.concatenate(x) for x in zip(*held[kind]))
            held[kind] = []
            words, places = np.unique(tokens, return_inverse=True)
            return pa.RecordBatch.from_pydict({
                "block": [number], "kind": pa.array([int(kind)], pa.int32()),
                "doc_ids": [packed(doc_ids)], "roles": [packed(roles)], "ends": [packed(np.cumsum(sizes))],
                "words": [packed_sorted(words)], "tokens": [packed(places.astype(np.int64))],
            })

        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            roles, done = batch["role"].to_numpy().astype(np.int64), 0
            for data, bounds in text_batches(batch["text"]):
                words = hash_words(data, bounds)
                sizes = np.diff(words.first) + 1
                row = np.repeat(np.arange(len(sizes)), sizes)
                tokens = np.full(len(row), END)
                tokens[np.arange(len(words.hashes)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = words.hashes
                own = slice(done, done + len(sizes))
                done += len(sizes)
                for kind in (False, True):
                    chosen = (roles[own] == WEIGHING) == kind
                    if chosen.any():
                        held[kind].append((ids[own][chosen], roles[own][chosen], sizes[chosen], tokens[chosen[row]]))
                    if sum(len(x[3]) for x in held[kind]) >= block_tokens:
                        yield block(kind)
        for kind in (False, True):
            if held[kind]:
                yield block(kind)

    rows = documents.select("doc_id", "text", role.cast("int").alias("role"))
    return written(rows.mapInArrow(encode, BLOCK), "language-model-blocks")


def block_arrays(row: dict) -> tuple[np.ndarray, ...]:
    """Ids, roles and ends of a block's documents, its distinct words, and its tokens as their places."""
    return (
        unpacked(row["doc_ids"]), unpacked(row["roles"]), unpacked(row["ends"]),
        unpacked_sorted(row["words"]), unpacked(row["tokens"]),
    )


def count_ngrams(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and hash range, the corpus counts of the words and pairs that the block has.

    ``counts`` are those of all documents that teach and ``kept`` leaves out the weighing ones; both
    follow the order of the hashes.  Rows without a block tell how many different words a range has.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, roles, ends, words, places = block_arrays(row)
                role = np.repeat(roles, np.diff(ends, prepend=0))
                pairs, pair_places = np.unique(pair_hashes(words[places], ends), return_inverse=True)
                for order, (grams, place) in enumerate(((words, places), (pairs, pair_places))):
                    own = np.bincount(place[role != UNSEEN], minlength=len(grams))
                    part = (grams >> np.uint64(32)).astype(np.int64) * ranges >> 32
                    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        yield pa.RecordBatch.from_pydict({
                            "part": [int(part[a]) + order * ranges], "block": [row["block"]],
                            "kind": pa.array([row["kind"]], pa.int32()),
                            "grams": [packed_sorted(grams[a:b])], "own": [packed(own[a:b])],
                        })

    def add(table: pa.Table) -> pa.Table:
        grams = [unpacked_sorted(x) for x in table["grams"].to_pylist()]
        own = [unpacked(x) for x in table["own"].to_pylist()]
        weighing = np.repeat(table["kind"].to_numpy(), [len(x) for x in grams])
        known, place = np.unique(np.concatenate(grams), return_inverse=True)
        times = np.concatenate(own)
        counts = np.bincount(place, times, len(known)).astype(np.int64)
        kept = np.bincount(place, times * (weighing == 0), len(known)).astype(np.int64)
        cuts = np.cumsum([len(x) for x in grams])[:-1]
        return pa.table({
            "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "part": pa.array([table["part"][0].as_py()] * (len(grams) + 1), pa.int64()),
            "counts": pa.array([*(packed(counts[x]) for x in np.split(place, cuts)), None], pa.binary()),
            "kept": pa.array(
                [packed(kept[x]) if kind else None
                 for x, kind in zip(np.split(place, cuts), table["kind"].to_pylist())] + [None], pa.binary()),
            "distinct": pa.array([None] * len(grams) + [int((counts > 0).sum())], pa.int64()),
        })

    asked = blocks.mapInArrow(ask, "part long, block long, kind int, grams binary, own binary")
    return written(
        asked.groupBy("part").applyInArrow(
            add, "block long, part long, counts binary, kept binary, distinct long"
        ),
        "language-model-counts",
    )


class Estimates(NamedTuple):
    """For each token: relative frequency after the one before, and anywhere; the context's bucket."""

    after: np.ndarray
    alone: np.ndarray
    bucket: np.ndarray


def estimate(row: dict, answers: pa.Table, column: str, ranges: int, total: int) -> tuple[Estimates, np.ndarray]:
    """Estimates from the counts in ``column``, and every token's own count."""
    _, _, ends, words, places = block_arrays(row)
    answers = answers.sort_by("part")
    single = answers["part"].to_numpy() < ranges
    counts = [unpacked(x) for x in answers[column].to_pylist()]
    of_words = np.concatenate([x for x, one in zip(counts, single) if one])
    of_pairs = np.concatenate([x for x, one in zip(counts, single) if not one])
    _, pair_places = np.unique(pair_hashes(words[places], ends), return_inverse=True)
    own = of_words[places]
    before = np.concatenate(([0], own[:-1]))
    before[np.concatenate(([0], ends[:-1]))] = of_words[np.searchsorted(words, END)]
    after = of_pairs[pair_places] / np.maximum(before, 1)
    bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)
    return Estimates(after, own / max(total, 1), bucket), own


def learn_weights(held: pd.DataFrame, equal: float, rounds: int = 100) -> np.ndarray:
    """Mixture weights (bucket, estimate) of highest likelihood for the held-out tokens.

    ``held`` counts tokens by bucket and estimates, the latter in steps of a doubling (null: zero).
    A bucket without tokens weighs all estimates alike.
    """
    bucket = held["bucket"].to_numpy(np.int64)
    chances = np.stack([
        np.nan_to_num(2.0 ** (held["after"].to_numpy(np.float64) / STEPS)),
        np.nan_to_num(2.0 ** (held["alone"].to_numpy(np.float64) / STEPS)),
        np.full(len(held), equal),
    ], 1)
    times = held["times"].to_numpy(np.float64)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = chances * weights[bucket]
        share *= (times / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, part, BUCKETS) for part in share.T], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def score_documents(documents: DataFrame, range_grams: int = 1 << 22) -> DataFrame:
    """The log10 probability of every text, learned from all documents but the held-out seventh.

    Words are runs of characters that are no ASCII white space, in lower case for A-Z, and each text
    ends in an end token; null counts as empty.  ``base_score`` is that of single words with one added
    to every count.  A sixteenth of the documents that teach also sets the mixture weights.
    """
    unseen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    weighing = F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0
    role = F.when(unseen, UNSEEN).when(weighing, WEIGHING).otherwise(COUNTED)
    blocks = encode_blocks(documents, role)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                roles = unpacked(row["roles"])
                each = np.bincount(roles, np.diff(unpacked(row["ends"]), prepend=0), 3).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"role": pa.array(range(3), pa.int32()), "tokens": each})

    told = blocks.select("roles", "ends").mapInArrow(sizes, "role int, tokens long")
    tokens = {row["role"]: row["tokens"] for row in told.groupBy("role").agg(F.sum("tokens").alias("tokens")).collect()}
    counted, total = tokens.get(COUNTED, 0), tokens.get(COUNTED, 0) + tokens.get(WEIGHING, 0)
    ranges = max(1, math.ceil(sum(tokens.values()) / range_grams))
    answers = count_ngrams(blocks, ranges)
    words = answers.where(F.col("block").isNull() & (F.col("part") < ranges)).agg(F.sum("distinct")).first()[0] or 0
    equal = 1 / (words + 1)

    def tally(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist():
            seen, _ = estimate(row, right, "kept", ranges, counted)
            with np.errstate(divide="ignore"):
                frame = pd.DataFrame({
                    "bucket": seen.bucket,
                    "after": np.round(np.log2(seen.after) * STEPS),
                    "alone": np.round(np.log2(seen.alone) * STEPS),
                }).replace(-np.inf, np.nan)
            found.append(frame.groupby(["bucket", "after", "alone"], dropna=False).size().reset_index(name="times"))
        return pa.Table.from_pandas(pd.concat(found), pa.schema(
            [("bucket", pa.int64()), ("after", pa.float64()), ("alone", pa.float64()), ("times", pa.int64())]
        ), preserve_index=False)

    answered = answers.where(F.col("block").isNotNull())
    held = (
        blocks.where("kind = 1").groupBy("block")
        .cogroup(answered.where(F.col("kept").isNotNull()).select(
            F.col("block").alias("block"), F.col("part").alias("part"), F.col("kept").alias("kept")).groupBy("block"))
        .applyInArrow(tally, "bucket long, after double, alone double, times long")
        .groupBy("bucket", "after", "alone").agg(F.sum("times").alias("times"))
    )
    weights = learn_weights(held.toPandas(), equal)

    def score(key, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            doc_ids, roles, ends, _, _ = block_arrays(row)
            seen, own = estimate(row, right, "counts", ranges, total)
            mixed = weights[seen.bucket]
            chance = mixed[:, 0] * seen.after + mixed[:, 1] * seen.alone + mixed[:, 2] * equal
            starts = np.concatenate(([0], ends[:-1]))
            out.append(pa.table({
                "doc_id": doc_ids,
                "held_out": roles == UNSEEN,
                "n_tokens": ends - starts,
                "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(ends), total, np.int64),
                "base_score": np.add.reduceat(np.log10((own + 1) / (total + words + 1)), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }))
        return pa.concat_tables(out)

    return (
        blocks.groupBy("block")
        .cogroup(answered.select(F.col("block").alias("block"), F.col("part").alias("part"),
                                 F.col("counts").alias("counts")).groupBy("block"))
        .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                             "base_score double, score double")
    )
