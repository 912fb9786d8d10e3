"""Byte-level BPE encoding and decoding by replaying merges over a corpus of words."""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm.words import CASED_CODES, TokenIds, hash_spans, text_batches

# The split pattern of the vocabulary: every match is encoded on its own.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space before a visible character always starts a match, so texts can be cut there.  These bytes begin
# visible characters only; some others do too, and leave a piece longer.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:0xE1] = VISIBLE[0xE4:0xF5] = True


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


# Stands for "no part" among the ids, and for "no merge" among the ranks; above every rank.
NONE = (1 << 17) - 1


class Merges:
    """The rank of every pair of tokens whose bytes together are a token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:cut]] << 17 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([*map(pairs.__getitem__, self.pairs.tolist()), NONE], np.int32)
        self.pairs = np.append(self.pairs, np.iinfo(np.int64).max)
        self.byte_ids = np.array([ranks[bytes((byte,))] for byte in range(256)], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids, ``NONE`` for those that don't merge."""
        pairs = left.astype(np.int64) << 17 | right
        found = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[found] == pairs, self.ranks[found], NONE)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Ids of every word as little-endian 32-bit numbers, all words merged together as one corpus.

    An index holds, for each mergeable pair, the places in the corpus where it stands.  The pair of
    lowest rank is merged at all its places at once, and only the pairs beside a merge are looked up
    again.  A word thus sees its own merges in the order of their ranks, from left to right.
    """
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    size = int(ends[-1]) if words else 0
    # Place ``size`` stands before each word's first part and after its last.
    parts = np.append(merges.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.int32(NONE))
    after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    starts = np.concatenate(([0], ends[:-1])) if words else ends
    after[ends - 1], before[starts] = size, size
    after[size] = size
    pair = merges.of(parts, parts[after])

    index: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(places: np.ndarray) -> None:
        """Enter places in the index under the pairs that stand there now."""
        ranks = pair[places]
        places, ranks = places[ranks < NONE], ranks[ranks < NONE]
        if not len(places):
            return
        order = ranks.argsort(kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(places)]
        for start, stop, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
            if rank in index:
                index[rank].append(places[start:stop])
            else:
                index[rank] = [places[start:stop]]
                heapq.heappush(queue, rank)

    note(np.arange(size, dtype=np.int32))
    while queue:
        rank = heapq.heappop(queue)
        found = index.pop(rank)
        places = found[0] if len(found) == 1 else np.concatenate(found)
        standing = np.unique(places[pair[places] == rank])  # earlier merges took the others
        if not len(standing):
            continue
        places = standing
        chained = after[places[:-1]] == places[1:]
        if chained.any():  # as in "aaaa": each merge takes the place after it
            count = np.arange(len(places))
            chain = np.maximum.accumulate(np.where(np.append(False, chained), 0, count))
            places = places[(count - chain) % 2 == 0]
        right = after[places]
        left = parts[before[places]]
        left[1:][before[places[1:]] == right[:-1]] = rank  # merged just before
        early = (merges.of(np.full_like(left, rank), parts[after[right]]) < rank) | (
            merges.of(left, np.full_like(left, rank)) < rank
        )
        if early.any():  # a merge makes a pair that comes first, so the rest of its word waits
            stops, word = places[early], ends.searchsorted(places[early], "right")
            word, first = np.unique(word, return_index=True)
            word, stops = np.append(word, len(words)), np.append(stops[first], size)

            def waits(places: np.ndarray) -> np.ndarray:
                own = ends.searchsorted(places, "right")
                slot = word.searchsorted(own)
                return (word[slot] == own) & (places > stops[slot])

            places, waiting = places[~waits(places)], standing[waits(standing)]
            right = after[places]
        else:
            waiting = standing[:0]
        following = after[right]
        parts[places], parts[right] = rank, NONE
        pair[right] = NONE
        after[places], before[following] = following, places
        previous = before[places]
        pair[places] = merges.of(parts[places], parts[following])
        pair[previous] = merges.of(parts[previous], parts[places])
        note(np.concatenate((places, previous, waiting)))

    kept = np.flatnonzero(parts[:size] != NONE)
    ids = parts[kept].astype("<u4").tobytes()
    cuts = [0, *(4 * kept.searchsorted(ends)).tolist()]
    return [ids[start:stop] for start, stop in zip(cuts, cuts[1:])]


class Encoder:
    """Encodes texts, keeping the ids of the pieces it has met, up to about ``most_words`` of them."""

    def __init__(self, ranks: dict[bytes, int], most_words: int = 1_000_000):
        self.ranks, self.most_words = ranks, most_words
        self.merges = Merges(ranks)
        self.pattern = regex.compile(PATTERN)
        self.known = TokenIds()

    def learn(self, cuts: dict[int, str]) -> None:
        """Encode pieces of text that are new, given by their hashes, all their words together."""
        codes = sorted(cuts)
        split = [self.pattern.findall(cuts[code]) for code in codes]
        words = {word: word.encode() for word in set().union(*split)}
        ids = {word: self.ranks[code].to_bytes(4, "little") for word, code in words.items() if code in self.ranks}
        rare = [word for word in words if word not in ids]
        ids.update(zip(rare, replay_merges([words[word] for word in rare], self.merges)))
        self.known.add(np.array(codes, np.uint64), [b"".join(map(ids.__getitem__, words)) for words in split])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text; new words of all texts are merged together."""
        if len(self.known) > self.most_words:
            self.known = TokenIds()
        new: dict[int, str] = {}
        parts = []
        for data, bounds in text_batches(pa.array(texts, pa.large_string()), 1 << 19):
            begins = cut_texts(data, bounds)
            ends = np.append(begins[1:], len(data))[: len(begins)]
            codes, place, each = np.unique(
                hash_spans(data, begins, ends, CASED_CODES), return_index=True, return_inverse=True
            )
            lacks, raw = self.known.lacks(codes), data.tobytes()
            place = place[lacks]
            for code, a, b in zip(codes[lacks].tolist(), begins[place].tolist(), ends[place].tolist()):
                if code not in new:
                    new[code] = raw[a:b].decode()
            parts.append((codes, each.astype(np.int32), np.searchsorted(begins, bounds)))
        self.learn(new)
        for codes, each, first in parts:
            ids, stops = self.known.line_up(codes, each)
            cuts = stops[first].tolist()
            yield from (ids[start:stop].tobytes() for start, stop in zip(cuts, cuts[1:]))


def cut_texts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces of texts begin: at each text's start and at spaces that start a match."""
    cut = data == 32
    cut[:-1] &= VISIBLE[data[1:]]
    filled = np.diff(bounds) > 0
    cut[bounds[1:][filled] - 1] = False  # what follows is another text
    cut[bounds[:-1][filled]] = True
    return np.flatnonzero(cut)


def slices(batch: pa.Array, most_bytes: int = 3_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``most_bytes`` together, one at least; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(ends.searchsorted(done + most_bytes, "right")))
        yield [text or "" for text in batch.slice(start, stop - start).to_pylist()]
        start = stop


@lru_cache(maxsize=1)
def worker_encoder(rank_path: str) -> Encoder:
    """The encoder of this Python worker, which keeps its words from one task to the next."""
    return Encoder(read_ranks(rank_path))


@lru_cache(maxsize=1)
def token_bytes(rank_path: str) -> dict[int, bytes]:
    """The bytes of every id, read once for each Python worker."""
    return {rank: token for token, rank in read_ranks(rank_path).items()}


def encoded(batches: Iterator[pa.Array], rank_path: str) -> Iterator[pa.Array]:
    """Ids of texts as ``bpe_encode`` gives them, a slice of the texts at a time."""
    encoder = worker_encoder(rank_path)
    for batch in batches:
        for texts in slices(batch):
            yield pa.array(encoder.encode(texts), pa.binary())


def decoded(batches: Iterator[pa.Array], rank_path: str) -> Iterator[pa.Array]:
    """The bytes of ids as ``bpe_decode`` gives them."""
    tokens = token_bytes(rank_path)
    for batch in batches:
        yield pa.array(
            (None if x is None else b"".join(map(tokens.__getitem__, array("I", x))) for x in batch.to_pylist()),
            pa.binary(),
        )


def bpe_encode(text: Column, rank_path: str) -> Column:
    """Token ids of a whole text as little-endian unsigned 32-bit numbers; null counts as empty.

    Nothing in a text is read as a special token.  ``rank_path`` is read on the executors.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(batches, rank_path)

    return encode(text)


def bpe_decode(ids: Column, rank_path: str) -> Column:
    """The bytes that ids stand for; they need not be whole UTF-8 characters.  Null gives null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded(batches, rank_path)

    return decode(ids)


def round_trip(documents: DataFrame, rank_path: str) -> DataFrame:
    """Encode every document and decode its ids: token count and digests of both.

    Both are done in one Python worker a task, which halves the workers that an executor holds.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encoded(batches, rank_path):
            (back,) = decoded(iter([ids]), rank_path)
            yield pa.StructArray.from_arrays([ids, back], ["ids", "decoded"])

    coded = documents.select("doc_id", there_and_back(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
