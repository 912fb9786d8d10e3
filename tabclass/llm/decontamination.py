"""Finding and removing passages of test items in training texts, by a suffix automaton of the items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabclass.llm.items import item_blocks
from tabclass.llm.words import NOT_ALNUM, Words, hash_words, text_batches


class SuffixAutomaton:
    """All runs of words of several texts, as states reached by reading them word by word.

    A state stands for the runs that end at the same places; ``length`` is that of its longest run, and
    ``link`` leads to the state of the longest run that ends at more places.
    """

    def __init__(self) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.after.append(after)
        return len(self.length) - 1

    def split(self, last: int, word: int) -> int:
        """The state of ``last``'s longest run and ``word``, made apart from longer runs if need be."""
        there = self.after[last][word]
        if self.length[there] == self.length[last] + 1:
            return there
        apart = self.state(self.length[last] + 1, self.link[there], dict(self.after[there]))
        while last >= 0 and self.after[last].get(word) == there:
            self.after[last][word] = apart
            last = self.link[last]
        self.link[there] = apart
        return apart

    def add(self, words: list[int]) -> None:
        """Add all runs of one text."""
        last = 0
        for word in words:
            if word in self.after[last]:
                last = self.split(last, word)
                continue
            new = self.state(self.length[last] + 1, 0, {})
            while last >= 0 and word not in self.after[last]:
                self.after[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self.split(last, word)
            last = new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and length of the longest run that ends there."""
        after, link, length = self.after, self.link, self.length
        state = size = 0
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                size = length[state]
            if word in after[state]:
                state = after[state][word]
                size += 1
            yield state, size


class Matcher:
    """Finds the windows of test items in texts: ``window`` consecutive words, or a shorter item whole."""

    def __init__(self, items: list[Row], window: int):
        texts = [hash_words(*next(text_batches(pa.array([row["text"]]))), NOT_ALNUM).hashes for row in items]
        self.names = [None if row["item_id"] is None else str(row["item_id"]) for row in items]
        self.known = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]))
        numbered = [np.searchsorted(self.known, text) for text in texts]
        self.shortest = min((min(len(text), window) for text in texts if len(text)), default=0)
        self.pairs = np.unique(np.concatenate(
            [text[:-1] * len(self.known) + text[1:] for text in numbered] + [np.empty(0, np.int64)]
        ))
        self.automaton = SuffixAutomaton()
        for text in numbered:
            self.automaton.add(text.tolist())
        # For each state, its windows' lengths and the items that have them.
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item, text in enumerate(numbered):
            size = min(window, len(text))
            for state, length in self.automaton.matches(text.tolist()):
                if 0 < size <= length:
                    while self.automaton.length[self.automaton.link[state]] >= size:
                        state = self.automaton.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.seen: dict[tuple[int, int], tuple[int, frozenset[int]]] = {}
        self.window = window

    def ending(self, state: int, size: int) -> tuple[int, frozenset[int]]:
        """The longest window that ends where the longest match is ``size`` long, and the items of all."""
        key = state, min(size, self.window)
        if key not in self.seen:
            longest, items = 0, set()
            while state > 0:
                for length, own in self.windows.get(state, {}).items():
                    if length <= size:
                        longest = max(longest, length)
                        items |= own
                state = self.automaton.link[state]
            self.seen[key] = longest, frozenset(items)
        return self.seen[key]

    def runs(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Runs of words, by first place, whose neighbours also stand together in some item.

        No match goes beyond such a run, and one shorter than every window can't hold any.
        """
        if not self.shortest or not len(words.hashes):
            return
        number = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        known = self.known[number] == words.hashes
        follows = np.zeros(len(number) + 1, bool)  # whether a word continues the run of the one before
        both = np.flatnonzero(known[1:] & known[:-1])
        if len(self.pairs):
            pair = number[both] * len(self.known) + number[both + 1]
            follows[both + 1] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        follows[words.first[:-1]] = False
        starts = np.flatnonzero(known & ~follows[:-1])
        stops = np.flatnonzero(known & ~follows[1:]) + 1
        long = stops - starts >= self.shortest
        for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
            yield start, number[start:stop].tolist()

    def mark(self, words: Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in an occurrence of a window, and each text's items by its place."""
        hit = np.zeros(len(words.hashes), bool)
        items: dict[int, set[int]] = defaultdict(set)
        for start, run in self.runs(words):
            found: set[int] = set()
            for place, (state, size) in enumerate(self.automaton.matches(run), start + 1):
                longest, own = self.ending(state, size)
                if longest:
                    hit[place - longest : place] = True
                    found |= own
            if found:
                items[int(np.searchsorted(words.first, start, "right")) - 1] |= found
        return hit, items


def hit_spans(words: Words, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of hit words, as byte positions in its text, and each text's first run."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    edge = np.diff(text, prepend=-1) != 0
    starts = np.flatnonzero(hit & (edge | ~np.concatenate(([False], hit[:-1]))))
    stops = np.flatnonzero(hit & (np.append(edge[1:], True) | ~np.append(hit[1:], False)))
    base = words.bounds[text[starts]]
    return words.begins[starts] - base, words.ends[stops] - base, np.searchsorted(starts, words.first)


def add_matches(batch: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Add a matcher's findings to those that the rows of ``batch`` already have."""
    spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
    starts, stops, firsts, n_words, n_hit = [], [], [np.zeros(1, np.int64)], [], []
    row = 0
    for data, bounds in text_batches(batch["text"]):
        words = hash_words(data, bounds, NOT_ALNUM)
        hit, own_items = matcher.mark(words)
        for place in range(len(bounds) - 1):
            for span in spans[row + place]:
                at = np.searchsorted(words.begins, bounds[place] + np.array([span["start"], span["end"]]))
                hit[at[0] : at[1]] = True
        for place, found in own_items.items():
            names = {matcher.names[item] for item in found} - {None}
            items[row + place] = sorted(names.union(items[row + place]))
        start, stop, first = hit_spans(words, hit)
        firsts.append(first[1:] + firsts[-1][-1])
        starts.append(start)
        stops.append(stop)
        n_words.append(np.diff(words.first))
        n_hit.append(np.diff(np.concatenate(([0], np.cumsum(hit)))[words.first]))
        row += len(bounds) - 1
    empty = [np.empty(0, np.int64)]
    span = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(part + empty), pa.int32()) for part in (starts, stops)], ["start", "end"]
    )
    return pa.RecordBatch.from_pydict({
        "row": batch["row"],
        "text": batch["text"],
        "n_words": np.concatenate(n_words + empty),
        "n_hit": np.concatenate(n_hit + empty),
        "spans": pa.ListArray.from_arrays(pa.array(np.concatenate(firsts), pa.int32()), span),
        "items": pa.array(items, pa.list_(pa.string())),
    })


def find_overlaps(
    documents: DataFrame, items: DataFrame, keep: str = "doc_id", window: int = 10, most_bytes: int = 1 << 22
) -> DataFrame:
    """Passages of ``documents`` that also stand in ``items`` (item_id, text), for every row.

    Words are runs of letters A-Z (in any case), digits and characters beyond ASCII.  A word is hit if
    it lies in ``window`` consecutive words of an item; an item of fewer words counts as a whole.
    Returns the column ``keep``, the text, n_words, n_hit, spans (runs of hit words, as byte positions
    in the UTF-8 text) and items (the ids of all items found, sorted as text).  Null and empty texts
    have no words.  Items without an id are found but not listed.

    The items' automata are sent to all tasks, each of at most about ``most_bytes`` of text.  More items
    take more automata, through which every text passes one after the other in the same task.
    """
    found = documents.select(F.col(keep).alias("row"), F.col("text").alias("text")).selectExpr(
        "row", "text", "0L as n_words", "0L as n_hit",
        "cast(array() as array<struct<start:int,end:int>>) as spans", "cast(array() as array<string>) as items",
    )

    def run(matcher: Matcher):
        return lambda batches: (add_matches(batch, matcher) for batch in batches)

    for block in item_blocks(items, most_bytes):
        found = found.mapInArrow(run(Matcher(block, window)), found.schema)
    return found.withColumnRenamed("row", keep)


def remove_overlaps(
    documents: DataFrame, items: DataFrame, window: int = 10, most_share: float = 0.5
) -> DataFrame:
    """``documents`` without the passages that they share with ``items``.

    Spans of at least ``window`` shared words are cut out of ``text``.  A document with more than
    ``most_share`` of its words in such spans is left out; so nothing else happens to texts that share
    nothing, null and empty ones among them.
    """
    whole = documents.select(F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"), "text")
    found = find_overlaps(whole, items, "document", window).where(F.col("n_hit") <= most_share * F.col("n_words"))
    # What lies before each span, and after the last one.
    data = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length("text")))
    rest = F.zip_with(starts, ends, lambda start, end: F.substring(data, start + 1, end - start).cast("string"))
    text = F.when(F.size("spans") > 0, F.array_join(rest, "")).otherwise(F.col("text"))
    return found.select(*[
        text.alias(name) if name == "text" else F.col("document")[name].alias(name) for name in documents.columns
    ])


def contaminated_documents(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How many words of each document stand in test items, and a digest of the items' ids."""
    return find_overlaps(documents, items, "doc_id", window).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
