"""Ranked lexical search: every query's best documents by the terms they share.

Documents are scored where they are read.  Each task turns its texts into postings of the queries' terms
and works through them term at a time, rarest first.  As soon as the terms that remain can't lift a new
document into a query's best, no further document is taken up, and only those already found are scored
to the end.  The tasks' short lists are then merged in a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabclass.llm.items import item_blocks
from tabclass.llm.vectors import TOP, merged, top_lists
from tabclass.llm.words import NOT_ALNUM, hash_words, text_batches

SHARDS = 4096  # parts in which short lists are merged


class Queries(NamedTuple):
    """Distinct terms of all queries, and each query's terms by place with their repeats."""

    terms: np.ndarray
    queries: list[tuple[np.ndarray, np.ndarray]]


def read_queries(items: list[Row]) -> Queries:
    texts = [hash_words(*next(text_batches(pa.array([row["text"]]))), NOT_ALNUM).hashes for row in items]
    terms = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]))
    return Queries(terms, [np.unique(np.searchsorted(terms, text), return_counts=True) for text in texts])


class Postings(NamedTuple):
    """Which terms occur how often in which texts, and the number of all terms in each text."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray


def read_postings(texts: pa.Array, terms: np.ndarray) -> Iterator[Postings]:
    """Postings of ``terms`` in consecutive texts; those of one text are together."""
    for data, bounds in text_batches(texts):
        words = hash_words(data, bounds, NOT_ALNUM)
        sizes = np.diff(words.first)
        place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
        known = np.flatnonzero(terms[place] == words.hashes) if len(terms) else place[:0]
        text = np.repeat(np.arange(len(sizes)), sizes)[known]
        both, times = np.unique(text * len(terms) + place[known], return_counts=True)
        yield Postings(both // max(len(terms), 1), both % max(len(terms), 1), times, sizes)


def corpus_counts(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all documents, and the documents that hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for found in read_postings(batch["text"], terms):
                sums[:-2] += np.bincount(found.term, minlength=len(terms))
                sums[-2:] += (found.sizes > 0).sum(), found.sizes.sum()
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": place, "n": sums[place]})

    found = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found, sums = found.toArrow(), np.zeros(len(terms) + 2, np.int64)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def best_documents(terms: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that may be among the k best and score above 0, in order of document.

    ``terms`` are pairs of documents and what the term adds to their scores, rarest term first.
    """
    bounds = np.cumsum([int(gains.max(initial=0)) for _, gains in reversed(terms)])[::-1]
    totals, open_to_new = np.zeros(documents, np.int64), True
    for bound, (where, gains) in zip(bounds, terms):
        if open_to_new and np.count_nonzero(totals) >= k:
            # A new document could reach the bound at most; the k best partial scores can only grow.
            open_to_new = bound >= np.partition(totals, documents - k)[documents - k]
        if open_to_new:
            totals[where] += gains
        else:
            taken_up = totals[where] > 0
            totals[where[taken_up]] += gains[taken_up]
    found = np.flatnonzero(totals)
    if len(found) > k:
        least = np.partition(totals[found], len(found) - k)[len(found) - k]
        found = found[totals[found] >= least]
    return found, totals[found]


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 10, most_bytes: int = 1 << 20, most_postings: int = 1 << 21
) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank, doc_id and score.

    Terms are runs of letters A-Z (in any case), digits and characters beyond ASCII.  Scores are whole
    numbers: a term weighs more the fewer documents hold it, and adds more the more often it occurs in
    a document, less so in longer ones; repeats in the item count again.  Only scores above 0 are
    listed, equal ones by document id.

    Null and empty texts have no terms.  Documents that share an id are ranked each on its own, and those
    without an id count in the corpus but are not listed.  Items are worked through in blocks of about
    ``most_bytes`` of text, each in two passes over all documents.
    """
    found = None
    for block in item_blocks(items, most_bytes):
        part = rank_block(documents, block, k, most_postings)
        names = documents.sparkSession.createDataFrame(
            [(number, row["item_id"]) for number, row in enumerate(block)],
            StructType([StructField("query_id", LongType()), items.schema["item_id"]]),
        )
        part = part.join(F.broadcast(names), "query_id").select(
            "item_id", "rank", F.col("vec_id").alias("doc_id"), "score"
        )
        found = part if found is None else found.union(part)
    return found


def rank_block(documents: DataFrame, items: list[Row], k: int, most_postings: int) -> DataFrame:
    terms, queries = read_queries(items)
    number, total, holding = corpus_counts(documents, terms)
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() % SHARDS
        held: list[Postings] = []
        ids: list[np.ndarray] = []
        texts = 0

        def best() -> list[pa.RecordBatch]:
            doc_ids = np.concatenate(ids)
            text, term, times, sizes = map(np.concatenate, zip(*held))
            length = 25 + 75 * sizes * number // max(total, 1)
            gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[text]))
            order = np.argsort(term, kind="stable")
            cuts = np.searchsorted(term[order], np.arange(len(terms) + 1))
            found = []
            for query, (own, repeats) in enumerate(queries):
                rarest = np.argsort(holding[own], kind="stable")
                postings = []
                for at, repeat in zip(own[rarest].tolist(), repeats[rarest].tolist()):
                    place = order[cuts[at] : cuts[at + 1]]
                    postings.append((text[place], repeat * gains[place]))
                where, scores = best_documents(postings, len(doc_ids), k)
                first = np.lexsort((doc_ids[where], -scores))[:k]
                found.append((query, doc_ids[where[first]], scores[first]))
            return top_lists(shard, found, pa.int64()).to_batches()

        for batch in batches:
            batch_ids, row = batch["doc_id"].to_numpy(), 0
            for part in read_postings(batch["text"], terms):
                held.append(part._replace(text=part.text + texts))
                ids.append(batch_ids[row : row + len(part.sizes)])
                row += len(part.sizes)
                texts += len(part.sizes)
                if sum(len(x.text) for x in held) >= most_postings:
                    yield from best()
                    held, ids, texts = [], [], 0
        if texts:
            yield from best()

    named = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return merged(named.mapInArrow(search, TOP.format("long")), SHARDS, k, 64)
