"""Toxicity by multiple-instance learning: sentence scores learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.words import NOT_ALNUM, Words, hash_spans, hash_words, mix, text_batches

# Bytes that end a sentence: . ! ? and the line feed.
STOPS = np.zeros(256, bool)
STOPS[[10, 33, 46, 63]] = True


# Besides the whole word, its beginnings of so many bytes count, as endings vary.
STEMS = (4, 5, 6)


class ToxicityModel(NamedTuple):
    """Weights of words and stems, by ascending hash, and what a sentence scores without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every sentence that has words, and where each text's sentences begin."""
    if not len(words.begins):
        return np.empty(0, np.int64), np.zeros(len(words.first), np.int64)
    stops = np.cumsum(STOPS[words.data])[words.begins]
    new = np.ones(len(stops), bool)
    new[1:] = stops[1:] != stops[:-1]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    starts = np.flatnonzero(new)
    return starts, np.searchsorted(starts, words.first)


def features(words: Words) -> np.ndarray:
    """A row for each word: the hashes of its stems and of the whole word."""
    out = [words.hashes]
    for size in STEMS:
        stem = hash_spans(words.data, words.begins, np.minimum(words.begins + size, words.ends))
        out.append(mix(stem + np.uint64(size)))
    return np.stack(out, 1)


NOTHING = -40.0  # the log odds of a sentence without any known feature, however long a text is


def sentence_scores(weights: np.ndarray, starts: np.ndarray, bias: float) -> np.ndarray:
    """Log odds that each sentence is toxic."""
    sums = np.add.reduceat(weights, starts) if len(starts) else np.empty(0)
    return np.where(sums != 0, np.clip(bias + sums, -30, 30), NOTHING)


def log_clean(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log of the probability that no sentence of a text is toxic: the noisy-or's other side."""
    sums = np.concatenate(([0.0], np.cumsum(-np.logaddexp(0, scores))))
    return np.minimum(sums[first[1:]] - sums[first[:-1]], 0)


def fit(
    texts: pa.Array, labels: np.ndarray, least_texts: int = 8, steps: int = 200, rate: float = 0.1,
    penalty: float = 1e-4, least_lift: float = 3.0,
) -> ToxicityModel:
    """Learn weights such that a text is toxic if any of its sentences is.

    Stems and words get a weight only if at least ``least_texts`` texts have them, toxic ones
    ``least_lift`` times as often as others; ``penalty`` drives the weights of those that tell
    little to 0.  Without labels of both kinds the model knows no words
    and scores every text low.
    """
    toxic = labels.astype(bool)
    seen: dict[bool, list[np.ndarray]] = {True: [], False: []}  # each text's features, by its label
    first, texts_done, sentences_done = [np.zeros(1, np.int64)], 0, 0
    for data, bounds in text_batches(texts):
        words = hash_words(data, bounds, NOT_ALNUM)
        found = features(words)
        for start, stop, kind in zip(words.first[:-1], words.first[1:], toxic[texts_done:].tolist()):
            seen[kind].append(np.unique(found[start:stop]))
        begun, own = sentences(words)
        first.append(own[1:] + sentences_done)
        sentences_done += len(begun)
        texts_done += len(bounds) - 1
    if len(np.unique(labels)) < 2 or not sentences_done:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -8.0)
    first = np.concatenate(first)
    known, marked = np.unique(np.concatenate(seen.pop(True)), return_counts=True)
    others, times = np.unique(np.concatenate(seen.pop(False)), return_counts=True)
    place = np.searchsorted(others, known)
    unmarked = np.where(np.append(others, np.uint64(0))[place] == known, np.append(times, 0)[place], 0)
    common = (marked + unmarked >= least_texts) & (marked / toxic.sum() > least_lift * unmarked / (~toxic).sum())
    known = known[common]

    # Rows of this matrix are sentences; it holds how often each has each feature.  The texts are hashed
    # again for it, as the features of all their words would take many times the texts' memory.
    cells, starts = [np.empty(0, np.int64)], 0
    for data, bounds in text_batches(texts):
        words = hash_words(data, bounds, NOT_ALNUM)
        begun, _ = sentences(words)
        sentence = np.repeat(np.arange(len(begun)), np.diff(np.append(begun, len(words.hashes)))) + starts
        found = features(words)
        place = np.searchsorted(known, found)
        word, stem = np.nonzero(np.append(known, np.uint64(0))[place] == found)
        # A hash of 0 past the end of ``known`` is none of its features.
        cells.append((sentence[word] * (len(known) + 1) + place[word, stem])[place[word, stem] < len(known)])
        starts += len(begun)
    cells, times = np.unique(np.concatenate(cells), return_counts=True)
    row, column = np.divmod(cells, len(known) + 1)
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    bare = np.bincount(row, minlength=starts) == 0
    weights, bias = np.zeros(len(known)), -4.0
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        scores = np.clip(bias + np.bincount(row, weights[column] * times, starts), -30, 30)
        scores[bare] = NOTHING
        clean = log_clean(scores, first)
        # Slope of the log loss: p for clean texts, -p (1 - P) / P for toxic ones.
        share = np.where(toxic, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), 1.0)
        slope = share[text] / (1 + np.exp(-scores)) / len(labels)
        grown = np.append(np.bincount(column, slope[row] * times, len(known)), slope.sum())
        mean = 0.9 * mean + 0.1 * grown
        square = 0.99 * square + 0.01 * grown**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        change = pace * mean / (1 - 0.9**step)
        weights, bias = weights - change[:-1], bias - change[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace[:-1] * penalty, 0)
    used = weights != 0
    return ToxicityModel(known[used], weights[used], float(bias))


def weigh(model: ToxicityModel, words: Words) -> np.ndarray:
    """The summed weights of every word; 0 for what the model doesn't know."""
    if not len(model.features):
        return np.zeros(len(words.hashes))
    found = features(words)
    place = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
    return np.where(model.features[place] == found, model.weights[place], 0.0).sum(1)


def train(documents: DataFrame, labels: DataFrame, most_texts: int = 1500) -> ToxicityModel:
    """Fit the model on documents with a ``toxic`` label of 0 or 1.

    At most ``most_texts`` of either label are used, those of the smallest hashed doc_id.  That bounds
    what is broadcast to find their texts and what reaches the driver.  Other labels are left out.
    """
    known = labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull()).distinct()
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
        for kind in (0, 1)
    ]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow()
    return fit(sample["text"], sample["toxic"].to_numpy())


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), and ``worst_start`` and ``worst_end`` of its worst sentence.

    The places are those of the sentence's first and past its last byte in UTF-8, and null where a
    text has no words.  Null texts count as empty.  Columns of these names are replaced.
    """

    @F.arrow_udf("toxicity double, worst_start long, worst_end long")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for data, bounds in text_batches(batch):
                words = hash_words(data, bounds, NOT_ALNUM)
                starts, first = sentences(words)
                scores = sentence_scores(weigh(model, words), starts, model.bias)
                frame = pd.DataFrame({"toxicity": -np.expm1(log_clean(scores, first))})
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                order = np.lexsort((starts, -scores, text))
                worst = order[np.searchsorted(text, np.flatnonzero(np.diff(first)))]
                begins = words.begins[starts]
                stop = np.append(np.flatnonzero(STOPS[data]), len(data))
                last = np.minimum(stop[np.searchsorted(stop, begins[worst])], bounds[text[worst] + 1])
                frame.loc[text[worst], "worst_start"] = begins[worst] - bounds[text[worst]]
                frame.loc[text[worst], "worst_end"] = last - bounds[text[worst]]
                out.append(frame.reindex(columns=["toxicity", "worst_start", "worst_end"]))
            table = pd.concat(out) if out else pd.DataFrame({"toxicity": [], "worst_start": [], "worst_end": []})
            yield pa.StructArray.from_arrays(
                [pa.array(table["toxicity"], pa.float64())]
                + [pa.array(table[c].astype("Int64"), pa.int64()) for c in ("worst_start", "worst_end")],
                ["toxicity", "worst_start", "worst_end"],
            )

    added = ["toxicity", "worst_start", "worst_end"]
    rated = documents.withColumn("_rated", rate(F.col("text")))
    return rated.select(*[c for c in documents.columns if c not in added], "_rated.*")


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score all documents by a model that has not seen the labels of the held-out quarter."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    model = train(documents, labels.where(remainder != 2))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "worst_start",
        "worst_end",
    )
