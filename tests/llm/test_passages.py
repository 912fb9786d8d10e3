"""Collocations, decontamination and lexical search against plain counts over small texts."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tabclass.llm.collocations import collocations
from tabclass.llm.decontamination import contaminated_documents, find_overlaps, remove_overlaps
from tabclass.llm.lexical_search import rank_documents

LOWER = {code: code + 32 for code in range(65, 91)}
TERM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that phrases repeat; with marks, copies, odd and long rows."""
    rng = random.Random(3)
    words = ["the", "The", "cat", "sat", "on", "mat", "é", "漢字", "x1", "ÉTÉ", "a-b", "\x85", "of", "new", "york"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "; ", "\x0b"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " . ", "the cat sat " * 2000, *["new york city of the new york cat on the mat é"] * 40]
    return texts


def documents(spark, texts, parts=5):
    rows = [(i, text, [None, "en", "de"][i % 3], "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size string").repartition(parts)


def expected_collocations(texts, support, top):
    counts, words = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = re.findall("[^ \t]+", piece)
            words[lang] += len(piece)
            for size in range(1, 6):
                counts[lang].update(tuple(piece[i : i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= support}
        inside = {
            longer[i:j] for longer, b in frequent.items() for i in range(len(longer)) for j in range(i + 2, len(longer) + 1)
            if j - i < len(longer) and b >= own[longer[i:j]]
        }
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, l, r = min(
                    (1000 * a * words[lang] // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                    for k in range(1, len(phrase))
                )
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("support, top", [(5, 2000), (12, 7)])
def test_collocations_equal_plain_counts(spark, texts, support, top):
    found = collocations(documents(spark, texts), support, top=top)
    assert sorted(map(tuple, found.collect())) == expected_collocations(texts, support, top)


def test_small_shards_lose_no_phrase(spark, texts):
    from tabclass.llm.collocations import frequent_phrases

    tables = [frequent_phrases(documents(spark, texts, parts), 9, 4, words) for parts, words in [(1, 1 << 22), (6, 50)]]
    assert sorted(tables[0].collect(), key=str) == sorted(tables[1].collect(), key=str)


def test_rare_phrases_are_not_passed_on_by_small_shards(spark):
    """Made-up texts in which one phrase is frequent among words that occur once."""
    from tabclass.llm import collocations as module

    texts = documents(spark, [f"red fox a{i} b{i} c{i}" for i in range(90)]).selectExpr("'en' AS lang", "1L AS lang_code", "text")
    words = module.count_phrases(texts, [], 90, 10)
    filters = [module.code_bits(words)]
    pairs = module.count_phrases(texts, filters, 1, 10)
    assert words.count() == 2 and pairs.count() < 5
    assert pairs.agg({"times": "max"}).first()[0] == 90


def expected_overlaps(text, items, window):
    words = TERM.findall((text or "").translate(LOWER))
    hit, names = set(), set()
    for name, item in items:
        item = TERM.findall((item or "").translate(LOWER))
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(str(name))
    names = ",".join(sorted(names))
    return len(words), len(hit), names.count(",") + 1 if names else 0, hashlib.sha256(names.encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def items(texts):
    rng = random.Random(4)
    cut = [text[rng.randrange(20):][: rng.randrange(150)] for text in texts if text and len(text) < 2000]
    return [*enumerate([*cut[:40], "york", "Of-new", "", None, "...", "no such words", "the cat sat the cat " * 6])]


@pytest.mark.parametrize("window, most_bytes", [(4, 1 << 22), (10, 1 << 22), (10, 500)])
def test_overlaps_equal_plain_windows(spark, texts, items, window, most_bytes):
    table = spark.createDataFrame(items, "item_id long, text string")
    if most_bytes == 1 << 22:
        got = contaminated_documents(documents(spark, texts), table, window).collect()
        assert {row[0]: tuple(row[1:]) for row in got} == {
            i: expected_overlaps(text, items, window) for i, text in enumerate(texts)}
    else:  # several automata find what one does
        both = [find_overlaps(documents(spark, texts), table, window=window, most_bytes=n) for n in (1 << 22, most_bytes)]
        assert sorted(both[0].collect()) == sorted(both[1].collect())


def test_overlaps_are_cut_out(spark):
    item = "Of all the things in this small test, these ten words matter most."
    rows = [("a", f"Before. {item} Après."), ("b", item), ("c", "clean text"), ("d", None), ("e", "")]
    table = spark.createDataFrame(rows, "`text.row` string, text string")
    left = remove_overlaps(table, spark.createDataFrame([(1, item)], "item_id long, text string"), most_share=0.9)
    assert left.columns == table.columns
    assert sorted(left.collect(), key=str) == [("a", "Before. . Après."), ("c", "clean text"), ("d", None), ("e", "")]


@pytest.mark.parametrize("postings", [1 << 21, 300])
def test_ranking_equals_plain_scores(spark, texts, items, postings):
    table = spark.createDataFrame(items, "item_id long, text string")
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for text in texts]
    sizes = [sum(own.values()) for own in terms]
    number, total = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(term for own in terms for term in own)
    expected = []
    for item_id, item in items:
        scores = Counter()
        for term in TERM.findall((item or "").translate(LOWER)):
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[term] + 1)))
            for i, own in enumerate(terms):
                if own[term]:
                    length = 25 + 75 * sizes[i] * number // total
                    scores[i] += weight * (10**9 * own[term] // (1000 * own[term] + 8 * length))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:10]
        expected += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = rank_documents(documents(spark, texts), table, most_postings=postings)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_empty_tables(spark, texts):
    none, items = documents(spark, texts[:3]).limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert collocations(none).count() == 0
    assert contaminated_documents(none, items).count() == rank_documents(none, items).count() == 0
    some = documents(spark, ["a b", None, ""])
    assert contaminated_documents(some, items.limit(0)).where("n_hit = 0").count() == 3
    assert rank_documents(some, items.limit(0)).count() == 0
