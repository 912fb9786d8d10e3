"""Tokenizing against the public libraries, and packing and sharding against their laws."""

import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabclass.llm.byte_bpe import PATTERN, Encoder, bpe_decode, bpe_encode, rank_file, read_ranks, round_trip, slices
from tabclass.llm.packing import WordEncoder, best_two_fit, pack_documents, tokenizer_file
from tabclass.llm.ring_shards import fill_ring, ring_nodes, ring_shards, shard_documents

ODD = ["", " ", "  a   b \n\n c", "it's     x", "\x1c\x1d a\x85b", "a" * 5000, "<|endoftext|>", "́a",
       "漢字かな 🙂🙂", "Ünïcödé. Word, word.", "0123 4567", "\t\r\n", "'s'S don't"]
TEXT = st.text(st.sampled_from("ab 'st\n\t.,1é 漢🙂́ÉßİΣ"), max_size=60)


@pytest.fixture(scope="module")
def byte_codec():
    ranks = read_ranks(rank_file())
    return Encoder(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def word_codec():
    whole = Tokenizer.from_file(tokenizer_file())
    whole.encode_special_tokens = True
    return WordEncoder(tokenizer_file()), whole


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=5))
def test_replayed_merges_equal_the_library(byte_codec, texts):
    own, library = byte_codec
    got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts + ODD)]
    assert got == [library.encode_ordinary(text) for text in texts + ODD]


def test_long_words_merge_in_the_order_of_the_library(byte_codec):
    own, library = byte_codec
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(letters), size)) for letters in ("ab", "aehinorst", "漢字é", "=-*")
             for size in (3, 40, 700, 3000) for _ in range(5)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)]
    assert got == [library.encode_ordinary(text) for text in texts]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=5))
def test_word_ids_equal_the_library(word_codec, texts):
    own, library = word_codec
    got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(pa.array(texts + ODD)).to_pylist()]
    assert got == [library.encode(text, add_special_tokens=False).ids for text in texts + ODD]


def kept_bytes(encode, count=30_000):
    """Memory that an encoder keeps for each of many new words."""
    words = [f"{'bcdfghjk'[i % 8]}{i:x}" for i in range(count)]
    tracemalloc.start()
    encode(" ".join(words))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    return kept / count


def test_word_encoder_keeps_words_in_little_memory():
    encoder = WordEncoder(tokenizer_file())
    assert kept_bytes(lambda text: encoder.encode(pa.array([text]))) < 60


def test_byte_encoder_keeps_words_in_little_memory():
    encoder = Encoder(read_ranks(rank_file()))
    assert kept_bytes(lambda text: list(encoder.encode([text]))) < 60


def test_round_trip_takes_one_python_worker_a_task(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    plan = round_trip(table, rank_file())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_slices_hold_every_text_in_order():
    texts = ["", None, "é" * 9, "a", "b", None, "c" * 30, ""]
    parts = list(slices(pa.array(texts).slice(1), most_bytes=10))
    assert [text for part in parts for text in part] == [text or "" for text in texts[1:]]
    assert all(len(part) == 1 or sum(len(text.encode()) for text in part) <= 10 for part in parts)
    assert list(slices(pa.array([], pa.string()))) == []


def test_round_trip_of_a_column(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    back = table.select("text", bpe_decode(bpe_encode(table.text, rank_file()), rank_file()).alias("back"))
    assert all(bytes(row.back) == (row.text or "").encode() for row in back.collect())


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 20), max_size=60))
def test_best_two_fit_packs_everything_within_capacity(lengths):
    packed, sequences = Counter(), 0
    for alike, filling in best_two_fit(Counter(lengths), 20):
        assert alike > 0 and sum(length * times for length, times in filling) <= 20
        for length, times in filling:
            packed[length] += alike * times
        sequences += alike
    assert packed == Counter(lengths)
    assert sequences <= 1.5 * -(-sum(lengths) // 20) + 1


def test_two_items_replace_the_shortest():
    # Greedily 6 and 3 leave a gap of 1; 2 and 2 fill what the 3 leaves.
    assert next(best_two_fit({6: 1, 3: 1, 2: 2}, 10)) == (1, [(6, 1), (2, 2)])


def test_packed_documents_are_whole_and_gapless(spark, word_codec):
    texts = [*ODD, None, "word " * 5000, *["same text"] * 50]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in pack_documents(table, tokenizer_file()).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append(row)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text in enumerate(texts):
        ids = word_codec[1].encode(text or "", add_special_tokens=False).ids + [0]
        for row in documents[i]:
            piece = np.array(ids[row.start : row.start + row.length], "<u4")
            assert (row.start, row.ids_crc32) == (2048 * row.piece, zlib.crc32(piece.tobytes()))
        assert sum(row.length for row in documents[i]) == len(ids)
    assert pack_documents(table.limit(0), tokenizer_file()).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, None if i % 5 == 0 else "é" * i) for i in range(203)] + [(None, "x"), (7, "é" * 7), (7, "é" * 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    slots = defaultdict(list)
    for row in shard_documents(table).collect():
        slots[row.shard].append(row.slot)
    counts = [len(slots[shard]) for shard in range(40)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert shard_documents(table.limit(0)).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    table = spark.range(20000).withColumnRenamed("id", "doc_id")
    before, after = (
        {row.doc_id: row.shard for row in ring_shards(table, "doc_id", n, headroom=0.25).collect()} for n in (10, 11)
    )
    moved = sum(before[i] != after[i] for i in before)
    assert moved < 0.25 * len(before)


def test_overflow_walks_clockwise():
    assert fill_ring({0: 3, 1: 0, 2: 1}, [0, 1, 2], [1, 1, 2]) == [
        (0, 0, 1, 0, 0), (2, 0, 1, 2, 0), (0, 1, 2, 1, 0), (0, 2, 3, 2, 1)]
    assert {shard for _, shard in ring_nodes(5, 16)} == set(range(5))


def test_vocabularies_come_from_the_named_folder(tmp_path):
    assert rank_file(str(tmp_path)) == os.path.join(tmp_path, "byte_bpe_50k.tiktoken")
