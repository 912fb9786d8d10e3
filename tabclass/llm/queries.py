"""The operators applied to whole tables: each job takes (spark, data_dir) and returns all its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.llm import (
    byte_bpe,
    collocations,
    credentials,
    decontamination,
    exact_search,
    hash_search,
    jaccard_join,
    language_model,
    lexical_search,
    packing,
    ring_shards,
    toxicity,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings of highest integer inner product for every twentieth embedding."""
    return exact_search.quantised_neighbours(table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 and its slot there."""
    return ring_shards.shard_documents(table(spark, data_dir, "documents"))


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.round_trip(table(spark, data_dir, "documents"), byte_bpe.rank_file())


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under an interpolated n-gram model of the corpus."""
    return language_model.score_documents(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    return credentials.scan_documents(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share most of their four-word sequences."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, archived and read back."""
    return warc.archive_pages(table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and its worst sentence."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    return hash_search.near_neighbours(table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack_documents(table(spark, data_dir, "documents"), packing.tokenizer_file())


def characteristic_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most exceed chance in standing together."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document also stands in benchmark items."""
    return decontamination.contaminated_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
