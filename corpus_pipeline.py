"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets are masked, and what is
left is tokenized and packed.  Each stage takes (spark, docs, data_dir) and works on all that the one
before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm import credentials, jaccard_join, packing, toxicity
from tabclass.llm.storage import written

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession, most_rows: int = 1000) -> None:
    """Let the session hand Python workers at most ``most_rows`` texts at once; a lower setting stays.

    Whole texts are long: Spark's usual 10,000 rows would take much of an executor's memory.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= most_rows:
        spark.conf.set(BATCH_ROWS, most_rows)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that score ``threshold`` or more under a model of all labels.

    Null and empty texts are scored as texts without a toxic sentence.
    """
    bound_batches(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    toxic = toxicity.score(docs.select("text", F.struct(*docs.columns).alias("document")), model)
    return toxic.where(F.col("toxicity") < threshold).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word sequences.

    It is the one of smallest doc_id.  Rows are told apart by a key of their own, so ids may repeat or be
    null; the keys are written with the rows, since they could differ if they were made again.
    """
    bound_batches(spark)
    document = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    keyed = written(
        docs.select(F.monotonically_increasing_id().alias("row"), document.alias("document")), "corpus-rows"
    )
    texts = keyed.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    groups = jaccard_join.similar_groups(texts, size=5, percent=80)
    members = written(
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(keyed.select("row", F.col("document.doc_id").alias("doc_id")), "row"),
        "corpus-groups",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    stays = members.groupBy("component_id").agg(first["row"].alias("stays"), F.count("*").alias("rows"))
    copies = members.join(stays.where("rows > 1"), "component_id").where("row != stays").select("row")
    return keyed.join(copies, "row", "left_anti").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count their characters anew; null and empty texts stay."""
    return credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048; one without text is its end token alone."""
    bound_batches(spark)
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
