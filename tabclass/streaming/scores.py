"""Streaming jobs over the model-score log.

The log arrives as files of scoring events, some delivered twice (identical
rows sharing a ``score_id``), some arriving days after they were scored.  The
jobs are built as two stages, each with exactly one stateful operator:

1. :func:`ingest_scores` keeps the first delivery of every ``score_id`` and
   appends it to a deduplicated event table (a file sink, exactly once through
   its checkpoint);
2. :func:`confusion_by_model_hour` and :func:`auc_by_model_day` read that table
   as a stream and keep running aggregates; every micro-batch rewrites the
   current result (``complete`` mode through ``foreachBatch``), so a re-run
   batch after a restart rewrites the same result.

Deduplication keeps every ``score_id`` it has seen, because a repeat may arrive
any time later and first deliveries are not promised to arrive in time order
(a known bound can be given as ``repeat_window`` to let the state expire).
At scale that state lives in RocksDB (set when the session has not chosen a
state store), spread over the shuffle partitions by ``score_id``.  The
aggregates hold one row per (model, hour) or (model, day, score bin): bounded by
the number of models and the time span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.functions import utc_date
from tabclass.operators import metrics as M
from tabclass.session import run_dir
from tabclass.sources import SCHEMAS, stream_path, stream_table

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_SECONDS = 24 * 3600
BIN_WIDTH = 0.001


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless the session chose a provider."""
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_scores(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    repeat_window: str | None = None,
) -> None:
    """Append each scoring event once to the event table at ``table_dir``.

    Processes everything available under ``source`` (folder or glob) and stops;
    run it again later to pick up new files.  Progress lives in
    ``checkpoint_dir``: a restart resumes from the last committed batch, and the
    file sink's log makes each batch's files visible exactly once.

    By default every ``score_id`` ever seen stays in state.  Deployments that know
    their feed can bound it with ``repeat_window`` (e.g. ``"2 days"``): state is
    then kept per ``received_at`` watermark.  That is exact when first deliveries
    arrive in ``received_at`` order up to that window -- a repeat carries the
    original's ``received_at`` and is dropped either by the state or as late --
    and loses first deliveries that arrive later than that.
    """
    use_rocksdb_state(spark)
    events = stream_table(spark, source, "model_scores", max_files_per_trigger)
    if repeat_window:
        unique = events.withWatermark("received_at", repeat_window).dropDuplicatesWithinWatermark(
            ["score_id"]
        )
    else:
        unique = events.dropDuplicates(["score_id"])
    query = (
        unique
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
    _run(query)


def read_events(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["model_scores"]).parquet(table_dir)


def _snapshot_writer(result_dir: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(result_dir)

    return write


def confusion_by_model_hour(
    spark: SparkSession, table_dir: str, result_dir: str, checkpoint_dir: str
) -> None:
    """Running confusion counts per model and UTC hour of scoring.

    Events received more than a day after they were scored count only in
    ``n_late``; the others count at score >= 0.5.
    """
    events = spark.readStream.schema(SCHEMAS["model_scores"]).parquet(table_dir)
    usable = M.evaluable(events)
    late = (F.unix_micros("received_at") - F.unix_micros("scored_at")) > F.lit(LATE_SECONDS * 1_000_000)
    pred = F.col("score") >= 0.5
    pos = F.col("label") == 1
    on_time = ~late
    counts = usable.groupBy("model_name", F.window("scored_at", "1 hour").start.alias("window_start")).agg(
        F.count_if(on_time & pred & pos).alias("tp"),
        F.count_if(on_time & pred & ~pos).alias("fp"),
        F.count_if(on_time & ~pred & pos).alias("fn"),
        F.count_if(on_time & ~pred & ~pos).alias("tn"),
        F.count_if(late).alias("n_late"),
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result_dir, lambda b: b))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def auc_by_model_day(
    spark: SparkSession, table_dir: str, result_dir: str, checkpoint_dir: str
) -> None:
    """Running approximate ROC area per model and UTC day of scoring.

    The stream keeps positive and negative counts per (model, day, score bin of
    width 0.001); each batch turns the current bins into areas, pairs in one bin
    counting as ties (error at most half the share of pairs closer than 0.001).
    Late events update their day whenever they arrive.
    """
    events = spark.readStream.schema(SCHEMAS["model_scores"]).parquet(table_dir)
    usable = M.evaluable(events)
    pos = F.col("label") == 1
    bins = usable.groupBy(
        "model_name",
        utc_date("scored_at").alias("day"),
        F.floor(F.col("score") / F.lit(BIN_WIDTH)).cast("double").alias("score"),
    ).agg(F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))

    def finish(batch: DataFrame) -> DataFrame:
        counts = M.materialize(batch)
        return M.auc_from_counts(counts, ["model_name", "day"]).withColumnRenamed(
            "roc_auc", "auc_approx"
        )

    query = (
        bins.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(result_dir, finish))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


# ------------------------------------------------------------------ jobs


def _ingested(spark: SparkSession, data_dir: str, base: str) -> str:
    table = f"{base}/events"
    ingest_scores(spark, stream_path(data_dir, "model_scores"), table, f"{base}/_checkpoints/events")
    return table


def ingest_model_scores_stream(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Stream the score log into a table holding each scoring event once."""
    base = base_dir or run_dir(spark, "model_scores_stream")
    return read_events(spark, _ingested(spark, data_dir, base))


def stream_confusion_by_model_hour(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Streaming confusion counts per model and hour, events over a day late set apart."""
    base = base_dir or run_dir(spark, "confusion_by_model_hour")
    table = _ingested(spark, data_dir, base)
    confusion_by_model_hour(spark, table, f"{base}/confusion", f"{base}/_checkpoints/confusion")
    return spark.read.parquet(f"{base}/confusion").select(
        "model_name", "window_start", "tp", "fp", "fn", "tn", "n_late"
    )


def stream_auc_by_model_day_approx(
    spark: SparkSession, data_dir: str, base_dir: str | None = None
) -> DataFrame:
    """Streaming approximate ROC area per model and UTC day, late events included."""
    base = base_dir or run_dir(spark, "auc_by_model_day")
    table = _ingested(spark, data_dir, base)
    auc_by_model_day(spark, table, f"{base}/auc", f"{base}/_checkpoints/auc")
    return spark.read.parquet(f"{base}/auc").select("model_name", "day", "n_pos", "n_neg", "auc_approx")
