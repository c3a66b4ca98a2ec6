"""Continuous ingestion of the results feed with Structured Streaming.

New result files are picked up as they land. Each micro-batch may hold one or more whole
deliveries; they are applied in ``file_date`` order exactly as the batch job applies
them (one row per race and driver, then an upsert on (result_id, race_id)). A delivery
whose files land in several micro-batches is applied part by part, and one seen again
changes nothing: rows that are stored as they are delivered stay untouched.

Progress is durable twice over: the streaming checkpoint records which files were read,
and a delivery ledger next to the lake records which deliveries were applied. After a
crash between the upsert and the checkpoint commit, the replayed micro-batch finds its
deliveries in the ledger under its own number and changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import utc_now
from pitwall.plans import ingest
from pitwall.plans.lake import Lake
from pitwall.session import path_exists, scratch_path
from pitwall.sources.feeds import RESULTS_SCHEMA

LEDGER_SCHEMA = "file_date STRING, batch_id BIGINT, applied_at TIMESTAMP"


def ledger_path(lake: Lake) -> str:
    return f"{lake.root}/_results_stream_ledger"


def _ledger(lake: Lake) -> list:
    path = ledger_path(lake)
    if not path_exists(lake.spark, path):
        return []
    return lake.spark.read.schema(LEDGER_SCHEMA).parquet(path).select("file_date", "batch_id").distinct().collect()


def applied_deliveries(lake: Lake) -> set[str]:
    return {r.file_date for r in _ledger(lake)}


def _not_stored(lake: Lake, rows: DataFrame, file_date: str) -> DataFrame:
    """Rows of a delivery that are not in the table yet, or differ from what it stated before."""
    keys, stamps = ["result_id", "race_id"], ["data_source", "ingestion_date"]
    values = [name for name in rows.columns if name not in (*keys, *stamps)]
    stored = lake.read("results").filter(F.col("file_date") == F.lit(file_date)).select(*keys, F.struct(*values).alias("stored"))
    return rows.withColumn("stored", F.struct(*values)).join(stored, [*keys, "stored"], "left_anti").select(*rows.columns)


def apply_batch(lake: Lake, batch: DataFrame, batch_id: int, data_source: str = "") -> list[str]:
    """Apply the whole deliveries of one micro-batch in date order; returns those applied.

    The micro-batch is persisted for the duration of the call because it is read once
    for its delivery dates and once per delivery.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = sorted(r.file_date for r in batch.select("file_date").distinct().collect() if r.file_date is not None)
        ledger = _ledger(lake)
        replayed = {r.file_date for r in ledger if r.batch_id == batch_id}
        latest = max((r.file_date for r in ledger), default="")
        applied = []
        run_at = utc_now()  # one load time per micro-batch
        for file_date in dates:
            if file_date in replayed:
                continue
            rows = batch.filter(F.col("file_date") == F.lit(file_date)).drop("file_date")
            if file_date < latest:
                # A late part of an earlier delivery: what later ones have corrected since stays.
                newer = lake.read("results").filter(F.col("file_date") > F.lit(file_date)).select("result_id", "race_id")
                rows = rows.join(newer, ["result_id", "race_id"], "left_anti").select(*rows.columns)
            shaped = ingest.shape("results", ingest.dedupe_results(rows), data_source, file_date, run_at)
            if any(r.file_date == file_date for r in ledger):
                shaped = _not_stored(lake, shaped, file_date)
            lake.upsert("results", shaped)
            lake.spark.createDataFrame([(file_date, batch_id, run_at)], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path(lake))
            applied.append(file_date)
        return applied
    finally:
        batch.unpersist()


def start(
    spark: SparkSession,
    lake: Lake,
    source_dir: str,
    checkpoint_dir: str,
    data_source: str = "",
    available_now: bool = True,
):
    """Start the stream; with ``available_now`` it processes what has landed, then stops."""
    schema = StructType.fromDDL(RESULTS_SCHEMA + ", file_date STRING")
    stream = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    lake.create_layers()
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(lake, df, batch_id, data_source))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, lake: Lake, source_dir: str, checkpoint_dir: str) -> None:
    query = start(spark, lake, source_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_delivery_ingest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the archive's results feed into a fresh lake and return the processed results."""
    from pitwall.plans.jobs import new_lake

    lake = new_lake(spark, "stream")
    run_until_caught_up(spark, lake, f"{archive_dir}/results.parquet", scratch_path(spark, "stream-checkpoint"))
    return lake.read("results")
