"""The running order of every race, kept up to date while lap times stream in.

The stream keeps one row for each driver of a race: the highest lap, as the latest delivery with
that lap states it. Each micro-batch upserts the drivers whose row changed, so a batch that is
repeated after a crash, a repeated row or a late lap changes nothing. The state lives in Spark's
state store, progress in the streaming checkpoint, and the table in the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within
from pitwall.plans.jobs import new_lake
from pitwall.plans.lake import Lake
from pitwall.session import remove_own_path, scratch_path

LAPS_SCHEMA = "race_id BIGINT, driver_id BIGINT, lap INT, running_position INT, milliseconds INT, file_date STRING"


def furthest_laps(laps: DataFrame) -> DataFrame:
    """The highest lap of each driver in each race, from the latest delivery that holds it."""
    last = F.max(F.struct("lap", "file_date", "running_position", "milliseconds")).alias("last")
    return laps.groupBy("race_id", "driver_id").agg(last).select("race_id", "driver_id", "last.lap", "last.running_position", "last.milliseconds")


def upsert_changed(lake: Lake, changed: DataFrame) -> None:
    """Bring the stored order up to date with the drivers that one micro-batch changed.

    A stateful stream runs without adaptive execution, so each of its tasks would write a file for
    every range of races. Its rows are therefore set down once and upserted from there.
    """
    path = scratch_path(lake.spark, "race-order-batch")
    changed.write.parquet(path)
    try:
        lake.upsert("race_order", lake.spark.read.schema(changed.schema).parquet(path))
    finally:
        remove_own_path(lake.spark, path)


def follow_races(lake: Lake, source_dir: str, checkpoint_dir: str, files_at_once: int | None = None) -> None:
    """Bring the running order up to date with all lap times that have landed, then stop.

    Call it again with the same checkpoint to go on from there.
    """
    reader = lake.spark.readStream.schema(LAPS_SCHEMA).option("recursiveFileLookup", "true")
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    writer = furthest_laps(reader.parquet(source_dir)).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    query = writer.foreachBatch(lambda changed, _: upsert_changed(lake, changed)).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def timing_board(order: DataFrame) -> DataFrame:
    """Place and laps behind of every driver; equal laps and positions share a place."""
    placed = rank_within(order, ["race_id"], [("lap", True), ("running_position", False)], "place")
    leaders = order.groupBy("race_id").agg(F.max("lap").alias("leader"))
    return placed.join(leaders, "race_id").select("race_id", "driver_id", "lap", "running_position", "milliseconds", "place", (F.col("leader") - F.col("lap")).alias("laps_behind"))


def live_race_order(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The running order once the archive's lap times have streamed in."""
    lake = new_lake(spark, "race-order")
    follow_races(lake, f"{archive_dir}/lap_times.parquet", scratch_path(spark, "race-order-checkpoint"))
    return timing_board(lake.read("race_order"))


# Expected-result SQL (DuckDB dialect, one view per raw feed).
LIVE_RACE_ORDER_SQL = """
WITH latest AS (
    SELECT DISTINCT race_id, driver_id, lap, running_position, milliseconds FROM lap_times l
    WHERE (lap, file_date) = (SELECT max((m.lap, m.file_date)) FROM lap_times m WHERE m.race_id = l.race_id AND m.driver_id = l.driver_id)
)
SELECT *, CAST(rank() OVER (PARTITION BY race_id ORDER BY lap DESC, running_position ASC NULLS LAST) AS INTEGER) AS place,
       max(lap) OVER (PARTITION BY race_id) - lap AS laps_behind
FROM latest
"""
