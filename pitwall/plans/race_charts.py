"""How races and championships unfolded: title races, gaps lap by lap, and lap records.

The first function of each pair takes DataFrames in the layout of the processed or presentation
tables; the second one applies it to an archive after every delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within
from pitwall.plans.jobs import lake_after
from pitwall.plans.presentation import FINAL_STATE_CTES_SQL
from pitwall.sources.readers import ParquetArchive

DRIVER = ["driver_name", "driver_nationality"]


def standings_by_round(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's points, wins, place and distance to the leader after each round of a season.

    A driver is listed from the first round that they drove on. Races that share a round count
    together.
    """
    rows = race_results.join(races.select("race_id", "round"), "race_id")
    scored = rows.groupBy("race_year", "round", *DRIVER).agg(F.sum("points").cast("double").alias("points"), F.count_if(F.col("position") == 1).alias("won"))
    season = Window.partitionBy("race_year", *DRIVER).orderBy("round")
    so_far = scored.select(
        "race_year", *DRIVER, F.sum("points").over(season).alias("total_points"), F.sum("won").over(season).alias("wins"),
        F.col("round").alias("from_round"), F.lead("round").over(season).alias("next_round"),
    )
    # One list of rounds for each season; a driver's totals hold until their next start.
    rounds = scored.groupBy("race_year").agg(F.collect_set("round").alias("rounds"))
    holds = F.filter("rounds", lambda r: (r >= F.col("from_round")) & (F.col("next_round").isNull() | (r < F.col("next_round"))))
    standing = so_far.join(rounds, "race_year").select("race_year", F.explode(holds).alias("round"), *DRIVER, "total_points", "wins")
    ranked = rank_within(standing, ["race_year", "round"], [("total_points", True), ("wins", True)], "rank")
    leaders = standing.groupBy("race_year", "round").agg(F.max("total_points").alias("most"))
    return ranked.join(leaders, ["race_year", "round"]).select(
        "race_year", "round", *DRIVER, "total_points", "wins", "rank", (F.col("most") - F.col("total_points")).alias("points_behind")
    )


def title_race(spark: SparkSession, archive_dir: str) -> DataFrame:
    lake = lake_after(spark, archive_dir)
    return standings_by_round(lake.read("race_results"), lake.read("races"))


def gaps(lap_times: DataFrame) -> DataFrame:
    """Elapsed time of every driver and gap to the leader after each lap.

    A lap that is missing or was not timed leaves the driver's later laps without elapsed time.
    """
    counted = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    whole = (F.col("lap") >= 1) & (F.count(counted).over(so_far) == F.col("lap"))
    laps = lap_times.select("race_id", "driver_id", "lap", "position", F.when(whole, F.sum(counted).over(so_far)).alias("elapsed_milliseconds"))
    first = F.min("elapsed_milliseconds").over(Window.partitionBy("race_id", "lap"))
    return laps.withColumn("gap_milliseconds", F.col("elapsed_milliseconds") - first)


def race_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    return gaps(lake_after(spark, archive_dir).read("lap_times"))


def records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap record of each circuit: who set it, the record before, and when it was beaten.

    ``races`` has ``race_id``, ``circuit_id`` and ``race_date``. Equalling a record sets none.
    """
    lap = F.struct("milliseconds", "race_id", "driver_id", "lap")
    timed = lap_times.where("milliseconds is not null").join(races.select("race_id", "circuit_id", "race_date"), "race_id")
    days = timed.groupBy("circuit_id", "race_date").agg(F.min(lap).alias("best"))
    by_date = Window.partitionBy("circuit_id").orderBy("race_date")
    before = F.min("best.milliseconds").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    fallen = days.withColumn("previous_milliseconds", before).where("previous_milliseconds is null or best.milliseconds < previous_milliseconds")
    return fallen.select(
        "circuit_id", "race_date", "best.milliseconds", "best.race_id", "best.driver_id", "best.lap", "previous_milliseconds",
        F.lead("race_date").over(by_date).alias("beaten_on"),
    )


def lap_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    archive = ParquetArchive(spark, archive_dir)
    return records(lake_after(spark, archive_dir).read("lap_times"), archive.delivery("races", archive.deliveries()[-1]))


# Expected-result SQL (DuckDB dialect, one view per raw feed).
TITLE_RACE_SQL = "WITH " + FINAL_STATE_CTES_SQL + """,
dated AS (
    SELECT f.*, ra.round FROM race_results_final f
    JOIN races ra ON ra.race_id = f.race_id AND ra.file_date = (SELECT max(file_date) FROM races)
),
rounds AS (SELECT DISTINCT race_year, round FROM dated),
totals AS (
    SELECT o.race_year, o.round, d.driver_name, d.driver_nationality, CAST(sum(d.points) AS DOUBLE) AS total_points,
           count(*) FILTER (WHERE d.position = 1) AS wins
    FROM rounds o JOIN dated d ON d.race_year = o.race_year AND d.round <= o.round
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank,
       max(total_points) OVER (PARTITION BY race_year, round) - total_points AS points_behind
FROM totals
"""
LATEST_LAPS_CTE_SQL = """latest AS (
    SELECT DISTINCT l.* FROM lap_times l
    WHERE l.file_date = (SELECT max(m.file_date) FROM lap_times m WHERE m.race_id = l.race_id AND m.driver_id = l.driver_id AND m.lap = l.lap)
)"""
RACE_GAPS_SQL = "WITH " + LATEST_LAPS_CTE_SQL + """,
timed AS (
    SELECT race_id, driver_id, lap, running_position AS position,
           CASE WHEN lap >= 1 AND count(CASE WHEN lap >= 1 THEN milliseconds END) OVER so_far = lap
                THEN CAST(sum(CASE WHEN lap >= 1 THEN milliseconds END) OVER so_far AS BIGINT) END AS elapsed_milliseconds
    FROM latest WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
)
SELECT *, elapsed_milliseconds - min(elapsed_milliseconds) OVER (PARTITION BY race_id, lap) AS gap_milliseconds FROM timed
"""
LAP_RECORDS_SQL = "WITH " + LATEST_LAPS_CTE_SQL + """,
days AS (
    SELECT r.circuit_id, r.race_date, min(l.milliseconds) AS milliseconds,
           arg_min({'race_id': l.race_id, 'driver_id': l.driver_id, 'lap': l.lap}, (l.milliseconds, l.race_id, l.driver_id, l.lap)) AS place
    FROM latest l JOIN races r ON r.race_id = l.race_id AND r.file_date = (SELECT max(file_date) FROM races)
    WHERE l.milliseconds IS NOT NULL GROUP BY ALL
),
fallen AS (
    SELECT d.*, (SELECT min(e.milliseconds) FROM days e WHERE e.circuit_id = d.circuit_id AND e.race_date < d.race_date) AS previous_milliseconds FROM days d
)
SELECT circuit_id, race_date, milliseconds, place.race_id AS race_id, place.driver_id AS driver_id, place.lap AS lap, previous_milliseconds,
       lead(race_date) OVER (PARTITION BY circuit_id ORDER BY race_date) AS beaten_on
FROM fallen WHERE previous_milliseconds IS NULL OR milliseconds < previous_milliseconds
"""
