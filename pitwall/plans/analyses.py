"""Analyses across feeds: teams over seasons, places gained, pit stops, stints and driver records.

The first function of each pair takes DataFrames in the layout of the processed or presentation
tables; the second one applies it to an archive after every delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import full_name
from pitwall.operators.merge import ROWS_PER_TASK, first_by_order
from pitwall.operators.ranking import rank_within
from pitwall.plans.jobs import lake_after
from pitwall.sources.readers import ParquetArchive

GROUP = ["driver_name", "driver_nationality"]
STATE = ["driver_ref", "number", "code", "name", "dob", "nationality"]


def season_pairs_by_team(race_results: DataFrame, season_a: int = 2018, season_b: int = 2020) -> DataFrame:
    """Every driver of a team in one season beside every driver of that team in another."""

    def season(year: int, suffix: str) -> DataFrame:
        groups = race_results.where(F.col("race_year") == year).groupBy("race_year", *GROUP, "team").agg(
            F.sum("points").cast("double").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins")
        )
        ranked = rank_within(groups, ["race_year"], [("total_points", True), ("wins", True)], "rank")
        return ranked.select("team", *[F.col(c).alias(c + suffix) for c in [*GROUP, "total_points", "wins", "rank"]])

    return season(season_a, "_a").join(season(season_b, "_b"), "team")


def compare_seasons_by_team(spark: SparkSession, archive_dir: str, season_a: int = 2018, season_b: int = 2020) -> DataFrame:
    return season_pairs_by_team(lake_after(spark, archive_dir).read("race_results"), season_a, season_b)


def places_gained(qualifying: DataFrame, results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Mean places gained between qualifying and finish, per season and driver.

    The first qualifying row and the first result of a driver in a race decide, even if they
    hold no position; then the race does not count.
    """
    keys = ["race_id", "driver_id"]
    started = first_by_order(qualifying.select(*keys, "qualify_id", F.col("position").alias("started")), keys, [F.col("qualify_id")])
    finished = first_by_order(results.select(*keys, "result_id", F.col("position").alias("finished")), keys, [F.col("result_id")])
    gained = started.join(finished, keys).where("started is not null and finished is not null").join(races.select("race_id", "race_year"), "race_id")
    mean = gained.groupBy("race_year", "driver_id").agg(F.count("*").alias("races"), F.avg(F.col("started") - F.col("finished")).alias("avg_places_gained"))
    named = mean.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id", "left")
    return named.select("race_year", "driver_id", "driver_name", "races", "avg_places_gained")


def qualifying_to_finish(spark: SparkSession, archive_dir: str) -> DataFrame:
    lake = lake_after(spark, archive_dir)
    return places_gained(*(lake.read(table) for table in ("qualifying", "results", "races", "drivers")))


def team_stops(pit_stops: DataFrame, results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stops and their total time per race and team; stops without a known team form one group."""
    keys = ["race_id", "driver_id"]
    teams = first_by_order(results.select(*keys, "result_id", "constructor_id"), keys, [F.col("result_id")]).drop("result_id")
    summed = pit_stops.groupBy(*keys).agg(F.count("*").alias("stops"), F.sum("milliseconds").alias("milliseconds"))
    per_team = summed.join(teams, keys, "left").groupBy("race_id", "constructor_id").agg(F.sum("stops").alias("stops"), F.sum("milliseconds").alias("total_milliseconds"))
    named = per_team.join(constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id", "left")
    return named.select("race_id", "constructor_id", "team", "stops", "total_milliseconds")


def pit_stop_team_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    lake = lake_after(spark, archive_dir)
    return team_stops(*(lake.read(table) for table in ("pit_stops", "results", "constructors")))


def stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length and pace of each stretch of laps between two pit stops of a driver in a race.

    Laps are sorted by driver and race, in as many tasks as sort them in memory.
    """
    keys = ["race_id", "driver_id"]
    stops = pit_stops.select(*keys, "lap").distinct().withColumn("stop", F.lit(1))
    events = lap_times.select(*keys, "lap", "milliseconds", F.lit(0).alias("stop")).unionByName(stops, allowMissingColumns=True)
    events = events.repartition(lap_times.count() // ROWS_PER_TASK + 1, *keys)
    earlier = Window.partitionBy(*keys).orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    laps = events.withColumn("stint", F.coalesce(F.sum("stop").over(earlier), F.lit(0)) + 1).where("stop = 0")
    return laps.groupBy(*keys, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"), F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_milliseconds"), F.avg("milliseconds").alias("avg_milliseconds"),
    )


def stint_pace(spark: SparkSession, archive_dir: str) -> DataFrame:
    lake = lake_after(spark, archive_dir)
    return stints(lake.read("lap_times"), lake.read("pit_stops"))


def driver_states(drivers: DataFrame, deliveries: list[str]) -> DataFrame:
    """One row per unbroken run of deliveries that state a driver alike, with its validity.

    ``drivers`` has ``driver_id``, the columns of ``STATE`` and ``file_date``.
    """
    dates = F.array(*[F.lit(date) for date in deliveries])
    states = drivers.distinct().withColumns({"at": F.array_position(dates, F.col("file_date")), "state": F.struct(*STATE)})
    by_date = Window.partitionBy("driver_id").orderBy("at")
    before = F.lag(F.struct("at", "state")).over(by_date)
    begins = ~(before["at"].eqNullSafe(F.col("at") - 1) & before["state"].eqNullSafe(F.col("state")))
    runs = states.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_date))
    kept = runs.groupBy("driver_id", "run").agg(F.first("state").alias("state"), F.min("file_date").alias("valid_from"), F.max("at").alias("last"))
    return kept.select("driver_id", "state.*", "valid_from", F.get(dates, F.col("last").cast("int")).alias("valid_to"))


def driver_change_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    archive = ParquetArchive(spark, archive_dir)
    raw = archive.all_rows("drivers").where("file_date is not null")
    stated = raw.select("driver_id", "driver_ref", F.col("car_number").alias("number"), "code", full_name("driver_name.forename", "driver_name.surname").alias("name"), "dob", "nationality", "file_date")
    return driver_states(stated, archive.deliveries())
