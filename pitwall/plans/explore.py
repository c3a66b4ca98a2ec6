"""Exploration queries over processed and presentation tables.

Filters, projections, joins, aggregates, ranks and sorts as an analyst writes them against
the lake: driver profiles, circuit and calendar joins, season summaries and comparisons.
All take DataFrames and return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import split_piece
from pitwall.operators.ranking import rank_within

# -- drivers -----------------------------------------------------------------------------


def nationality_counts(drivers: DataFrame, min_count: int = 100) -> DataFrame:
    """Drivers per (nationality, number) group with more than ``min_count`` rows; number not shown."""
    return (
        drivers.groupBy("nationality", "number")
        .agg(F.count(F.lit(1)).alias("driver_count"))
        .filter(F.col("driver_count") > F.lit(min_count))
        .select("nationality", "driver_count")
    )


def age_rank_by_nationality(drivers: DataFrame) -> DataFrame:
    """Rank within nationality from youngest to oldest (later dob first, NULL dob last)."""
    ranked = rank_within(drivers.select("nationality", "name", "dob"), ["nationality"], [("dob", True)], "age_rank")
    return ranked.select("nationality", "name", "dob", "age_rank")


def drivers_by_nationality(drivers: DataFrame) -> DataFrame:
    """British drivers born from 1990 on, and all Indian drivers, by date of birth."""
    cond = ((F.col("nationality") == "British") & (F.col("dob") >= F.lit(dt.date(1990, 1, 1)))) | (
        F.col("nationality") == "Indian"
    )
    return drivers.filter(cond).select("name", "nationality", "dob").orderBy(F.col("dob").asc_nulls_first())


def driver_text_functions(drivers: DataFrame) -> DataFrame:
    """Combined reference, name pieces, formatted and shifted birth dates, one query time."""
    return drivers.select(
        "driver_id",
        F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("new_driver_ref"),
        split_piece("name", 0).alias("forename"),
        split_piece("name", 1).alias("surname"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", 1).alias("dob_next"),
        F.current_timestamp().alias("seen_at"),
    )


def driver_table_profile(drivers: DataFrame) -> DataFrame:
    """One row: all rows, latest date of birth, rows with nationality exactly 'British'."""
    return drivers.agg(
        F.count(F.lit(1)).alias("driver_rows"),
        F.max("dob").alias("latest_dob"),
        F.count_if(F.col("nationality") == "British").alias("british_drivers"),
    )


def first_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows the table yields; no order is asked for."""
    return df.limit(n)


def drivers_sorted(drivers: DataFrame) -> DataFrame:
    """Nationality ascending (NULL first, by code point), then dob descending (NULL last)."""
    return drivers.orderBy(F.col("nationality").asc_nulls_first(), F.col("dob").desc_nulls_last())


# -- circuits and calendar ----------------------------------------------------------------


def circuits_and_races(circuits: DataFrame, races: DataFrame, season: int = 2019, max_circuit_id: int = 70):
    """The two sides of the calendar joins: circuits below an id, races of one season."""
    c = circuits.filter(F.col("circuit_id") < F.lit(max_circuit_id)).withColumnRenamed("name", "circuit_name")
    r = races.filter(F.col("race_year") == F.lit(season)).withColumnRenamed("name", "race_name")
    return c, r


def join_circuits_races(circuits: DataFrame, races: DataFrame, how: str) -> DataFrame:
    """Circuits and races on circuit_id with the given join type (inner, left, right, full)."""
    c = circuits.select("circuit_id", "circuit_name", "location", "country")
    r = races.select(F.col("circuit_id").alias("race_circuit_id"), "race_name", "round")
    joined = c.join(r, c["circuit_id"] == r["race_circuit_id"], how)
    return joined.select("circuit_name", "location", "country", "race_name", "round")


def circuits_with_races(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Circuits with at least one race, each once (semi join)."""
    r = races.select("circuit_id")
    return circuits.join(r, "circuit_id", "left_semi").select("circuit_name", "location", "country")


def races_without_circuit(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Races whose circuit is not among the circuits (anti join; a NULL id never matches)."""
    c = circuits.select("circuit_id")
    return races.join(c, races["circuit_id"] == c["circuit_id"], "left_anti")


def race_circuit_pairs(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Every race paired with every circuit (Cartesian product); Spark picks the join by size."""
    c = circuits.select("circuit_id", "circuit_name")
    r = races.select("race_id", "race_name", F.col("circuit_id").alias("race_circuit_id"))
    return r.crossJoin(c).select("race_id", "race_name", "race_circuit_id", "circuit_id", "circuit_name")


def filter_races_season(races: DataFrame, season: int = 2019, max_round: int = 5) -> DataFrame:
    """Races of one season up to a round number; NULL season or round fails the filter."""
    return races.filter((F.col("race_year") == F.lit(season)) & (F.col("round") <= F.lit(max_round)))


def partition_summary(table: DataFrame, partition: str = "race_year") -> DataFrame:
    """Rows per partition value of a partitioned table (a count that reads no data columns)."""
    return table.groupBy(partition).agg(F.count(F.lit(1)).alias("row_count"))


# -- seasons ------------------------------------------------------------------------------


def season_driver_summary(race_results: DataFrame, season: int = 2020) -> DataFrame:
    """Points and distinct races per driver name in one season."""
    return (
        race_results.filter(F.col("race_year") == F.lit(season))
        .groupBy("driver_name")
        .agg(F.sum("points").cast("double").alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
    )


def season_points_rank(race_results: DataFrame, seasons=(2019, 2020)) -> DataFrame:
    """Per season and driver name: points, distinct races and rank by points within the season."""
    agg = (
        race_results.filter(F.col("race_year").isin(list(seasons)))
        .groupBy("race_year", "driver_name")
        .agg(F.sum("points").cast("double").alias("total_points"), F.count_distinct("race_name").alias("number_of_races"))
    )
    ranked = rank_within(agg, ["race_year"], [("total_points", True)], "rank")
    return ranked.select("race_year", "driver_name", "total_points", "number_of_races", "rank")


def compare_seasons(driver_standings: DataFrame, season_a: int = 2018, season_b: int = 2020) -> DataFrame:
    """Two seasons' standings side by side by driver name (full outer join; NULL never matches)."""
    cols = ["driver_name", "driver_nationality", "total_points", "wins", "rank"]
    a = driver_standings.filter(F.col("race_year") == F.lit(season_a)).select(*[F.col(c).alias(f"{c}_a") for c in cols])
    b = driver_standings.filter(F.col("race_year") == F.lit(season_b)).select(*[F.col(c).alias(f"{c}_b") for c in cols])
    return a.join(b, a["driver_name_a"] == b["driver_name_b"], "full").select(
        *[f"{c}_a" for c in cols], *[f"{c}_b" for c in cols]
    )


# -- timing -------------------------------------------------------------------------------


def lap_time_profile(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps, laps with a timing, best and mean lap milliseconds.

    A plain grouped aggregate: partial aggregation combines each task's rows before the
    shuffle, so a race holding a large share of all laps costs no single hot task.
    """
    return lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops made, total and longest stop milliseconds (NULL skipped)."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
    )


# -- load checks --------------------------------------------------------------------------


def batch_profile(raw_results: DataFrame) -> DataFrame:
    """Rows per (delivery, race) of the raw results feed, by race descending."""
    return (
        raw_results.groupBy("file_date", "race_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("race_id").desc_nulls_last())
    )


def duplicate_keys(raw_results: DataFrame) -> DataFrame:
    """(delivery, race, driver) keys with several result rows, and how many distinct result ids."""
    return (
        raw_results.groupBy("file_date", "race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("result_id").alias("result_ids"))
        .filter(F.col("row_count") > 1)
    )


# Expected-result SQL (DuckDB, one view per raw feed) for the exploration queries above, run on
# the processed tables of the latest delivery.
_LATEST_DRIVERS = """
WITH d AS (
    SELECT driver_id, driver_ref, car_number AS number, code,
           driver_name.forename || ' ' || driver_name.surname AS name, dob, nationality
    FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
)
"""
NATIONALITY_COUNTS_SQL = _LATEST_DRIVERS + """
SELECT nationality, count(*) AS driver_count FROM d GROUP BY nationality, number HAVING count(*) > 100
"""
AGE_RANK_BY_NATIONALITY_SQL = _LATEST_DRIVERS + """
SELECT nationality, name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM d
"""
DRIVERS_BY_NATIONALITY_SQL = _LATEST_DRIVERS + """
SELECT name, nationality, dob FROM d
WHERE (nationality = 'British' AND dob >= DATE '1990-01-01') OR nationality = 'Indian'
"""
DRIVER_TABLE_PROFILE_SQL = _LATEST_DRIVERS + """
SELECT count(*) AS driver_rows, max(dob) AS latest_dob,
       count(*) FILTER (WHERE nationality = 'British') AS british_drivers
FROM d
"""
_CALENDAR = """
WITH c AS (
    SELECT circuit_id, circuit_name, location, country FROM circuits
    WHERE file_date = (SELECT max(file_date) FROM circuits) AND circuit_id < 70
), r AS (
    SELECT race_id, race_year, round, circuit_id, race_name FROM races
    WHERE file_date = (SELECT max(file_date) FROM races) AND race_year = 2019
)
"""
_JOIN = _CALENDAR + """
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round
FROM c {how} JOIN r ON c.circuit_id = r.circuit_id
"""
JOIN_INNER_SQL = _JOIN.format(how="INNER")
JOIN_LEFT_SQL = _JOIN.format(how="LEFT")
JOIN_RIGHT_SQL = _JOIN.format(how="RIGHT")
JOIN_FULL_SQL = _JOIN.format(how="FULL")
JOIN_SEMI_SQL = _CALENDAR + """
SELECT circuit_name, location, country FROM c WHERE EXISTS (SELECT 1 FROM r WHERE r.circuit_id = c.circuit_id)
"""
JOIN_CROSS_SQL = _CALENDAR + """
SELECT r.race_id, r.race_name, r.circuit_id AS race_circuit_id, c.circuit_id, c.circuit_name FROM r CROSS JOIN c
"""
PARTITION_SUMMARY_SQL = """
SELECT race_year, count(*) AS row_count FROM races
WHERE file_date = (SELECT max(file_date) FROM races) GROUP BY race_year
"""
BATCH_PROFILE_SQL = "SELECT file_date, race_id, count(*) AS row_count FROM results GROUP BY file_date, race_id"
DUPLICATE_KEYS_SQL = """
SELECT file_date, race_id, driver_id, count(*) AS row_count, count(DISTINCT result_id) AS result_ids
FROM results GROUP BY file_date, race_id, driver_id HAVING count(*) > 1
"""


def _season_sql(select: str) -> str:
    from pitwall.plans.presentation import FINAL_STATE_CTES_SQL

    return "WITH " + FINAL_STATE_CTES_SQL + select


SEASON_DRIVER_SUMMARY_SQL = _season_sql("""
SELECT driver_name, CAST(sum(points) AS DOUBLE) AS total_points, count(DISTINCT race_name) AS number_of_races
FROM race_results_final WHERE race_year = 2020 GROUP BY driver_name
""")
SEASON_POINTS_RANK_SQL = _season_sql("""
SELECT race_year, driver_name, total_points, number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
             count(DISTINCT race_name) AS number_of_races
      FROM race_results_final WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name)
""")
COMPARE_SEASONS_SQL = _season_sql("""
SELECT a.driver_name AS driver_name_a, a.driver_nationality AS driver_nationality_a, a.total_points AS total_points_a,
       a.wins AS wins_a, a.rank AS rank_a,
       b.driver_name AS driver_name_b, b.driver_nationality AS driver_nationality_b, b.total_points AS total_points_b,
       b.wins AS wins_b, b.rank AS rank_b
FROM (SELECT * FROM driver_standings_final WHERE race_year = 2018) a
FULL JOIN (SELECT * FROM driver_standings_final WHERE race_year = 2020) b ON a.driver_name = b.driver_name
""")
LAP_TIME_PROFILE_SQL = """
WITH copies AS (SELECT DISTINCT * FROM lap_times),
latest AS (
    SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, lap) AS last_day FROM copies)
    WHERE file_date = last_day
)
SELECT race_id, driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_lap_ms, avg(milliseconds) AS mean_lap_ms
FROM latest GROUP BY race_id, driver_id
"""
PIT_STOP_SUMMARY_SQL = """
WITH copies AS (SELECT DISTINCT * FROM pit_stops),
latest AS (
    SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY race_id, driver_id, stop) AS last_day FROM copies)
    WHERE file_date = last_day
)
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_stop_ms,
       max(milliseconds) AS longest_stop_ms
FROM latest GROUP BY race_id, driver_id
"""
