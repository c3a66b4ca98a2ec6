"""Presentation tables: denormalised race results, season standings and scored finishes.

Each refresh works on one delivery:

* race_results - the delivery's processed results joined to races, circuits, drivers and
  teams; stored rows with the same (race_id, driver_name) are replaced.
* driver_standings / constructor_standings - the seasons the delivery touched are
  recomputed from all their race_results rows and replace those seasons whole.
* calculated_race_results - the delivery's top-ten finishes scored ``11 - position`` and
  merged on (driver_id, race_id): a match updates position, points and score and stamps
  ``updated_date``; a new row is stamped ``created_date``.

The pure functions (``*_rows``, ``*_standings``) take DataFrames and are shared by the
incremental refresh and the full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import cast_to_schema, utc_now
from pitwall.operators.merge import first_by_order, merge_columns, src
from pitwall.operators.ranking import rank_within
from pitwall.plans.lake import Lake

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
    "created_date",
]
CALCULATED_SCHEMA = (
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, position INT, "
    "points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP"
)


def race_results_rows(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    created_at: dt.datetime,
    per_delivery: bool = False,
) -> DataFrame:
    """Results joined to their race, circuit, driver and team; rows lacking any match drop out.

    Each dimension is cut to the columns used before the joins, so the scans read only
    those columns; AQE picks broadcast or shuffle joins from the runtime sizes. With
    ``per_delivery`` the tables hold several deliveries, and rows match within their own.
    """
    dated = ["file_date"] if per_delivery else []
    ra = races.select(
        *dated, "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        F.col("circuit_id").alias("race_circuit_id"),
    )
    ci = circuits.select(*dated, F.col("circuit_id").alias("race_circuit_id"), F.col("location").alias("circuit_location"))
    dr = drivers.select(
        *dated, "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select(*dated, "constructor_id", F.col("name").alias("team"))
    res = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"),
        "points", "position", "file_date",
    )
    joined = (
        res.join(ra, ["race_id", *dated])
        .join(ci, ["race_circuit_id", *dated])
        .join(dr, ["driver_id", *dated])
        .join(co, ["constructor_id", *dated])
    )
    return joined.withColumn("created_date", F.lit(created_at).cast("timestamp")).select(*RACE_RESULTS_COLUMNS)


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Per season, driver and nationality: total points, wins, rank by points then wins."""
    agg = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(agg, ["race_year"], [("total_points", True), ("wins", True)], "rank")
    return ranked.select("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Per season and team: total points, wins, rank by points then wins."""
    agg = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(agg, ["race_year"], [("total_points", True), ("wins", True)], "rank")
    return ranked.select("race_year", "team", "total_points", "wins", "rank")


def scored_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, per_delivery: bool = False) -> DataFrame:
    """Top-ten finishes with their driver, team and season, scored ``11 - position``.

    With ``per_delivery`` rows match within their own delivery and keep its ``file_date``.
    """
    dated = ["file_date"] if per_delivery else []
    top = results.filter(F.col("position") <= 10).select(*dated, "race_id", "driver_id", "constructor_id", "position", "points")
    dr = drivers.select(*dated, "driver_id", F.col("name").alias("driver_name"))
    co = constructors.select(*dated, "constructor_id", F.col("name").alias("team_name"))
    ra = races.select(*dated, "race_id", "race_year")
    joined = top.join(dr, ["driver_id", *dated]).join(co, ["constructor_id", *dated]).join(ra, ["race_id", *dated])
    return joined.select(
        *dated, "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"),
    )


def refresh_race_results(lake: Lake, file_date: str, created_at: dt.datetime | None = None) -> list[int]:
    """Upsert one delivery's denormalised results into race_results by (race_id, driver_name).

    Returns the seasons of the delivery's rows, which are the seasons the standings refresh
    must recompute (bounded by the number of seasons).
    """
    created_at = created_at or utc_now()
    batch = race_results_rows(
        lake.read("results").filter(F.col("file_date") == F.lit(file_date)),
        lake.read("races"), lake.read("circuits"), lake.read("drivers"), lake.read("constructors"),
        created_at,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seasons = sorted(r.race_year for r in batch.select("race_year").distinct().collect() if r.race_year is not None)
        lake.upsert("race_results", batch)
    finally:
        batch.unpersist()
    return seasons


def touched_seasons(lake: Lake, file_date: str) -> list[int]:
    """Seasons with race_results rows of the delivery (bounded by the number of seasons)."""
    if not lake.exists("race_results"):
        return []
    rows = lake.read("race_results").filter(F.col("file_date") == F.lit(file_date)).select("race_year").distinct().collect()
    return sorted(r.race_year for r in rows if r.race_year is not None)


def affected_seasons(lake: Lake, file_date: str) -> DataFrame:
    """Every race_results row of each season the delivery touched."""
    seasons = touched_seasons(lake, file_date)
    return lake.read_seasons("race_results", seasons)


def refresh_standings(lake: Lake, file_date: str, table: str, seasons: list[int] | None = None) -> list[int]:
    """Recompute the touched seasons of one standings table and replace them whole."""
    if seasons is None:
        seasons = touched_seasons(lake, file_date)
    if seasons:
        build = driver_standings if table == "driver_standings" else constructor_standings
        lake.replace_partitions(table, build(lake.read_seasons("race_results", seasons)))
    return seasons


def refresh_driver_standings(lake: Lake, file_date: str, seasons: list[int] | None = None) -> list[int]:
    return refresh_standings(lake, file_date, "driver_standings", seasons)


def refresh_constructor_standings(lake: Lake, file_date: str, seasons: list[int] | None = None) -> list[int]:
    return refresh_standings(lake, file_date, "constructor_standings", seasons)


def scored_batch(lake: Lake, file_date: str) -> DataFrame:
    """The delivery's scored top-ten finishes."""
    return scored_rows(
        lake.read("results").filter(F.col("file_date") == F.lit(file_date)),
        lake.read("drivers"), lake.read("constructors"), lake.read("races"),
    )


def merge_scored(stored: DataFrame, batch: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Merge scored rows on (driver_id, race_id) with separate update and insert columns."""
    now = F.lit(run_at).cast("timestamp")
    merged = merge_columns(
        stored,
        batch,
        keys=["driver_id", "race_id"],
        on_update={
            "position": src("position"),
            "points": src("points"),
            "calculated_points": src("calculated_points"),
            "updated_date": now,
        },
        on_insert={
            **{c: src(c) for c in ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points"]},
            "created_date": now,
            "updated_date": F.lit(None).cast("timestamp"),
        },
    )
    return merged.drop("_action", "_before")


def empty_calculated(lake: Lake) -> DataFrame:
    return lake.spark.createDataFrame([], CALCULATED_SCHEMA)


def refresh_calculated_race_results(lake: Lake, file_date: str, run_at: dt.datetime | None = None) -> None:
    """Score one delivery's top-ten finishes and merge them into calculated_race_results."""
    run_at = run_at or utc_now()
    batch = scored_batch(lake, file_date)
    # Stored points are whole numbers: cast FLOAT to INT, cutting the fraction toward zero.
    template = empty_calculated(lake)
    stamps = {"created_date": F.lit(None).cast("timestamp"), "updated_date": F.lit(None).cast("timestamp")}
    batch = cast_to_schema(batch.withColumns(stamps), template.schema)
    lake.merge("calculated_race_results", batch, lambda stored, source: merge_scored(stored.select(*template.columns), source, run_at))


def refresh_delivery(lake: Lake, file_date: str, run_at: dt.datetime | None = None) -> None:
    """All four presentation refreshes for one delivery, in dependency order."""
    run_at = run_at or utc_now()
    seasons = refresh_race_results(lake, file_date, run_at)
    refresh_driver_standings(lake, file_date, seasons)
    refresh_constructor_standings(lake, file_date, seasons)
    refresh_calculated_race_results(lake, file_date, run_at)


def rebuild(lake: Lake, run_at: dt.datetime | None = None) -> None:
    """Rebuild every presentation table from the whole processed layer, replacing each whole."""
    run_at = run_at or utc_now()
    rr = race_results_rows(
        lake.read("results"), lake.read("races"), lake.read("circuits"), lake.read("drivers"),
        lake.read("constructors"), run_at,
    )
    lake.replace("race_results", rr)
    stored = lake.read("race_results")
    lake.replace("driver_standings", driver_standings(stored))
    lake.replace("constructor_standings", constructor_standings(stored))
    # As in the refresh, the latest top-ten finish of a driver in a race counts that has a known team and race.
    known = lake.read("results").filter("position <= 10 and driver_id is not null")
    for table, key in (("drivers", "driver_id"), ("constructors", "constructor_id"), ("races", "race_id")):
        known = known.join(lake.read(table).select(key), key, "left_semi")
    finishes = first_by_order(
        known, ["driver_id", "race_id"], [F.datediff(F.lit("2000-01-01"), F.to_date("file_date")), F.col("result_id")]
    )
    scored = scored_rows(finishes, lake.read("drivers"), lake.read("constructors"), lake.read("races"))
    scored = scored.withColumns({
        "points": F.col("points").cast("int"),
        "created_date": F.lit(run_at).cast("timestamp"),
        "updated_date": F.lit(None).cast("timestamp"),
    })
    lake.replace("calculated_race_results", scored.select(*empty_calculated(lake).columns))


# Expected-result SQL (DuckDB dialect, one view per raw feed) describing the presentation layer
# after every delivery went through the pipeline, stated without the incremental steps.
# DELIVERED_RESULTS: one row per (delivery, race, driver), the lowest result_id first.
# RACE_RESULTS_FINAL: for each (race_id, driver_name) the rows of the last delivery whose
# batch held it; NULL names are never replaced.
# CALCULATED_FINAL: per (driver_id, race_id) the first delivery's season, team and name
# and the last delivery's position, points and score.
FINAL_STATE_CTES_SQL = """
delivered_results AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY file_date, race_id, driver_id ORDER BY result_id, position_order NULLS LAST) AS rn
        FROM results) WHERE rn = 1
),
processed_drivers AS (
    SELECT driver_id, driver_ref, car_number AS number, code,
           driver_name.forename || ' ' || driver_name.surname AS name, dob, nationality, file_date
    FROM drivers
),
batch_rows AS (
    SELECT r.race_id, ra.race_year, ra.race_name, ci.location AS circuit_location, d.name AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, co.constructor_name AS team,
           r.grid, r.fastest_lap, r.race_time, r.points, r.finish_position AS position, r.file_date
    FROM delivered_results r
    JOIN races ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuit_id = ra.circuit_id AND ci.file_date = r.file_date
    JOIN processed_drivers d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
    JOIN constructors co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
),
race_results_final AS (
    SELECT b.* FROM batch_rows b
    WHERE b.driver_name IS NULL
       OR b.file_date = (SELECT max(b2.file_date) FROM batch_rows b2
                         WHERE b2.race_id = b.race_id AND b2.driver_name = b.driver_name)
),
driver_standings_final AS (
    SELECT race_year, driver_name, driver_nationality, total_points, wins,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (SELECT race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
                 count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results_final GROUP BY race_year, driver_name, driver_nationality)
),
constructor_standings_final AS (
    SELECT race_year, team, total_points, wins,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
    FROM (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
                 count(*) FILTER (WHERE position = 1) AS wins
          FROM race_results_final GROUP BY race_year, team)
),
scored_rows AS (
    SELECT ra.race_year, co.constructor_name AS team_name, r.driver_id, d.name AS driver_name, r.race_id,
           r.finish_position AS position, CAST(trunc(r.points) AS INTEGER) AS points,
           CAST(11 - r.finish_position AS INTEGER) AS calculated_points, r.file_date
    FROM delivered_results r
    JOIN processed_drivers d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
    JOIN constructors co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
    JOIN races ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
    WHERE r.finish_position <= 10
),
calculated_final AS (
    SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
           l.position, l.points, l.calculated_points
    FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS n FROM scored_rows) f
    JOIN (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS n FROM scored_rows) l
      ON f.driver_id = l.driver_id AND f.race_id = l.race_id AND f.n = 1 AND l.n = 1
)
"""

DRIVER_STANDINGS_SQL = "WITH " + FINAL_STATE_CTES_SQL + " SELECT * FROM driver_standings_final"
CONSTRUCTOR_STANDINGS_SQL = "WITH " + FINAL_STATE_CTES_SQL + " SELECT * FROM constructor_standings_final"
