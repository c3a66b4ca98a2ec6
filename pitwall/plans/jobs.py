"""Runnable jobs over an archive of deliveries: ``job(spark, archive_dir) -> DataFrame``.

``archive_dir`` holds one Parquet dataset per raw feed (``<feed>.parquet``), each row
tagged with its delivery date ``file_date``. Jobs that need the lake after a delivery
build it with the real pipeline; a lake built once is reused by later jobs of the same
application that only read it (jobs that change tables work on a lake of their own).
All working storage lives under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.history import VersionedTable
from pitwall.plans import catalog, explore, ingest, pipeline, presentation, reports
from pitwall.plans.lake import PRESENTATION_TABLES, PROCESSED_TABLES, Lake
from pitwall.session import path_exists, scratch_path
from pitwall.sources.readers import ParquetArchive

_BUILT: dict = {}


def _tag(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:10]


def _archive(spark: SparkSession, archive_dir: str) -> ParquetArchive:
    return ParquetArchive(spark, archive_dir)


def _latest(archive: ParquetArchive) -> str:
    return archive.deliveries()[-1]


def new_lake(spark: SparkSession, label: str) -> Lake:
    """A fresh, empty lake with its own databases under the shared checkpoint folder."""
    root = scratch_path(spark, f"lake-{label}")
    tag = _tag(root)
    lake = Lake(spark, root, f"processed_{tag}", f"presentation_{tag}")
    lake.reset_layers()
    return lake


def lake_after(spark: SparkSession, archive_dir: str, upto: str | None = None) -> Lake:
    """The lake after every delivery up to ``upto`` went through the pipeline (read-only use)."""
    archive = _archive(spark, archive_dir)
    upto = upto or _latest(archive)
    key = ("lake", spark.sparkContext.applicationId, archive_dir, upto)
    lake = _BUILT.get(key)
    if lake is not None and all(lake.exists(t) for t in ("results", "race_results")):
        return lake
    lake = new_lake(spark, "after-" + upto)
    pipeline.replay(lake, archive, upto, reset=False)
    _BUILT[key] = lake
    return lake


def _midnight(file_date: str) -> dt.datetime:
    return dt.datetime.fromisoformat(file_date).replace(tzinfo=dt.timezone.utc)


# -- ingestion -------------------------------------------------------------------------------


def _ingest_one(spark: SparkSession, archive_dir: str, feed: str, upto: str | None = None, data_source: str = "") -> DataFrame:
    archive = _archive(spark, archive_dir)
    deliveries = archive.deliveries()
    upto = upto or deliveries[-1]
    lake = new_lake(spark, f"ingest-{feed}")
    if ingest.FEEDS[feed].load == "overwrite":
        ingest.ingest_feed(lake, archive, feed, upto, data_source)
    else:
        for d in deliveries:
            if d > upto:
                break
            ingest.ingest_feed(lake, archive, feed, d, data_source)
    return lake.read(feed)


def ingest_circuits(spark, archive_dir, file_date=None, data_source=""):
    """Processed circuits after loading the circuits feed of one delivery (replaced whole)."""
    return _ingest_one(spark, archive_dir, "circuits", file_date, data_source)


def ingest_races(spark, archive_dir, file_date=None, data_source=""):
    """Processed races of one delivery, with start timestamps, laid out by season."""
    return _ingest_one(spark, archive_dir, "races", file_date, data_source)


def ingest_constructors(spark, archive_dir, file_date=None, data_source=""):
    return _ingest_one(spark, archive_dir, "constructors", file_date, data_source)


def ingest_drivers(spark, archive_dir, file_date=None, data_source=""):
    return _ingest_one(spark, archive_dir, "drivers", file_date, data_source)


def ingest_results(spark, archive_dir, file_date=None, data_source=""):
    """Processed results after de-duplicating and upserting every delivery up to the date."""
    return _ingest_one(spark, archive_dir, "results", file_date, data_source)


def ingest_pit_stops(spark, archive_dir, file_date=None, data_source=""):
    return _ingest_one(spark, archive_dir, "pit_stops", file_date, data_source)


def ingest_lap_times(spark, archive_dir, file_date=None, data_source=""):
    return _ingest_one(spark, archive_dir, "lap_times", file_date, data_source)


def ingest_qualifying(spark, archive_dir, file_date=None, data_source=""):
    return _ingest_one(spark, archive_dir, "qualifying", file_date, data_source)


def ingest_delivery(spark, archive_dir, file_date=None, data_source=""):
    """Load the eight feeds of one delivery (earlier ones already loaded); rows read and held per table."""
    archive = _archive(spark, archive_dir)
    deliveries = archive.deliveries()
    file_date = file_date or deliveries[-1]
    lake = new_lake(spark, "delivery")
    for d in deliveries:
        if d >= file_date:
            break
        ingest.ingest_delivery(lake, archive, d, data_source, count_rows=False)
    report = ingest.ingest_delivery(lake, archive, file_date, data_source, count_rows=True)
    return spark.createDataFrame(report, "table_name STRING, rows_read BIGINT, rows_held BIGINT")


def reload_from_cutover(spark, archive_dir, processed_db="processed", presentation_db="presentation"):
    """Drop and recreate both layers, replay every delivery through ingestion and refresh."""
    archive = _archive(spark, archive_dir)
    lake = Lake(spark, scratch_path(spark, "lake-reload"), processed_db, presentation_db)
    pipeline.replay(lake, archive, reset=True)
    counts = [(t, lake.count(t)) for t in (*PROCESSED_TABLES, *PRESENTATION_TABLES)]
    return spark.createDataFrame(counts, "table_name STRING, rows_held BIGINT")


# -- presentation -----------------------------------------------------------------------------


def refresh_race_results(spark, archive_dir, file_date=None):
    return lake_after(spark, archive_dir, file_date).read("race_results")


def affected_seasons(spark, archive_dir, file_date=None):
    archive = _archive(spark, archive_dir)
    file_date = file_date or _latest(archive)
    return presentation.affected_seasons(lake_after(spark, archive_dir, file_date), file_date)


def refresh_driver_standings(spark, archive_dir, file_date=None):
    return lake_after(spark, archive_dir, file_date).read("driver_standings")


def refresh_constructor_standings(spark, archive_dir, file_date=None):
    return lake_after(spark, archive_dir, file_date).read("constructor_standings")


def refresh_calculated_race_results(spark, archive_dir, file_date=None):
    return lake_after(spark, archive_dir, file_date).read("calculated_race_results")


def rebuild_presentation(spark, archive_dir):
    """Load all deliveries into the processed layer, then rebuild every presentation table whole."""
    archive = _archive(spark, archive_dir)
    lake = new_lake(spark, "rebuild")
    pipeline.ingest_only(lake, archive)
    presentation.rebuild(lake)
    return lake.read("race_results")


def delivery_end_to_end(spark, archive_dir, file_date=None):
    """Earlier deliveries through the pipeline, then this one, then the driver dominance ranking."""
    archive = _archive(spark, archive_dir)
    deliveries = archive.deliveries()
    file_date = file_date or deliveries[-1]
    lake = new_lake(spark, "end-to-end")
    for d in deliveries:
        if d > file_date:
            break
        pipeline.process_delivery(lake, archive, d)
    return reports.ranked_drivers(lake.read("calculated_race_results"))


# -- reports ----------------------------------------------------------------------------------


def _scored(spark, archive_dir):
    return lake_after(spark, archive_dir).read("calculated_race_results")


def dominant_drivers(spark, archive_dir, year_from=2011, year_to=2020, min_rows=50):
    return reports.dominant_drivers(_scored(spark, archive_dir), year_from, year_to, min_rows)


def dominant_teams(spark, archive_dir, year_from=None, year_to=None, min_rows=100):
    return reports.dominant_teams(_scored(spark, archive_dir), year_from, year_to, min_rows)


def ranked_drivers(spark, archive_dir, min_rows=50):
    return reports.ranked_drivers(_scored(spark, archive_dir), min_rows)


def ranked_teams(spark, archive_dir, min_rows=100):
    return reports.ranked_teams(_scored(spark, archive_dir), min_rows)


def top_driver_trend(spark, archive_dir, k=10, min_rows=50):
    return reports.top_driver_trend(_scored(spark, archive_dir), k, min_rows)


def top_team_trend(spark, archive_dir, k=5, min_rows=100):
    return reports.top_team_trend(_scored(spark, archive_dir), k, min_rows)


# -- exploration ------------------------------------------------------------------------------


def _drivers(spark, archive_dir):
    return lake_after(spark, archive_dir).read("drivers")


def nationality_counts(spark, archive_dir, min_count=100):
    return explore.nationality_counts(_drivers(spark, archive_dir), min_count)


def age_rank_by_nationality(spark, archive_dir):
    return explore.age_rank_by_nationality(_drivers(spark, archive_dir))


def drivers_by_nationality(spark, archive_dir):
    return explore.drivers_by_nationality(_drivers(spark, archive_dir))


def driver_text_functions(spark, archive_dir):
    return explore.driver_text_functions(_drivers(spark, archive_dir))


def driver_table_profile(spark, archive_dir):
    return explore.driver_table_profile(_drivers(spark, archive_dir))


def first_rows(spark, archive_dir, n=10):
    return explore.first_rows(_drivers(spark, archive_dir), n)


def drivers_sorted(spark, archive_dir):
    return explore.drivers_sorted(_drivers(spark, archive_dir))


def _calendar(spark, archive_dir):
    lake = lake_after(spark, archive_dir)
    return explore.circuits_and_races(lake.read("circuits"), lake.read("races"))


def join_inner(spark, archive_dir):
    return explore.join_circuits_races(*_calendar(spark, archive_dir), "inner")


def join_left(spark, archive_dir):
    return explore.join_circuits_races(*_calendar(spark, archive_dir), "left")


def join_right(spark, archive_dir):
    return explore.join_circuits_races(*_calendar(spark, archive_dir), "right")


def join_full(spark, archive_dir):
    return explore.join_circuits_races(*_calendar(spark, archive_dir), "full")


def join_semi(spark, archive_dir):
    return explore.circuits_with_races(*_calendar(spark, archive_dir))


def join_anti(spark, archive_dir):
    return explore.races_without_circuit(*_calendar(spark, archive_dir))


def join_cross(spark, archive_dir):
    return explore.race_circuit_pairs(*_calendar(spark, archive_dir))


def filter_races_season(spark, archive_dir, season=2019, max_round=5):
    return explore.filter_races_season(lake_after(spark, archive_dir).read("races"), season, max_round)


def partition_summary(spark, archive_dir):
    return explore.partition_summary(lake_after(spark, archive_dir).read("races"), "race_year")


def season_driver_summary(spark, archive_dir, season=2020):
    return explore.season_driver_summary(lake_after(spark, archive_dir).read("race_results"), season)


def season_points_rank(spark, archive_dir, seasons=(2019, 2020)):
    return explore.season_points_rank(lake_after(spark, archive_dir).read("race_results"), seasons)


def compare_seasons(spark, archive_dir, season_a=2018, season_b=2020):
    return explore.compare_seasons(lake_after(spark, archive_dir).read("driver_standings"), season_a, season_b)


def lap_time_profile(spark, archive_dir):
    """Lap counts and lap-time figures per race and driver over the processed lap times."""
    return explore.lap_time_profile(lake_after(spark, archive_dir).read("lap_times"))


def pit_stop_summary(spark, archive_dir):
    """Stops, total and longest stop time per race and driver over the processed pit stops."""
    return explore.pit_stop_summary(lake_after(spark, archive_dir).read("pit_stops"))


# -- load checks ------------------------------------------------------------------------------


def batch_profile(spark, archive_dir):
    return explore.batch_profile(_archive(spark, archive_dir).all_rows("results"))


def duplicate_keys(spark, archive_dir):
    return explore.duplicate_keys(_archive(spark, archive_dir).all_rows("results"))


def load_reconciliation(spark, archive_dir, file_date=None):
    """One delivery's row counts: raw, de-duplicated, loaded, scored, and the scored table total."""
    archive = _archive(spark, archive_dir)
    file_date = file_date or _latest(archive)
    lake = lake_after(spark, archive_dir, file_date)
    raw = archive.delivery("results", file_date)
    counts = (
        file_date,
        raw.count(),
        ingest.dedupe_results(raw).count(),
        lake.read("results").filter(F.col("file_date") == F.lit(file_date)).count(),
        presentation.scored_batch(lake, file_date).count(),
        lake.read("calculated_race_results").count(),
    )
    return spark.createDataFrame(
        [counts],
        "file_date STRING, raw_rows BIGINT, deduped_rows BIGINT, loaded_rows BIGINT, scored_rows BIGINT, scored_total BIGINT",
    )


# -- version history --------------------------------------------------------------------------

DRIVERS_MERGE_SCHEMA = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"


def driver_day_source(archive: ParquetArchive, file_date: str, upper: bool) -> DataFrame:
    """One delivery of drivers as merge source rows; later deliveries arrive upper-cased."""
    d = archive.delivery("drivers", file_date)
    fore, sur = F.col("driver_name.forename"), F.col("driver_name.surname")
    if upper:
        fore, sur = F.upper(fore), F.upper(sur)
    return d.select("driver_id", "dob", fore.alias("forename"), sur.alias("surname"))


def merge_driver_day(table: VersionedTable, source: DataFrame, file_date: str) -> None:
    from pitwall.operators.merge import src

    day = F.lit(dt.date.fromisoformat(file_date))
    table.merge(
        source,
        ["driver_id"],
        on_update={"dob": src("dob"), "forename": src("forename"), "surname": src("surname"), "updated_date": day},
        on_insert={
            "driver_id": src("driver_id"), "dob": src("dob"), "forename": src("forename"), "surname": src("surname"),
            "created_date": day, "updated_date": F.lit(None).cast("date"),
        },
        committed_at=_midnight(file_date),
    )


def build_driver_history(spark: SparkSession, archive_dir: str, label: str = "drivers-merge", upto_version: int | None = None) -> VersionedTable:
    """drivers_merge: created empty as version 0, then one merge per delivery (versions 1..n)."""
    archive = _archive(spark, archive_dir)
    deliveries = archive.deliveries()
    table = VersionedTable.create(spark, scratch_path(spark, label), DRIVERS_MERGE_SCHEMA, committed_at=_midnight(deliveries[0]))
    for i, d in enumerate(deliveries, start=1):
        if upto_version is not None and i > upto_version:
            break
        merge_driver_day(table, driver_day_source(archive, d, upper=i > 1), d)
    return table


def driver_history(spark: SparkSession, archive_dir: str) -> VersionedTable:
    """The shared drivers_merge history (read-only use)."""
    key = ("history", spark.sparkContext.applicationId, archive_dir)
    table = _BUILT.get(key)
    if table is None or not path_exists(spark, table.log_path):
        table = build_driver_history(spark, archive_dir)
        _BUILT[key] = table
    return table


def merge_driver_days(spark, archive_dir):
    return driver_history(spark, archive_dir).current()


def merge_insert_only(spark, archive_dir):
    """drivers_merge after the first delivery, plus the latest delivery's drivers whose id is new."""
    archive = _archive(spark, archive_dir)
    latest = _latest(archive)
    table = build_driver_history(spark, archive_dir, "drivers-insert-only", upto_version=1)
    source = driver_day_source(archive, latest, upper=False).withColumns(
        {"created_date": F.lit(dt.date.fromisoformat(latest)), "updated_date": F.lit(None).cast("date")}
    )
    table.merge_insert_only(source, ["driver_id"], committed_at=_midnight(latest))
    return table.current()


def as_of_version(spark, archive_dir, n=2):
    return driver_history(spark, archive_dir).as_of_version(n)


def as_of_timestamp(spark, archive_dir, ts=dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)):
    return driver_history(spark, archive_dir).as_of_timestamp(ts)


def table_history(spark, archive_dir):
    return driver_history(spark, archive_dir).history()


def restore_deleted_rows(spark, archive_dir):
    """Delete drivers born before 1970 (version 4), then restore them from version 3 (version 5)."""
    table = build_driver_history(spark, archive_dir, "drivers-restore")
    latest = table.latest_version()
    table.delete(F.col("dob") < F.lit(dt.date(1970, 1, 1)))
    table.restore_missing(latest, ["driver_id"])
    return table.current()


def purge_history(spark, archive_dir, retain_hours=0):
    table = build_driver_history(spark, archive_dir, "drivers-purge")
    table.purge(retain_hours)
    return table.current()


def adopt_parquet(spark, archive_dir):
    """Write processed circuits as plain Parquet, then start its history in place (version 0)."""
    circuits = ingest_circuits(spark, archive_dir)
    path = scratch_path(spark, "circuits-parquet")
    circuits.write.mode("errorifexists").parquet(path)
    table = VersionedTable.adopt(spark, path)
    return table.as_of_version(0)


def _raw_results_table(spark, archive_dir, label):
    archive = _archive(spark, archive_dir)
    rows = archive.all_rows("results")
    return VersionedTable.create(spark, scratch_path(spark, label), rows.schema, rows=rows)


def update_where(spark, archive_dir):
    """Rescore in place: points = 21 - position, then 11 - position, where position <= 10."""
    table = _raw_results_table(spark, archive_dir, "results-update")
    top = F.col("finish_position") <= 10
    table.update(top, {"points": F.lit(21) - F.col("finish_position")})
    table.update(top, {"points": F.lit(11) - F.col("finish_position")})
    return table.current()


def delete_where(spark, archive_dir):
    """Delete rows outside the top ten, then rows without points."""
    table = _raw_results_table(spark, archive_dir, "results-delete")
    table.delete(F.col("finish_position") > 10)
    table.delete(F.col("points") == 0)
    return table.current()


# -- catalog objects --------------------------------------------------------------------------

RACE_RESULTS_COLUMNS = presentation.RACE_RESULTS_COLUMNS
EXTERNAL_SCHEMA = (
    "race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, driver_name STRING, "
    "driver_number INT, driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
    "points FLOAT, position INT, created_date TIMESTAMP"
)


def _demo_db(spark: SparkSession) -> str:
    """The ``demo`` database, created for this application under the shared checkpoint folder."""
    if not spark.catalog.databaseExists("demo"):
        catalog.ensure_database(spark, "demo", scratch_path(spark, "demo-db"))
    return "demo"


def managed_table(spark, archive_dir):
    """Save race_results as a managed table, drop it with its files, save it again, read it by name."""
    rr = lake_after(spark, archive_dir).read("race_results")
    name = f"{_demo_db(spark)}.race_results_python"
    catalog.drop_table(spark, name)
    location = catalog.save_managed(rr, name)
    catalog.drop_table(spark, name)
    if spark.catalog.tableExists(name) or path_exists(spark, location):
        raise RuntimeError("dropping a managed table must remove its name and its files")
    catalog.save_managed(rr, name)
    return spark.table(name).select(*RACE_RESULTS_COLUMNS)


def external_table(spark, archive_dir, season=2020):
    """A typed external table: create at a location, insert by name, drop (files stay), re-register."""
    rr = lake_after(spark, archive_dir).read("race_results")
    name = f"{_demo_db(spark)}.race_results_sql"
    location = scratch_path(spark, "external-race-results")
    catalog.drop_table(spark, name)
    catalog.create_external(spark, name, EXTERNAL_SCHEMA, location)
    catalog.insert_by_name(rr.filter(F.col("race_year") == F.lit(season)), name)
    catalog.drop_table(spark, name)
    if not path_exists(spark, location):
        raise RuntimeError("dropping an external table must keep its files")
    catalog.create_external(spark, name, EXTERNAL_SCHEMA, location)
    return spark.table(name)


def create_table_as(spark, archive_dir):
    """Scored top-ten finishes of all processed results, materialised once with CTAS."""
    lake = lake_after(spark, archive_dir)
    name = f"{_demo_db(spark)}.calculated_race_results_{_tag(lake.root)}"
    query = f"""
        SELECT d.name AS driver_name, c.name AS team_name, ra.race_year, r.position, r.points,
               CAST(11 - r.position AS INT) AS calculated_points
        FROM {lake.name('results')} r
        JOIN {lake.name('drivers')} d ON r.driver_id = d.driver_id
        JOIN {lake.name('constructors')} c ON r.constructor_id = c.constructor_id
        JOIN {lake.name('races')} ra ON r.race_id = ra.race_id
        WHERE r.position <= 10
    """
    catalog.create_table_as(spark, name, query)
    catalog.create_table_as(spark, name, query)
    return spark.table(name)


def insert_select(spark, archive_dir):
    """Append each delivery's drivers, then all drivers again, into a typed table: every row twice."""
    archive = _archive(spark, archive_dir)
    name = f"{_demo_db(spark)}.drivers_txn"
    catalog.drop_table(spark, name)
    spark.sql(f"CREATE TABLE {name} (driver_id BIGINT, dob DATE, forename STRING, surname STRING, file_date STRING) USING parquet")
    rows = archive.all_rows("drivers").select(
        "driver_id", "dob", F.col("driver_name.forename").alias("forename"),
        F.col("driver_name.surname").alias("surname"), "file_date",
    )
    for d in archive.deliveries():
        catalog.insert_by_name(rows.filter(F.col("file_date") == F.lit(d)), name)
    catalog.insert_by_name(rows, name)
    return spark.table(name)


def overwrite_partitions(spark, archive_dir, partition="race_id"):
    """Load each delivery's lap times replacing only the partitions it contains."""
    archive = _archive(spark, archive_dir)
    name = f"{_demo_db(spark)}.lap_times_{_tag(scratch_path(spark, 'x'))}"
    for d in archive.deliveries():
        rows = archive.delivery("lap_times", d).withColumn("file_date", F.lit(d))
        catalog.replace_partitions(rows, name, partition)
    cols = ["race_id", "driver_id", "lap", "running_position", "lap_time", "milliseconds", "file_date"]
    return spark.table(name).select(*cols)


def reload_partitions(spark, archive_dir):
    """Load each delivery's raw results by dropping the race partitions it holds, then appending."""
    archive = _archive(spark, archive_dir)
    name = f"{_demo_db(spark)}.results_{_tag(scratch_path(spark, 'x'))}"
    rows_all = archive.all_rows("results")
    for d in archive.deliveries():
        catalog.reload_partitions(rows_all.filter(F.col("file_date") == F.lit(d)), name, "race_id")
    return spark.table(name).select(*rows_all.columns)


def temp_view(spark, archive_dir, p=2020):
    rr = lake_after(spark, archive_dir).read("race_results")
    return catalog.temp_view_query(spark, rr, "v_race_results", "SELECT * FROM v_race_results WHERE race_year = :p", {"p": p})


def global_temp_view(spark, archive_dir, season=2019):
    rr = lake_after(spark, archive_dir).read("race_results")
    return catalog.global_view_from_other_session(spark, rr.filter(F.col("race_year") == F.lit(season)), "gv_race_results")


def permanent_view(spark, archive_dir, season=2014):
    lake = lake_after(spark, archive_dir)
    name = f"{_demo_db(spark)}.pv_race_results"
    catalog.permanent_view(spark, name, f"SELECT * FROM {lake.name('race_results')} WHERE race_year = {int(season)}")
    return spark.newSession().table(name).select(*RACE_RESULTS_COLUMNS)


def write_path(spark, archive_dir):
    """Overwrite a path twice, then show that an error-if-exists write fails and changes nothing."""
    archive = _archive(spark, archive_dir)
    cutover, *later = archive.deliveries()
    rows = archive.all_rows("results")
    path = scratch_path(spark, "export-results")
    for d in later:
        catalog.export(rows.filter(F.col("file_date") == F.lit(d)), path, "overwrite")
    try:
        catalog.export(rows.filter(F.col("file_date") == F.lit(cutover)), path, "errorifexists")
    except Exception as exc:  # the refusal is the expected outcome
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError("an error-if-exists write to an existing path must fail")
    return spark.read.schema(rows.schema).parquet(path)


# Expected-result SQL (DuckDB, one view per raw feed) for the deterministic jobs above.
_DRIVER_DAYS = """
WITH days AS (SELECT DISTINCT file_date FROM drivers),
src AS (
    SELECT driver_id, dob,
           CASE WHEN file_date = (SELECT min(file_date) FROM days) THEN driver_name.forename
                ELSE upper(driver_name.forename) END AS forename,
           CASE WHEN file_date = (SELECT min(file_date) FROM days) THEN driver_name.surname
                ELSE upper(driver_name.surname) END AS surname,
           file_date
    FROM drivers
    WHERE file_date IN (SELECT file_date FROM days ORDER BY file_date LIMIT {versions})
),
k AS (SELECT driver_id, min(file_date) AS first_day, max(file_date) AS last_day FROM src GROUP BY driver_id)
SELECT s.driver_id, s.dob, s.forename, s.surname, CAST(k.first_day AS DATE) AS created_date,
       CASE WHEN k.last_day > k.first_day THEN CAST(k.last_day AS DATE) END AS updated_date
FROM src s JOIN k ON s.driver_id = k.driver_id AND s.file_date = k.last_day
"""
MERGE_DRIVER_DAYS_SQL = _DRIVER_DAYS.format(versions=1000)
AS_OF_VERSION_SQL = _DRIVER_DAYS.format(versions=2)
AS_OF_TIMESTAMP_SQL = _DRIVER_DAYS.format(versions=2)
RESTORE_DELETED_ROWS_SQL = MERGE_DRIVER_DAYS_SQL
PURGE_HISTORY_SQL = MERGE_DRIVER_DAYS_SQL
MERGE_INSERT_ONLY_SQL = """
WITH first_day AS (SELECT min(file_date) AS d FROM drivers), last_day AS (SELECT max(file_date) AS d FROM drivers),
v1 AS (
    SELECT driver_id, dob, driver_name.forename AS forename, driver_name.surname AS surname,
           CAST(file_date AS DATE) AS created_date, CAST(NULL AS DATE) AS updated_date
    FROM drivers WHERE file_date = (SELECT d FROM first_day)
)
SELECT * FROM v1
UNION ALL
SELECT driver_id, dob, driver_name.forename, driver_name.surname, CAST(file_date AS DATE), CAST(NULL AS DATE)
FROM drivers WHERE file_date = (SELECT d FROM last_day) AND driver_id NOT IN (SELECT driver_id FROM v1)
"""
UPDATE_WHERE_SQL = """
SELECT * REPLACE (CASE WHEN finish_position <= 10 THEN CAST(11 - finish_position AS FLOAT) ELSE points END AS points)
FROM results
"""
DELETE_WHERE_SQL = """
SELECT * FROM results WHERE NOT coalesce(finish_position > 10, false) AND NOT coalesce(points = 0, false)
"""
INSERT_SELECT_SQL = """
SELECT driver_id, dob, driver_name.forename AS forename, driver_name.surname AS surname, file_date FROM drivers
UNION ALL
SELECT driver_id, dob, driver_name.forename, driver_name.surname, file_date FROM drivers
"""
OVERWRITE_PARTITIONS_SQL = """
SELECT race_id, driver_id, lap, running_position, lap_time, milliseconds, file_date FROM lap_times l
WHERE file_date = (SELECT max(file_date) FROM lap_times l2 WHERE l2.race_id = l.race_id)
"""
RELOAD_PARTITIONS_SQL = """
SELECT * FROM results r WHERE file_date = (SELECT max(file_date) FROM results r2 WHERE r2.race_id = r.race_id)
"""
WRITE_PATH_SQL = "SELECT * FROM results WHERE file_date = (SELECT max(file_date) FROM results)"
_PROCESSED_COUNTS = """
delivered_keys AS (
    SELECT 'results' AS t, count(DISTINCT (result_id, race_id)) AS n FROM delivered_results WHERE file_date <= {d}
    UNION ALL SELECT 'pit_stops', count(DISTINCT (race_id, driver_id, stop)) FROM pit_stops WHERE file_date <= {d}
    UNION ALL SELECT 'lap_times', count(DISTINCT (race_id, driver_id, lap)) FROM lap_times WHERE file_date <= {d}
    UNION ALL SELECT 'qualifying', count(DISTINCT (qualify_id, race_id)) FROM qualifying WHERE file_date <= {d}
    UNION ALL SELECT 'circuits', count(*) FROM circuits WHERE file_date = {d}
    UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = {d}
    UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = {d}
    UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = {d}
)
"""


def _with_final_state(body: str) -> str:
    return "WITH " + presentation.FINAL_STATE_CTES_SQL + ", " + body


LATEST_DELIVERY = "(SELECT max(file_date) FROM results)"
INGEST_DELIVERY_SQL = _with_final_state(_PROCESSED_COUNTS.format(d=LATEST_DELIVERY) + """,
read_rows AS (
    SELECT 'circuits' AS t, count(*) AS n FROM circuits WHERE file_date = {d}
    UNION ALL SELECT 'races', count(*) FROM races WHERE file_date = {d}
    UNION ALL SELECT 'constructors', count(*) FROM constructors WHERE file_date = {d}
    UNION ALL SELECT 'drivers', count(*) FROM drivers WHERE file_date = {d}
    UNION ALL SELECT 'results', count(*) FROM results WHERE file_date = {d}
    UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops WHERE file_date = {d}
    UNION ALL SELECT 'lap_times', count(*) FROM lap_times WHERE file_date = {d}
    UNION ALL SELECT 'qualifying', count(*) FROM qualifying WHERE file_date = {d}
)
SELECT r.t AS table_name, r.n AS rows_read, k.n AS rows_held FROM read_rows r JOIN delivered_keys k ON r.t = k.t
""".format(d=LATEST_DELIVERY))
RELOAD_FROM_CUTOVER_SQL = _with_final_state(_PROCESSED_COUNTS.format(d=LATEST_DELIVERY) + """
SELECT t AS table_name, n AS rows_held FROM delivered_keys
UNION ALL SELECT 'race_results', count(*) FROM race_results_final
UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings_final
UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings_final
UNION ALL SELECT 'calculated_race_results', count(*) FROM calculated_final
""")
LOAD_RECONCILIATION_SQL = _with_final_state("""
latest AS (SELECT max(file_date) AS d FROM results),
processed_results AS (
    SELECT * FROM delivered_results r
    WHERE file_date = (SELECT max(file_date) FROM delivered_results r2 WHERE r2.result_id = r.result_id AND r2.race_id = r.race_id)
)
SELECT (SELECT d FROM latest) AS file_date,
       (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM latest)) AS raw_rows,
       (SELECT count(*) FROM delivered_results WHERE file_date = (SELECT d FROM latest)) AS deduped_rows,
       (SELECT count(*) FROM processed_results WHERE file_date = (SELECT d FROM latest)) AS loaded_rows,
       (SELECT count(*) FROM scored_rows WHERE file_date = (SELECT d FROM latest)) AS scored_rows,
       (SELECT count(*) FROM calculated_final) AS scored_total
""")
CREATE_TABLE_AS_SQL = _with_final_state("""
processed_results AS (
    SELECT * FROM delivered_results r
    WHERE file_date = (SELECT max(file_date) FROM delivered_results r2 WHERE r2.result_id = r.result_id AND r2.race_id = r.race_id)
),
latest AS (SELECT max(file_date) AS d FROM drivers)
SELECT d.name AS driver_name, co.constructor_name AS team_name, ra.race_year, r.finish_position AS position, r.points,
       CAST(11 - r.finish_position AS INTEGER) AS calculated_points
FROM processed_results r
JOIN processed_drivers d ON d.driver_id = r.driver_id AND d.file_date = (SELECT d FROM latest)
JOIN constructors co ON co.constructor_id = r.constructor_id AND co.file_date = (SELECT d FROM latest)
JOIN races ra ON ra.race_id = r.race_id AND ra.file_date = (SELECT d FROM latest)
WHERE r.finish_position <= 10
""")


# Expected-result SQL for jobs whose output also carries a run timestamp (ingestion_date,
# created_date, updated_date or a query time); these state every other column.
_LATEST = "(SELECT max(file_date) FROM {feed})"
INGEST_CIRCUITS_ROWS_SQL = f"""
SELECT circuit_id, circuit_ref, circuit_name AS name, location, country, lat AS latitude, lng AS longitude,
       alt AS altitude, '' AS data_source, file_date
FROM circuits WHERE file_date = {_LATEST.format(feed='circuits')}
"""
INGEST_RACES_ROWS_SQL = f"""
SELECT race_id, race_year, round, circuit_id, race_name AS name,
       CASE WHEN regexp_full_match(start_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(strftime(race_date, '%Y-%m-%d') || ' ' || start_time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       '' AS data_source, file_date
FROM races WHERE file_date = {_LATEST.format(feed='races')}
"""
INGEST_CONSTRUCTORS_ROWS_SQL = f"""
SELECT constructor_id, constructor_ref, constructor_name AS name, nationality, '' AS data_source, file_date
FROM constructors WHERE file_date = {_LATEST.format(feed='constructors')}
"""
INGEST_DRIVERS_ROWS_SQL = f"""
SELECT driver_id, driver_ref, car_number AS number, code, driver_name.forename || ' ' || driver_name.surname AS name,
       dob, nationality, '' AS data_source, file_date
FROM drivers WHERE file_date = {_LATEST.format(feed='drivers')}
"""
INGEST_RESULTS_ROWS_SQL = "WITH " + presentation.FINAL_STATE_CTES_SQL + """
SELECT result_id, race_id, driver_id, constructor_id, car_number AS number, grid, finish_position AS position,
       position_text, position_order, points, laps, race_time AS time, milliseconds, fastest_lap,
       fastest_lap_rank AS rank, fastest_lap_time, fastest_lap_speed, '' AS data_source, file_date
FROM delivered_results r
WHERE file_date = (SELECT max(file_date) FROM delivered_results r2 WHERE r2.result_id = r.result_id AND r2.race_id = r.race_id)
"""
_UPSERTED = """
WITH copies AS (SELECT DISTINCT * FROM {feed}),
latest AS (SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY {keys}) AS last_day FROM copies) WHERE file_date = last_day)
SELECT {columns}, '' AS data_source, file_date FROM latest
"""
INGEST_PIT_STOPS_ROWS_SQL = _UPSERTED.format(
    feed="pit_stops", keys="race_id, driver_id, stop",
    columns="race_id, driver_id, stop, lap, clock_time AS time, duration, milliseconds")
INGEST_LAP_TIMES_ROWS_SQL = _UPSERTED.format(
    feed="lap_times", keys="race_id, driver_id, lap",
    columns="race_id, driver_id, lap, running_position AS position, lap_time AS time, milliseconds")
INGEST_QUALIFYING_ROWS_SQL = _UPSERTED.format(
    feed="qualifying", keys="qualify_id, race_id",
    columns="qualify_id, race_id, driver_id, constructor_id, car_number AS number, qualifying_position AS position, q1, q2, q3")
RACE_RESULTS_ROWS_SQL = "WITH " + presentation.FINAL_STATE_CTES_SQL + """
SELECT r.race_id, r.race_year, r.race_name, ra.race_timestamp AS race_date, r.circuit_location, r.driver_name,
       r.driver_number, r.driver_nationality, r.team, r.grid, r.fastest_lap, r.race_time, r.points, r.position, r.file_date
FROM race_results_final r
JOIN (SELECT race_id, file_date,
             CASE WHEN regexp_full_match(start_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(strftime(race_date, '%Y-%m-%d') || ' ' || start_time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
      FROM races) ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
"""
CALCULATED_ROWS_SQL = "WITH " + presentation.FINAL_STATE_CTES_SQL + " SELECT * FROM calculated_final"
AFFECTED_SEASONS_ROWS_SQL = (
    "SELECT * FROM (" + RACE_RESULTS_ROWS_SQL + ") WHERE race_year IN (SELECT race_year FROM ("
    + RACE_RESULTS_ROWS_SQL + ") WHERE file_date = (SELECT max(file_date) FROM results))"
)
REBUILD_PRESENTATION_ROWS_SQL = "WITH " + presentation.FINAL_STATE_CTES_SQL + """,
processed_results AS (
    SELECT * FROM delivered_results r
    WHERE file_date = (SELECT max(file_date) FROM delivered_results r2 WHERE r2.result_id = r.result_id AND r2.race_id = r.race_id)
),
latest AS (SELECT max(file_date) AS d FROM races)
SELECT r.race_id, ra.race_year, ra.race_name,
       CASE WHEN regexp_full_match(ra.start_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(strftime(ra.race_date, '%Y-%m-%d') || ' ' || ra.start_time, '%Y-%m-%d %H:%M:%S') END AS race_date,
       ci.location AS circuit_location, d.name AS driver_name, d.number AS driver_number,
       d.nationality AS driver_nationality, co.constructor_name AS team, r.grid, r.fastest_lap, r.race_time,
       r.points, r.finish_position AS position, r.file_date
FROM processed_results r
JOIN races ra ON ra.race_id = r.race_id AND ra.file_date = (SELECT d FROM latest)
JOIN circuits ci ON ci.circuit_id = ra.circuit_id AND ci.file_date = (SELECT d FROM latest)
JOIN processed_drivers d ON d.driver_id = r.driver_id AND d.file_date = (SELECT d FROM latest)
JOIN constructors co ON co.constructor_id = r.constructor_id AND co.file_date = (SELECT d FROM latest)
"""
TEMP_VIEW_ROWS_SQL = "SELECT * FROM (" + RACE_RESULTS_ROWS_SQL + ") WHERE race_year = 2020"
GLOBAL_TEMP_VIEW_ROWS_SQL = "SELECT * FROM (" + RACE_RESULTS_ROWS_SQL + ") WHERE race_year = 2019"
PERMANENT_VIEW_ROWS_SQL = "SELECT * FROM (" + RACE_RESULTS_ROWS_SQL + ") WHERE race_year = 2014"
MANAGED_TABLE_ROWS_SQL = RACE_RESULTS_ROWS_SQL
EXTERNAL_TABLE_ROWS_SQL = TEMP_VIEW_ROWS_SQL
_LATEST_RACES = """
SELECT race_id, race_year, round, circuit_id, race_name,
       CASE WHEN regexp_full_match(start_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(strftime(race_date, '%Y-%m-%d') || ' ' || start_time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       '' AS data_source, file_date
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
"""
JOIN_ANTI_ROWS_SQL = "SELECT * FROM (" + _LATEST_RACES + """) r WHERE r.race_year = 2019
  AND NOT EXISTS (SELECT 1 FROM circuits c WHERE c.file_date = (SELECT max(file_date) FROM circuits)
                  AND c.circuit_id < 70 AND c.circuit_id = r.circuit_id)"""
FILTER_RACES_SEASON_ROWS_SQL = "SELECT * RENAME (race_name AS name) FROM (" + _LATEST_RACES + ") WHERE race_year = 2019 AND round <= 5"
DRIVER_TEXT_FUNCTIONS_ROWS_SQL = """
WITH d AS (SELECT driver_id, driver_ref, code, driver_name.forename || ' ' || driver_name.surname AS name, dob
           FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))
SELECT driver_id, driver_ref || '-' || code AS new_driver_ref,
       string_split(name, ' ')[1] AS forename, string_split(name, ' ')[2] AS surname,
       strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + 1 AS DATE) AS dob_next
FROM d
"""
