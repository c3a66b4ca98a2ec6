"""Registered jobs against their expected-result SQL (DuckDB over the raw feed tables), plus plan checks."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs, reports
from pitwall.plans.lake import Lake
from pitwall.sources.readers import ParquetArchive

FEEDS = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def test_delivery_read_pushes_the_date_filter_to_the_scan(spark, sf_dir):
    plan = ParquetArchive(spark, sf_dir).delivery("results", "2021-03-28")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan


def test_season_reads_prune_partitions_and_reports_stay_in_the_jvm(spark, sf_dir):
    lake: Lake = jobs.lake_after(spark, sf_dir)
    plan = lake.read_seasons("race_results", [2020])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(race_year" in plan and "race_year#" in plan
    report = reports.ranked_drivers(lake.read("calculated_race_results"))
    text = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "CartesianProduct" not in text
    scored = lake.read("calculated_race_results").filter(F.col("race_year") == 2020).select("driver_name")
    assert "ReadSchema: struct<race_year:int,driver_name:string>" in scored._jdf.queryExecution().executedPlan().toString()


# Jobs whose output carries a run timestamp: every other column is compared.
TIMESTAMPED = {
    "ingest_circuits": (jobs.ingest_circuits, jobs.INGEST_CIRCUITS_ROWS_SQL, ["ingestion_date"]),
    "ingest_races": (jobs.ingest_races, jobs.INGEST_RACES_ROWS_SQL, ["ingestion_date"]),
    "ingest_constructors": (jobs.ingest_constructors, jobs.INGEST_CONSTRUCTORS_ROWS_SQL, ["ingestion_date"]),
    "ingest_drivers": (jobs.ingest_drivers, jobs.INGEST_DRIVERS_ROWS_SQL, ["ingestion_date"]),
    "ingest_results": (jobs.ingest_results, jobs.INGEST_RESULTS_ROWS_SQL, ["ingestion_date"]),
    "ingest_pit_stops": (jobs.ingest_pit_stops, jobs.INGEST_PIT_STOPS_ROWS_SQL, ["ingestion_date"]),
    "ingest_lap_times": (jobs.ingest_lap_times, jobs.INGEST_LAP_TIMES_ROWS_SQL, ["ingestion_date"]),
    "ingest_qualifying": (jobs.ingest_qualifying, jobs.INGEST_QUALIFYING_ROWS_SQL, ["ingestion_date"]),
    "stream_delivery_ingest": (None, jobs.INGEST_RESULTS_ROWS_SQL, ["ingestion_date"]),
    "refresh_race_results": (jobs.refresh_race_results, jobs.RACE_RESULTS_ROWS_SQL, ["created_date"]),
    "refresh_calculated_race_results": (
        jobs.refresh_calculated_race_results, jobs.CALCULATED_ROWS_SQL, ["created_date", "updated_date"]),
    "affected_seasons": (jobs.affected_seasons, jobs.AFFECTED_SEASONS_ROWS_SQL, ["created_date"]),
    "rebuild_presentation": (jobs.rebuild_presentation, jobs.REBUILD_PRESENTATION_ROWS_SQL, ["created_date"]),
    "temp_view": (jobs.temp_view, jobs.TEMP_VIEW_ROWS_SQL, ["created_date"]),
    "global_temp_view": (jobs.global_temp_view, jobs.GLOBAL_TEMP_VIEW_ROWS_SQL, ["created_date"]),
    "permanent_view": (jobs.permanent_view, jobs.PERMANENT_VIEW_ROWS_SQL, ["created_date"]),
    "managed_table": (jobs.managed_table, jobs.MANAGED_TABLE_ROWS_SQL, ["created_date"]),
    "external_table": (jobs.external_table, jobs.EXTERNAL_TABLE_ROWS_SQL, ["created_date"]),
    "join_anti": (jobs.join_anti, jobs.JOIN_ANTI_ROWS_SQL, ["ingestion_date"]),
    "filter_races_season": (jobs.filter_races_season, jobs.FILTER_RACES_SEASON_ROWS_SQL, ["ingestion_date"]),
    "driver_text_functions": (jobs.driver_text_functions, jobs.DRIVER_TEXT_FUNCTIONS_ROWS_SQL, ["seen_at"]),
    "adopt_parquet": (jobs.adopt_parquet, jobs.INGEST_CIRCUITS_ROWS_SQL, ["ingestion_date"]),
}


@pytest.mark.parametrize("name", sorted(TIMESTAMPED))
def test_timestamped_job_matches_expected_sql(spark, sf_dir, duck, multiset, name):
    job, sql, stamps = TIMESTAMPED[name]
    if job is None:
        from pitwall.streaming.results_stream import stream_delivery_ingest as job
    df = job(spark, sf_dir)
    for stamp in stamps:
        if stamp != "updated_date":
            assert df.filter(F.col(stamp).isNull()).count() == 0
    kept = [c for c in df.columns if c not in stamps]
    expected = duck.execute(sql).fetchdf()
    want = multiset(expected[kept].astype(object).where(expected[kept].notna(), None).itertuples(index=False))
    assert multiset(df.select(*kept).collect()) == want


def test_drivers_sorted_order_first_rows_and_history(spark, sf_dir, duck):
    rows = jobs.drivers_sorted(spark, sf_dir).collect()

    def key(r):
        nat = (0, "") if r.nationality is None else (1, r.nationality)
        dob = (1, 0) if r.dob is None else (0, -r.dob.toordinal())
        return nat, dob

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    latest = duck.execute("SELECT count(*) FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)").fetchone()[0]
    assert len(rows) == latest
    first = jobs.first_rows(spark, sf_dir).collect()
    ids = {r.driver_id for r in rows}
    assert len(first) == min(10, latest) and all(r.driver_id in ids for r in first)
    assert jobs.first_rows(spark, sf_dir, 0).count() == 0
    hist = {r.version: r for r in jobs.table_history(spark, sf_dir).collect()}
    assert sorted(hist) == [0, 1, 2, 3] and hist[0].operation == "CREATE"
    per_day = duck.execute("SELECT file_date, count(*) FROM drivers GROUP BY 1 ORDER BY 1").fetchall()
    assert hist[1].rows_inserted == per_day[0][1] and hist[1].rows_updated == 0
    assert all(hist[v].rows_inserted + hist[v].rows_updated == per_day[v - 1][1] for v in (2, 3))
    assert all(hist[v].rows_deleted == 0 for v in hist)
