"""Analyses, ranks and stored-table changes on small made-up rows."""

from __future__ import annotations

from pyspark.sql.types import StructType

from pitwall.operators import ranking, tables
from pitwall.plans import analyses, reports
from pitwall.plans.lake import Lake
from pitwall.session import scratch_path, settings
from pitwall.sources.feeds import RESULTS_SCHEMA
from pitwall.streaming import results_stream


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def test_every_driver_of_a_team_meets_every_one_of_another_season(spark):
    made_up = [(2018, "A", "x", "T", 10.0, 1), (2018, "B", "x", "T", 10.0, 2), (2018, "A", "x", "U", 1.0, 9), (2020, "C", "y", "T", 3.0, 4), (2020, "D", "y", None, 3.0, 4), (2018, "E", "y", None, None, 4)]
    results = spark.createDataFrame(made_up, "race_year int, driver_name string, driver_nationality string, team string, points double, position int")
    got = rows(analyses.season_pairs_by_team(results), "driver_name_a")
    assert got == [("T", "A", "x", 10.0, 1, 1, "C", "y", 3.0, 0, 1), ("T", "B", "x", 10.0, 0, 2, "C", "y", 3.0, 0, 1)]


def test_places_gained_use_the_first_rows_alone(spark):
    qualifying = spark.createDataFrame([(1, 1, 7, 5), (2, 1, 7, 1), (3, 2, 7, 4), (4, 1, 8, 2), (5, 1, None, 3)], "qualify_id long, race_id long, driver_id long, position int")
    results = spark.createDataFrame([(1, 1, 7, 2), (2, 2, 7, 8), (3, 1, 8, None), (4, 1, 8, 1), (5, 1, None, 1)], "result_id long, race_id long, driver_id long, position int")
    races = spark.createDataFrame([(1, 2019), (2, 2019)], "race_id long, race_year int")
    drivers = spark.createDataFrame([(8, "Eight")], "driver_id long, name string")
    assert rows(analyses.places_gained(qualifying, results, races, drivers), "driver_id") == [(2019, 7, None, 2, -0.5)]


def test_stops_count_once_for_the_team_of_the_first_result(spark):
    stops = spark.createDataFrame([(1, 7, 100), (1, 7, None), (1, 8, 50), (1, 9, None)], "race_id long, driver_id long, milliseconds int")
    results = spark.createDataFrame([(1, 1, 7, 3), (2, 1, 7, 4), (3, 1, 8, 3)], "result_id long, race_id long, driver_id long, constructor_id long")
    teams = spark.createDataFrame([(3, "Three")], "constructor_id long, name string")
    assert rows(analyses.team_stops(stops, results, teams), "stops") == [(1, None, None, 1, None), (1, 3, "Three", 3, 150)]


def test_a_stop_ends_a_stint_with_its_lap(spark):
    laps = spark.createDataFrame([(1, 7, lap, None if lap == 5 else lap * 10) for lap in (1, 2, 3, 4, 5)], "race_id long, driver_id long, lap int, milliseconds int")
    stops = spark.createDataFrame([(1, 7, 2), (1, 7, 2), (1, 7, 4), (1, 8, 1)], "race_id long, driver_id long, lap int")
    assert rows(analyses.stints(laps, stops), "stint") == [(1, 7, 1, 1, 2, 2, 2, 10, 15.0), (1, 7, 2, 3, 4, 2, 2, 30, 35.0), (1, 7, 3, 5, 5, 1, 0, None, None)]


def test_driver_states_have_their_periods(spark):
    made_up = [(1, "a", "d1"), (1, "a", "d2"), (1, "b", "d3"), (2, "c", "d1"), (2, "c", "d3"), (3, None, "d2"), (3, None, "d3")]
    drivers = spark.createDataFrame([(i, code, 4, code, "n", None, "z", date) for i, code, date in made_up], "driver_id long, driver_ref string, number int, code string, name string, dob date, nationality string, file_date string")
    got = rows(analyses.driver_states(drivers, ["d1", "d2", "d3"]).select("driver_id", "code", "valid_from", "valid_to"), "driver_id", "valid_from")
    assert got == [(1, "a", "d1", "d3"), (1, "b", "d3", None), (2, "c", "d1", "d2"), (2, "c", "d3", None), (3, None, "d2", None)]


def test_a_global_rank_works_with_thousands_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VALUES_PER_RANGE", 2)
    values = spark.range(6_000).selectExpr("id", "cast(id div 2 as double) as v")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16"}):
        got = ranking.rank_global(values, "v", descending=True, rank_col="r").select("id", "r").collect()
    assert all(row.r == 5_999 - row.id // 2 * 2 for row in got) and len(got) == 6_000


def test_a_season_range_may_have_one_end(spark):
    scored = spark.createDataFrame([(year, "T", 5) for year in (2012, 2014, 2020, 2021)], "race_year int, team_name string, calculated_points int")
    counted = [reports.dominant_teams(scored, a, b, min_rows=1).first().total_races for a, b in ((2014, None), (None, 2014), (2014, 2020), (None, None))]
    assert counted == [3, 2, 2, 4]


def test_rows_that_leave_a_partition_leave_nothing_behind(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS moves")
    name = "moves.moved_races"
    schema = "race_id long, driver_name string, race_year int"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    tables.overwrite_table(spark.createDataFrame([(1, "A", 2019), (2, "A", 2020), (3, "B", 2020)], schema), name, "race_year")
    tables.upsert_table(spark.createDataFrame([(1, "A", 2021), (2, "A", 2021)], schema), name, ["race_id", "driver_name"], "race_year", partition_from_key=False)
    assert rows(spark.table(name), "race_id") == [(1, "A", 2021), (2, "A", 2021), (3, "B", 2020)]


def test_a_delivery_may_land_in_two_parts(spark):
    schema = StructType.fromDDL(RESULTS_SCHEMA + ", file_date STRING")

    def land(path, *results):
        made_up = [(rid, race, drv, 6, 1, 1, pos, "1", pos, 1.0, 1, None, None, None, None, None, None, "1", date) for rid, race, drv, pos, date in results]
        spark.createDataFrame(made_up, schema).coalesce(1).write.mode("append").parquet(path)

    feed, checkpoint = f"{scratch_path(spark, 'feed')}/results.parquet", scratch_path(spark, "parts")
    lake = Lake(spark, scratch_path(spark, "lake"), "p_parts_test", "q_parts_test", race_bucket_width=64)
    lake.reset_layers()
    land(feed, (1, 10, 1, 1, "2021-03-21"), (5, 10, 5, 5, "2021-03-28"))
    results_stream.run_until_caught_up(spark, lake, feed, checkpoint)
    land(feed, (2, 10, 2, 2, "2021-03-21"), (5, 10, 5, 9, "2021-03-21"))
    results_stream.run_until_caught_up(spark, lake, feed, checkpoint)
    assert rows(lake.read("results").select("result_id", "position"), "result_id") == [(1, 1), (2, 2), (5, 5)]


def test_stints_are_sorted_in_as_many_tasks_as_there_are_laps_for(spark, monkeypatch):
    monkeypatch.setattr(analyses, "ROWS_PER_TASK", 2)
    laps = spark.createDataFrame([(1, 1, lap, 90000 + lap) for lap in range(1, 10)], "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT")
    found = analyses.stints(laps, spark.createDataFrame([(1, 1, 4)], "race_id BIGINT, driver_id BIGINT, lap INT"))
    assert ", 5), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.stint, r.first_lap, r.last_lap, r.laps) for r in found.collect()) == [(1, 1, 4, 4), (2, 5, 9, 5)]
