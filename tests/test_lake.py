"""The lake pipeline on small invented deliveries: ingestion rules, refreshes and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from pitwall.operators.merge import MergeConflictError
from pitwall.plans import  ingest, pipeline, presentation, reports
from pitwall.plans.lake import  Lake
from pitwall.session import scratch_path
from pitwall.sources.feeds import FEED_ORDER, FEEDS
from pitwall.sources.readers import ParquetArchive

D1, D2, D3 = "2021-03-21", "2021-03-28", "2021-04-18"


def result(rid, race, driver, team, pos, points, d, order=None):
    return (rid, race, driver, team, 1, 1, pos, str(pos) if pos else "R", order or pos or 20, points, 50,
            None, None, None, None, None, None, "1", d)


def base_feeds(dates=(D1, D2, D3)):
    """Invented dimension rows, redelivered whole on each date."""
    feeds = {f: [] for f in FEED_ORDER}
    for d in dates:
        feeds["circuits"] += [(1, "alpha", "Alpha Ring", "Alphaville", "Nowhere", 1.0, 2.0, None, "u", d)]
        feeds["races"] += [
            (100, 2020, 1, 1, "Opening", dt.date(2020, 3, 1), "14:10:00", "u", d),
            (101, 2020, 2, 1, "Second", dt.date(2020, 3, 8), "TBC", "u", d),
            (200, 2021, 1, 1, "New season", dt.date(2021, 3, 26), "\\N", "u", d),
        ]
        feeds["constructors"] += [(6, "six", "Team Six", "Nowhere", "u", d), (7, "seven", "Team Seven", "Nowhere", "u", d)]
        feeds["drivers"] += [
            (1, "one", 1, "ONE", ("Ann", "One"), dt.date(1990, 1, 1), "British", "u", d),
            (2, "two", 2, "TWO", ("Bo", "Two"), dt.date(1991, 1, 1), "Indian", "u", d),
            (3, "three", 3, "\\N", ("Cy", None), None, "British", "u", d),
        ]
    return feeds


def write_archive(spark, root, feeds):
    for feed in FEED_ORDER:
        schema = StructType.fromDDL(FEEDS[feed].schema + ", file_date STRING")
        spark.createDataFrame(feeds.get(feed, []), schema).write.parquet(f"{root}/{feed}.parquet")
    return ParquetArchive(spark, root)


@pytest.fixture
def archive(spark):
    feeds = base_feeds()
    feeds["results"] = [
        result(11, 100, 1, 6, 1, 12.5, D1),
        result(10, 100, 1, 6, 1, 12.5, D1),  # a second result id for one race and driver
        result(12, 100, 2, 7, 10, 1.0, D1),
        result(13, 100, 3, 7, 11, 0.0, D1),
        result(14, 100, 99, 7, None, 0.0, D1),  # orphan driver id
        result(20, 101, 1, 6, 2, 18.0, D1),
        result(30, 200, 1, 6, 1, 25.0, D2),
        result(31, 200, 2, 7, 2, 18.0, D2),
        result(20, 101, 1, 6, 1, 25.0, D3),  # a correction of an old season
    ]
    feeds["pit_stops"] = [(100, 1, "1", 10, "14:30:00", "23.4", 23400, D1), (100, 1, "1", 10, "14:30:00", "23.4", 23400, D1)]
    feeds["lap_times"] = [(100, 1, 1, 1, "1:30.000", 90000, D1), (200, 1, 1, 1, "1:31.000", 91000, D3)]
    feeds["qualifying"] = [(1, 100, 1, 6, 1, 1, "1:29.000", None, "\\N", D1)]
    return write_archive(spark, scratch_path(spark, "archive"), feeds)


@pytest.fixture
def lake(spark):
    return Lake(spark, scratch_path(spark, "lake"), "p_test_lake", "q_test_lake", race_bucket_width=64)


def test_ingestion_rules(spark, archive, lake):
    lake.reset_layers()
    for d in archive.deliveries():
        for feed in FEED_ORDER:
            ingest.ingest_feed(lake, archive, feed, d)
    res = {(r.race_id, r.driver_id): r for r in lake.read("results").collect()}
    assert res[(100, 1)].result_id == 10  # lowest result id survives de-duplication
    assert res[(101, 1)].points == 25.0 and res[(101, 1)].file_date == D3  # upserted correction
    assert lake.count("pit_stops") == 1  # exact copies count once
    races = {r.race_id: r.race_timestamp for r in lake.read("races").collect()}
    assert races[100] == dt.datetime(2020, 3, 1, 14, 10)
    assert races[101] is None and races[200] is None  # malformed or placeholder start time
    drivers = {r.driver_id: r for r in lake.read("drivers").collect()}
    assert drivers[1].name == "Ann One" and drivers[3].name is None
    q = lake.read("qualifying").first()
    assert q.q2 is None and q.q3 == "\\N"
    assert lake.count("lap_times") == 2


def test_pipeline_scoring_standings_and_orphans(spark, archive, lake):
    pipeline.replay(lake, archive)
    rr = lake.read("race_results").collect()
    assert [r.position for r in rr if r.race_id == 100 and r.driver_name is None] == [11]  # NULL name kept
    assert not [r for r in rr if r.race_id == 100 and r.position is None]  # orphan driver dropped
    calc = {(r.driver_id, r.race_id): r for r in lake.read("calculated_race_results").collect()}
    assert calc[(1, 100)].points == 12 and calc[(1, 100)].calculated_points == 10
    assert calc[(2, 100)].calculated_points == 1
    assert (3, 100) not in calc  # 11th place is not scored
    assert calc[(1, 101)].calculated_points == 10 and calc[(1, 101)].updated_date is not None
    standings = {(r.race_year, r.driver_name): r for r in lake.read("driver_standings").collect()}
    assert standings[(2020, "Ann One")].total_points == 37.5 and standings[(2020, "Ann One")].wins == 2
    assert standings[(2021, "Ann One")].rank == 1 and standings[(2021, "Bo Two")].rank == 2


def test_incremental_equals_rebuild_without_late_dimension_changes(spark, archive, lake):
    pipeline.replay(lake, archive)
    other = Lake(spark, scratch_path(spark, "lake"), "p_test_rebuild", "q_test_rebuild", race_bucket_width=64)
    pipeline.ingest_only(other, archive)
    presentation.rebuild(other)
    drop = ["created_date", "updated_date", "file_date"]
    for table in ("race_results", "driver_standings", "constructor_standings", "calculated_race_results"):
        a = sorted(map(tuple, lake.read(table).drop(*[c for c in drop if c in lake.read(table).columns]).collect()), key=repr)
        b = sorted(map(tuple, other.read(table).drop(*[c for c in drop if c in other.read(table).columns]).collect()), key=repr)
        assert a == b, table


def test_replaying_a_delivery_changes_only_ingestion_date(spark, archive, lake):
    lake.reset_layers()
    ingest.ingest_feed(lake, archive, "results", D1)
    first = sorted(map(tuple, lake.read("results").drop("ingestion_date").collect()), key=repr)
    ingest.ingest_feed(lake, archive, "results", D1)
    assert sorted(map(tuple, lake.read("results").drop("ingestion_date").collect()), key=repr) == first


def test_conflicting_rows_for_one_key_reject_the_delivery(spark, lake):
    feeds = base_feeds((D1,))
    feeds["pit_stops"] = [(100, 1, "1", 10, "14:30:00", "23.4", 23400, D1), (100, 1, "1", 11, "14:31:00", "25.0", 25000, D1)]
    archive = write_archive(spark, scratch_path(spark, "archive"), feeds)
    lake.reset_layers()
    with pytest.raises(MergeConflictError):
        ingest.ingest_feed(lake, archive, "pit_stops", D1)


def test_a_rejected_delivery_names_its_keys_and_leaves_the_table_as_it_was(spark, lake):
    feeds = base_feeds((D1, D2, D3))
    laps = [(100, 1, lap, 1, "1:30.000", 90000, D1) for lap in (1, 2, 2)]  # lap 2 was delivered twice
    feeds["lap_times"] = [*laps, (100, 1, 2, 1, "1:31.000", 91000, D2), (100, 1, 2, 2, "1:31.000", 91000, D2), (101, 1, 1, 1, "1:32.000", 92000, D3)]
    archive = write_archive(spark, scratch_path(spark, "archive"), feeds)
    held = lambda: sorted((r.race_id, r.lap, r.milliseconds) for r in lake.read("lap_times").collect())
    lake.reset_layers()
    for _ in range(2):  # as the first delivery, then as a later one
        with pytest.raises(MergeConflictError, match=r"lap_times: .*\(100, 1, 2\)"):
            ingest.ingest_feed(lake, archive, "lap_times", D2)
        ingest.ingest_feed(lake, archive, "lap_times", D1)
        assert held() == [(100, 1, 90000), (100, 2, 90000)]
    ingest.ingest_feed(lake, archive, "lap_times", D3)
    assert held() == [(100, 1, 90000), (100, 2, 90000), (101, 1, 92000)]


def test_empty_delivery_touches_no_season(spark, archive, lake):
    pipeline.replay(lake, archive)
    before = sorted(map(tuple, lake.read("driver_standings").collect()), key=repr)
    assert presentation.refresh_driver_standings(lake, "2030-01-01") == []
    assert sorted(map(tuple, lake.read("driver_standings").collect()), key=repr) == before


def test_standings_ties_share_a_rank_and_leave_a_gap(spark):
    rows = [(2020, "A", "x", 25.0, 1), (2020, "A", "x", 25.0, 1), (2020, "B", "x", 50.0, 1), (2020, "C", "x", 25.0, 1),
            (2020, "C", "x", 25.0, 2), (2020, "D", "x", 10.0, 3)]
    df = spark.createDataFrame(rows, "race_year INT, driver_name STRING, driver_nationality STRING, points FLOAT, position INT")
    ranks = {r.driver_name: r.rank for r in presentation.driver_standings(df).collect()}
    assert ranks == {"A": 1, "B": 2, "C": 2, "D": 4}


def test_threshold_applies_before_the_rank(spark):
    rows = [("high", 2020, 10) for _ in range(49)] + [("enough", 2020, 5) for _ in range(50)]
    df = spark.createDataFrame(rows, "driver_name STRING, race_year INT, calculated_points INT")
    out = reports.ranked_drivers(df).collect()
    assert [(r.driver_name, r.driver_rank) for r in out] == [("enough", 1)]
