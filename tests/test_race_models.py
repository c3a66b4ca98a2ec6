"""Ratings, forecasts, late deliveries, changes by delivery and the live race order."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans import  jobs, race_charts
from pitwall.plans.lake import  Lake
from pitwall.session import scratch_path
from pitwall.sources.feeds import FEEDS
from pitwall.streaming import race_order

STAMPS = {"ingestion_date", "created_date", "updated_date"}
RESULTS = "result_id long, race_id long, driver_id long, constructor_id long, grid int, position int"


def made_up_results(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented seasons in which lower driver and team numbers are faster."""
    draw, rows = random.Random(seed), []
    races = [(race, 2010 + race // 10) for race in range(100)]
    for race, season in races:
        field = [(driver, (driver + season) % 8) for driver in range(16)]
        grid = sorted(field, key=lambda entry: entry[0] + entry[1] + draw.gauss(0, 3))
        finish = sorted(field, key=lambda entry: 2 * grid.index(entry) + entry[0] + draw.gauss(0, 5))
        rows += [(len(rows) + i, race, d, t, grid.index((d, t)) + 1, finish.index((d, t)) + 1 if draw.random() < 0.9 else None) for i, (d, t) in enumerate(field)]
    return rows, races


def test_the_running_order_is_stored_in_few_files(spark, scratch):
    laps = spark.range(0, 3000).selectExpr("id % 750 AS race_id", "id AS driver_id", "1 AS lap", "1 AS running_position", "9 AS milliseconds", "'2021-01-01' AS file_date")
    laps.write.parquet(f"{scratch}/laps")
    lake = jobs.new_lake(spark, "few-files")
    race_order.follow_races(lake, f"{scratch}/laps", f"{scratch}/progress")
    stored = lake.read("race_order")
    assert stored.count() == 3000 and len(stored.inputFiles()) <= 6


def test_gaps_need_every_lap(spark):
    laps = [(1, 1, lap, 1, 10) for lap in (1, 2, 3)] + [(1, 2, 1, 2, 11), (1, 2, 2, 2, None), (1, 2, 3, 2, 9), (1, 3, 2, 3, 8), (1, 3, 0, 3, 5), (2, 1, 0, 1, 4)]
    found = race_charts.gaps(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position int, milliseconds int"))
    timed = {tuple(row) for row in found.where("elapsed_milliseconds is not null").drop("position").collect()}
    assert timed == {(1, 1, 1, 10, 0), (1, 1, 2, 20, 0), (1, 1, 3, 30, 0), (1, 2, 1, 11, 1)} and found.count() == len(laps)


def test_equalled_records_stand(spark):
    laps = spark.createDataFrame([(1, 7, 2, 90), (1, 6, 3, 90), (2, 7, 1, 90), (3, 7, 1, 80), (3, 8, 1, None), (9, 1, 1, 1)], "race_id long, driver_id long, lap int, milliseconds int")
    races = spark.createDataFrame([(1, 5, "2001"), (2, 5, "2002"), (3, 5, "2003")], "race_id long, circuit_id long, race_date string")
    assert sorted(map(tuple, race_charts.records(laps, races).collect())) == [(5, "2001", 90, 1, 6, 3, None, "2003"), (5, "2003", 80, 3, 7, 1, 90, None)]


def test_the_race_order_survives_restarts_and_late_laps(spark):
    landing, checkpoint = scratch_path(spark, "laps"), scratch_path(spark, "laps-checkpoint")
    lake = Lake(spark, scratch_path(spark, "lake"), "p_order_test", "q_order_test")
    lake.reset_layers()
    deliveries = [
        [(1, 1, 3, 1, 9, "d1"), (1, 2, 3, 2, 9, "d1"), (1, 3, 2, None, 9, "d1")],
        [(1, 2, 3, 1, None, "d2"), (1, 1, 2, 5, 5, "d2"), (1, 1, 3, 1, 9, "d1"), (1, 4, 2, 3, 9, "d2")],
        [(1, 3, 4, 1, 8, "d3"), (2, 1, 1, 1, 8, "d3")],
    ]
    for number, laps in enumerate(deliveries):
        for part, rows in enumerate((laps[:2], laps[2:])):
            spark.createDataFrame(rows, race_order.LAPS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}-{part}")
        race_order.follow_races(lake, landing, checkpoint, files_at_once=1)
    board = race_order.timing_board(lake.read("race_order")).collect()
    assert sorted(map(tuple, board)) == [(1, 1, 3, 1, 9, 2, 1), (1, 2, 3, 1, None, 2, 1), (1, 3, 4, 1, 8, 1, 0), (1, 4, 2, 3, 9, 4, 2), (2, 1, 1, 1, 8, 1, 0)]
