"""Version history: the three-day merge scenario, time travel, restore, appends and purge."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from pitwall.operators import history
from pitwall.operators.history import VersionedTable, VersionNotFound
from pitwall.operators.merge import src

SCHEMA = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"


def day_rows(spark, ids, upper):
    # Invented drivers for the test: names are made up.
    rows = [(i, dt.date(1980, 1, i), f"fore{i}", f"sur{i}") for i in ids]
    df = spark.createDataFrame(rows, "driver_id BIGINT, dob DATE, forename STRING, surname STRING")
    if upper:
        df = df.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})
    return df


def merge_day(table, source, day):
    table.merge(
        source, ["driver_id"],
        on_update={"dob": src("dob"), "forename": src("forename"), "surname": src("surname"), "updated_date": F.lit(day)},
        on_insert={"driver_id": src("driver_id"), "dob": src("dob"), "forename": src("forename"),
                   "surname": src("surname"), "created_date": F.lit(day), "updated_date": F.lit(None).cast("date")},
        committed_at=dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc),
    )


@pytest.fixture
def three_days(spark, scratch):
    days = [dt.date(2021, 3, 21), dt.date(2021, 3, 28), dt.date(2021, 4, 18)]
    table = VersionedTable.create(spark, scratch, SCHEMA, committed_at=dt.datetime(2021, 3, 20, tzinfo=dt.timezone.utc))
    merge_day(table, day_rows(spark, range(1, 11), False), days[0])
    merge_day(table, day_rows(spark, range(6, 16), True), days[1])
    merge_day(table, day_rows(spark, [*range(1, 6), *range(16, 21)], True), days[2])
    return table


def test_three_day_merge(three_days):
    rows = three_days.current().collect()
    assert len(rows) == 20
    assert all(r.forename == r.forename.upper() for r in rows)
    assert {r.driver_id for r in rows if r.updated_date is not None} == set(range(1, 11))


def test_time_travel_by_version_and_timestamp(three_days):
    v2 = three_days.as_of_version(2).collect()
    assert len(v2) == 15
    assert all(r.forename.islower() for r in v2 if r.driver_id <= 5)
    assert three_days.as_of_version(0).count() == 0
    at = three_days.as_of_timestamp(dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc))
    assert at.count() == 15
    exact = three_days.as_of_timestamp(dt.datetime(2021, 3, 28, tzinfo=dt.timezone.utc))
    assert exact.count() == 15
    with pytest.raises(VersionNotFound):
        three_days.as_of_version(9)
    with pytest.raises(VersionNotFound):
        three_days.as_of_timestamp(dt.datetime(2020, 1, 1))


def test_history_counts(three_days):
    hist = {r.version: r for r in three_days.history().collect()}
    assert hist[0].operation == "CREATE"
    assert (hist[1].rows_inserted, hist[1].rows_updated) == (10, 0)
    assert (hist[2].rows_inserted, hist[2].rows_updated) == (5, 5)
    assert (hist[3].rows_inserted, hist[3].rows_updated, hist[3].rows_deleted) == (5, 5, 0)


def test_restore_deleted_rows_keeps_later_edits(three_days):
    before = {tuple(r) for r in three_days.current().collect()}
    three_days.delete(F.col("driver_id") == 1)
    assert three_days.current().count() == 19
    three_days.restore_missing(3, ["driver_id"])
    assert {tuple(r) for r in three_days.current().collect()} == before
    assert three_days.latest_version() == 5


def test_purge_keeps_current_state_and_fails_old_reads(three_days):
    before = sorted(map(tuple, three_days.current().collect()))
    base = three_days.purge(retain_hours=0)
    assert base == 3
    assert sorted(map(tuple, three_days.current().collect())) == before
    with pytest.raises(VersionNotFound):
        three_days.as_of_version(2)
    assert [r.version for r in three_days.history().collect()] == [3]
    three_days.delete(F.col("driver_id") == 2)
    assert three_days.as_of_version(3).count() == 20
    assert three_days.current().count() == 19


def test_appends_keep_duplicates(spark, scratch):
    table = VersionedTable.create(spark, scratch, SCHEMA)

    def one(ids):
        return day_rows(spark, ids, False).withColumns(
            {"created_date": F.lit(None).cast("date"), "updated_date": F.lit(None).cast("date")}
        )

    table.insert(one([1]))
    table.insert(one([2]))
    table.delete(F.col("driver_id") == 1)
    for i in range(3, 20):
        table.insert(one([i]))
    table.insert(one(range(1, 21)))
    rows = table.current().collect()
    assert len(rows) == 38
    counts = {}
    for r in rows:
        counts[r.driver_id] = counts.get(r.driver_id, 0) + 1
    assert all(counts[i] == 2 for i in range(2, 20))


def test_adopt_existing_parquet(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id BIGINT, v STRING")
    rows.write.parquet(scratch)
    table = VersionedTable.adopt(spark, scratch)
    assert sorted(map(tuple, table.as_of_version(0).collect())) == [(1, "a"), (2, "b"), (2, "b")]
    table.delete(F.col("id") == 2)
    assert table.current().count() == 1
    assert table.as_of_version(0).count() == 3


def test_every_version_reads_back_as_written(spark, scratch):
    import random

    from pyspark.sql import Row

    rnd = random.Random(5)
    table = VersionedTable.create(spark, scratch, "k INT, v STRING")
    expected = {0: []}
    state: list = []
    for version in range(1, 7):
        if state and rnd.random() < 0.4:
            gone = rnd.choice(state)[0]
            table.delete(F.col("k") == gone)
            state = [r for r in state if r[0] != gone]
        else:
            new = [(rnd.randint(0, 5), rnd.choice(["a", "b", None])) for _ in range(rnd.randint(1, 4))]
            table.insert(spark.createDataFrame([Row(k=k, v=v) for k, v in new], "k INT, v STRING"))
            state = state + new
        expected[version] = sorted(state, key=repr)
    for version, rows in expected.items():
        assert sorted(map(tuple, table.as_of_version(version).collect()), key=repr) == rows


def test_a_first_change_may_hit_no_row(spark, scratch):
    table = VersionedTable.create(spark, scratch, "id INT", rows=spark.createDataFrame([(1,), (2,)], "id INT"))
    table.delete(F.col("id") == 99)
    table.update(F.col("id") == 99, {"id": F.lit(5)})
    assert sorted(r.id for r in table.current().collect()) == [1, 2]


def test_purges_keep_what_is_younger_than_the_retention(spark, scratch):
    day = dt.datetime(2021, 5, 1)
    table = VersionedTable.create(spark, scratch, "id INT", committed_at=day)
    for i in range(1, 5):
        table.insert(spark.createDataFrame([(i,)], "id INT"), committed_at=day + dt.timedelta(hours=i))
    assert table.purge(retain_hours=2.5) == 2
    with pytest.raises(VersionNotFound):
        table.as_of_version(1)
    assert table.purge(retain_hours=1) == 3
    assert [sorted(r.id for r in table.as_of_version(v).collect()) for v in (3, 4)] == [[1, 2, 3], [1, 2, 3, 4]]
    assert VersionedTable(spark, scratch).as_of_timestamp(day + dt.timedelta(hours=3)).count() == 3


def test_times_do_not_depend_on_the_time_zone_of_the_driver(spark, scratch, monkeypatch):
    moment = dt.datetime(2021, 5, 1, 12, tzinfo=dt.timezone.utc)
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        table = VersionedTable.create(spark, scratch, "id INT", committed_at=moment)
        table.insert(spark.createDataFrame([(1,)], "id INT"), committed_at=moment + dt.timedelta(hours=1))
        assert VersionedTable(spark, scratch).as_of_timestamp(moment + dt.timedelta(hours=1)).count() == 1
        assert table.as_of_timestamp(moment).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_rows_without_changes_are_read_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 1000).selectExpr("id", "id % 7 AS v", "array(id) AS more").unionByName(spark.range(0, 10).selectExpr("id", "id % 7 AS v", "array(id) AS more"))
    table = VersionedTable.create(spark, scratch, "id BIGINT, v BIGINT, more ARRAY<BIGINT>", rows=rows)
    table.update(F.col("id") == 3, {"v": F.lit(None)})
    table.delete(F.col("id") == 4)
    state = table.current()
    found = state.collect()
    assert len(found) == 1008
    assert [r.v for r in found if r.id == 3] == [None, None]
    assert spark.createDataFrame(found, state.schema).where("id < 10").count() == 18
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> tuple[list[str], list[str]]:
    """The scans of a plan that read stored rows, and those that read which were removed."""
    found = [line for line in plan(df).splitlines() if "FileScan" in line]
    return [line for line in found if "row_index" in line], [line for line in found if "row_index" not in line]


def partition_filters(scan: str) -> str:
    return scan.partition("PartitionFilters: ")[2].partition("PushedFilters")[0]


def by_season(spark, scratch):
    """Made-up results of five seasons, some of them twice."""
    rows = spark.range(0, 200).selectExpr("id", "cast(2015 + id % 5 AS INT) AS season", "id % 20 AS position", "'x' AS note")
    table = VersionedTable.create(spark, scratch, rows.schema, rows=rows.unionByName(rows.where("id < 30")), partition_by="season")
    return table, sorted(map(tuple, rows.unionByName(rows.where("id < 30")).collect()))


def test_conditions_and_columns_reach_the_stored_files(spark, scratch):
    table, rows = by_season(spark, scratch)
    table.delete((F.col("season") == 2016) & (F.col("position") == 1))
    table.update(F.col("position") == 2, {"note": F.lit("y")})
    state = table.current()
    expected = sorted((i, s, p, "y" if p == 2 else n) for i, s, p, n in rows if not (s == 2016 and p == 1))
    assert sorted(map(tuple, state.collect())) == expected
    (scan,), removed = scans(state.where("season = 2017 AND position = 7").select("id"))
    assert "= 2017" in partition_filters(scan) and "EqualTo(position,7)" in scan and "note" not in scan
    assert len(removed) == 1


def test_a_merge_reads_only_partitions_that_its_keys_can_touch(spark, scratch):
    table, rows = by_season(spark, scratch)
    source = spark.createDataFrame([(3, 2018, 99), (500, 2018, 98), (None, 2018, 97), (4, None, 96)], "id BIGINT, season INT, position BIGINT")
    (scan,), _ = scans(table._matching(source, ["id", "season"]))
    assert "= 2018" in partition_filters(scan)
    every = {c: src(c) for c in ("id", "season", "position")}
    commit = table.merge(source, ["id", "season"], on_update={"position": src("position")}, on_insert=every)
    assert (commit.rows_inserted, commit.rows_updated) == (3, 2)
    expected = [(i, s, 99 if (i, s) == (3, 2018) else p, n) for i, s, p, n in rows] + [(500, 2018, 98, None), (None, 2018, 97, None), (4, None, 96, None)]
    assert sorted(map(tuple, table.current().collect()), key=repr) == sorted(expected, key=repr)


def test_inserts_read_only_the_keys_of_stored_rows(spark, scratch):
    table, rows = by_season(spark, scratch)
    source = spark.createDataFrame([(1, 2016, 0, "new"), (900, 2016, 0, "new")], table.schema)
    (scan,), _ = scans(table._matching(source, ["id"]).select("id"))
    assert "position" not in scan and "note" not in scan
    assert table.merge_insert_only(source, ["id"]).rows_inserted == 1
    table.update(F.col("id") == 7, {"season": F.lit(2030), "note": F.lit("moved")})
    table.delete(F.col("season") >= 2018)
    table.restore_missing(0, ["id"])
    state = table.current()
    assert {r.id for r in state.collect()} == {*range(200), 900}
    assert state.where("id = 7").count() == 2 and state.where("id = 7 AND season = 2017").count() == 2


def test_many_removed_rows_are_packed_before_they_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FEW_PLACES", 10)
    rows = spark.range(0, 1000, 1, 3).selectExpr("id", "id % 7 AS v").unionByName(spark.range(60, 70).selectExpr("id", "id % 7 AS v"))
    table = VersionedTable.create(spark, scratch, rows.schema, rows=rows)
    table.update(F.col("v") < 4, {"v": F.col("v") + 10})
    table.delete((F.col("id") % 64 >= 62) | (F.col("v") == 12))
    expected = [(r.id, r.v + 10 if r.v < 4 else r.v) for r in rows.collect()]
    left = [(i, v) for i, v in expected if i % 64 < 62 and v != 12]
    assert sorted(map(tuple, table.current().collect())) == sorted(left)
    assert sorted(map(tuple, table.as_of_version(1).collect())) == sorted(expected)
    places, _ = table._removed(0, 2)
    joined = plan(table.current())
    assert "bit_or" in joined and places.count() > 570
    table.restore_missing(1, ["id"])
    kept = {i for i, _ in left}
    assert sorted(map(tuple, table.current().collect())) == sorted(left + [(i, v) for i, v in expected if i not in kept])


@pytest.mark.parametrize("retain_hours", [0, 2.5])
def test_a_purge_that_breaks_off_loses_nothing_and_can_be_finished(spark, scratch, monkeypatch, retain_hours):
    from pyspark.sql.readwriter import DataFrameWriter

    day, write = dt.datetime(2021, 5, 1), DataFrameWriter.parquet
    for step in range(1, 5):
        table = VersionedTable.create(spark, f"{scratch}-{step}", "id INT", committed_at=day, rows=spark.createDataFrame([(0,), (0,)], "id INT"))
        for i in range(1, 5):
            table.insert(spark.createDataFrame([(i,), (i,)], "id INT"), committed_at=day + dt.timedelta(hours=i))
        table.delete(F.col("id") == 2, committed_at=day + dt.timedelta(hours=5))
        oldest = 5 if retain_hours == 0 else 3
        expected = {v: sorted(r.id for r in table.as_of_version(v).collect()) for v in range(oldest, 6)}
        calls = []

        def failing(self, path, *args, **kwargs):
            calls.append(path)
            if len(calls) == step:
                raise OSError("made up for the test: storage is away")
            return write(self, path, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", failing)
        with pytest.raises(OSError):
            table.purge(retain_hours)
        monkeypatch.setattr(DataFrameWriter, "parquet", write)
        table = VersionedTable(spark, f"{scratch}-{step}")
        for _ in range(2):
            assert {v: sorted(r.id for r in table.as_of_version(v).collect()) for v in expected} == expected
            assert table.purge(retain_hours) == oldest
        kept = spark.read.schema("id INT, _side STRING, _batch STRING").parquet(table.rows_path).where("id IS NOT NULL")
        assert kept.select("_batch").distinct().count() == (1 if retain_hours == 0 else 2)
        assert [e.event for e in table._log()].count("erased") == 1
