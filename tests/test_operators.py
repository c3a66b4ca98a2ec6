"""Row-level change operators, de-duplication and ranks on small hand-built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators import merge, ranking


def test_upsert_replaces_matches_keeps_rest_and_never_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "k INT, v STRING")
    out = sorted(merge.upsert(target, source, ["k"]).collect(), key=repr)
    assert sorted(map(tuple, out), key=repr) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=repr)


def test_insert_only_merge_leaves_stored_rows_untouched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    source = spark.createDataFrame([(2, "changed"), (3, "c"), (None, "n")], "k INT, v STRING")
    out = {tuple(r) for r in merge.merge_insert_only(target, source, ["k"]).collect()}
    assert out == {(1, "a"), (2, "b"), (3, "c"), (None, "n")}


def test_merge_columns_separates_update_and_insert_assignments(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k INT, v STRING, keep STRING")
    source = spark.createDataFrame([(2, "B", "ignored"), (3, "c", "ignored")], "k INT, v STRING, keep STRING")
    out = merge.merge_columns(
        target, source, ["k"],
        on_update={"v": merge.src("v")},
        on_insert={"k": merge.src("k"), "v": merge.src("v")},
    )
    rows = {(r.k, r.v, r.keep, r._action) for r in out.collect()}
    assert rows == {(1, "a", "x", "keep"), (2, "B", "y", "update"), (3, "c", None, "insert")}


def test_update_and_delete_follow_sql_null_semantics(spark):
    # (position, points) as in a rescoring demo: the condition on NULL position is NULL.
    df = spark.createDataFrame([(1, 25.0), (10, 1.0), (11, 0.0), (None, 0.0)], "position INT, points FLOAT")
    top = F.col("position") <= 10
    first = merge.update_where(df, top, {"points": F.lit(21) - F.col("position")})
    assert [r.points for r in first.orderBy(F.col("position").asc_nulls_last()).collect()] == [20.0, 11.0, 0.0, 0.0]
    second = merge.update_where(first, top, {"points": F.lit(11) - F.col("position")})
    assert [r.points for r in second.orderBy(F.col("position").asc_nulls_last()).collect()] == [10.0, 1.0, 0.0, 0.0]
    assert dict(second.dtypes)["points"] == "float"
    kept = merge.delete_where(second, F.col("position") > 10)
    assert kept.count() == 3
    assert merge.delete_where(kept, F.col("points") == 0).count() == 2


def test_first_by_order_keeps_lowest_id_then_best_position(spark):
    rows = [
        (7, 1, 10, 3), (5, 1, 10, 9),  # two result ids for one race and driver: keep 5
        (8, 1, 11, None), (8, 1, 11, 2),  # same id: the non-NULL position wins
        (9, 1, None, 4),  # NULL driver is a key value of its own
    ]
    df = spark.createDataFrame(rows, "result_id INT, race_id INT, driver_id INT, position_order INT")
    out = merge.first_by_order(df, ["race_id", "driver_id"], [F.col("result_id"), F.col("position_order").isNull(), F.col("position_order")])
    assert {tuple(r) for r in out.collect()} == {(5, 1, 10, 9), (8, 1, 11, 2), (9, 1, None, 4)}


def test_conflicting_keys_ignore_copies_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "x"), (None, "x"), (None, "y")], "k INT, v STRING"
    ).distinct()
    assert [(r.k, r.rows) for r in merge.conflicting_keys(df, ["k"]).collect()] == [(2, 2)]


def test_copies_go_in_one_exchange_and_null_keys_never_conflict(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, None), (1, 2, None), (None, 1, "x"), (None, 1, "y"), (None, 1, "x")], "k INT, n INT, v STRING"
    )
    kept = merge.without_copies(df, ["k", "n"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted({*map(tuple, df.collect())}, key=repr)
    with pytest.raises(Exception, match=merge.CONFLICT):
        merge.without_copies(df.unionByName(df.where("k = 1 and n = 2").fillna("b")), ["k", "n"]).collect()


def _window_rank(df, group, order, name):
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    w = w.orderBy(*[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_last() for c, d in order])
    return df.withColumn(name, F.rank().over(w))


@pytest.mark.parametrize("group", [["g"], []])
def test_rank_matches_sql_rank_with_ties_nulls_and_a_hot_group(spark, group):
    rnd = random.Random(7)
    rows = [("hot", rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.randint(0, 2), i) for i in range(400)]
    rows += [(rnd.choice(["a", "b", None]), rnd.choice([None, 5.0, 1.0]), rnd.randint(0, 1), 1000 + i) for i in range(60)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE, w INT, id INT")
    order = [("v", True)] if not group else [("v", True), ("w", True)]
    got = ranking.rank_within(df, group, order, "r").select("id", "r").collect()
    expected = _window_rank(df, group, order, "r").select("id", "r").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_global_rank_uses_several_buckets(spark):
    df = spark.createDataFrame([(float(i % 37), i) for i in range(500)], "v DOUBLE, id INT")
    got = ranking.rank_global(df, "v", descending=True, rank_col="r", buckets=6).select("id", "r").collect()
    expected = _window_rank(df, [], [("v", True)], "r").select("id", "r").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_top_k_keeps_ties_beyond_k(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 8.0), ("c", 8.0), ("d", 7.0)], "n STRING, v DOUBLE")
    assert {r.n for r in ranking.top_k_with_ties(df, "v", 2).collect()} == {"a", "b", "c"}
    assert ranking.top_k_with_ties(df, "v", 0).count() == 0


@pytest.mark.parametrize("buckets", [7, None])
def test_rank_within_splits_a_hot_group_into_ranges(spark, monkeypatch, buckets):
    monkeypatch.setattr(ranking, "VALUES_PER_RANGE", 20)
    rnd = random.Random(11)
    rows = [("hot", rnd.choice([None, *range(60)]), rnd.randint(0, 3), i) for i in range(3000)]
    rows += [("cold", i % 5, 0, 10_000 + i) for i in range(20)]
    df = spark.createDataFrame(rows, "g STRING, v INT, w INT, id INT")
    order = [("v", True), ("w", False)]
    got = ranking.rank_within(df, ["g"], order, "r", buckets=buckets).select("id", "r").collect()
    expected = _window_rank(df, ["g"], order, "r").select("id", "r").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
