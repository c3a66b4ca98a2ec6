"""Ranks that never put a whole group (or the whole table) into one task.

SQL ``RANK()`` gives each row 1 + the number of rows of its group that sort strictly
before it; ties share a rank and leave a gap. A plain window sorts every row of a group
in one task, so one hot group (or a global rank) is a single-task bottleneck.

Here rows are first collapsed to distinct sort values with their multiplicity (a partial
aggregation, combined map-side), ranks are computed over those distinct values, and the
ranks are joined back. The distinct values are further split into value ranges - per
group with ``percentile_approx`` boundaries, globally with ``approxQuantile`` - and each
range is ranked by its own task, offset by the rows of the ranges before it, so no task
sees a whole group. The input is read more than once, so it is first materialised in
the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize


def _order_expr(name: str, descending: bool) -> Column:
    col = F.col(name)
    # NULLs last in both directions: a missing value never outranks a present one.
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def _join_back(df: DataFrame, ranked: DataFrame, on: Sequence[str], rank_col: str) -> DataFrame:
    renamed = ranked.select(*[F.col(c).alias(f"_rk_{c}") for c in on], F.col(rank_col))
    cond = None
    for c in on:
        part = df[c].eqNullSafe(renamed[f"_rk_{c}"])
        cond = part if cond is None else cond & part
    return df.join(renamed, on=cond, how="inner").drop(*[f"_rk_{c}" for c in on])


#: Distinct values that one task of a rank can sort with ease.
VALUES_PER_RANGE = 50_000
_RANGE_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp", "timestamp_ntz")


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[tuple[str, bool]],
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """``RANK() OVER (PARTITION BY group_cols ORDER BY order)`` with NULL sort values last.

    ``order`` lists ``(column, descending)`` pairs. NULL group values form one group.
    The distinct sort values of a group with more than ``VALUES_PER_RANGE`` of them are split
    into ranges of the first sort column (``percentile_approx`` boundaries), so a hot group is
    ranked by several tasks; range offsets come from a per-group window over at most
    ``buckets + 2`` rows. Smaller groups stay whole, unless ``buckets`` is given.
    """
    if not group_cols:
        if len(order) != 1:
            raise ValueError("a global rank takes exactly one sort column")
        return rank_global(df, order[0][0], descending=order[0][1], rank_col=rank_col)
    splits_from = VALUES_PER_RANGE if buckets is None else 0
    if buckets is None:
        buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [c for c, _ in order]
    first, first_desc = order[0]
    df = materialize(df)
    values = df.groupBy(*group_cols, *order_cols).agg(F.count(F.lit(1)).alias("_n"))
    value = F.col(first)
    if dict(df.dtypes)[first] in _RANGE_TYPES and buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_held"), F.percentile_approx(first, probs, 1000).alias("_bounds"))
        bounds = bounds.where(F.col("_held") > splits_from).select(*[F.col(c).alias(f"_b_{c}") for c in group_cols], "_bounds")
        cond = None
        for c in group_cols:
            part = F.col(c).eqNullSafe(F.col(f"_b_{c}"))
            cond = part if cond is None else cond & part
        with_bounds = values.join(bounds, cond, "left").drop(*[f"_b_{c}" for c in group_cols])
        beyond = (lambda b: b > value) if first_desc else (lambda b: b < value)
        bucket = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(F.size(F.filter(F.col("_bounds"), beyond)))
        tagged = with_bounds.withColumn(
            "_bucket", F.when(value.isNull(), F.lit(buckets + 1)).otherwise(bucket)
        ).drop("_bounds")
    else:
        tagged = values.withColumn("_bucket", F.lit(0))
    totals = tagged.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_bucket").alias("_g_bucket"), "_offset")
    local = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*[_order_expr(c, d) for c, d in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_before = tagged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    cond = with_before["_bucket"] == offsets["_g_bucket"]
    for c in group_cols:
        cond = cond & with_before[c].eqNullSafe(offsets[f"_g_{c}"])
    ranked = with_before.join(offsets, cond).withColumn(
        rank_col, (F.col("_offset") + F.col("_before") + 1).cast("int")
    ).select(*group_cols, *order_cols, rank_col)
    return _join_back(df, ranked, [*group_cols, *order_cols], rank_col)


def rank_global(df: DataFrame, value_col: str, descending: bool = True, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """``RANK() OVER (ORDER BY value_col)`` over the whole frame, NULLs last, without a single-task window."""
    spark = df.sparkSession
    df = materialize(df)
    values = materialize(df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))
    if buckets is None:
        # Few distinct values need few ranges, however many partitions a cluster shuffles into.
        buckets = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), values.count() // VALUES_PER_RANGE))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(values.approxQuantile(value_col, probs, 0.001))) if probs else []
    value = F.col(value_col)
    # Bucket index in sort order: the number of boundaries the value lies beyond.
    limits = F.lit(bounds) if bounds else F.array().cast("array<double>")
    bucket = F.size(F.filter(limits, (lambda b: b > value) if descending else (lambda b: b < value)))
    bucket = F.when(value.isNull(), F.lit(len(bounds) + 1)).otherwise(bucket)
    tagged = values.withColumn("_bucket", bucket)
    totals = tagged.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # At most len(bounds) + 2 rows: a single-partition window here is bounded by the bucket count.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_bucket_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    local = Window.partitionBy("_bucket").orderBy(_order_expr(value_col, descending)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        tagged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.col("_before") + 1).cast("int"))
    )
    return _join_back(df, ranked.select(value_col, rank_col), [value_col], rank_col)


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose descending rank on ``value_col`` is at most ``k`` (ties may give more than k).

    The k-th largest value is found with a bounded top-k (each task keeps k rows), then
    every row at or above it is kept: that is exactly ``rank <= k``.
    """
    if k <= 0:
        return df.limit(0)
    top = df.filter(F.col(value_col).isNotNull()).orderBy(F.col(value_col).desc()).limit(k)
    row = top.agg(F.min(value_col).alias("kth"), F.count(F.lit(1)).alias("taken")).first()
    value = F.col(value_col)
    if row is None or row["taken"] == 0:
        return df.filter(value.isNull())
    keep = value >= F.lit(row["kth"])
    if row["taken"] < k:
        # Fewer than k present values: NULL values rank right after them, still within k.
        keep = keep | value.isNull()
    return df.filter(keep)
