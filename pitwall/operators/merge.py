"""Row-level changes as pure functions from DataFrames to the new table state.

Keys compare with plain equality, as a SQL ``MERGE ... ON a.k = b.k`` does: a NULL key
never matches, so a source row with a NULL key is always inserted and a stored row with a
NULL key is never replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class MergeConflictError(ValueError):
    """A merge source holds different rows for one key, so the outcome would be ambiguous."""


def _key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        part = left[k] == right[k]
        cond = part if cond is None else cond & part
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched stored rows are replaced whole by the source; the rest stay; new rows are added."""
    source = source.select(*target.columns)
    kept = target.join(source.select(*keys), on=_key_condition(target, source.select(*keys), keys), how="left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not stored yet (a NULL key never matches, so it is inserted)."""
    source = source.select(*target.columns)
    stored_keys = target.select(*keys)
    return source.join(stored_keys, on=_key_condition(source, stored_keys, keys), how="left_anti")


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only the rows whose key is missing; stored rows are left untouched."""
    return target.unionByName(insert_missing(target, source, keys))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_update: Mapping[str, Column],
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """Merge with separate update and insert assignments, in one full outer join.

    ``on_update`` and ``on_insert`` map target columns to expressions over columns named
    ``src.<c>`` and ``tgt.<c>`` (use :func:`src` and :func:`tgt`). On a match, unlisted
    columns keep their stored value; on an insert, unlisted columns are NULL.

    Returns the new rows with an ``_action`` column (``keep``, ``update`` or ``insert``)
    and, for updated rows, the stored row before the change as the struct ``_before``.
    """
    t = target.select(*[F.col(c).alias(f"tgt.{c}") for c in target.columns], F.lit(True).alias("_in_tgt"))
    s = source.select(*[F.col(c).alias(f"src.{c}") for c in source.columns], F.lit(True).alias("_in_src"))
    cond = None
    for k in keys:
        part = F.col(f"`tgt.{k}`") == F.col(f"`src.{k}`")
        cond = part if cond is None else cond & part
    joined = t.join(s, on=cond, how="full")
    in_t = F.coalesce(F.col("_in_tgt"), F.lit(False))
    in_s = F.coalesce(F.col("_in_src"), F.lit(False))
    out = []
    for field in target.schema.fields:
        stored = F.col(f"`tgt.{field.name}`")
        updated = on_update.get(field.name, stored)
        inserted = on_insert.get(field.name, F.lit(None))
        value = F.when(in_t & in_s, updated).when(in_t, stored).otherwise(inserted)
        out.append(value.cast(field.dataType).alias(field.name))
    action = F.when(in_t & in_s, F.lit("update")).when(in_t, F.lit("keep")).otherwise(F.lit("insert"))
    before = F.when(in_t & in_s, F.struct(*[F.col(f"`tgt.{c}`").alias(c) for c in target.columns]))
    return joined.select(*out, action.alias("_action"), before.alias("_before"))


def src(column: str) -> Column:
    """A source column inside :func:`merge_columns` assignments."""
    return F.col(f"`src.{column}`")


def tgt(column: str) -> Column:
    """A stored (target) column inside :func:`merge_columns` assignments."""
    return F.col(f"`tgt.{column}`")


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign expressions where the condition is true; every assignment sees the old row.

    A false or NULL condition keeps the row's values; assigned values keep the column type.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.when(condition, expr).otherwise(F.col(c)).cast(types[c]) for c, expr in assignments.items()}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that carry more than one distinct row (pass rows already made distinct).

    Rows with a NULL key part are never the same key under plain equality, so they are
    not conflicts. A grouped count aggregates map-side, so a hot key costs no hot task.
    """
    not_null = None
    for k in keys:
        part = F.col(k).isNotNull()
        not_null = part if not_null is None else not_null & part
    return rows.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


#: Rows that one task sorts in memory with ease.
ROWS_PER_TASK = 500_000
#: Begins the message with which Spark stops at a key that has different rows.
CONFLICT = "different rows for one key"


def without_copies(rows: DataFrame, keys: Sequence[str], along: Sequence[str] = ()) -> DataFrame:
    """Exact copies count once; computing the result fails with ``CONFLICT`` if a key has different rows.

    A NULL key part matches nothing, so such rows never conflict. One exchange deals the rows out in
    ranges of ``along`` (columns that follow from the keys) and the keys, in as many tasks as there
    are rows for. Each task sorts its range, where copies are neighbours, so no table of all rows is
    held in memory, and a partitioned write by ``along`` can follow without another exchange.
    """
    order = [*along, *keys]
    others = [c for c in rows.columns if c not in order] or list(keys)
    dealt = rows.repartitionByRange(rows.count() // ROWS_PER_TASK + 1, *order)
    before, row = F.lag(F.struct(*others)).over(Window.partitionBy(*order).orderBy(*others)), F.struct(*others)
    marked = dealt.withColumn("_before", before)
    new = ~F.col("_before").eqNullSafe(row)
    conflict = new & F.col("_before").isNotNull()
    for k in keys:
        conflict = conflict & F.col(k).isNotNull()
    return marked.where(F.when(conflict, F.raise_error(F.lit(CONFLICT))).otherwise(new)).drop("_before")


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first on ``order`` (ascending, NULLs as given).

    Implemented as ``min(struct(order..., row...))`` per key, so it aggregates partially
    before the shuffle instead of sorting whole key groups; remaining ties are broken by
    the row's own values, which makes the survivor repeatable.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)
