"""Tables in which a key may be repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def one_row_each(table: DataFrame, key: str) -> DataFrame:
    """One row for each key: of repeated ones the smallest, column by column. Rows without a key all stay.

    The keys are counted first. A table without repeated ones is returned as it is, without a
    shuffle of its other columns; else only rows with a repeated key are grouped.
    """
    others = [name for name in table.columns if name != key]
    repeated = materialize(table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    if repeated.isEmpty():
        return table
    first = table.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("first"))
    return table.join(repeated, key, "left_anti").select(table.columns).unionByName(first.select(key, *[F.col("first")[name].alias(name) for name in others]))
