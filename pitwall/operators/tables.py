"""Load strategies for catalog-managed Parquet tables.

Full replacement, partition replacement, partition drop-and-append and keyed upsert. A
keyed upsert rewrites only the partitions that can hold a matching row: the partitions
present in the source, plus (when the partition column is not derived from the key) the
partitions where stored rows with a matching key live. Partition values are collected to
the driver; their number is bounded by the table's partition count, never by its rows.

Writes to partitioned tables carry a ``rebalance`` hint on the partition column: AQE
coalesces small partitions into few files and splits a hot partition across several
tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import partition_column_last
from pitwall.operators.merge import upsert
from pitwall.session import settings

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def spread_for_write(df: DataFrame, partition: str | None) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    The ``rebalance`` hint lets AQE size the write tasks from runtime statistics: small
    partitions are coalesced into one task (few files), and a skewed partition - one hot
    race or season - is split across several tasks instead of landing in one.
    """
    if partition is None:
        return df
    return df.hint("rebalance", partition)


def in_partition_ranges(df: DataFrame, partition: str) -> DataFrame:
    """Deal rows out in ranges of partition values, for tables with very many partitions.

    A partition then gets one file, and a second one only where a range ends within it. The
    ``rebalance`` hint would split all partitions of a large task over several tasks, with a file in each. A
    partition with very many rows is still shared by several tasks. The input is read twice.
    """
    hashed = [c for c, kind in df.dtypes if c != partition and "map<" not in kind]
    return df.repartitionByRange(partition, F.xxhash64(*hashed) if hashed else F.lit(0))


def overwrite_table(df: DataFrame, name: str, partition: str | None = None, in_ranges: bool = False) -> None:
    """Replace a table whole, creating it when missing; the input must not read the same table.

    ``in_ranges`` says that each task has a range of partition values already.
    """
    if partition is not None:
        df = partition_column_last(df, partition)
    writer = (df if in_ranges else spread_for_write(df, partition)).write.mode("overwrite").format("parquet")
    if partition is not None:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, partition: str | None = None, in_ranges: bool = False) -> None:
    """Append rows by column name; the table must exist. ``in_ranges`` as in :func:`overwrite_table`."""
    spark = df.sparkSession
    df = df.select(*spark.table(name).columns)
    (df if in_ranges else spread_for_write(df, partition)).write.insertInto(name)


def replace_partitions(df: DataFrame, name: str, partition: str, in_ranges: bool = False) -> None:
    """Replace only the partitions present in ``df``; create the table on the first load.

    ``in_ranges`` as in :func:`overwrite_table`.
    """
    spark = df.sparkSession
    df = partition_column_last(df, partition)
    if not table_exists(spark, name):
        overwrite_table(df, name, partition, in_ranges)
        return
    spark.catalog.refreshTable(name)
    df = df.select(*spark.table(name).columns)
    with settings(spark, DYNAMIC):
        (df if in_ranges else spread_for_write(df, partition)).write.insertInto(name, overwrite=True)


def partition_values(df: DataFrame, partition: str) -> list:
    """Distinct partition values of a frame (bounded by the number of partitions)."""
    return [r[0] for r in df.select(partition).distinct().collect()]


def _partition_spec(partition: str, value) -> str:
    if value is None:
        return f"PARTITION ({partition} = NULL)"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"PARTITION ({partition} = '{escaped}')"
    return f"PARTITION ({partition} = {value})"


def drop_partitions(spark: SparkSession, name: str, partition: str, values: Sequence) -> None:
    """Drop the given partitions (and, for a managed table, their files) if they exist."""
    values = list(values)
    for start in range(0, len(values), 500):
        chunk = values[start:start + 500]
        specs = ", ".join(_partition_spec(partition, v) for v in chunk)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def drop_partitions_and_append(df: DataFrame, name: str, partition: str) -> None:
    """Drop every partition the input holds, then append its rows (duplicates kept)."""
    spark = df.sparkSession
    df = partition_column_last(df, partition)
    if not table_exists(spark, name):
        overwrite_table(in_partition_ranges(df, partition), name, partition, in_ranges=True)
        return
    drop_partitions(spark, name, partition, partition_values(df, partition))
    append_table(in_partition_ranges(df, partition), name, partition, in_ranges=True)


def upsert_table(
    source: DataFrame,
    name: str,
    keys: Sequence[str],
    partition: str | None = None,
    partition_from_key: bool = True,
    in_ranges: bool = False,
) -> None:
    """Keyed upsert into a stored table; creates it from the source on the first load.

    Only the partitions that can change are read and rewritten. ``partition_from_key``
    says the partition value is a function of the key, so matches live in the source's
    own partitions; otherwise the partitions of matching stored rows are added. ``in_ranges``
    says that each task of the source has a range of partition values already.
    """
    spark = source.sparkSession
    if not table_exists(spark, name):
        overwrite_table(source, name, partition, in_ranges)
        return
    spark.catalog.refreshTable(name)
    target = spark.table(name)
    if partition is None:
        raise ValueError("upsert_table rewrites partitions, so the table must be partitioned")
    # The source feeds both the partition lookup and the write: compute it once.
    source = source.select(*target.columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        own = set(partition_values(source, partition))
        touched, emptied = set(own), []
        if not partition_from_key:
            # Only stored rows within the source's range of the first key can match.
            low, high = source.agg(F.min(keys[0]), F.max(keys[0])).first()
            near = target.filter(F.col(keys[0]).between(F.lit(low), F.lit(high)))
            new_keys = source.select(*keys).distinct()
            left = set(partition_values(near.join(new_keys, on=list(keys), how="left_semi"), partition)) - own
            touched |= left
            if left:
                # A partition whose rows all move elsewhere gets no new rows, so a write would leave it as it is.
                rest = target.filter(_in_values(F.col(partition), sorted(left, key=lambda v: (v is None, v))))
                emptied = sorted(left - set(partition_values(rest.join(new_keys, on=list(keys), how="left_anti"), partition)), key=lambda v: (v is None, v))
        if not touched:
            return
        scope = target.filter(_in_values(F.col(partition), sorted(touched, key=lambda v: (v is None, v))))
        merged = upsert(scope, source, keys)
        with settings(spark, DYNAMIC):
            spread_for_write(merged.select(*target.columns), partition).write.insertInto(name, overwrite=True)
        if emptied:
            drop_partitions(spark, name, partition, emptied)
    finally:
        source.unpersist()


def _in_values(column: Column, values: Sequence) -> Column:
    non_null = [v for v in values if v is not None]
    cond = column.isin(non_null) if non_null else F.lit(False)
    if len(non_null) != len(values):
        cond = cond | column.isNull()
    return cond
