"""Column-level helpers shared by the ingestion and presentation jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINEAGE_COLUMNS = ("data_source", "file_date", "ingestion_date")


def utc_now() -> dt.datetime:
    """The run clock: one timezone-aware UTC instant, taken on the driver."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def add_lineage(df: DataFrame, data_source: str, file_date: str | Column, ingested_at: dt.datetime) -> DataFrame:
    """Stamp the source name, delivery date and one load time shared by every row of the run."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source).cast("string"),
            "file_date": F.lit(file_date).cast("string"),
            "ingestion_date": F.lit(ingested_at).cast("timestamp"),
        }
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns in one projection."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move one column to the end, as positional inserts into partitioned tables expect."""
    return df.select(*[c for c in df.columns if c != column], column)


def lenient_timestamp(date_col: Column | str, time_col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Date plus time-of-day text read as one timestamp; NULL when the text is not exactly ``fmt``."""
    text = F.concat(F.col(date_col) if isinstance(date_col, str) else date_col, F.lit(" "),
                    F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.try_to_timestamp(text, F.lit(fmt))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """'forename surname'; NULL when either part is NULL; parts kept exactly as delivered."""
    first = F.col(forename) if isinstance(forename, str) else forename
    last = F.col(surname) if isinstance(surname, str) else surname
    return F.concat(first, F.lit(" "), last)


def split_piece(text: Column | str, index: int, separator: str = " ") -> Column:
    """The 0-based piece of text split at every separator; NULL when that piece does not exist."""
    col = F.col(text) if isinstance(text, str) else text
    return F.get(F.split(col, separator, -1), F.lit(index))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to a stored table's schema (FLOAT to INT truncates toward zero)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
