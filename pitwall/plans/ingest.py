"""Ingestion: one delivery of a raw feed into its processed table.

Dimensions (circuits, races, constructors, drivers) are redelivered whole and replace
their table. Facts arrive as increments and are upserted by key:

* results keep one row per (race_id, driver_id) of a delivery - the lowest result_id,
  then the smallest position_order - and upsert on (result_id, race_id);
* pit_stops, lap_times and qualifying count exact copies once and reject a delivery that
  holds two different rows for one key.

Every row is stamped with the data source, the delivery date and one load time per run.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import add_lineage, full_name, lenient_timestamp, rename_columns, utc_now
from pitwall.operators.merge import CONFLICT, MergeConflictError, conflicting_keys, first_by_order, without_copies
from pitwall.plans.lake import INTERNAL_COLUMNS, LAYOUTS, LINEAGE, TABLE_COLUMNS, Lake
from pitwall.sources.feeds import FEED_ORDER, FEEDS

PROCESSED_COLUMNS = {t: [c for c in TABLE_COLUMNS[t] if c not in LINEAGE] for t in FEED_ORDER}


def shape(feed: str, raw: DataFrame, data_source: str, file_date: str | Column, ingested_at: dt.datetime) -> DataFrame:
    """Turn raw feed rows into processed rows: derived columns, renames, drops, lineage.

    A column that the lake laid the rows out by stays.
    """
    spec = FEEDS[feed]
    df = raw
    if feed == "races":
        df = df.withColumn("race_timestamp", lenient_timestamp(F.col("race_date").cast("string"), "start_time"))
    if feed == "drivers":
        df = df.withColumn("full_name", full_name("driver_name.forename", "driver_name.surname"))
    df = df.drop(*spec.drops)
    df = rename_columns(df, spec.renames)
    if feed == "drivers":
        df = df.withColumnRenamed("full_name", "name")
    df = add_lineage(df, data_source, file_date, ingested_at)
    return df.select(*PROCESSED_COLUMNS[feed], *LINEAGE, *[c for c in INTERNAL_COLUMNS if c in df.columns])


def dedupe_results(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per (race_id, driver_id) of a delivery: lowest result_id, then smallest position_order.

    ``per`` names the delivery's column if ``raw`` holds several.
    """
    return first_by_order(
        raw,
        keys=[*per, "race_id", "driver_id"],
        order=[F.col("result_id"), F.col("position_order").isNull(), F.col("position_order")],
    )


def validated_rows(lake: Lake, feed: str, raw: DataFrame) -> DataFrame:
    """Exact copies counted once; a key with two different rows rejects the delivery.

    The rows keep the column that the lake partitions their table by, and each task has a range of
    it. Conflicts show when the rows are written, so write them within :func:`conflicts_rejected`.
    """
    return without_copies(lake.laid_out(feed, raw), FEEDS[feed].keys, [LAYOUTS[feed].partition])


@contextlib.contextmanager
def conflicts_rejected(feed: str, raw: DataFrame) -> Iterator[None]:
    """Name the keys with different rows if they stop a write; the stored table is as before."""
    try:
        yield
    except Exception as error:
        if CONFLICT not in str(error):
            raise
        conflicts = conflicting_keys(raw.distinct(), list(FEEDS[feed].keys)).limit(5).collect()
        keys = ", ".join(str(tuple(r)[:-1]) for r in conflicts)
        raise MergeConflictError(f"{feed}: the delivery holds different rows for key(s) {keys}") from error


def ingest_feed(
    lake: Lake,
    archive,
    feed: str,
    file_date: str,
    data_source: str = "",
    ingested_at: dt.datetime | None = None,
) -> None:
    """Load one feed of one delivery into the processed layer."""
    ingested_at = ingested_at or utc_now()
    spec = FEEDS[feed]
    raw = archive.delivery(feed, file_date)
    if spec.load == "overwrite":
        lake.replace(feed, shape(feed, raw, data_source, file_date, ingested_at))
        return
    if feed == "results":
        lake.upsert(feed, shape(feed, dedupe_results(raw), data_source, file_date, ingested_at))
        return
    with conflicts_rejected(feed, raw):
        lake.upsert(feed, shape(feed, validated_rows(lake, feed, raw), data_source, file_date, ingested_at), in_ranges=True)


def ingest_delivery(
    lake: Lake,
    archive,
    file_date: str,
    data_source: str = "",
    ingested_at: dt.datetime | None = None,
    count_rows: bool = True,
) -> list[tuple[str, int, int]]:
    """Load all eight feeds of one delivery; returns (table, rows read, rows held) per feed."""
    ingested_at = ingested_at or utc_now()
    report = []
    for feed in FEED_ORDER:
        ingest_feed(lake, archive, feed, file_date, data_source, ingested_at)
        if count_rows:
            read = archive.delivery(feed, file_date).count()
            report.append((feed, read, lake.count(feed)))
    return report
