"""The lake: a processed layer and a presentation layer of catalog-managed Parquet tables.

Each layer is a catalog database with its own location under the lake root, so dropping
a layer removes its data. Every table has a fixed layout:

* dimensions (circuits, constructors, drivers) are unpartitioned and replaced whole;
* races, race_results and both standings tables are partitioned by ``race_year``, so a
  refresh reads and rewrites only the seasons a delivery touched;
* the race-keyed facts (results, pit_stops, lap_times, qualifying) and
  calculated_race_results are partitioned by ``race_bucket = floor(race_id / width)``,
  a bounded number of race ranges. Partitioning by ``race_id`` itself would create one
  folder per race, over a million at full scale. The bucket is a function of the merge
  key, so an upsert rewrites only the buckets of its own races. It is an internal column:
  :meth:`Lake.read` leaves it out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import tables
from pitwall.session import settings

RACE_BUCKET = "race_bucket"
INTERNAL_COLUMNS = (RACE_BUCKET,)


@dataclass(frozen=True)
class Layout:
    layer: str
    partition: str | None = None
    keys: tuple = ()
    partition_from_key: bool = True


LAYOUTS = {
    "circuits": Layout("processed"),
    "races": Layout("processed", "race_year"),
    "constructors": Layout("processed"),
    "drivers": Layout("processed"),
    "results": Layout("processed", RACE_BUCKET, ("result_id", "race_id")),
    "pit_stops": Layout("processed", RACE_BUCKET, ("race_id", "driver_id", "stop")),
    "lap_times": Layout("processed", RACE_BUCKET, ("race_id", "driver_id", "lap")),
    "qualifying": Layout("processed", RACE_BUCKET, ("qualify_id", "race_id")),
    "unmatched_results": Layout("processed"),
    "race_order": Layout("presentation", RACE_BUCKET, ("race_id", "driver_id")),
    "race_results": Layout("presentation", "race_year", ("race_id", "driver_name"), partition_from_key=False),
    "driver_standings": Layout("presentation", "race_year", ("race_year", "driver_name", "driver_nationality")),
    "constructor_standings": Layout("presentation", "race_year", ("race_year", "team")),
    "calculated_race_results": Layout("presentation", RACE_BUCKET, ("driver_id", "race_id")),
}

LINEAGE = ["data_source", "file_date", "ingestion_date"]

# Logical column order of every table; stored order differs only by partition columns last.
TABLE_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude", *LINEAGE],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", *LINEAGE],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality", *LINEAGE],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", *LINEAGE],
    "results": [
        "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position", "position_text",
        "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
        "fastest_lap_speed", *LINEAGE,
    ],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", *LINEAGE],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds", *LINEAGE],
    "qualifying": [
        "qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2", "q3", *LINEAGE,
    ],
    "unmatched_results": [
        "result_id", "race_id", "driver_id", "constructor_id", "file_date", "race_missing", "circuit_missing",
        "driver_missing", "team_missing",
    ],
    "race_order": ["race_id", "driver_id", "lap", "running_position", "milliseconds"],
    "race_results": [
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position", "file_date",
        "created_date",
    ],
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
    "calculated_race_results": [
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
        "created_date", "updated_date",
    ],
}

PROCESSED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


class Lake:
    """Processed and presentation layers under one root.

    Args:
        spark: the session.
        root: shared storage folder holding both layers.
        processed_db, presentation_db: catalog database names of the two layers.
        race_bucket_width: races per bucket of the race-keyed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        processed_db: str = "processed",
        presentation_db: str = "presentation",
        race_bucket_width: int = 256,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.databases = {"processed": processed_db, "presentation": presentation_db}
        self.race_bucket_width = race_bucket_width

    # -- layers -----------------------------------------------------------------------

    def create_layers(self) -> None:
        for layer, db in self.databases.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")

    def drop_layers(self) -> None:
        for db in self.databases.values():
            self.spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")

    def reset_layers(self) -> None:
        """Drop both layers with all their tables and data, then recreate them empty."""
        self.drop_layers()
        self.create_layers()

    # -- tables -----------------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"{self.databases[LAYOUTS[table].layer]}.{table}"

    def exists(self, table: str) -> bool:
        return tables.table_exists(self.spark, self.name(table))

    def read(self, table: str) -> DataFrame:
        """Current rows of a table in logical column order, without internal layout columns.

        The table's cached file listing is refreshed first, because another session of the
        application (a streaming micro-batch, for one) may have rewritten partitions since.
        """
        name = self.name(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).select(*TABLE_COLUMNS[table])

    def read_seasons(self, table: str, seasons: Sequence[int]) -> DataFrame:
        """Rows of the given seasons only; the filter prunes ``race_year`` partitions."""
        return self.read(table).filter(F.col("race_year").isin(list(seasons)))

    def read_touched(self, table: str, source: DataFrame) -> DataFrame:
        """Stored rows of the partitions that rows of ``source`` belong to."""
        layout = LAYOUTS[table]
        touched = tables.partition_values(self.laid_out(table, source), layout.partition)
        name = self.name(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).filter(tables._in_values(F.col(layout.partition), touched)).select(*TABLE_COLUMNS[table])

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def laid_out(self, table: str, df: DataFrame) -> DataFrame:
        """Rows of a table with the internal column that it is partitioned by, if it has one."""
        layout = LAYOUTS[table]
        if layout.partition == RACE_BUCKET and RACE_BUCKET not in df.columns:
            df = df.withColumn(RACE_BUCKET, F.floor(F.col("race_id") / F.lit(self.race_bucket_width)).cast("long"))
        return df

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table whole (dimensions, and rebuilds of presentation tables)."""
        layout = LAYOUTS[table]
        self.create_layers()
        tables.overwrite_table(self.laid_out(table, df), self.name(table), layout.partition)

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``; other partitions keep their rows."""
        layout = LAYOUTS[table]
        self.create_layers()
        tables.replace_partitions(self.laid_out(table, df), self.name(table), layout.partition)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str] | None = None, in_ranges: bool = False) -> None:
        """Keyed upsert: matched rows are replaced whole, new rows inserted, the rest stay.

        ``in_ranges`` says that each task of ``df`` has a range of partition values already.
        """
        layout = LAYOUTS[table]
        self.create_layers()
        tables.upsert_table(
            self.laid_out(table, df),
            self.name(table),
            tuple(keys or layout.keys),
            layout.partition,
            layout.partition_from_key,
            in_ranges,
        )

    def merge(self, table: str, source: DataFrame, compute: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """General merge: ``compute(stored rows of the touched partitions, source)`` gives their new rows.

        The partition value must follow from the key, so the touched partitions are those of
        the source. Creates the table from ``compute(empty, source)`` on the first load.
        """
        layout = LAYOUTS[table]
        self.create_layers()
        name = self.name(table)
        laid = self.laid_out(table, source)
        if not self.exists(table):
            empty = self.spark.createDataFrame([], source.schema)
            tables.overwrite_table(self.laid_out(table, compute(empty, source)), name, layout.partition)
            return
        laid = laid.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = tables.partition_values(laid, layout.partition)
            if not touched:
                return
            self.spark.catalog.refreshTable(name)
            stored = self.spark.table(name).filter(tables._in_values(F.col(layout.partition), touched))
            stored = stored.drop(*[c for c in INTERNAL_COLUMNS if c in stored.columns])
            new_rows = self.laid_out(table, compute(stored, laid.drop(*[c for c in INTERNAL_COLUMNS if c in laid.columns])))
            columns = self.spark.table(name).columns
            with settings(self.spark, tables.DYNAMIC):
                tables.spread_for_write(new_rows.select(*columns), layout.partition).write.insertInto(name, overwrite=True)
        finally:
            laid.unpersist()
