"""Readers for delivered files and for archives of deliveries.

Every production read binds a fixed schema: CSV columns bind by position, JSON fields by
name, and a malformed typed field becomes NULL while the rest of the row survives
(Spark's default PERMISSIVE mode). Schema inference is offered for exploration only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.session import list_names, path_exists
from pitwall.sources.feeds import FEEDS, FeedSpec


def _schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_header(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """CSV with a header line; the header is skipped and columns bind by position."""
    return spark.read.schema(_schema(schema)).option("header", "true").csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Every header-less CSV file of a folder (sub-folders included) as one typed table."""
    return spark.read.schema(_schema(schema)).option("recursiveFileLookup", "true").csv(path)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with no schema and no header option: string columns ``_c0..``, header kept as a row."""
    return spark.read.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """JSON lines bound by field name; nested objects bind to nested struct fields."""
    return spark.read.schema(_schema(schema)).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Multi-line JSON documents (a file, or a folder of files; each file is one split)."""
    return (
        spark.read.schema(_schema(schema))
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
    )


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from every line (exploration only)."""
    return spark.read.json(path)


def read_partitioned_parquet(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """A Parquet folder with ``column=value`` sub-folders; the column is recovered from names.

    Pass the full schema (partition column included) to pin the partition column's type
    instead of letting discovery infer it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.parquet(path)


def read_feed_files(spark: SparkSession, spec: FeedSpec, location: str) -> DataFrame:
    """Read one feed at ``location`` (its file or folder) with the feed's format and schema."""
    if spec.fmt == "csv":
        if spec.options.get("header") == "true":
            return read_csv_header(spark, location, spec.schema)
        return read_csv_folder(spark, location, spec.schema)
    if spec.options.get("multiLine") == "true":
        return read_json_multiline(spark, location, spec.schema)
    return read_json_lines(spark, location, spec.schema)


#: The smallest feed that every delivery redelivers whole.
DATED_FEED = "circuits"


class ParquetArchive:
    """Deliveries kept as one Parquet dataset per feed, each row tagged with ``file_date``.

    A filter on ``file_date`` is pushed down to the Parquet scan, so reading one delivery
    skips the row groups (or partitions) of the others.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._deliveries: list[str] | None = None

    def feed_path(self, feed: str) -> str:
        return f"{self.root}/{feed}.parquet"

    def all_rows(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, raw columns plus ``file_date``."""
        spec = FEEDS[feed]
        return self.spark.read.schema(_schema(spec.schema + ", file_date STRING")).parquet(self.feed_path(feed))

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        """The rows of one delivery, raw columns only."""
        return self.all_rows(feed).filter(F.col("file_date") == F.lit(file_date)).drop("file_date")

    def deliveries(self) -> list[str]:
        """All delivery dates, ascending (bounded by the number of deliveries).

        Every delivery holds the circuits feed whole, and that feed is small at any scale, so
        it alone is asked: by its ``file_date=<date>`` folder names, or by a scan of that one
        column. The answer is kept for the life of this archive handle.
        """
        if self._deliveries is None:
            names = list_names(self.spark, self.feed_path(DATED_FEED))
            folders = {n.split("=", 1)[1] for n in names if n.startswith("file_date=")} - {"__HIVE_DEFAULT_PARTITION__"}
            if not folders:
                folders = {r.file_date for r in self.all_rows(DATED_FEED).select("file_date").distinct().collect()} - {None}
            self._deliveries = sorted(folders)
        return self._deliveries


class FolderArchive:
    """Deliveries as dated folders of files: ``<root>/<file_date>/<feed file or folder>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def feed_path(self, feed: str, file_date: str) -> str:
        return f"{self.root}/{file_date}/{FEEDS[feed].path}"

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        spec = FEEDS[feed]
        location = self.feed_path(feed, file_date)
        if not path_exists(self.spark, location):
            return self.spark.createDataFrame([], spec.struct)
        return read_feed_files(self.spark, spec, location)

    def all_rows(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, with ``file_date`` taken from the folder name."""
        frames = [self.delivery(feed, d).withColumn("file_date", F.lit(d)) for d in self.deliveries()]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def deliveries(self) -> list[str]:
        return [name for name in list_names(self.spark, self.root) if not name.startswith(("_", "."))]
