"""Version history and time travel for plain Parquet tables.

No transaction log format is involved: a versioned table is two ordinary Parquet datasets
under one folder.

* ``_rows`` - every row that was ever written, in one batch for each commit. A batch has the
  rows that the commit added (``_side=added``) and, for those that it took away, where they are
  stored (``_side=removed``: file and place in the file).
* ``_log`` - one row per commit: version, commit time, operation, row counts and its batch.

The state as of version ``v`` is what the batches up to ``v`` added, less what they removed.
Because a removed row is named by its place, tables with duplicate rows are versionable, stored
rows are read once and without a shuffle (unless very many were removed), and filters, column
selections and partition filters reach the stored files. A commit writes its delta, not the
table, and a batch counts only once the log names it. The log is small and is read on the driver.

A table can be partitioned by one column. Rows of an adopted table stay in the files where they
were found. Files are named by their full path, so a versioned table can't be moved.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from pitwall.functions.columns import utc_now
from pitwall.operators.merge import MergeConflictError, merge_columns
from pitwall.session import list_names, path_exists, settings

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LOG_SCHEMA = (
    "version BIGINT, committed_at TIMESTAMP, operation STRING, rows_inserted BIGINT, rows_updated BIGINT, "
    "rows_deleted BIGINT, event STRING, batch STRING, base_version BIGINT, partition_by STRING, schema_json STRING"
)
#: What a stored row has besides its data: where a row is or was stored, and why it was written.
PLACE = ("_file", "_row")
STORED = "_file STRING, _row BIGINT, _kind STRING, _side STRING, _batch STRING"
#: Stands for the batch of an adopted table, whose rows are plain files beside the history.
ADOPTED = "adopted"
#: So many places of rows fit in the memory of a task as they are.
FEW_PLACES = 100_000
#: A task writes to so many folders at once; only for more does it sort its rows.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class VersionNotFound(LookupError):
    """The requested version does not exist or its data has been purged."""


@dataclass(frozen=True)
class Commit:
    version: int
    committed_at: dt.datetime
    operation: str
    rows_inserted: int
    rows_updated: int
    rows_deleted: int


class VersionedTable:
    """A Parquet table with readable earlier versions.

    Create one with :meth:`create` (version 0, empty or with rows) or :meth:`adopt` (existing
    Parquet files become version 0 in place). Changes go through :meth:`merge`,
    :meth:`merge_insert_only`, :meth:`update`, :meth:`delete` and :meth:`insert`; each
    records one version. Only one writer may commit at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"
        self.rows_path = f"{self.path}/_rows"
        self._log_rows: list | None = None

    # -- creation -----------------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: str | StructType, committed_at: dt.datetime | None = None,
               rows: DataFrame | None = None, partition_by: str | None = None) -> "VersionedTable":
        """A new table as version 0 (``CREATE``): empty, or holding ``rows``.

        ``partition_by`` names a column of whole numbers or dates. Reads, updates and deletes
        with a condition on it touch only the partitions that can match, and so do merges that
        have it among their keys.
        """
        table = cls(spark, path)
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if clash := {*struct.fieldNames()} & {*StructType.fromDDL(STORED).fieldNames()}:
            raise ValueError(f"column names kept for the history: {sorted(clash)}")
        if partition_by and not isinstance(struct[partition_by].dataType, (IntegralType, DateType)):
            raise ValueError("a partition column must hold whole numbers or dates")
        batch = ""
        if rows is not None:
            batch = _new_batch(0)
            typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in struct.fields])
            table._write(typed.withColumns(_stored(F.lit(None), F.lit(None), None, "added")), batch, partition_by)
        table._append_log(0, committed_at or utc_now(), "CREATE", (0, 0, 0), "commit", batch, 0, partition_by, struct)
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, committed_at: dt.datetime | None = None) -> "VersionedTable":
        """Start history for an existing Parquet folder in place; its rows become version 0."""
        table = cls(spark, path)
        if path_exists(spark, table.log_path):
            raise ValueError(f"{path} already has a version history")
        struct = spark.read.parquet(table.path).schema
        table._append_log(0, committed_at or utc_now(), "CONVERT", (0, 0, 0), "commit", ADOPTED, 0, None, struct)
        return table

    # -- log ------------------------------------------------------------------------------

    def _append_log(self, version, committed_at, operation, counts, event, batch, base_version, partition_by, struct):
        row = [(version, _aware(committed_at), operation, *counts, event, batch, base_version, partition_by, struct.json())]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._log_rows = None

    def _log(self) -> list:
        """Log rows, read once per handle and re-read after each commit of this handle."""
        if self._log_rows is None:
            # Times travel as microseconds, so they do not depend on the driver's time zone.
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).withColumn("committed_at", F.unix_micros("committed_at")).collect()
            entries = [SimpleNamespace(**{**r.asDict(), "committed_at": EPOCH + dt.timedelta(microseconds=r.committed_at)}) for r in rows]
            self._log_rows = sorted(entries, key=lambda r: (r.version, r.event != "commit", r.base_version))
        return self._log_rows

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another handle committed."""
        self._log_rows = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._log()[-1].schema_json))

    @property
    def partition_by(self) -> str | None:
        return self._log()[-1].partition_by

    def _commits(self) -> list:
        return [r for r in self._log() if r.event == "commit"]

    def _base(self):
        """The log row of the oldest state in force: that of the last purge, or the first commit."""
        purges = [r for r in self._log() if r.event == "purge"]
        return purges[-1] if purges else self._commits()[0]

    def latest_version(self) -> int:
        return self._commits()[-1].version

    def history(self) -> DataFrame:
        """One row per readable version: version, time, operation and rows affected."""
        rows = [
            (r.version, r.committed_at, r.operation, r.rows_inserted, r.rows_updated, r.rows_deleted)
            for r in self._commits() if r.version >= self._base().base_version
        ]
        return self.spark.createDataFrame(
            rows,
            "version BIGINT, committed_at TIMESTAMP, operation STRING, rows_inserted BIGINT, rows_updated BIGINT, rows_deleted BIGINT",
        )

    # -- reads ----------------------------------------------------------------------------

    def _check_readable(self, version: int) -> None:
        oldest = self._base().base_version
        if version not in {r.version for r in self._commits()}:
            raise VersionNotFound(f"version {version} does not exist (latest is {self.latest_version()})")
        if version < oldest:
            raise VersionNotFound(f"version {version} was purged; the oldest readable version is {oldest}")

    def _batches(self, side: str, batches: Sequence[str]) -> DataFrame:
        """One side of some batches, as stored."""
        fields = [*self.schema.fields, *StructType.fromDDL(STORED).fields]
        paths = [f"{self.rows_path}/_side={side}/_batch={batch}" for batch in batches]
        return self.spark.read.schema(StructType(fields)).option("basePath", self.rows_path).parquet(*paths)

    def _removed(self, after: int, until: int) -> tuple[DataFrame | None, int]:
        """Places of the rows that were removed after one version and until another, and how many."""
        commits = [r for r in self._commits() if after < r.version <= until and r.rows_updated + r.rows_deleted]
        places = self._batches("removed", [r.batch for r in commits]).select(*PLACE) if commits else None
        return places, sum(r.rows_updated + r.rows_deleted for r in commits)

    def _state(self, version: int) -> DataFrame:
        """The rows of a version, and where each is stored."""
        self._check_readable(version)
        struct, base = self.schema, self._base()
        cols = struct.fieldNames()
        parts = []
        if base.batch == ADOPTED:
            plain = self.spark.read.schema(struct).parquet(self.path)
            parts.append(plain.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))
        batches = [r.batch for r in self._commits() if base.base_version < r.version <= version and r.rows_inserted + r.rows_updated]
        if base.batch not in ("", ADOPTED) and path_exists(self.spark, f"{self.rows_path}/_side=added/_batch={base.batch}"):
            batches.insert(0, base.batch)
        if batches:
            # A purge keeps the places that rows had before, as later versions name them.
            place = [F.coalesce("_file", "_metadata.file_path").alias("_file"), F.coalesce("_row", "_metadata.row_index").alias("_row")]
            parts.append(self._batches("added", batches).select(*cols, *place))
        if not parts:
            return self.spark.createDataFrame([], struct).select("*", F.lit("").alias("_file"), F.lit(0).cast("long").alias("_row"))
        stored = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        removed, count = self._removed(base.base_version, version)
        return stored if removed is None else _at_places(stored, removed, count, "left_anti")

    def as_of_version(self, version: int) -> DataFrame:
        """The rows right after ``version`` was committed."""
        return self._state(version).select(*self.schema.fieldNames())

    def as_of_timestamp(self, ts: dt.datetime) -> DataFrame:
        """The rows of the latest version committed at or before ``ts``."""
        candidates = [r.version for r in self._commits() if r.committed_at <= _aware(ts)]
        if not candidates:
            raise VersionNotFound(f"no version was committed at or before {ts}")
        return self.as_of_version(max(candidates))

    def current(self) -> DataFrame:
        return self.as_of_version(self.latest_version())

    # -- commits --------------------------------------------------------------------------

    def _write(self, rows: DataFrame, batch: str, partition_by: str | None) -> None:
        folders = ["_side", "_batch", *([partition_by] if partition_by else [])]
        with settings(self.spark, OPEN_FOLDERS):
            rows.withColumn("_batch", F.lit(batch)).write.mode("append").partitionBy(*folders).parquet(self.rows_path)

    def _commit(self, operation: str, changes: DataFrame, committed_at: dt.datetime | None) -> Commit:
        """Write one version's changes, then its log row (the log makes them count)."""
        version = self.latest_version() + 1
        committed_at, batch = committed_at or utc_now(), _new_batch(version)
        self._write(changes, batch, self.partition_by)
        sides = [side for side in ("added", "removed") if path_exists(self.spark, f"{self.rows_path}/_side={side}/_batch={batch}")]
        counts = dict.fromkeys(("added insert", "added restore", "added update", "removed delete"), 0)
        for side in sides:
            counts |= {f"{side} {r._kind}": r["count"] for r in self._batches(side, [batch]).groupBy("_kind").count().collect()}
        inserted, updated, deleted = counts["added insert"] + counts["added restore"], counts["added update"], counts["removed delete"]
        self._append_log(version, committed_at, operation, (inserted, updated, deleted), "commit", batch, self._base().base_version, self.partition_by, self.schema)
        return Commit(version, committed_at, operation, inserted, updated, deleted)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        on_update: Mapping[str, Column],
        on_insert: Mapping[str, Column],
        committed_at: dt.datetime | None = None,
        operation: str = "MERGE",
    ) -> Commit:
        """``MERGE`` with update and insert assignments (see :func:`merge_columns`).

        Stored rows are narrowed to those with a key of the source first, so a small source is
        broadcast and the table is not shuffled.
        """
        _reject_duplicate_keys(source, keys)
        merged = merge_columns(self._matching(source, keys), source, keys, on_update, on_insert)
        return self._commit(operation, self._new_and_old(merged, F.col("_action")), committed_at)

    def _matching(self, source: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Current rows with a key of the source, from the partitions that can hold one."""
        stored = self._state(self.latest_version())
        if self.partition_by in keys:
            # As many values as the table has partitions at most, or as the source adds.
            values = [r[0] for r in source.select(self.partition_by).where(F.col(self.partition_by).isNotNull()).distinct().collect()]
            stored = stored.where(F.col(self.partition_by).isin(values) if values else F.lit(False))
        return stored.join(source.select(*keys), [*keys], "left_semi").select(*stored.columns)

    def merge_insert_only(self, source: DataFrame, keys: Sequence[str], committed_at: dt.datetime | None = None,
                          kind: str = "insert") -> Commit:
        """``MERGE ... WHEN NOT MATCHED THEN INSERT``: only rows with a missing key are added.

        Of the stored rows only the keys are read.
        """
        found = self._matching(source, keys).select(*keys).distinct()
        added = source.join(found, [*keys], "left_anti").select(*self.schema.fieldNames())
        return self._commit("MERGE", added.withColumns(_stored(F.lit(None), F.lit(None), kind, "added")), committed_at)

    def insert(self, rows: DataFrame, committed_at: dt.datetime | None = None) -> Commit:
        """Append rows as they are (duplicates kept)."""
        added = rows.select(*self.schema.fieldNames())
        return self._commit("WRITE", added.withColumns(_stored(F.lit(None), F.lit(None), "insert", "added")), committed_at)

    def update(self, condition: Column, assignments: Mapping[str, Column], committed_at: dt.datetime | None = None) -> Commit:
        """``UPDATE ... SET ... WHERE condition``; a NULL condition leaves the row alone.

        Every assignment sees the old row, and assigned values take the type of their column.
        """
        new = [assignments.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        hit = self._state(self.latest_version()).where(condition).select(*new, F.struct(*PLACE).alias("_before"))
        return self._commit("UPDATE", self._new_and_old(hit, F.lit("update")), committed_at)

    def delete(self, condition: Column, committed_at: dt.datetime | None = None) -> Commit:
        """``DELETE ... WHERE condition``; a NULL condition keeps the row."""
        hit = self._state(self.latest_version()).where(condition)
        gone = {f.name: F.lit(None).cast(f.dataType) for f in self.schema.fields}
        return self._commit("DELETE", hit.select(*PLACE).withColumns(gone | _stored(F.col("_file"), F.col("_row"), "delete", "removed")), committed_at)

    def restore_missing(self, version: int, keys: Sequence[str], committed_at: dt.datetime | None = None) -> Commit:
        """Bring back rows of an earlier version whose key is missing now; later edits stay.

        Only rows that were removed since can be missing, so no others are compared.
        """
        (removed, count), earlier = self._removed(version, self.latest_version()), self._state(version)
        gone = earlier.limit(0) if removed is None else _at_places(earlier, removed, count, "left_semi")
        return self.merge_insert_only(gone.select(*self.schema.fieldNames()), keys, committed_at, kind="restore")

    def _new_and_old(self, changed: DataFrame, kind: Column) -> DataFrame:
        """New rows, and the places of the stored rows they replace (``_before``), in one pass."""
        fields = self.schema.fields
        none = {name: F.lit(None).cast(kind_) for name, kind_ in (("_file", "string"), ("_row", "long"))}
        new = F.struct(*[F.col(f.name) for f in fields], *[c.alias(n) for n, c in none.items()], kind.alias("_kind"), F.lit("added").alias("_side"))
        old = F.struct(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields],
            *[F.col(f"_before.{name}").alias(name) for name in PLACE], kind.alias("_kind"), F.lit("removed").alias("_side"),
        )
        return changed.select(F.inline(F.when(F.col("_before").isNull(), F.array(new)).otherwise(F.array(new, old))))

    # -- purge ----------------------------------------------------------------------------

    def purge(self, retain_hours: float = 0.0) -> int:
        """Erase data of versions committed before ``latest commit - retain_hours``.

        The oldest version committed at or after that point becomes the base. Its state is
        written as a batch of its own, one log row puts it in force, and then the batches that no
        kept version reads are overwritten. A purge that breaks off leaves every kept version
        readable, and the next one finishes it. The current state is unchanged. Files of an
        adopted table were written by others and stay; remove them once nobody reads them.
        Returns the new base version.
        """
        last, base = self._commits()[-1], self._base()
        cutoff = last.committed_at - dt.timedelta(hours=retain_hours)
        new_base = last.version if retain_hours == 0 else min(r.version for r in self._commits() if r.committed_at >= cutoff)
        if new_base > base.base_version:
            batch = _new_batch(new_base)
            self._write(self._state(new_base).withColumns(_stored(F.col("_file"), F.col("_row"), None, "added")), batch, self.partition_by)
            self._append_log(last.version, last.committed_at, "PURGE", (0, 0, 0), "purge", batch, new_base, self.partition_by, self.schema)
        self._erase_unread()
        return self._base().base_version

    def _erase_unread(self) -> None:
        """Overwrite all batches that no readable version needs, and note that it is done.

        Besides those of purged versions these are what interrupted commits and purges left.
        """
        base = self._base()
        if base.event != "purge" or any(r.event == "erased" and r.base_version == base.base_version for r in self._log()):
            return
        read = {base.batch, *[r.batch for r in self._commits() if r.version > base.base_version]}
        unread = [
            (None, side, name.removeprefix("_batch="))
            for side in ("added", "removed") for name in list_names(self.spark, f"{self.rows_path}/_side={side}")
            if name.startswith("_batch=") and name.removeprefix("_batch=") not in read
        ]
        if unread:
            # One row without data takes the place of each batch.
            blank = self.spark.createDataFrame(unread, "_kind STRING, _side STRING, _batch STRING")
            blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_side", "_batch").parquet(self.rows_path)
        last = self._commits()[-1]
        self._append_log(last.version, last.committed_at, "PURGE", (0, 0, 0), "erased", "", base.base_version, self.partition_by, self.schema)


def _at_places(stored: DataFrame, places: DataFrame, count: int, how: str) -> DataFrame:
    """Stored rows that lie at one of ``count`` places (``left_semi``), or at none (``left_anti``).

    Many places are packed first, a bit for each of 64 neighbouring rows of a file, as a join may
    hold them in the memory of every task.
    """
    if count <= FEW_PLACES:
        return stored.join(places, [*PLACE], how).select(*stored.columns)
    group, bit = F.shiftright("_row", 6), (F.col("_row") % 64).cast("int")
    packed = places.groupBy("_file", group.alias("_group")).agg(F.bit_or(F.expr("shiftleft(1L, int(_row % 64))")).alias("_bits"))
    found = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    rows = stored.withColumn("_group", group).join(packed, ["_file", "_group"], "left")
    return rows.where(found if how == "left_semi" else ~found).select(*stored.columns)


def _new_batch(version: int) -> str:
    return f"v{version}-{uuid.uuid4().hex[:12]}"


def _stored(file: Column, row: Column, kind: str | None, side: str) -> dict[str, Column]:
    """What is stored with a row besides its data."""
    return {"_file": file.cast("string"), "_row": row.cast("long"), "_kind": F.lit(kind).cast("string"), "_side": F.lit(side)}


def _aware(ts: dt.datetime) -> dt.datetime:
    """A time with its zone; one without a zone is UTC."""
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)


def _reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    not_null = None
    for k in keys:
        part = F.col(k).isNotNull()
        not_null = part if not_null is None else not_null & part
    dup = source.filter(not_null).groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise MergeConflictError(f"merge source holds several rows for key {tuple(dup[0])[:-1]}")
