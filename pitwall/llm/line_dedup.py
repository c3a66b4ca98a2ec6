"""Reversible line de-duplication with sharded cuckoo filters over exact reference counts.

A line that several documents hold stays only in the smallest of them. The index behind that
answer can grow and shrink: it keeps one reference for each line key and document, and
removing a document takes its references back, so the next rewrite returns lines that only
the removed document had displaced.

Two structures share the work. The reference table is exact and is only ever appended to. A
cuckoo filter for each shard of the key space holds up to two marks for each live key: a key
with fewer than two marks is certainly held by one document alone. Most lines are, so most
lines never reach the join with the reference table. The filter may say "perhaps" too often,
never too seldom.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.state_log import StateLog
from pitwall.session import materialize, scratch_path

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
MIN_KEY_CHARS = 10
#: Marks in a bucket of a filter, and how many are moved before a larger filter is made.
SLOTS = 4
MAX_MOVES = 500
#: Keys that a filter is meant for, and the tasks among which the references of a shard are dealt.
SHARD_KEYS = 1_000_000
SPREAD = 4
DROPS = "displaced_line_keys"


def line_key(line: bytes) -> tuple[int, int] | None:
    """128-bit key of a line, stripped and in lower case; None if the line is too short to judge."""
    bare = line.strip(WHITE_SPACE).lower()
    if len(bare) < MIN_KEY_CHARS or (len(bare) < 4 * MIN_KEY_CHARS and len(bare.decode()) < MIN_KEY_CHARS):
        return None
    digest = xxhash.xxh3_128_digest(bare)
    return int.from_bytes(digest[:8], "big", signed=True), int.from_bytes(digest[8:], "big", signed=True)


class CuckooFilter:
    """A set of 16-bit marks, two candidate buckets each, that can also forget.

    Keys come as unsigned 64-bit arrays. A key may be inserted twice, and ``count`` then
    returns 2; it never returns fewer marks than were inserted and not removed.
    """

    def __init__(self, capacity: int):
        self.buckets = np.zeros((1 << max(2, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8)))), SLOTS), dtype=np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = ((keys >> np.uint64(48)).astype(np.uint16)) | np.uint16(1)
        first = (keys & np.uint64(len(self.buckets) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ ((np.asarray(mark).astype(np.int64) * 0x5BD1E995) & (len(self.buckets) - 1))

    def insert(self, keys: np.ndarray) -> None:
        """Add one mark for each key: whole waves into free slots, then the rest by moving marks."""
        marks, first, second = self._places(keys)
        waiting = np.arange(len(keys))
        for bucket in (first, second):
            for slot in range(SLOTS):
                free = waiting[self.buckets[bucket[waiting], slot] == 0]
                chosen = free[np.unique(bucket[free], return_index=True)[1]]
                self.buckets[bucket[chosen], slot] = marks[chosen]
                waiting = np.setdiff1d(waiting, chosen, assume_unique=True)
        for i in waiting:
            self._move_in(int(marks[i]), int(second[i]))

    def _move_in(self, mark: int, bucket: int) -> None:
        for move in range(MAX_MOVES):
            free = np.flatnonzero(self.buckets[bucket] == 0)
            if len(free):
                self.buckets[bucket, free[0]] = mark
                return
            slot = (move + mark) % SLOTS
            mark, self.buckets[bucket, slot] = int(self.buckets[bucket, slot]), mark
            bucket = int(self._other(bucket, mark))
        raise OverflowError("the filter is full")

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Marks found for each key, at least as many as it has."""
        marks, first, second = self._places(keys)
        found = (self.buckets[first] == marks[:, None]).sum(axis=1)
        return found + np.where(first == second, 0, (self.buckets[second] == marks[:, None]).sum(axis=1))

    def remove(self, keys: np.ndarray) -> None:
        """Take back one mark for each key, which must have been inserted."""
        marks, first, second = self._places(keys)
        for mark, buckets in zip(marks, zip(first, second)):
            for bucket in buckets:
                slots = np.flatnonzero(self.buckets[bucket] == mark)
                if len(slots):
                    self.buckets[bucket, slots[0]] = 0
                    break

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A new filter with one mark for each key, as large as that takes."""
        capacity = len(keys)
        while True:
            try:
                made = cls(capacity)
                made.insert(keys)
                return made
            except OverflowError:
                capacity = max(64, 2 * capacity)

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        loaded = cls(1)
        loaded.buckets = np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy()
        return loaded


def document_keys(docs: DataFrame) -> DataFrame:
    """Distinct line keys of every document: ``doc_id``, ``high``, ``low``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, high, low = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {line_key(line) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                ids += [doc_id] * len(keys)
                high += [key[0] for key in keys]
                low += [key[1] for key in keys]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, high, low)], ["doc_id", "high", "low"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, high long, low long")


def _unsigned(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _update_filter(steps: pa.Table, old: pa.Table) -> pa.Table:
    """Apply the changed numbers of marks of one shard and batch to its filter, or make a new one."""
    if not steps.num_rows:
        return old
    keys, had, has = _unsigned(steps["low"].combine_chunks()), steps["had"].to_numpy(), steps["has"].to_numpy()
    if old.num_rows:
        marks = CuckooFilter.from_bytes(old["filter"][0].as_py())
        marks.remove(np.repeat(keys, np.maximum(had - has, 0)))
    else:
        marks = CuckooFilter.holding(np.repeat(keys, has))
    return pa.table({"shard": steps["shard"][:1], "batch": steps["batch"][:1], "filter": pa.array([marks.to_bytes()], pa.binary())})


class LineIndex:
    """References of line keys to documents, and the filters over them, in a folder of its own.

    ``path`` must be on storage that all executors share; by default it is a new folder in the
    session's checkpoint folder. Insertions and removals are appended as signed references, and
    each change writes the filters anew beside the old ones. An index opened on the folder of
    another goes on where that one stopped, with its number of shards; a change that broke off
    counts as not made. One writer at a time.
    """

    REFERENCES = "doc_id long, high long, low long, batch int, delta int"
    FILTERS = "shard int, batch int, filter binary"

    def __init__(self, spark: SparkSession, path: str | None = None, shards: int | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "line-index")
        self.states = StateLog(spark, self.path)
        state = self.states.read()
        self.changes: list[str] = state.get("changes", [])
        self.shards: int | None = state.get("shards", shards)

    def insert(self, docs: DataFrame) -> None:
        """Add documents that the index does not hold yet; rows without a ``doc_id`` stay outside."""
        keys = document_keys(docs.where(F.col("doc_id").isNotNull()))
        self._change(keys.withColumns({"batch": F.lit(len(self.changes)), "delta": F.lit(1)}))

    def remove(self, doc_ids: DataFrame) -> None:
        """Take back every reference of the documents in the column ``doc_id``."""
        gone = self.references().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        self._change(gone.withColumn("delta", F.lit(-1)))

    def references(self) -> DataFrame:
        """Live references: ``doc_id``, ``high``, ``low`` and the ``batch`` that brought them."""
        log = self._log(self.changes)
        if len(self.changes) == 1:
            return log.drop("delta")
        return log.groupBy("doc_id", "high", "low", "batch").agg(F.sum("delta").alias("delta")).where("delta > 0").drop("delta")

    def filters(self) -> DataFrame:
        """The filter of every shard and batch."""
        if not self.changes:
            return self.spark.createDataFrame([], self.FILTERS)
        return self.spark.read.schema(self.FILTERS).parquet(f"{self.path}/{self.changes[-1]}/filters")

    def displaced(self) -> DataFrame:
        """References whose document loses the line: all but the smallest document of each key."""
        sent = self.references().select(self._shard(), F.pmod(F.col("doc_id"), F.lit(SPREAD)).alias("part"), "doc_id", "high", "low")
        copies = self.filters().select("shard", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SPREAD)])).alias("part"), "filter")
        stream = sent.unionByName(copies, allowMissingColumns=True).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())
        perhaps = stream.mapInArrow(_perhaps_shared, "doc_id long, high long, low long")
        # Written first, so that Spark can split the join where very many documents share a line.
        kept_in = materialize(perhaps.groupBy("high", "low").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where("keeper < last"))
        return perhaps.join(kept_in, ["high", "low"]).where("doc_id > keeper").select("doc_id", "high", "low")

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the displaced lines.

        Returns all columns of ``docs`` with ``text`` replaced, plus ``n_lines`` (before) and
        ``n_dropped``, which take the place of columns of those names. Documents that the index
        does not hold keep all their lines; a null text becomes an empty one.
        """
        drops = self.displaced().groupBy("doc_id").agg(F.collect_list("low").alias(DROPS))
        columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
        schema = T.StructType([*[T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.select(*columns).schema], T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
        return docs.select(*columns).join(drops, "doc_id", "left").select(*columns, DROPS).mapInArrow(_without_lines, schema)

    def _log(self, changes: list[str]) -> DataFrame:
        if not changes:
            return self.spark.createDataFrame([], self.REFERENCES)
        return self.spark.read.schema(self.REFERENCES).parquet(*[f"{self.path}/{change}/references" for change in changes])

    def _shard(self):
        return F.pmod(F.col("high"), F.lit(self.shards)).cast("int").alias("shard")

    def _change(self, references: DataFrame) -> None:
        """Append signed references, then bring the marks of the touched keys up to date."""
        change = f"change-{uuid.uuid4().hex[:12]}"
        references.select("doc_id", "high", "low", "batch", "delta").write.parquet(f"{self.path}/{change}/references")
        delta = self._log([change])
        if self.shards is None:
            self.shards = max(12, delta.count() // SHARD_KEYS)
        moved = delta.groupBy("high", "low", "batch").agg(F.sum("delta").alias("moved"))
        held = F.lit(0).cast("long")
        if self.changes:
            before = self.references().groupBy("high", "low", "batch").agg(F.count("*").alias("held"))
            moved, held = moved.join(before, ["high", "low", "batch"], "left"), F.coalesce("held", held)
        steps = moved.select(self._shard(), "batch", "low", F.least(held, F.lit(2)).cast("int").alias("had"), F.least(held + F.col("moved"), F.lit(2)).cast("int").alias("has"))
        changed = steps.where("had <> has").groupBy("shard", "batch").cogroup(self.filters().groupBy("shard", "batch")).applyInArrow(_update_filter, self.FILTERS)
        changed.write.parquet(f"{self.path}/{change}/filters")
        self.states.write({"changes": [*self.changes, change], "shards": self.shards})
        self.changes.append(change)


def _perhaps_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the references whose key has two marks or more in the filters that precede them."""
    shard, filters = None, []
    for batch in batches:
        where = np.stack([batch.column("shard").to_numpy(zero_copy_only=False), batch.column("part").to_numpy(zero_copy_only=False)], axis=1)
        edges = [0, *(np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if shard != tuple(where[start]):
                shard, filters = tuple(where[start]), []
            run = batch.slice(start, end - start)
            blobs = run.column("filter").drop_null()
            filters += [CuckooFilter.from_bytes(blob.as_py()) for blob in blobs]
            rows = run.slice(len(blobs)).select(["doc_id", "high", "low"])
            if rows.num_rows:
                keys = _unsigned(rows.column("low"))
                yield rows.filter(pa.array(sum(f.count(keys) for f in filters) > 1))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lines, dropped = [], [], []
        for text, drops in zip(batch.column("text"), batch.column(DROPS)):
            held = (text.as_py() or "").encode().split(b"\n")
            gone = set(drops.as_py() or ())
            kept = [line for line in held if (line_key(line) or (0, None))[1] not in gone] if gone else held
            texts.append(b"\n".join(kept).decode())
            lines.append(len(held))
            dropped.append(len(held) - len(kept))
        columns = {name: batch.column(name) for name in batch.schema.names if name != DROPS}
        columns |= {"text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Drop the lines that a smaller document also holds, over all of ``docs``.

    Lines are compared stripped of ASCII white space and with A-Z in lower case; shorter ones
    than ten characters stay everywhere. Lines repeated inside one document alone stay. See
    ``LineIndex.rewrite`` for the columns and for nulls.
    """
    index = LineIndex(docs.sparkSession)
    index.insert(docs)
    return index.rewrite(docs)
