"""Split a corpus into shards of nearly equal size by a histogram sort.

Rows are ordered by a key made of a hash of their text and a hash of their id, so equal texts
lie side by side and even a text that holds a third of all rows can be cut anywhere. The
boundaries between shards are found without sorting: count the exact bytes below a set of
candidate keys in every partition, add the counts up, and place the next candidates between
the two that enclose each wanted boundary, until every boundary is close enough. Only the
candidates and their counts reach Spark's driver; the rows are then exchanged once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.session import materialize

#: Bytes that a row counts beside its text.
ROW_OVERHEAD = 8
KEY_BITS = 63


def row_size(text) -> F.Column:
    """UTF-8 bytes of a text (none for null) plus the fixed share of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def sort_key(text, doc_id) -> F.Column:
    """A non-negative long: 31 bits of the text's hash, then 32 bits of the id's hash."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 32))


def _bytes_below(keyed: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes of all rows whose key lies below each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(between, place, batch.column(1).to_numpy(zero_copy_only=False))
        used = np.flatnonzero(between)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(between[used])], ["place", "bytes"])

    rows = keyed.select("key", "size").mapInArrow(count, "place long, bytes long").groupBy("place").agg(F.sum("bytes").alias("bytes")).collect()
    between = np.zeros(len(probes) + 1, dtype=np.int64)
    for row in rows:
        between[row.place] = row.bytes
    return np.cumsum(between)[:-1]


def find_splitters(keyed: DataFrame, parts: int, tolerance: float = 0.005, probes: int = 50_000) -> list[int]:
    """Keys that cut ``keyed`` (``key``, ``size``) into ``parts`` ranges of nearly equal bytes.

    A boundary is settled once the bytes below it miss the wanted number by at most
    ``tolerance`` of an average part, or once no key lies between the enclosing candidates, so
    that a single large row decides. Needs a few passes over two narrow columns. Each pass
    counts about ``probes`` candidates in all, or three for each open boundary if that is more.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = np.array([total * i / parts for i in range(1, parts)])
    allowed = tolerance * total / parts
    low, high = np.zeros(parts - 1, dtype=np.int64), np.full(parts - 1, (1 << KEY_BITS) - 1, dtype=np.int64)
    below_low, below_high = np.zeros(parts - 1), np.full(parts - 1, float(total))
    while True:
        miss_low, miss_high = wanted - below_low, below_high - wanted
        open_ = (np.minimum(miss_low, miss_high) > allowed) & (high - low > 1)
        if not open_.any():
            return [int(x) for x in np.where(miss_low <= miss_high, low, high)]
        each = min(256, max(3, probes // int(open_.sum())))
        shares = np.linspace(0, 1, each + 2)[1:-1]
        middle = low[open_] + (high[open_] - low[open_]) // 2
        steps = low[open_, None] + (shares * (high - low)[open_, None].astype(float)).astype(np.int64)
        candidates = np.unique(np.concatenate([steps.ravel(), middle]))
        below = _bytes_below(keyed, candidates)
        for i in np.flatnonzero(open_):
            at = int(np.searchsorted(below, wanted[i], side="right"))
            if at and candidates[at - 1] > low[i]:
                low[i], below_low[i] = candidates[at - 1], below[at - 1]
            if at < len(candidates) and candidates[at] < high[i]:
                high[i], below_high[i] = candidates[at], below[at]


def shard_documents(docs: DataFrame, shards: int = 24, part_bytes: int = 512 << 20) -> DataFrame:
    """Deal all documents into ``shards`` shards of nearly equal bytes, in one exchange.

    Returns ``doc_id``, ``text``, ``size``, ``shard`` (from 0) and ``slot``, the row's place in
    its shard, gapless from 0 in key order. A shard larger than ``part_bytes`` is exchanged in
    several parts, so no task holds a whole shard of a large corpus. Sizes differ by no more
    than the tolerance of the search or the largest single row. Null texts count the row
    overhead alone; rows with a null id are dealt like others; repeated rows each get a slot.
    Other columns of ``docs`` are not read. No rows give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = materialize(rows.select(sort_key(F.col("text"), F.col("doc_id")).alias("key"), row_size(F.col("text")).alias("size")))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    each = max(1, math.ceil(total / shards / part_bytes))
    splitters = np.array(find_splitters(keyed, shards * each), dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(splitters, batch.column("key").to_numpy(zero_copy_only=False), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

    counts = keyed.mapInArrow(place, "key long, size long, part int").groupBy("part").agg(F.count("*").alias("rows")).collect()
    held = np.zeros((shards, each), dtype=np.int64)
    for row in counts:
        held[divmod(row.part, each)] = row.rows
    first = (np.cumsum(held, axis=1) - held).ravel()

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            before = first[batch.column("part").to_numpy()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, "before"])

    keyed_rows = rows.select("doc_id", "text", sort_key(F.col("text"), F.col("doc_id")).alias("key"), row_size(F.col("text")).alias("size"))
    placed = keyed_rows.mapInArrow(place_rows, "doc_id long, text string, key long, size long, part int, before long")
    slot = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id")) - 1
    return placed.select("doc_id", "text", "size", F.floor(F.col("part") / each).cast("int").alias("shard"), slot.alias("slot"))
