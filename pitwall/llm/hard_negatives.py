"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Components are rounded to whole numbers, so scores are exact integer inner products. Each vector
is stored with its norm and its angles to a few reference directions. By the triangle inequality
those angles bound the angle between any two vectors, and with the norms they bound the score.
Vectors of one label with similar angles form cells. For an anchor, only cells whose bounds
reach the window of scores that it still looks for are scored.

Vectors are dealt into shards, anchors into blocks, and every shard meets every block. The first
pass finds the positives of each anchor, the second its negatives. A shard returns no more than
the wanted number of rows for an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.session import materialize

#: Vectors whose directions serve as references for the angles of all others.
REFERENCES = 24
SHARD_ROWS = 65_536
BLOCK_ANCHORS = 16_384
CELL_ROWS = 1_024
#: Components become floor(SCALE * x).
SCALE = 256
#: Squared norms stay below this, so that scores are exact in double precision.
LARGEST_SQUARE = 2.0**50
NONE = -(2**62)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and short enough for exact scores."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.floor(x.cast("double") * SCALE).cast("double") * F.floor(x.cast("double") * SCALE))
    return F.coalesce((F.size(vector) > 0) & finite & (square < LARGEST_SQUARE), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to the references; a right angle for vectors without a direction."""
    lengths = np.outer(np.maximum(norms, 1e-300), np.sqrt(np.einsum("ij,ij->i", references, references)))
    return np.arccos(np.clip(vectors @ references.T / lengths, -1, 1))


def with_angles(vectors: DataFrame) -> DataFrame:
    """Usable rows once for each ``vec_id``, in whole numbers, with norm and angles to the references."""
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
    )
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("width"))
    drawn = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).collect()
    references: dict[int, np.ndarray] = {}
    for width in {row.width for row in drawn}:
        references[width] = np.array([row.vector for row in drawn if row.width == width])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = np.zeros(batch.num_rows), np.full((batch.num_rows, REFERENCES), math.pi / 2)
            widths = batch["width"].to_numpy()
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                held = _matrix(batch["vector"].take(pa.array(own)))
                norms[own] = np.sqrt(np.einsum("ij,ij->i", held, held))
                if width in references:
                    angles[own, : len(references[width])] = _angles(held, norms[own], references[width])
            kept = pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), REFERENCES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms), kept], [*batch.schema.names, "norm", "angles"])

    return materialize(rows.mapInArrow(measure, "vec_id long, label long, vector array<double>, width int, norm double, angles array<double>"))


class Cells:
    """The vectors of one shard in cells of one label and similar angles."""

    def __init__(self, held: pa.Table):
        self.ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        vectors, angles, norms = _matrix(held["vector"]), _matrix(held["angles"]), held["norm"].to_numpy()
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles[np.arange(len(angles)), nearest], nearest, labels))
        edges = [0, *(np.flatnonzero(np.diff(labels[order])) + 1).tolist(), len(order)]
        self.cells = []
        for first, last in zip(edges, edges[1:]):
            for start in range(first, last, CELL_ROWS):
                # Within a cell, rows stand by vec_id: of equal scores the first one wins.
                rows = order[start : min(start + CELL_ROWS, last)]
                rows = rows[np.argsort(self.ids[rows], kind="stable")]
                self.cells.append((int(labels[rows[0]]), self.ids[rows], vectors[rows], angles[rows].min(axis=0), angles[rows].max(axis=0), norms[rows].min(), norms[rows].max()))

    @staticmethod
    def bounds(cell: tuple, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each anchor can have with a row of the cell, with room for rounding."""
        _, _, _, least, most, shortest, longest = cell
        apart = np.maximum(np.maximum(least - angles, angles - most).max(axis=1), 0)
        around = np.minimum(np.minimum(most + angles, 2 * math.pi - least - angles).min(axis=1), math.pi)
        high, low = np.cos(apart), np.cos(np.maximum(around, apart))
        room = 1 + 1e-6 * norms * longest
        return norms * low * np.where(low > 0, shortest, longest) - room, norms * high * np.where(high > 0, longest, shortest) + room


def _first(scores: np.ndarray, allowed: np.ndarray | bool, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest allowed scores of each line, equal ones in the order of the columns, and their ids."""
    count = scores.shape[1]
    keys = np.where(allowed, scores.astype(np.int64) * CELL_ROWS - np.arange(count), NONE)
    if count > k:
        keys = -np.partition(-keys, k - 1, axis=1)[:, :k]
    columns = -keys % CELL_ROWS
    found = keys > NONE
    return np.where(found, (keys + columns) // CELL_ROWS, NONE), np.where(found, ids[np.where(found, columns, 0)], -1)


class Best:
    """The ``k`` best rows found so far for each of many searches."""

    def __init__(self, searches: int, k: int):
        self.k, self.scores, self.ids = k, np.full((searches, k), NONE), np.full((searches, k), -1)

    def last(self) -> np.ndarray:
        """The score that a row must reach to be of use to each search."""
        return self.scores[:, -1]

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.hstack([self.scores[searches], scores]), np.hstack([self.ids[searches], ids])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[searches], self.ids[searches] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search, id and score of every row found."""
        searches, places = np.nonzero(self.scores > NONE)
        return searches, self.ids[searches, places], self.scores[searches, places]


def _pairs(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``search`` finds for each shard of the rows and each block of the anchors."""
    shards, blocks = max(1, math.ceil(rows.count() / SHARD_ROWS)), max(1, math.ceil(anchors.count() / BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        return df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    anchors = anchors.toDF(*anchors.columns)  # columns of its own, so that a table can meet itself
    keys = ["shard", "block", "width"]
    return dealt(rows, "shard", shards, "block", blocks).groupBy(*keys).cogroup(dealt(anchors, "block", blocks, "shard", shards).groupBy(*keys)).applyInArrow(search, schema)


def positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label: ``anchor_id``, ``positive_id``, ``positive_score``."""

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        best, anchor_ids = Best(wanted.num_rows, k), wanted["vec_id"].to_numpy()
        if held.num_rows and wanted.num_rows:
            vectors, angles, norms, labels = _matrix(wanted["vector"]), _matrix(wanted["angles"]), wanted["norm"].to_numpy(), wanted["label"].to_numpy()
            for cell in Cells(held).cells:
                own = np.flatnonzero(labels == cell[0])
                own = own[Cells.bounds(cell, angles[own], norms[own])[1] >= best.last()[own]]
                if len(own):
                    best.add(own, *_first(vectors[own] @ cell[2].T, anchor_ids[own][:, None] != cell[1], cell[1], k))
        searches, ids, scores = best.found()
        return pa.table({"anchor_id": anchor_ids[searches], "positive_id": ids, "positive_score": scores})

    found = _pairs(rows, anchors, search, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def mine(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of the rows for which ``anchors`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A positive is one of the
    ``n_positives`` rows of the anchor's label with the highest scores. A negative has another
    label and a score from ``least`` to ``most`` percent of the positive's; the ``n_negatives``
    highest are returned, equal scores by ``vec_id``: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with null or non-finite components, take no part, nor
    do vectors longer than 2**17. Of rows that repeat a ``vec_id`` the one with the smallest label
    and vector counts. Only vectors with equally many components are compared. Zero vectors score
    0. An anchor without positives or negatives has no rows. Other columns are not read.
    """
    rows = with_angles(vectors)
    asked = rows.where(anchors)
    pairs = materialize(positives(rows, asked, n_positives))
    listed = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("positive_score", "positive_id")), False).alias("positives"))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, scores = (pc.struct_field(wanted["positives"].combine_chunks().flatten(), name).to_numpy() for name in ("positive_id", "positive_score"))
        owner = np.repeat(np.arange(wanted.num_rows), pc.list_value_length(wanted["positives"]).to_numpy())
        # A window of scores in whole numbers, for each anchor and positive.
        low, high = -(-least * scores // 100), most * scores // 100
        best, anchor_ids = Best(len(owner), n_negatives), wanted["vec_id"].to_numpy()
        if held.num_rows and wanted.num_rows:
            vectors, angles, norms, labels = _matrix(wanted["vector"]), _matrix(wanted["angles"]), wanted["norm"].to_numpy(), wanted["label"].to_numpy()
            for cell in Cells(held).cells:
                lowest, highest = Cells.bounds(cell, angles, norms)
                open_ = (labels[owner] != cell[0]) & (low <= high) & (lowest[owner] <= high) & (highest[owner] >= np.maximum(low, best.last()))
                for part in np.array_split(np.flatnonzero(open_), open_.sum() // 8_192 + 1):
                    if len(part):
                        some, line = np.unique(owner[part], return_inverse=True)
                        products = (vectors[some] @ cell[2].T)[line]
                        best.add(part, *_first(products, (products >= low[part][:, None]) & (products <= high[part][:, None]), cell[1], n_negatives))
        searches, found, reached = best.found()
        return pa.table({"anchor_id": anchor_ids[owner[searches]], "positive_id": ids[searches], "negative_id": found, "positive_score": scores[searches], "negative_score": reached})

    found = _pairs(rows, asked.join(listed, "vec_id"), search, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.select("anchor_id", "positive_id", rank.alias("rank"), "negative_id", "positive_score", "negative_score").where(F.col("rank") <= n_negatives)
