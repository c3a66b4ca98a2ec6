"""Find benchmark passages inside documents, allowing for edits, by q-gram counting.

By the q-gram lemma, a passage of ``m`` characters that turns into a stretch of a document by
at most ``e`` edits still shares ``m - q + 1 - q * e`` character q-grams with it, and all of them
lie on neighbouring diagonals (place in the document minus place in the passage). Shared
q-grams are counted in overlapping bands of diagonals; only bands that reach the bound are
aligned, and only within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Shared q-grams that are counted, and bands that are aligned, at a time.
COUNTED = 4_000_000
ALIGNED = 4_096
#: Documents are searched in stretches of about this many characters at a time.
CHUNK_CHARS = 500_000
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
FILTER_BITS = 22
FACTOR = 0x9E3779B97F4A7C15
#: A cost beyond every budget, and a code that no text holds.
FAR = 1 << 29
NOTHING = np.uint32(0x110000)
SCHEMA = "doc_id long, item_id long, start long, end long, edits int"


class PassageFinder:
    """Searches texts for a block of passages, given as ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.ids = [item_id for item_id, _ in items]
        folded = [self.fold(text) for _, text in items]
        self.joined = np.concatenate(folded)
        self.lengths = np.array([len(x) for x in folded], dtype=np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.edits = np.minimum((self.lengths * edit_share).astype(np.int64), (self.lengths - Q) // Q)
        self.needed = self.lengths - Q + 1 - Q * self.edits
        hashes = [self.hashes(x) for x in folded]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.last = np.append(self.first[1:], len(every))
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        self.width = int(self.edits.max()) + 1

    @staticmethod
    def fold(text: str) -> np.ndarray:
        """Code points in lower case, white space as blanks; every character keeps its place."""
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        codes = np.frombuffer(lower.encode("utf-32-le"), dtype=np.uint32)
        return np.where((codes >= 9) & (codes <= 13) | (codes == 0xA0), np.uint32(32), codes)

    @staticmethod
    def hashes(codes: np.ndarray) -> np.ndarray:
        """Hash of the q-gram that starts at each place."""
        wide = codes.astype(np.uint64)
        total = np.zeros(max(0, len(codes) - Q + 1), dtype=np.uint64)
        for i in range(Q):
            total = (total + wide[i : i + len(total)]) * np.uint64(FACTOR)
            total ^= total >> np.uint64(29)
        return total * np.uint64(FACTOR)

    def strips(self, at: np.ndarray, row: np.ndarray, shift: int, stride: int) -> np.ndarray:
        """The strip of ``width`` diagonals of each place in a passage that has the q-gram found at a place of the text."""
        copies = self.last[row] - self.first[row]
        starts = np.cumsum(copies) - copies
        posting = np.arange(copies.sum()) - np.repeat(starts - self.first[row], copies)
        diagonal = np.repeat(at, copies) - self.place[posting] + shift
        return self.item[posting] * stride + diagonal // self.width

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """``(item, first diagonal)`` of each band that holds enough shared q-grams."""
        hashes = self.hashes(codes)
        at = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        row = np.searchsorted(self.grams, hashes[at])
        row[row == len(self.grams)] = 0
        same = self.grams[row] == hashes[at]
        at, row = at[same], row[same]
        shift = int(self.lengths.max()) + self.width
        stride = (len(codes) + shift) // self.width + 2
        copies = self.last[row] - self.first[row]
        # Text that repeats itself shares very many q-grams with a passage that does, so they are counted in slices.
        slices = np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(copies) // COUNTED)) + 1)
        counted = [np.unique(self.strips(at[part], row[part], shift, stride), return_counts=True) for part in slices]
        strips, same = np.unique(np.concatenate([strip for strip, _ in counted]), return_inverse=True)
        counts = np.bincount(same, weights=np.concatenate([count for _, count in counted])).astype(np.int64)
        # A band is two strips of diagonals long and starts at each strip, so bands overlap by half.
        bands = np.sort(np.concatenate([strips, strips - 1]))
        bands = bands[np.diff(bands, prepend=-2) > 0]
        held = np.zeros(len(bands), dtype=np.int64)
        for step in (0, 1):
            row = np.minimum(np.searchsorted(strips, bands + step), len(strips) - 1)
            held += np.where(strips[row] == bands + step, counts[row], 0) if len(strips) else 0
        owner = np.clip((bands + 1) // stride, 0, len(self.ids) - 1)
        full = held >= self.needed[owner]
        return [(int(i), int(band - i * stride) * self.width - shift) for i, band in zip(owner[full], bands[full])]

    def align(self, regions: list[tuple[int, int]], codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Best alignment of the whole passage within each band: ``(edits, item, start, end)``.

        All bands advance together through their passages. Column j of step i stands for place
        ``low + i + j`` of the text, and holds the fewest edits and where that alignment began.
        """
        found = []
        items = np.array([item for item, _ in regions], dtype=np.int64)
        margin = int(self.edits[items].max(initial=0))
        low = np.array([diagonal for _, diagonal in regions], dtype=np.int64) - margin
        columns = np.arange(2 * self.width + 2 * margin)
        begins = low[:, None] + columns
        costs = np.where((begins < 0) | (begins > len(codes)), FAR, 0).astype(np.int32)
        begins = begins.astype(np.int32)
        padded = np.concatenate([np.full(margin + 2 * len(columns) + self.width, NOTHING), codes, np.full(int(self.lengths.max()) + 3 * len(columns), NOTHING)])
        first = low + margin + 2 * len(columns) + self.width
        last = np.full((len(regions), 1), FAR, dtype=np.int32)
        step = 0
        while len(items):
            ended = self.lengths[items] == step
            for row in np.flatnonzero(ended & (costs.min(axis=1) <= self.edits[items])):
                end = int(costs[row].argmin())
                found.append((int(costs[row, end]), int(items[row]), int(begins[row, end]), int(low[row]) + step + end))
            going = ~ended & (costs.min(axis=1) <= self.edits[items])
            if not going.all():
                items, low, first, costs, begins, last = items[going], low[going], first[going], costs[going], begins[going], last[going]
            if not len(items):
                break
            here = padded[first[:, None] + step + columns]
            expected = self.joined[self.offsets[items] + step]
            stay = costs + (here != expected[:, None])
            skip = np.concatenate([costs[:, 1:] + 1, last], axis=1)
            new = np.minimum(stay, skip) - columns.astype(np.int32)
            origin = np.where(stay <= skip, begins, np.concatenate([begins[:, 1:], last], axis=1))
            spread = np.minimum.accumulate(new, axis=1)
            source = np.maximum.accumulate(np.where(new == spread, columns, 0), axis=1)
            costs, begins = spread + columns.astype(np.int32), np.take_along_axis(origin, source, axis=1)
            step += 1
        return found

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Every ``(item, start, end, edits)``; of overlapping finds of a passage, the closest one."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        regions = self.regions(codes)
        for first in range(0, len(regions), ALIGNED):
            for edits, item, start, end in self.align(regions[first : first + ALIGNED], codes):
                found.setdefault(item, []).append((edits, start, end))
        kept = []
        for item, hits in found.items():
            taken: list[tuple[int, int]] = []
            for edits, start, end in sorted(hits):
                if all(end <= s or start >= e for s, e in taken):
                    taken.append((start, end))
                    kept.append((item, start, end, edits))
        return kept


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, min_chars: int = 32) -> DataFrame:
    """Occurrences of benchmark passages in documents.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the text, end excluded)
    and ``edits``, at most ``edit_share`` of the passage's length; clean documents have no row.
    Letter case and the kind of white space do not matter. Null and empty texts hold nothing,
    and passages that are null or under ``min_chars`` characters are not looked for, as short ones
    occur by chance. ``min_chars`` is 8 or more; passages under 16 characters must occur unchanged.
    Repeated rows are each searched. A large benchmark is looked for block by block.
    """
    if min_chars < Q:
        raise ValueError(f"min_chars must be at least {Q}")
    items = benchmark.where(F.length("text") >= min_chars).select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    texts = docs.where(F.length("text") >= min_chars // 2).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            hits = _search(texts, [(row.item_id, row.text) for row in part], edit_share)
            found = hits if blocks == 1 else found.unionByName(hits)
    return found


def _search(texts: DataFrame, items: list[tuple[int, str]], edit_share: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, edit_share)
        for batch in batches:
            rows: list[tuple] = []
            held, ids, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append(finder.fold(text.as_py()))
                ids.append(doc_id)
                size += len(held[-1]) + finder.width * 4
                if size > CHUNK_CHARS:
                    rows += _found_in(finder, ids, held)
                    held, ids, size = [], [], 0
            rows += _found_in(finder, ids, held)
            names = ["doc_id", "item_id", "start", "end", "edits"]
            kinds = [pa.int64()] * 4 + [pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    return texts.mapInArrow(search, SCHEMA)


def _found_in(finder: PassageFinder, ids: list, texts: list[np.ndarray]) -> list[tuple]:
    """Search several texts as one; stretches of a code that no text has keep them apart."""
    if not texts:
        return []
    gap = np.full(finder.width * 4, NOTHING)
    joined = np.concatenate([x for text in texts for x in (text, gap)])
    starts = np.cumsum([0] + [len(text) + len(gap) for text in texts])
    rows = []
    for item, start, end, edits in finder.find(joined):
        # An edited first or last character may lie in the stretch beside the text, the middle never does.
        i = int(np.searchsorted(starts, (start + end) // 2, side="right")) - 1
        rows.append((ids[i], finder.ids[item], max(start - int(starts[i]), 0), min(end - int(starts[i]), len(texts[i])), edits))
    return rows
