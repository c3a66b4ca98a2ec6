"""Remove long passages that already occur earlier in a corpus, with families of suffix arrays.

A family holds levels of suffix arrays whose sizes grow geometrically. New text comes in
batches: each gets a suffix array of its own, which is scanned side by side with every level for
strings that are there already, and then becomes a level itself; levels of similar size are
merged. Suffixes are compared over the length of a match only, and of equal ones the first stays.

One family cannot hold a large corpus, so strings are dealt to many. Every string of the match
length has an anchor, the 32-byte piece in it with the smallest hash. Equal strings have equal
anchors, and neighbouring strings mostly share theirs, so a document falls into blocks with one
anchor each. Blocks whose anchor occurs once in the corpus hold nothing repeated and go no
further; equal blocks stand for each other, with the earliest as the one that stays. The text of
the remaining blocks goes to the family of its anchor, in the order of the documents. An anchor
that very many documents hold in different surroundings has more strings than one family can take:
these are dealt one by one, by their own 128-bit hash, which also stands for them in the family.

A corpus that grows is kept in a ``PassageIndex``. Its levels hold the blocks of all batches so far;
a new batch is compared with them and not with itself alone, and levels of similar size are merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.rows import one_row_each
from pitwall.llm.state_log import StateLog
from pitwall.session import materialize, scratch_path

MATCH = 100
ANCHOR = 32
#: Strings that a block holds at most, that a batch of a family holds, and that a task is meant for.
BLOCK_STRINGS = 512
BATCH_STRINGS = 200_000
FAMILY_STRINGS = 1_000_000
#: Strings that are written out at a time, to compare two suffix arrays or to deal them one by one.
SLICE_STRINGS = 65_536
#: An anchor with more strings than this has them dealt one by one.
ANCHOR_STRINGS = 500_000
BLOCKS = "anchor long, block long, doc_id long, start int, strings int, periodic boolean"


def _over_windows(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (a minimum or maximum) over every ``width`` neighbouring values."""
    chosen, span = values, 1
    while 2 * span <= width:
        chosen, span = choose(chosen[:-span], chosen[span:]), 2 * span
    rest = width - span
    return choose(chosen[: len(chosen) - rest], chosen[rest:]) if rest else chosen


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``MATCH`` bytes, the smallest hash of a piece of ``ANCHOR`` bytes in it.

    Also returns which strings may hold their anchor twice, as texts that repeat within a few
    bytes do, or are the last to hold it where the next string holds it anew: these can equal a
    string nearby.
    """
    value = text.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    span = 1
    while span < ANCHOR:
        value = (value[:-span] ^ (value[:-span] >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + value[span:]
        span *= 2
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(29)
    width = MATCH - ANCHOR + 1
    least = _over_windows(np.minimum, value, width)
    # A piece is the anchor of a string around it if the largest of these strings' anchors is no larger.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(_over_windows(np.maximum, padded, width) == value)
    again = np.flatnonzero(value[chosen[1:]] == value[chosen[:-1]])
    twice = np.zeros(len(least), dtype=bool)
    for first, second in zip(chosen[again].tolist(), chosen[again + 1].tolist()):
        twice[max(0, min(first, second - width + 1)) : first + 1] = True
    return least, twice


def document_blocks(docs: DataFrame) -> DataFrame:
    """The blocks of every document: anchor, hash of the text, place and number of strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple] = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (value.as_py() or "").encode()
                if len(raw) < MATCH:
                    continue
                least, twice = anchors(np.frombuffer(raw, dtype=np.uint8))
                edges = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
                ends = np.append(edges[1:], len(least))
                if (ends - edges).max() > BLOCK_STRINGS:
                    edges = np.concatenate([np.arange(a, b, BLOCK_STRINGS) for a, b in zip(edges, ends)])
                    ends = np.append(edges[1:], len(least))
                blocks = [xxhash.xxh3_64_intdigest(raw[a : b + MATCH - 1]) for a, b in zip(edges.tolist(), ends.tolist())]
                parts.append((least[edges].view(np.int64), np.array(blocks, dtype=np.uint64).view(np.int64), np.full(len(edges), doc_id), edges.astype(np.int32), (ends - edges).astype(np.int32), np.logical_or.reduceat(twice, edges)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], ["anchor", "block", "doc_id", "start", "strings", "periodic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, BLOCKS)


def shared_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose anchor occurs more than once, with ``repeated``: an equal block comes earlier.

    The rows of a partition pass in order, so an anchor that very many documents share needs no
    memory.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the latest first block of the latest anchor, and whether it was given out
        given = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            if kept is not None:
                rows = {name: np.concatenate([kept[name], column]) for name, column in rows.items()}
            same_anchor = rows["anchor"][1:] == rows["anchor"][:-1]
            new = np.concatenate([[True], ~(same_anchor & (rows["block"][1:] == rows["block"][:-1]))])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            repeated = ~new & ((rows["doc_id"] != rows["doc_id"][first]) | (rows["start"] != rows["start"][first]))
            heads = np.flatnonzero(new)
            alike = rows["anchor"][heads[1:]] == rows["anchor"][heads[:-1]]
            contested = new & rows["periodic"]
            contested[heads] |= np.concatenate([[False], alike]) | np.concatenate([alike, [False]])
            if kept is not None and given:
                contested[heads] |= (rows["anchor"][heads] == rows["anchor"][0])
            latest = heads[-1]
            out = repeated | contested
            if kept is not None and given:
                out[0] = False
            given = bool(contested[latest])
            kept = {name: column[latest : latest + 1] for name, column in rows.items()}
            yield pa.RecordBatch.from_arrays([*(pa.array(column[out]) for column in rows.values()), pa.array(repeated[out])], [*rows, "repeated"])

    ordered = blocks.repartition("anchor").sortWithinPartitions("anchor", "block", "doc_id", "start")
    return ordered.mapInArrow(compare, BLOCKS + ", repeated boolean")


class SuffixArray:
    """A text, and places in it in the order of the strings of ``MATCH`` bytes that start there."""

    def __init__(self, text: np.ndarray, places: np.ndarray):
        self.text, self.places = text, places

    def __len__(self) -> int:
        return len(self.places)

    def strings(self, start: int = 0, end: int | None = None) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self.text, MATCH)
        return np.ascontiguousarray(windows[self.places[start:end]]).view(f"S{MATCH}").ravel()

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Walk through both arrays side by side.

        Returns for each string of ``other`` how many strings here are smaller, and whether it is here.
        """
        ranks, known = np.full(len(other), len(self)), np.zeros(len(other), dtype=bool)
        here, mine = 0, self.strings(0, SLICE_STRINGS)
        for at in range(0, len(other), SLICE_STRINGS):
            theirs = other.strings(at, at + SLICE_STRINGS)
            while len(theirs) and len(mine):
                reach = int(np.searchsorted(theirs, mine[-1], side="right"))
                place = np.searchsorted(mine, theirs[:reach])
                ranks[at : at + reach] = here + place
                known[at : at + reach] = mine[place] == theirs[:reach]
                theirs, at = theirs[reach:], at + reach
                if len(theirs):
                    here, mine = here + len(mine), self.strings(here + len(mine), here + len(mine) + SLICE_STRINGS)
        return ranks, known

    def merged(self, other: SuffixArray) -> SuffixArray:
        places = np.insert(self.places, self.scan(other)[0], other.places + len(self.text))
        return SuffixArray(np.concatenate([self.text, other.text]), places)


class SuffixFamily:
    """Levels of suffix arrays without common strings; the level sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Insert the strings at these places of a text, and tell for each whether it occurred before."""
        strings = SuffixArray(text, places).strings()
        order = np.argsort(strings, kind="stable")
        ranked = strings[order]
        head = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        batch = SuffixArray(text, places[order[head]])
        known = np.zeros(len(batch), dtype=bool)
        for level in self.levels:
            known |= level.scan(batch)[1]
        repeated = np.empty(len(strings), dtype=bool)
        repeated[order] = ~head | known[np.cumsum(head) - 1]
        new = SuffixArray(text, batch.places[~known])
        if len(text) > MATCH * len(new):  # little of the text is new: keep no more than that
            new = SuffixArray(new.strings().view(np.uint8), np.arange(len(new)) * MATCH)
        if len(new):
            self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels.append(self.levels.pop().merged(last))
        return repeated


def _match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass blocks, in the order of the documents, through one family; give out repeated stretches."""
    family = SuffixFamily()
    for batch in batches:
        ids, starts, texts = batch.column("doc_id").to_numpy(), batch.column("start").to_numpy(), [text.ljust(MATCH, b"\0") for text in batch.column("bytes").to_pylist()]
        sizes = np.array([len(text) - MATCH + 1 for text in texts], dtype=np.int64)
        groups = (np.cumsum(sizes) - sizes) // BATCH_STRINGS
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1):
            if not len(rows):
                continue
            row = np.repeat(rows, sizes[rows])
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
            # Strings that run from one text into the next are left out.
            within = np.arange(len(row)) + np.repeat(np.arange(len(rows)) * (MATCH - 1), sizes[rows])
            repeated = family.add(np.frombuffer(b"".join([texts[i] for i in rows]), dtype=np.uint8), within)
            apart = np.concatenate([[True], row[1:] != row[:-1]])
            begins = np.flatnonzero(repeated & (apart | ~np.concatenate([[False], repeated[:-1]])))
            ends = np.flatnonzero(repeated & (np.append(apart[1:], True) | ~np.append(repeated[1:], False)))
            first, last = starts[row[begins]] + place[begins], starts[row[ends]] + place[ends] + MATCH
            yield pa.RecordBatch.from_arrays([pa.array(ids[row[begins]]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["doc_id", "start", "end"])


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted block; without an anchor, the hash of each of its strings."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "bytes"])

    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
            raw = text.as_py().encode()
            for block in wanted:
                start, strings = block["start"], block["strings"]
                if block["anchor"] is not None:
                    rows.append((block["anchor"], doc_id, start, raw[start : start + strings + MATCH - 1]))
                    continue
                for at in range(start, start + strings):
                    digest = xxhash.xxh3_128_digest(raw[at : at + MATCH])
                    rows.append((int.from_bytes(digest[:8], "big", signed=True), doc_id, at, digest))
                if len(rows) > SLICE_STRINGS:
                    yield packed(rows)
                    rows = []
        yield packed(rows)


def contested_texts(texts: DataFrame, contested: DataFrame) -> DataFrame:
    """What the families compare: rows with the same ``anchor`` belong in the same family."""
    frequent = contested.groupBy("anchor").agg(F.sum("strings").alias("held")).where(F.col("held") > ANCHOR_STRINGS)
    anchor = F.when(F.col("held").isNull(), F.col("anchor")).alias("anchor")
    blocks = contested.join(F.broadcast(frequent), "anchor", "left").select("doc_id", F.struct(anchor, "start", "strings").alias("block"))
    wanted = blocks.groupBy("doc_id").agg(F.collect_list("block").alias("wanted"))
    return texts.join(wanted, "doc_id").mapInArrow(_block_texts, "anchor long, doc_id long, start int, bytes binary")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of text covered by strings that occur earlier.

    ``docs`` has ``doc_id`` (whole numbers, none twice) and ``text``. Stretches may overlap. Earlier
    means in a document with a smaller ``doc_id``, or further up in the same one.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    return _stretches(texts, document_blocks(texts))


def _stretches(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Repeated stretches among the given blocks of ``texts``."""
    shared = materialize(shared_blocks(blocks))
    equal = shared.where("repeated").select("doc_id", "start", (F.col("start") + F.col("strings") + MATCH - 1).alias("end"))
    contested = shared.where("not repeated")
    families = max(12, (contested.agg(F.sum("strings")).first()[0] or 0) // FAMILY_STRINGS)
    dealt = contested_texts(texts, contested).repartition(families, "anchor").sortWithinPartitions("doc_id", "start")
    return equal.unionByName(dealt.select("doc_id", "start", "bytes").mapInArrow(_match_blocks, "doc_id long, start int, end int"))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, stretches in zip(batch.column("text"), batch.column("stretches").to_pylist()):
            raw = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for stretch in sorted((s["start"], s["end"]) for s in stretches or ()):
                if merged and stretch[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stretch[1])
                else:
                    merged.append(list(stretch))
            edges = [0, *(edge for span in merged for edge in span), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()]
        columns = [pa.array(column, kind) for column, kind in zip((sizes, removed, spans, kept), kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of 100-byte strings that occur earlier in the corpus.

    Returns ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``spans`` (the maximal
    removed stretches) and ``kept`` (the remaining bytes, joined). Null texts count as empty. Of
    rows that repeat a ``doc_id`` the one with the smallest text counts; rows without a ``doc_id``
    stay whole. Other columns are not read.
    """
    texts = _one_text_each(docs)
    return _cut(texts, repeated_stretches(texts))


def _one_text_each(docs: DataFrame) -> DataFrame:
    return one_row_each(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "doc_id")


def _cut(texts: DataFrame, found: DataFrame) -> DataFrame:
    stretches = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    schema = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"
    return texts.join(stretches, "doc_id", "left").select("doc_id", "text", "stretches").mapInArrow(_cut_out, schema)


class PassageIndex:
    """A corpus that grows batch by batch, in a folder on storage that all executors share.

    ``path`` is a new folder in the session's checkpoint folder by default; an index opened on the
    folder of another goes on where that one stopped. A level holds the blocks of some batches, of
    equal ones the earliest. Levels whose sizes come within a factor of two are merged, so their
    number grows with the logarithm of the corpus. The texts are kept as well: those in which a
    new batch may repeat something are read again. A batch that broke off counts as not added. One
    writer at a time.
    """

    TEXTS = "doc_id long, text string"
    STRETCHES = "doc_id long, start int, end int"

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark, self.path = spark, path or scratch_path(spark, "passage-index")
        self.states = StateLog(spark, self.path)
        self.state = {"batches": [], "levels": [], "last": None} | self.states.read()

    def insert(self, docs: DataFrame) -> DataFrame:
        """Add a batch; returns its documents without what occurs earlier, as ``remove_repeats`` does.

        Earlier documents are those of all batches so far and those with a smaller ``doc_id`` in
        this one. The ids of a batch must be larger than all before it, so that the results of all
        batches together are those of one run over the whole corpus.
        """
        batch, before = f"batch-{uuid.uuid4().hex[:12]}", self.state["last"]
        _one_text_each(docs).write.parquet(f"{self.path}/{batch}/texts")
        texts = self._texts([batch])
        least, last = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
        if least is not None and before is not None and least <= before:
            raise ValueError(f"document {least} is not larger than {before}, the last one in the index")
        known = texts.where("doc_id is not null")
        document_blocks(known).write.parquet(f"{self.path}/{batch}/blocks")
        new = self._read([f"{batch}/blocks"], BLOCKS)
        if self.state["levels"]:
            held = self._read([folder for folder, _ in self.state["levels"]], BLOCKS).join(new.select("anchor").distinct(), "anchor", "left_semi")
            earlier = self._texts(self.state["batches"]).where("doc_id is not null")
            found = _stretches(earlier.unionByName(known), held.unionByName(new))
            found = found if before is None else found.where(F.col("doc_id") > before)
        else:
            found = _stretches(known, new)
        found.write.parquet(f"{self.path}/{batch}/stretches")
        state = {"batches": [*self.state["batches"], batch], "levels": self._merged([*self.state["levels"], [f"{batch}/blocks", new.count()]]), "last": before if last is None else last}
        self.states.write(state)
        self.state = state
        return self._without_repeats([batch])

    def documents(self) -> DataFrame:
        """All documents added so far, as ``insert`` returned them."""
        if not self.state["batches"]:
            return _cut(self.spark.createDataFrame([], self.TEXTS), self.spark.createDataFrame([], self.STRETCHES))
        return self._without_repeats(self.state["batches"])

    def _without_repeats(self, batches: list[str]) -> DataFrame:
        return _cut(self._texts(batches), self._read([f"{batch}/stretches" for batch in batches], self.STRETCHES))

    def _texts(self, batches: list[str]) -> DataFrame:
        return self._read([f"{batch}/texts" for batch in batches], self.TEXTS)

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _merged(self, levels: list[list]) -> list[list]:
        """Levels of at least twice the size of the next one each, after one merge at most."""
        small, size = [levels[-1][0]], levels[-1][1]
        while len(small) < len(levels) and levels[-len(small) - 1][1] < 2 * size:
            folder, rows = levels[-len(small) - 1]
            small, size = [folder, *small], size + rows
        if len(small) == 1:
            return levels
        first = F.min(F.struct("doc_id", "start", "strings", "periodic")).alias("first")
        level = f"level-{uuid.uuid4().hex[:12]}"
        self._read(small, BLOCKS).groupBy("anchor", "block").agg(first).select("anchor", "block", "first.*").write.parquet(f"{self.path}/{level}")
        return [*levels[: -len(small)], [level, self._read([level], BLOCKS).count()]]
