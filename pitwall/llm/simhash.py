"""Near-duplicate documents by SimHash fingerprints and chained-segment candidate filtering.

A document's fingerprint holds, bit by bit, the majority vote of the hashes of its word
shingles. Two documents are linked if their fingerprints differ in few bits. Candidates come
from the pigeonhole principle on a ring: cut the bits into ``segments`` pieces, and two
fingerprints within ``max_bits`` must have a starting piece from which every chain of
consecutive pieces holds no more than its proportional share of the differences. The first
pieces of such a chain are equal, so they serve as a join key; the longer chains prune what
the key lets through, and the full distance decides.

Groups of fingerprints that share a key are compared in pairs only while they are small.
Members of larger groups are linked over their common neighbours instead: two fingerprints
within two bits always have a value within one bit of both. That needs a fixed number of rows
per fingerprint however large the group is, and finds exactly the same components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.session import materialize

BITS = 64
HASH_SEED = 42
#: Fingerprints that share a chain's first pieces are compared pairwise up to this number.
PAIRWISE_GROUP = 24


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority vote over the hashes of all word shingles; 0 for a text without words.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(gram, HASH_SEED) for gram in grams], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536]
        votes += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, fingerprint long")


def _chain_masks(segments: int, length: int) -> list[int]:
    """For each starting piece, the bits of ``length`` consecutive pieces, as signed longs."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    piece = [sum(1 << bit for bit in range(edges[i], edges[i + 1])) for i in range(segments)]
    masks = [sum(piece[(start + i) % segments] for i in range(length)) for start in range(segments)]
    return [mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask for mask in masks]


def links(prints: DataFrame, max_bits: int = 2, segments: int = 5) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` holds distinct ``fingerprint`` values with the ``node`` that stands for each.
    Small groups yield every pair within the distance; large ones a subset with the same
    components.
    """
    if not 1 <= max_bits <= 2 or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, and there must be more segments than max_bits")
    exact = (segments - 1) // max_bits
    masks = _chain_masks(segments, exact)
    keys = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("run")) for i, mask in enumerate(masks)])
    keyed = prints.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.start", "key.run")
    # Written first, so that Spark can split the join where very many fingerprints share a key.
    groups = materialize(keyed.groupBy("start", "run").agg(F.count("*").alias("members")).where("members > 1"))
    grouped = materialize(keyed.join(groups, ["start", "run"]))

    left = grouped.where(F.col("members") <= PAIRWISE_GROUP).alias("l")
    right = grouped.where(F.col("members") <= PAIRWISE_GROUP).alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    pairs = left.join(right, (F.col("l.start") == F.col("r.start")) & (F.col("l.run") == F.col("r.run")) & (F.col("l.fingerprint") < F.col("r.fingerprint")))
    for length in range(exact + 1, segments):
        pairs = pairs.where(F.bit_count(differing.bitwiseAND(_mask_of(F.col("l.start"), segments, length))) <= length * max_bits // segments)
    pairs = pairs.where(F.bit_count(differing) <= max_bits).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    crowded = grouped.where(F.col("members") > PAIRWISE_GROUP).select("node", "fingerprint").distinct()
    return pairs.unionByName(_links_over_neighbours(crowded, max_bits)).distinct()


def _mask_of(start: Column, segments: int, length: int) -> Column:
    return F.element_at(F.array(*[F.lit(mask) for mask in _chain_masks(segments, length)]), start + 1)


def _links_over_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that have a value within one bit of both (with ``max_bits`` 1: equal to one).

    At most 65 fingerprints lie within one bit of a value, so each list is short.
    """
    flips = [1 << bit if bit < BITS - 1 else -(1 << bit) for bit in range(BITS)]
    near = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in flips])
    spread = prints.select("node", "fingerprint", F.explode(near).alias("value"))
    met = spread.groupBy("value").agg(F.collect_set("node").alias("nodes"), F.max(F.when(F.col("fingerprint") == F.col("value"), F.col("node"))).alias("centre"))
    hub = F.array_min("nodes") if max_bits == 2 else F.col("centre")
    return met.where((F.size("nodes") > 1) & hub.isNotNull()).select(hub.alias("a"), F.explode("nodes").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, segments: int = 5) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Reads ``doc_id`` and ``text``; other columns do not matter. Returns one row per document:
    ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest ``doc_id`` that
    it can reach. Texts that are null, empty or without words share fingerprint 0 and are
    linked like any others. Rows without a ``doc_id`` are left out. No rows give no rows.
    """
    prints = materialize(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(links(distinct, max_bits, segments))
    named = materialize(distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
