"""Connected components of a graph given as links, by alternating star contractions.

Every node ends up pointing at the smallest node of its component. Each round replaces the
links of a node by links to its smallest neighbour, first for larger neighbours, then for
smaller ones; the number of rounds grows with the logarithm of the longest path. A node with
very many links costs one pre-aggregated minimum and one join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two integer columns, ``a`` and ``b``; direction, repeats, self-links and
    links with a null end do not matter. Returns ``node`` and ``component``, one row per node
    that has a link to another node; without links the result is empty.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    stars = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while (now := _summary(stars)) != before:
        before = now
        stars = materialize(_small_star(_large_star(stars)))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _summary(stars: DataFrame) -> tuple:
    """Count and order-free checksum of the links; both stay equal once nothing moves."""
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high") % 1_000_003)).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    # Written first, so that Spark can split the join at nodes with very many links.
    least = materialize(both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("low")))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
