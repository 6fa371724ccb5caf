"""Connected components of a large edge table, by alternating star contraction.

Every round points each node's neighbours at the smallest node around it: first the
larger neighbours, then the smaller ones. A component becomes one star around its
smallest node after a number of rounds that grows with the logarithm of its size, so long
chains of links end as fast as dense groups. Before that, each task keeps only those links
that join two of its groups, so a dense group brings as many links as members, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Both columns hold values of one type that has an order. Self-links, repeated links and rows with a null are ignored;
    an empty table gives an empty result.
    """
    stars = cut_lineage(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = cut_lineage(_small_star(_large_star(stars)))
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())


# Nodes that a task remembers at once. Forgetting them only lets more links through.
MAX_REMEMBERED = 1_000_000


def joining_links(links: DataFrame) -> DataFrame:
    """Those links (a, b), two longs, that are not implied by others of the same task.

    The components stay the same. A task gives fewer links than it has nodes, if it can
    remember all of them.
    """

    def joining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = above[up]
                node = above[node]
            return node

        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                a, b = root(a), root(b)
                if a != b:
                    above[a], kept[i] = b, True
            yield batch.filter(pa.array(kept))
            if len(above) > MAX_REMEMBERED:
                above.clear()

    return links.select("a", "b").mapInArrow(joining, "a long, b long")


def _large_star(stars: DataFrame) -> DataFrame:
    """Point every neighbour larger than a node at the smallest node next to it."""
    both = stars.union(stars.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    """Number of links and an order-free checksum of them, to see when a round changes nothing."""
    row = stars.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
    return int(row[0]), int(row[1])
