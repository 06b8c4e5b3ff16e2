"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.session import stored

LINKS_AT_ONCE = 1 << 20


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    The small step links a node's smaller neighbours, the large step its larger ones. The
    smallest neighbour is aggregated first, so a node with very many links is never
    gathered in one task.
    """
    both = edges if small else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if small:
        moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
    return joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _joined_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the nodes of up to ``LINKS_AT_ONCE`` links as these do: each node with the smallest one it reaches."""
    def stars(parent: dict) -> pa.RecordBatch:
        ends = [(node, root(parent, node)) for node in parent]
        u, v = zip(*[e for e in ends if e[0] != e[1]]) if ends else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    def root(parent: dict, node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    parent: dict = {}
    seen = 0
    for batch in batches:
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            parent.setdefault(u, u)
            parent.setdefault(v, v)
            a, b = root(parent, u), root(parent, v)
            parent[max(a, b)] = min(a, b)
        seen += len(batch)
        if seen >= LINKS_AT_ONCE:
            yield stars(parent)
            parent, seen = {}, 0
    yield stars(parent)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``u`` and ``v``, both long).

    The component is its smallest node. Links that lie in one partition are joined there first, so
    links dealt out by place or time are mostly settled at once. Only nodes that several
    partitions hold link what was found there. For those links, alternating large and small star
    steps need a number of rounds that grows with the logarithm of the graph's size; each round is
    stored. Links of a node to itself add nothing and NULL ends are ignored.
    """
    found = stored(links.where(F.col("u") != F.col("v")).select("u", "v").mapInArrow(_joined_here, "u long, v long"))
    least = stored(found.groupBy("u").agg(F.min("v").alias("v"), F.max("v").alias("_most")))
    several = found.join(least.where(F.col("v") < F.col("_most")).select("u", F.col("v").alias("_least")), "u")
    # A node that is the smallest one in a partition may belong to a smaller one elsewhere.
    roots = found.select(F.col("v").alias("u")).distinct()
    edges = several.where(F.col("v") != F.col("_least")).select(F.col("v").alias("u"), F.col("_least").alias("v")) \
        .unionByName(least.select("u", "v").join(roots, "u", "left_semi"))
    joined = _star_components(edges).withColumnsRenamed({"node": "v", "component": "_component"})
    nodes = least.select("u", "v").unionByName(roots.join(least, "u", "left_anti").select("u", F.col("u").alias("v")))
    return nodes.join(joined, "v", "left").select(F.col("u").alias("node"), F.coalesce("_component", "v").alias("component"))


def _star_components(links: DataFrame) -> DataFrame:
    """``node, component`` by star steps over all links."""
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        edges = stored(_star(_star(edges, small=False), small=True))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
