"""Approximate nearest neighbours on robust-pruned directed graphs.

The distinct vectors are dealt into shards of a bounded size. Each shard gets a directed
graph: greedy searches from an entry point propose neighbours for each vector, and a pruning
rule with relaxed distances keeps the edges that lead in different directions. A query runs a
beam search in every shard, and its results are ranked by exact cosines.

Equal vectors are one node that carries the smallest ids, so a vector that fills much of the
table takes one place and loses no result. Vectors that are NULL, zero or hold a NULL or
non-finite component take no part. Where vectors differ in length, each is compared with those of
its own length. A vec_id on several rows is as near as the nearest of them. Rows without a
vec_id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.session import materialize

SHARD_VECTORS = 8192
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
ALPHA = 1.2
QUERY_BLOCK = 2048
TOP = 5


def beam_search(units: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes that a best-first walk from ``entry`` meets, for all queries at once.

    Returns node numbers (-1: none) and similarities, nearest first. Each step expands the
    nearest node of every beam that has not been expanded yet.
    """
    q = len(queries)
    nodes = np.full((q, beam), -1, np.int64)
    near = np.full((q, beam), -np.inf, np.float32)
    done = np.ones((q, beam), bool)
    k = min(len(entry), beam)
    nodes[:, :k], near[:, :k], done[:, :k] = entry[:k], queries @ units[entry[:k]].T, False
    seen = np.zeros((q, len(units)), bool)
    seen[:, entry] = True
    active = np.arange(q)
    while len(active):
        open_near = np.where(done[active], -np.inf, near[active])
        at = open_near.argmax(axis=1)
        going = open_near[np.arange(len(active)), at] > -np.inf
        active, at = active[going], at[going]
        if not len(active):
            break
        done[active, at] = True
        found = graph[nodes[active, at]]
        row = np.repeat(np.arange(len(active)), found.shape[1]).reshape(found.shape)
        fresh = (found >= 0) & ~seen[active[:, None], found]
        seen[active[row[fresh]], found[fresh]] = True
        score = np.where(fresh, np.einsum("ijk,ik->ij", units[found], queries[active]), -np.inf).astype(np.float32)
        all_near = np.hstack([near[active], score])
        order = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(all_near, order, axis=1)
        nodes[active] = np.take_along_axis(np.hstack([nodes[active], found]), order, axis=1)
        done[active] = np.take_along_axis(np.hstack([done[active], ~fresh]), order, axis=1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, axis=1)
    return np.where(near > -np.inf, np.take_along_axis(nodes, order, axis=1), -1), near


def robust_prune(units: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """For each node up to ``degree`` of its candidates, nearest first, none much nearer to a kept one than to the node.

    ``candidates`` has one row per node; -1 stands for none, there and in the result.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    left = (np.diff(candidates, axis=1, prepend=-1) != 0) & (candidates != nodes[:, None])
    distance = np.where(left, 1 - np.einsum("ijk,ik->ij", units[candidates], units[nodes]), np.inf)
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance, left = (np.take_along_axis(x, order, axis=1) for x in (candidates, distance, left))
    vectors = units[candidates]
    between = alpha * (1 - vectors @ vectors.transpose(0, 2, 1))
    kept = np.full((len(nodes), degree), -1, np.int32)
    for place in range(degree):
        best = left.argmax(axis=1)
        some = left[rows, best]
        if not some.any():
            break
        kept[some, place] = candidates[rows, best][some]
        left &= between[rows, best] > distance
        left[rows, best] = False
    return kept


def _link_back(units: np.ndarray, graph: np.ndarray, new: np.ndarray, alpha: float, block: int = 128) -> None:
    """Give the neighbours of ``new`` nodes edges back to them; lists that grow too long are pruned."""
    degree = graph.shape[1]
    to, place = graph[new], np.repeat(new, degree)
    to, place = to[to >= 0], place[to.ravel() >= 0]
    order = np.argsort(to, kind="stable")
    to, place = to[order], place[order]
    others, first, count = np.unique(to, return_index=True, return_counts=True)
    by_count = np.argsort(count, kind="stable")  # blocks of like width need little padding
    for at in range(0, len(others), block):
        part = by_count[at:at + block]
        asked = np.arange(count[part].max())
        incoming = np.where(asked < count[part, None], place[np.minimum(first[part, None] + asked, len(place) - 1)], -1)
        merged = np.sort(np.hstack([graph[others[part]], incoming]), axis=1)
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = -1
        merged = np.sort(merged, axis=1)[:, ::-1]
        long = merged[:, degree] >= 0
        graph[others[part[~long]]] = merged[~long, :degree]
        if long.any():
            graph[others[part[long]]] = robust_prune(units, others[part[long]], merged[long], degree, alpha)


def build_graph(units: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, alpha: float = ALPHA,
                batch: int = 256, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (padded with -1) and entry points of the graph over unit vectors.

    Vectors join in batches that grow with the graph: those of a batch search the graph built
    so far, and take each other as candidates too.
    """
    n = len(units)
    graph = np.full((n, degree), -1, np.int32)
    order = np.random.default_rng(seed).permutation(n)
    entry = order[:1]
    start = 1
    while start < n:
        new = order[start:start + min(batch, max(1, start))]
        found, _ = beam_search(units, graph, entry, units[new], beam)
        fellows = units[new] @ units[new].T
        np.fill_diagonal(fellows, -np.inf)
        close = new[np.argsort(-fellows, axis=1)[:, :min(8, len(new) - 1)]]
        graph[new] = robust_prune(units, new, np.hstack([found, close]), degree, alpha)
        _link_back(units, graph, new, alpha)
        start += len(new)
    return graph, entry


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, none NULL, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~bad, F.lit(False))


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def build_index(vectors: DataFrame, top: int = TOP, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per vector length and shard: ``length, shard, shards, ids, vectors, graph, entry, nodes``, the arrays as bytes.

    ``vectors`` has vec_id and embedding, usable ones only. Each node lists the smallest
    ``top + 1`` ids of its vector: enough for a query that is among them.
    """
    first = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(first))
             .where(F.col("place") <= top + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    nodes = materialize(nodes)
    shards = max(1, -(-nodes.count() // shard_vectors))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        units = _units(np.stack(pdf["embedding"].to_numpy()).astype(np.float64))
        graph, entry = build_graph(units.astype(np.float32))
        ids = np.full((len(pdf), top + 1), -1, np.int64)
        used = np.zeros((len(pdf), 1), np.int64)
        for i, own in enumerate(pdf["ids"]):
            ids[i, :len(own)], used[i] = own, len(own)
        return pd.DataFrame({"length": [units.shape[1]], "shard": [int(pdf["shard"].iloc[0])], "shards": [shards], "ids": [np.hstack([used, ids]).tobytes()],
                             "vectors": [units.tobytes()], "graph": [graph.tobytes()], "entry": [entry.tobytes()], "nodes": [len(pdf)]})

    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    dealt = nodes.withColumns({"length": F.size("embedding"), "shard": shard}).repartitionById(shards, "shard")
    return dealt.groupBy("length", "shard").applyInPandas(
        build, "length int, shard int, shards int, ids binary, vectors binary, graph binary, entry binary, nodes int")


def search(index: DataFrame, shards: int, queries: DataFrame, top: int = TOP, beam: int = SEARCH_BEAM,
           query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` nearest vectors of each query.

    Queries go to every shard in blocks, so a task holds one shard and one block.
    """
    blocks = max(1, -(-queries.count() // query_block))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").alias("length")).distinct()
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame({n: [] for n in names})
        row = held.iloc[0]
        n = int(row["nodes"])
        ids = np.frombuffer(row["ids"], np.int64).reshape(n, -1)
        exact = np.frombuffer(row["vectors"], np.float64).reshape(n, -1)
        graph, entry = np.frombuffer(row["graph"], np.int32).reshape(n, -1), np.frombuffer(row["entry"], np.int64)
        units, wanted = exact.astype(np.float32), _units(np.stack(asked["embedding"].to_numpy()).astype(np.float64))
        query_ids, out = asked["query_id"].to_numpy(), []
        for at in range(0, len(wanted), 256):
            part, own = wanted[at:at + 256], query_ids[at:at + 256]
            nodes, _ = beam_search(units, graph, entry, part.astype(np.float32), beam)
            nodes = nodes[:, :4 * top]
            score = np.where(nodes >= 0, np.einsum("ijk,ik->ij", exact[nodes], part), -np.inf)
            members = ids[nodes][:, :, 1:]
            real = (np.arange(members.shape[2]) < ids[nodes][:, :, :1]) & (nodes >= 0)[:, :, None] & (members != own[:, None, None])
            flat = np.where(real, score[:, :, None], -np.inf).reshape(len(part), -1)
            members = members.reshape(len(part), -1)
            best = np.lexsort((members, -flat), axis=1)[:, :4 * top]
            rows = np.repeat(np.arange(len(part)), best.shape[1])
            best = best.ravel()
            found = flat[rows, best] > -np.inf
            out.append(pd.DataFrame({"query_id": own[rows[found]], "vec_id": members[rows, best][found], "score": flat[rows, best][found]}))
        return pd.concat(out)

    met = asked.groupBy("length", "shard", "block").cogroup(held.groupBy("length", "shard", "block")).applyInPandas(run, "query_id long, vec_id long, score double")
    nearest = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(embeddings: DataFrame, queries: Column, top: int = TOP) -> DataFrame:
    """Search all of ``embeddings`` (vec_id, embedding) for the rows where ``queries`` holds."""
    vectors = embeddings.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    index = materialize(build_index(vectors, top))
    shards = index.select("shards").first()
    return search(index, shards["shards"] if shards else 1, vectors.where(queries), top)
