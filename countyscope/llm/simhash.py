"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half of its shingle hashes have it.
Fingerprints within a few bits link their documents, and linked documents form a group.

The distinct fingerprints are dealt into shards: with one block of bits more than bits may
differ, two linked fingerprints agree in one block at least, and so meet in its shard. Each
shard is a BK-tree, whose children hang by their Hamming distance from the parent; a search
follows only the edges within the radius. Trees stay in the task that holds their shard,
because no bound on their size would allow a broadcast. A shard passes on one link per
fingerprint, to the smallest of its group there, never all pairs.

Texts without words, NULL included, have fingerprint 0 and link like any other. Texts with
fewer words than a shingle are one shingle. Groups are named by their smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.operators.components import connected_components
from countyscope.llm.text import text_slices
from countyscope.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), _HASHES_AT_ONCE):
        spans = zip(first[at:at + _HASHES_AT_ONCE].tolist(), last[at:at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print``: the fingerprint of each row as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def bk_tree_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """Index of the first member of each fingerprint's group, links being within ``radius``.

    Builds the BK-tree of ``prints`` (uint64, distinct) node by node and searches it for all
    of them at once: at a node, a search goes on only to children whose distance from the
    node is within ``radius`` of its own.
    """
    groups = np.arange(len(prints))
    everyone = np.arange(len(prints))
    stack = [(everyone, everyone)]
    while stack:
        members, searches = stack.pop()
        node = members[0]
        distance = np.bitwise_count(prints[searches] ^ prints[node]).astype(np.int64)
        near = groups[searches[distance <= radius]]
        if len(near) and (near != groups[node]).any():
            joined = np.unique(np.append(near, groups[node]))
            groups[np.isin(groups, joined)] = joined[0]
        if len(members) == 1:
            continue
        below = members[1:]
        keys = np.bitwise_count(prints[below] ^ prints[node]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        for child in np.split(order, cuts):
            key = keys[child[0]]
            going = searches[np.abs(distance - key) <= radius]
            if len(going) > 1:
                stack.append((below[child], going))
    return groups


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u, v`` that connect the fingerprints (column ``print``) within ``max_bits``."""
    blocks = max_bits + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    shards = F.array(*[
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])
    dealt = (distinct.select("print", F.explode(shards).alias("shard")).select("shard.block", "shard.bits", "print")
             .repartition("block", "bits").sortWithinPartitions("block", "bits", "print"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(columns: list[np.ndarray], bounds: np.ndarray) -> pa.RecordBatch:
            prints, out = columns[2], []
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if hi - lo > 1:
                    groups = bk_tree_groups(prints[lo:hi].view(np.uint64), max_bits)
                    moved = np.flatnonzero(groups != np.arange(hi - lo))
                    if len(moved):
                        out.append((prints[lo + moved], prints[lo + groups[moved]]))
            u, v = (np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 2
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            starts = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            if len(starts):  # the last shard may go on in the next batch
                yield links(held, np.concatenate([[0], starts]))
                held = [x[starts[-1]:] for x in held]
        if held is not None and len(held[0]):
            yield links(held, np.array([0, len(held[0])]))

    return dealt.mapInArrow(run, "u long, v long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``."""
    printed = materialize(fingerprints(documents, shingle_words))
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("least"))
    linked = connected_components(near_links(distinct.select("print"), max_bits))
    placed = (distinct.join(linked, F.col("print") == F.col("node"), "left")
              .select("print", "least", F.coalesce("component", "print").alias("component")))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    grouped = placed.join(names, "component").select("print", "component_id")
    return (printed.join(grouped, "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` without the rows whose group has a smaller doc_id.

    Where rows with different texts share a doc_id, each goes or stays with its own group. Rows
    without a doc_id are kept.
    """
    older = F.col("doc_id") != F.col("component_id")
    dropped = (near_duplicate_groups(documents, shingle_words, max_bits).groupBy("doc_id")
               .agg(F.collect_set(F.when(older, F.col("fingerprint"))).alias("_dropped"), F.bool_or(~older).alias("_some_stay"))
               .where(F.size("_dropped") > 0))

    def printed(texts: pa.Array) -> pa.Array:
        return pa.array([f"{fingerprint(t.as_py() or b'', shingle_words):016x}" for t in texts.cast(pa.binary())], pa.string())

    # Only texts whose doc_id has rows of both kinds are read again.
    own = F.arrow_udf(printed, "string")(F.when(F.col("_some_stay"), F.col("text")))
    stays = F.col("_dropped").isNull() | (F.col("_some_stay") & ~F.array_contains("_dropped", F.col("_print")))
    return documents.join(dropped, "doc_id", "left").withColumn("_print", own).where(stays).select(*documents.columns)
