"""Centroid clustering with bit-plane popcounts.

Vectors of 64 components are scaled to integers and cut into bit planes: plane i packs bit i of
all 64 components into one unsigned 64-bit word, the last plane being the sign in two's
complement. The product of a vector and a centroid is then the sum, over all pairs of their
planes, of the number of bits set in both, times the weights of the two planes. Products and
squared distances are exact integers, so results don't depend on how rows are dealt out.

Only centroids and sums per cluster, a fixed amount, reach the driver; each round reads the stored
planes once. Vectors that are NULL, of another length, or with a component that is NULL or not
finite take no part. Repeated rows count each time; a row without an id takes part. With fewer
vectors than clusters each starts a cluster of its own, and no vectors give no rows. A component
of ``LARGEST`` or more in size fails the job, since distances would not fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.session import materialize

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
LARGEST = 1 << 20

# Vectors compared at once.
_BLOCK = 1 << 14


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes (rows x ``planes``, uint64) of whole numbers (rows x 64) that fit ``planes`` bits with their sign."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The whole numbers behind bit planes."""
    bits = np.unpackbits(packed[:, :, None].astype("<u8").view(np.uint8), axis=2, bitorder="little").astype(np.int64)
    return np.einsum("ipc,p->ic", bits, plane_weights(packed.shape[1]))


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all rows of ``a`` with all rows of ``b``, from their bit planes."""
    total = np.zeros((len(a), len(b)), np.int64)
    for i, wi in enumerate(plane_weights(a.shape[1])):
        for j, wj in enumerate(plane_weights(b.shape[1])):
            total += np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64) * (wi * wj)
    return total


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first of equally near ones, and the squared distance to it."""
    lengths = np.einsum("ij,ij->i", unpack_planes(centroids), unpack_planes(centroids))
    clusters, distances = np.empty(len(packed), np.int32), np.empty(len(packed), np.int64)
    for start in range(0, len(packed), _BLOCK):
        block = packed[start:start + _BLOCK]
        own = sum(np.bitwise_count(block[:, i] & block[:, j]).astype(np.int64) * (wi * wj)
                  for i, wi in enumerate(plane_weights(block.shape[1])) for j, wj in enumerate(plane_weights(block.shape[1])))
        squares = own[:, None] + lengths[None, :] - 2 * products(block, centroids)
        best = squares.argmin(axis=1)
        clusters[start:start + len(block)] = best
        distances[start:start + len(block)] = squares[np.arange(len(block)), best]
    return clusters, distances


def _whole_numbers(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id, _x``: the vectors that take part, scaled to whole numbers."""
    usable = (F.size(column) == COMPONENTS) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(column, lambda x: F.when(F.abs(x) < LARGEST, F.floor(x.cast("double") * SCALE).cast("long")).otherwise(
        F.raise_error(F.lit(f"a component is {LARGEST} or more in size")).cast("long")))
    return vectors.where(usable).select("vec_id", scaled.alias("_x"))


def _planes_of(batch: pa.RecordBatch) -> np.ndarray:
    raw = b"".join(batch.column("planes").to_pylist())
    return np.frombuffer(raw, "<u8").reshape(batch.num_rows, -1)


def _packed(numbers: DataFrame, planes: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_x").flatten().to_numpy().reshape(-1, COMPONENTS)
            found = [row.tobytes() for row in pack_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found, pa.binary())], names=["vec_id", "planes"])

    return materialize(numbers.mapInArrow(run, f"vec_id {dict(numbers.dtypes)['vec_id']}, planes binary"))


def _cluster_sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Per cluster its number of vectors and their componentwise sum; each task adds up its own first."""
    shared = packed.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(shared.value), COMPONENTS + 1), np.int64)
        for batch in batches:
            planes = _planes_of(batch)
            clusters, _ = nearest(planes, shared.value)
            np.add.at(sums, clusters, np.hstack([unpack_planes(planes), np.ones((len(planes), 1), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sums)), COMPONENTS + 1)),
                                          pa.array(np.tile(np.arange(COMPONENTS + 1), len(sums))), pa.array(sums.ravel())],
                                         names=["cluster", "place", "total"])

    found = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
    for cluster, place, total in packed.mapInArrow(run, "cluster long, place long, total long") \
            .groupBy("cluster", "place").agg(F.sum("total")).collect():
        found[cluster, place] = total
    return {k: (int(row[-1]), row[:-1]) for k, row in enumerate(found)}


def _assigned(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    shared = packed.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = nearest(_planes_of(batch), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(clusters), pa.array(distances)],
                                             names=["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, f"vec_id {dict(packed.dtypes)['vec_id']}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, start_order: Column, column: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every vector that takes part, and the final centroids.

    The first ``clusters`` vectors by ``start_order``, an expression over ``vec_id``, are the first
    centroids. Each round moves a centroid to the mean of its vectors, rounded down; one without
    vectors stays. Distances are squared and in scaled units.
    """
    numbers = _whole_numbers(vectors, column)
    largest = numbers.agg(F.max(F.array_max(F.transform("_x", lambda x: F.greatest(x, -x - 1))))).first()[0] or 0
    planes = int(largest).bit_length() + 1
    packed = _packed(numbers, planes)
    first = packed.select("planes", start_order.alias("_order")).orderBy("_order", "planes").limit(clusters).collect()
    centroids = np.frombuffer(b"".join(row["planes"] for row in first), "<u8").reshape(-1, planes)
    for _ in range(rounds if first else 0):
        values = unpack_planes(centroids)
        for k, (count, total) in _cluster_sums(packed, centroids).items():
            if count:
                values[k] = total // count
        centroids = pack_planes(values, planes)
    return _assigned(packed, centroids), unpack_planes(centroids)
