"""Bit-plane clustering against plain whole-number arithmetic."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from countyscope.llm import centroids, queries


def _plain(rows, clusters, rounds, order):
    """Cluster and distance of each row, and the centroids, without bit planes."""
    numbers = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
               if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [list(v) for _, v in sorted(numbers, key=lambda r: order(r[0]))[:clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in numbers]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (c, _) in zip(numbers, found) if c == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, *f) for (i, _), f in zip(numbers, assign())], centres


def test_products_are_exact():
    rng = np.random.default_rng(1)
    for planes in (1, 2, 8, 27):
        a, b = (rng.integers(-(1 << planes - 1), 1 << planes - 1, (n, 64)) for n in (30, 7))
        packed = centroids.pack_planes(a, planes), centroids.pack_planes(b, planes)
        assert (centroids.unpack_planes(packed[0]) == a).all()
        assert (centroids.products(*packed) == a @ b.T).all()


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("other")).repartition(3)


def test_equals_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    spots = rng.normal(size=(5, 64))
    rows = [(i, (spots[i % 5] + 0.3 * rng.normal(size=64)).astype(np.float32).tolist()) for i in range(90)]
    rows += [(90, None), (91, []), (92, [1.0] * 63), (93, [None] + [1.0] * 63), (94, [math.nan] * 64), (95, [math.inf] * 64),
             (96, [0.0] * 64), (97, [0.0] * 64), rows[3], (98, [3.5] * 64)]
    found, final = centroids.cluster_vectors(_vectors(spark, rows), F.col("vec_id"), clusters=6)
    expected, centres = _plain(rows, 6, 3, lambda i: i)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert final.tolist() == centres


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 64), (2, [-0.5] * 64)]
    found, final = centroids.cluster_vectors(_vectors(spark, rows), F.col("vec_id"))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 1, 0)] and len(final) == 2
    assert centroids.cluster_vectors(_vectors(spark, rows).where("false"), F.col("vec_id"))[0].count() == 0
    with pytest.raises(PySparkException, match="in size"):
        centroids.cluster_vectors(_vectors(spark, [(1, [1e9] * 64)]), F.col("vec_id"))


def test_published_columns(spark, tiny_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny_tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, centres = _plain(rows, 16, 3, lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    inertia = {k: sum(d for _, c, d in expected if c == k) for k in range(16)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted(map(tuple, queries.vector_clusters(spark, tiny_tables).collect())) == sorted(
        (i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in expected)
