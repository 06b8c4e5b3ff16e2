"""Reproducible train/test split with an exact test count.

Each row gets a 64-bit hash of the seed and all its values; the test set is the
``ceil(fraction * n)`` rows with the smallest hashes. The choice therefore ignores
row order and partitioning and repeats exactly for the same seed and rows.

The hashed rows are written once to the checkpoint folder. No window sees the
whole table: rows are counted per hash-prefix bucket (1,024 small counts reach
the driver), and only the one bucket holding the cut is sorted, to find the last test
row. The result reads the stored rows, so using it often is cheap.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.session import materialize

BUCKET_BITS = 10


def test_count(n: int, fraction: float) -> int:
    """ceil(fraction * n) with the fraction read as the decimal it is written as."""
    return int(math.ceil(Decimal(str(fraction)) * n))


def row_hash(df: DataFrame, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])


def assign_split(df: DataFrame, fraction: float = 0.2, seed: int = 1, flag: str = "is_test") -> DataFrame:
    """``df`` plus a boolean ``flag`` column marking exactly ceil(fraction * n) test rows."""
    # Materialized so the bucket filters below read a plain relation: a filter over a
    # hash of many computed columns would make the optimizer enumerate every alias
    # substitution of that expression.
    hashed = materialize(df.withColumn("_h", row_hash(df, seed))
                         .withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))
                         .withColumn("_n", F.monotonically_increasing_id()))
    counts = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    wanted = test_count(n, fraction)
    cut, before = None, 0
    for b, c in counts:
        if before + c >= wanted:
            cut = b
            break
        before += c
    if wanted == 0 or cut is None:
        return hashed.withColumn(flag, F.lit(wanted > 0 and cut is None)).drop("_h", "_b", "_n")
    last = hashed.filter(F.col("_b") == cut).orderBy("_h", "_n").select("_h", "_n").offset(wanted - before - 1).first()
    inside = (F.col("_h") < last["_h"]) | ((F.col("_h") == last["_h"]) & (F.col("_n") <= last["_n"]))
    return hashed.withColumn(flag, inside).drop("_h", "_b", "_n")


def overall_rank(df: DataFrame, order: str, rank: str) -> DataFrame:
    """``df`` with ``rank``: the place of each row of a repeat in the order of a hash column.

    Rows are numbered inside 1,024 equal ranges of the hash, and the rows of the ranges
    before are added, so no task ranks a whole repeat.
    """
    part = F.shiftright(order, 54)
    ranged = df.withColumn("_range", part)
    counts = ranged.groupBy("repeat", "_range").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("repeat").orderBy("_range")
    offsets = counts.select("repeat", "_range", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("repeat", "_range").orderBy(order, "_id"))
    return ranged.withColumn("_place", place).join(offsets, ["repeat", "_range"]) \
        .withColumn(rank, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")


def assign_folds(df: DataFrame, folds: int = 5, seed: int = 1) -> DataFrame:
    """``df`` plus ``fold`` (0 to ``folds`` - 1), sizes differing by one at most. Like the split,
    it depends on the seed and the rows' values only."""
    hashed = materialize(df.withColumn("_id", row_hash(df, seed)).withColumn("repeat", F.lit(0)))
    return overall_rank(hashed, "_id", "_rank").withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_id", "_rank", "repeat")
