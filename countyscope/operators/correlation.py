"""Pairwise-complete Pearson correlation matrices, in long form.

For every ordered pair of columns (diagonal included): ``n`` = rows where both are
present, ``r`` = Pearson correlation over those rows; NULL when n < 2 or either
column is constant on them.

Method. Pairwise deletion needs, per pair, sums restricted to co-present rows.
With the presence mask M and the zero-filled values X these are matrix products
(MᵀM, XᵀM, (X∘X)ᵀM, XᵀX), i.e. sums over rows of outer products. Each partition
computes its partial K×K blocks with NumPy in ``mapInPandas`` and emits K² small
rows; a grouped sum merges partitions. Work is linear in rows and no row is ever
paired with another row. Values are shifted by their column means first (one
small aggregate), which keeps the sums well conditioned; constancy is decided
exactly from the per-pair minimum and maximum, not from a rounded variance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STATS_SCHEMA = ("i int, j int, rows long, n long, sx double, sy double, sxx double, syy double, sxy double, "
                 "min_x double, max_x double, min_y double, max_y double")
_CHUNK = 256


def _partial_stats(k: int):
    def run(batches):
        rows = 0
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        mn = np.full((k, k), np.inf)
        mx = np.full((k, k), -np.inf)
        for pdf in batches:
            vals = pdf.to_numpy(dtype=float, na_value=np.nan)
            rows += vals.shape[0]
            for start in range(0, vals.shape[0], _CHUNK):
                block = vals[start:start + _CHUNK]
                mask = ~np.isnan(block)
                x = np.where(mask, block, 0.0)
                m = mask.astype(float)
                n += m.T @ m
                sx += x.T @ m          # [i, j]: sum of x_i where both i and j present
                sxx += (x * x).T @ m
                sxy += x.T @ x
                both = mask[:, :, None] & mask[:, None, :]
                xi = np.broadcast_to(block[:, :, None], both.shape)
                mn = np.minimum(mn, np.where(both, xi, np.inf).min(axis=0))
                mx = np.maximum(mx, np.where(both, xi, -np.inf).max(axis=0))
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "rows": np.full(k * k, rows, dtype="int64"), "n": n.ravel().astype("int64"),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
            "min_x": mn.ravel(), "max_x": mx.ravel(), "min_y": mn.T.ravel(), "max_y": mx.T.ravel(),
        })
    return run


def correlation_stats(df: DataFrame, columns) -> DataFrame:
    """Merged per-pair sums: i, j, rows, n, sx, sy, sxx, syy, sxy and co-present extremes."""
    columns = list(columns)
    k = len(columns)
    means = df.agg(*[F.avg(F.col(f"`{c}`").cast("double")).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shifted = df.select(*[(F.col(f"`{c}`").cast("double") - F.lit(means[i] if means[i] is not None else 0.0))
                          .alias(f"c{i}") for i, c in enumerate(columns)])
    partial = shifted.mapInPandas(_partial_stats(k), _STATS_SCHEMA)
    return partial.groupBy("i", "j").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"),
        *[F.sum(c).alias(c) for c in ["sx", "sy", "sxx", "syy", "sxy"]],
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )


def correlation_matrix(df: DataFrame, columns, with_rows: bool = False) -> DataFrame:
    """Long matrix: col_a, col_b, n, r (and ``cohort_size`` = row count when ``with_rows``)."""
    columns = list(columns)
    stats = correlation_stats(df, columns)
    names = F.array(*[F.lit(c) for c in columns])
    n = F.col("n").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_y = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (F.col("n") >= 2) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y")) \
        & (var_x > 0) & (var_y > 0)
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_x * var_y))))
    out = [
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        F.col("n").cast("bigint").alias("n"),
        F.when(defined, r).alias("r"),
    ]
    if with_rows:
        out.append(F.col("rows").cast("bigint").alias("cohort_size"))
    return stats.select(*out)


def correlation_difference(cohort: DataFrame, everyone: DataFrame) -> DataFrame:
    """Cell by cell: r_all, r_cohort and difference = r_cohort - r_all."""
    a = everyone.select("col_a", "col_b", F.col("r").alias("r_all"))
    b = cohort.select("col_a", "col_b", F.col("r").alias("r_cohort"))
    return a.join(b, on=["col_a", "col_b"], how="full").withColumn(
        "difference", F.col("r_cohort") - F.col("r_all")).select("col_a", "col_b", "r_all", "r_cohort", "difference")


def matrix_grid(matrix: DataFrame, columns, label: str = "measure") -> DataFrame:
    """Square grid of a long matrix: one row per ``col_a`` with its ``position`` in
    ``columns`` and the row label, then one column per ``col_b`` in the same order.
    The pivot values are given, so Spark needs no extra pass to find them."""
    columns = list(columns)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("col_a")).cast("int")
    grid = matrix.groupBy("col_a").pivot("col_b", columns).agg(F.first("r"))
    return grid.select(order.alias("position"), F.col("col_a").alias(label), *[F.col(f"`{c}`") for c in columns])
