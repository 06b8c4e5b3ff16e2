"""Reshaping: strict long-to-wide pivot and an outer-join fold with clash suffixes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions.columns import blank_to_null, col_of


def safe_column_name(attribute) -> Column:
    """Column name from a free-text label: each run of characters other than ASCII
    letters, digits and underscore becomes one underscore; a leading digit gets 'v_'."""
    base = F.regexp_replace(col_of(attribute), r"[^A-Za-z0-9_]+", "_")
    return F.when(base.rlike("^[0-9]"), F.concat(F.lit("v_"), base)).otherwise(base)


def pivot_strict(df: DataFrame, key: str, name: Column, value: str, out_key: str = "fips_code",
                 names=None) -> DataFrame:
    """Long (key, name, value) to wide: one row per key, one column per distinct name,
    sorted by name. Blank or NULL values and absent pairs give NULL.

    Nothing is aggregated: a (key, name) pair that occurs twice fails the job. The
    guard filters rows, so every read runs it, a count or a read of the key included.
    Unless ``names`` (every distinct name) is given, the names are found with one
    small distinct query; the pivot itself is a single grouped aggregation with
    map-side partial aggregation.
    """
    cells = df.select(F.col(key).alias(out_key), name.alias("_name"), blank_to_null(value).alias("_value"))
    if names is None:
        names = [r[0] for r in cells.select("_name").distinct().collect()]
    names = sorted(n for n in names if n is not None)
    columns = [F.first(F.when(F.col("_name") == F.lit(n), F.col("_value")), ignorenulls=True).alias(n) for n in names]
    repeated = (F.count("_name") > F.size(F.collect_set("_name"))).alias("_repeated")
    message = F.concat(F.lit("repeated cell at key "), F.coalesce(F.col(out_key).cast("string"), F.lit("NULL")))
    guard = F.when(F.col("_repeated"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return cells.groupBy(out_key).agg(repeated, *columns).where(guard).drop("_repeated")


def outer_join_all(frames, key: str, suffixes=("_x", "_y")) -> DataFrame:
    """Fold ``frames`` left to right with full outer joins on ``key``.

    NULL keys match nothing. A non-key name present on both sides of a step gets
    the first suffix on the left and the second on the right, in place.
    """
    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        clash = (set(left.columns) & set(right.columns)) - {key}
        lcols = [F.col(f"`{c}`").alias(c + suffixes[0]) if c in clash else F.col(f"`{c}`")
                 for c in left.columns]
        rcols = [F.col(f"`{c}`").alias(c + suffixes[1]) if c in clash else F.col(f"`{c}`")
                 for c in right.columns]
        return left.select(*lcols).join(right.select(*rcols), on=key, how="full")

    return reduce(step, frames)
