"""Exact percentiles of many columns, with no column gathered in one task."""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.session import materialize


def ranked_values(df: DataFrame, columns) -> tuple[DataFrame, dict]:
    """``column, value, n, upto``: each column's distinct values, how many rows hold them and how many hold
    them or smaller ones; and the rows with a value by column. Columns go by their places.

    The distinct values are range-partitioned and counted per partition. A value's rank is then
    its rank inside its partition plus the rows of the partitions before.
    """
    items = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
                      for i, c in enumerate(columns)])
    counted = (df.select(F.explode(items).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
               .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    ordered = materialize(counted.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("column", "part").agg(F.sum("n").alias("rows"))
    before = parts.select("column", "part", (F.sum("rows").over(Window.partitionBy("column").orderBy("part")) - F.col("rows")).alias("before"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    totals = {r["column"]: r["rows"] for r in parts.groupBy("column").agg(F.sum("rows").alias("rows")).collect()}
    return ordered.join(before, ["column", "part"]).select("column", "value", "n", rank.alias("upto")), totals


def exact_percentiles(df: DataFrame, columns, fractions) -> list[list[float] | None]:
    """For each column its percentiles, interpolated as by ``percentile``; None for a column without values."""
    ranked, totals = ranked_values(df, columns)
    places = {i: [fraction * (rows - 1) for fraction in fractions] for i, rows in totals.items()}
    if not places:
        return [None] * len(columns)
    wanted = [(i, end) for i, at in places.items() for place in at for end in (floor(place), ceil(place))]
    # The value at a rank (from 0) is the smallest one that more rows than that do not exceed.
    found = ranked.agg(*[F.min(F.when((F.col("column") == i) & (F.col("upto") > end), F.col("value"))) for i, end in wanted]).first()
    value = dict(zip(wanted, found))

    def between(i: int, place: float) -> float:
        low, high = floor(place), ceil(place)
        return value[i, low] if low == high else (high - place) * value[i, low] + (place - low) * value[i, high]

    return [[between(i, place) for place in places[i]] if i in places else None for i in range(len(columns))]
