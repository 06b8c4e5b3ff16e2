"""Top-k reports with a rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a list of sort Columns), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition partial top-k followed by a final
    merge of at most k rows per partition, so only k rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Number every row by ``order``. Only for small tables such as per-feature scores."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
