"""Stored tables, and delimited-text sinks for tables, list-cell tables and square matrices.

A stored table is a folder of Parquet snapshots. A new one becomes visible when it is
complete, so a job that fails leaves readers with the one before.

The text writers overwrite their target folder, write a header and quote with ``"``.
CSV cannot hold arrays, so list columns are rendered as bracketed text first
(``render_list_text``); readers restore them with the list parsers.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, TimestampNTZType, TimestampType

from countyscope.functions.lists import render_list_text


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the newest snapshot of the table at ``path``. Earlier ones stay."""
    df.write.parquet(f"{path}/snapshot={time.time_ns()}")


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot of the table at ``path``."""
    snapshots = spark.read.parquet(path)
    # From the names of the files, since a snapshot may have no rows.
    newest = max((int(n) for f in snapshots.inputFiles() for n in re.findall(r"/snapshot=(\d+)/", f)), default=None)
    return snapshots.where(F.col("snapshot") == newest).drop("snapshot")


def append_rows(df: DataFrame, path: str) -> None:
    """Add ``df`` to the rows stored at ``path`` and leave those as they are."""
    df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV (one file per partition). Text is
    written as it is: Spark's default of trimming surrounding spaces is turned off."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def lists_as_text(df: DataFrame) -> DataFrame:
    """Every array column rendered as bracketed text, other columns unchanged.

    Text and timestamp items are quoted (``['a, b', '2023-01-01 00:15:00']``) so an
    item holding a comma stays one item; number items are plain, NULL items ``nan``.
    """
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            item_type = field.dataType.elementType
            quoted = isinstance(item_type, (StringType, TimestampType, TimestampNTZType))
            out.append(render_list_text(F.col(field.name), quote_items=quoted).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def write_list_csv(df: DataFrame, path: str) -> None:
    """Write a table with list columns as CSV, each list as bracketed text."""
    write_csv(lists_as_text(df), path)


def write_matrix_csv(grid: DataFrame, path: str) -> None:
    """Write a square matrix grid (see ``operators.correlation.matrix_grid``) as one CSV
    file in row order. The grid has one row per measure, so one task writes it."""
    write_csv(grid.orderBy("position").coalesce(1).drop("position"), path)
