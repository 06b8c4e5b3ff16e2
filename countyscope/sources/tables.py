"""Access to the input tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. Filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before any row was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(spark: SparkSession, path: str, files_at_once: Callable[[int], int] | None = None) -> DataFrame:
    """The Parquet table at ``path`` as a stream of its files, those that arrive later included.

    ``files_at_once`` gives the size of a micro-batch for the number of files there now. Spark
    watches folders only, so for a table of one file it watches that name in the folder above.
    """
    present = spark.read.parquet(path)
    files = present.inputFiles()
    reader = spark.readStream.schema(present.schema)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", max(1, files_at_once(len(files))))
    folder, name = os.path.split(path.rstrip("/"))
    if [os.path.basename(f) for f in files] == [name]:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail early, before any job runs, when ``df`` lacks one of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
