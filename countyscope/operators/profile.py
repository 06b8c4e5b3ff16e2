"""Table profiles computed in one aggregation pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _long_from_struct_row(df: DataFrame, items) -> DataFrame:
    """Turn one wide aggregate row into long rows via explode of an array of structs."""
    return df.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: column_name, data_type (simple type name), non_null and row_count."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    items = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"), F.col("_rows").cast("bigint").alias("row_count"))
        for i, f in enumerate(fields)
    ]
    return _long_from_struct_row(wide, items)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column with at least one NULL: column_name and missing."""
    names = df.columns
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"))
             for i, c in enumerate(names)]
    return _long_from_struct_row(wide, items).filter(F.col("missing") > 0)


def complete_row_count(df: DataFrame) -> DataFrame:
    """One row: rows and complete_rows (rows with no NULL in any column)."""
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(f"`{c}`").isNotNull()
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count_if(complete).cast("bigint").alias("complete_rows"))


def unparsed_text_profile(df: DataFrame, columns, is_parsed) -> DataFrame:
    """Per text column: present (non-NULL) and unparsed (present but rejected by ``is_parsed``);
    only columns with unparsed values."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"p{i}"), F.count_if(col.isNotNull() & ~is_parsed(col)).alias(f"u{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").cast("bigint").alias("present"),
                      F.col(f"u{i}").cast("bigint").alias("unparsed")) for i, c in enumerate(columns)]
    return _long_from_struct_row(wide, items).filter(F.col("unparsed") > 0)
