"""Long indicator tables (education, poverty, unemployment, population) to wide tables
and the combined demographic table.

Each long table holds one row per (area, attribute) with the value as text. Only
attributes for the analysis year are kept, and a repeated cell is an error rather
than something to aggregate away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.columns import normalize_key
from countyscope.operators.reshape import outer_join_all, pivot_strict, safe_column_name
from countyscope.sources.tables import require_columns

YEAR = "2023"


@dataclass(frozen=True)
class IndicatorSource:
    name: str
    key: str
    clean_names: bool  # turn free-text labels into safe column names


SOURCES = {
    "education": IndicatorSource("education", "FIPS_Code", True),
    "poverty": IndicatorSource("poverty", "FIPS_Code", False),
    "unemployment": IndicatorSource("unemployment", "FIPS_Code", False),
    "population": IndicatorSource("population", "FIPStxt", False),
}
SOURCE_ORDER = ["education", "poverty", "unemployment", "population"]


def _column_name(source: IndicatorSource):
    return safe_column_name(F.col("Attribute")) if source.clean_names else F.col("Attribute")


def wide_indicators(long: DataFrame, source: IndicatorSource, year: str = YEAR, names=None) -> DataFrame:
    """One row per area key text (unchanged, in ``fips_code``), one text column per kept
    attribute. ``names`` lists the column names when they are already known."""
    require_columns(long, [source.key, "Attribute", "Value"], f"{source.name} indicators")
    kept = long.filter(F.col("Attribute").contains(year))
    return pivot_strict(kept, source.key, _column_name(source), "Value", out_key="fips_code", names=names)


def column_names(longs: dict[str, DataFrame], year: str = YEAR) -> dict[str, list]:
    """The wide column names of every source, found in one distinct query over all of
    them (rather than one query per source)."""
    parts = []
    for name in SOURCE_ORDER:
        src = SOURCES[name]
        require_columns(longs[name], [src.key, "Attribute", "Value"], f"{name} indicators")
        parts.append(longs[name].filter(F.col("Attribute").contains(year))
                     .select(F.lit(name).alias("source"), _column_name(src).alias("name")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found = {name: [] for name in SOURCE_ORDER}
    for r in union.distinct().collect():
        found[r["source"]].append(r["name"])
    return found


def demographics(wides: list[DataFrame]) -> DataFrame:
    """Combine wide tables (in source order) into one row per integer area key."""
    keyed = [w.withColumn("fips_code", normalize_key("fips_code", "area key")) for w in wides]
    return outer_join_all(keyed, "fips_code")


def duplicate_cells(longs: dict[str, DataFrame], year: str = YEAR) -> DataFrame:
    """(source, key text, attribute) cells occurring more than once; in_2023 tells
    whether reshaping would fail on them."""
    parts = []
    for name in SOURCE_ORDER:
        src = SOURCES[name]
        parts.append(longs[name].select(F.lit(name).alias("source"), F.col(src.key).alias("key"),
                                        F.col("Attribute").alias("attribute")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.filter(F.col("attribute").isNotNull())
        .groupBy("source", "key", "attribute").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("in_2023", F.col("attribute").contains(year))
    )
