"""Deliveries of source data as delimited text: typed tables, and updates of stored indicators.

A delivery is a table with one row per text file: ``file_id`` (increasing in delivery
order), ``source`` and the file's bytes in ``content``. Its header names the columns, in
any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import normalize_key, to_number
from countyscope.plans.indicators import SOURCE_ORDER, SOURCES
from countyscope.sources.text import MISSING_TOKENS

NUMERIC_COLUMNS = ("power_usage_2023_kwh", "carbon_emission_2023_tons")
# Columns of each source's table. Indicators name their key and state columns differently.
TABLE_COLUMNS = {
    "education": ("FIPS_Code", "State", "Area_name", "Attribute", "Value"),
    "poverty": ("FIPS_Code", "Stabr", "Area_name", "Attribute", "Value"),
    "unemployment": ("FIPS_Code", "State", "Area_name", "Attribute", "Value"),
    "population": ("FIPStxt", "State", "Area_name", "Attribute", "Value"),
    "facilities": ("Data_center", "Latitude_of_data_center", "Longitude_of_data_center", *NUMERIC_COLUMNS),
    "adjacency": ("County Name", "County GEOID", "Neighbor Name", "Neighbor GEOID"),
}


def text_records(text: str, separator: str) -> Iterator[list[str]]:
    """The values of each record. Quoted values may hold separators, line breaks and doubled quotes."""
    value = re.compile(rf'(?:"((?:[^"]|"")*+)"|([^{re.escape(separator)}\n]*?))({re.escape(separator)}|\r?\n|\Z)')
    record = []
    for match in value.finditer(text):
        quoted, plain, end = match.groups()
        record.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != separator:
            if len(record) > 1 or plain != "":  # an empty line is no record
                yield record
            record = []


def delivered_records(files: DataFrame) -> DataFrame:
    """``file_id, source, record_no, cells``: each record, its cells mapped by column name.

    Missing-value tokens and values after a record's early end are NULL. A record with more
    values than the header has names fails the job. A file is read by one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                separator, encoding = ("|", "utf-8") if file["source"] == "adjacency" else (",", "iso-8859-1")
                records = text_records((file["content"] or b"").decode(encoding), separator)
                names = next(records, [])
                cells = []
                for number, record in enumerate(records, 1):
                    if len(record) > len(names):
                        raise ValueError(f"file {file['file_id']}, record {number}: {len(record)} values for {len(names)} columns")
                    present = [None if v in MISSING_TOKENS else v for v in record]
                    cells.append(list(zip(names, present + [None] * (len(names) - len(present)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file["file_id"]] * len(cells), pa.int64()), pa.array([file["source"]] * len(cells), pa.string()),
                     pa.array(range(1, len(cells) + 1), pa.int64()), pa.array(cells, pa.map_(pa.string(), pa.string()))],
                    names=["file_id", "source", "record_no", "cells"])

    return files.select("file_id", "source", "content").mapInArrow(
        run, "file_id long, source string, record_no long, cells map<string,string>")


def delivered_cells(records: DataFrame) -> DataFrame:
    """One row per record and column, with the measures of facilities also as numbers."""
    return records.select("file_id", "source", "record_no", F.explode("cells").alias("column_name", "value")).withColumn(
        "number", F.when(F.col("column_name").isin(*NUMERIC_COLUMNS), to_number("value")))


def source_table(records: DataFrame, source: str) -> DataFrame:
    """The records of one source as a table with its own columns; coordinates and measures are numbers."""
    def typed(name: str) -> Column:
        cell = F.col("cells")[name]
        return (to_number(cell) if source == "facilities" and name != "Data_center" else cell).alias(name)

    return records.where(F.col("source") == source).select("file_id", "record_no", *map(typed, TABLE_COLUMNS[source]))


def _indicator_cells(records: DataFrame) -> DataFrame:
    """Delivered indicator records with the column names that all four sources share."""
    def cell(position: int) -> Column:
        return F.coalesce(*[F.when(F.col("source") == s, F.col("cells")[TABLE_COLUMNS[s][position]]) for s in SOURCE_ORDER])

    return records.where(F.col("source").isin(*SOURCE_ORDER)).select(
        "file_id", "record_no", "source", cell(0).alias("area_key"), cell(1).alias("state"), cell(2).alias("area_name"),
        cell(3).alias("attribute"), cell(4).alias("value"))


def unusable_indicator_records(records: DataFrame) -> DataFrame:
    """Delivered indicator records that name no cell: their area key or attribute is missing."""
    return _indicator_cells(records).where(F.col("area_key").isNull() | F.col("attribute").isNull())


def merged_indicators(longs: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """Stored indicator rows, with delivered cells in place of those they revise.

    The latest record of a cell counts. Stored rows of other cells stay as they are, repeated
    ones too. ``delivered`` tells where a row comes from.
    """
    return merged_cells(longs, records).drop("area_key")


def merged_cells(longs: dict[str, DataFrame], records: DataFrame) -> DataFrame:
    """``merged_indicators`` with ``area_key``, the area's key as the stored row spells it."""
    key = ["source", "fips_code", "attribute"]
    named = _indicator_cells(records).where(F.col("area_key").isNotNull() & F.col("attribute").isNotNull())
    latest = (named.withColumn("fips_code", normalize_key("area_key", "area key")).groupBy(*key)
              .agg(F.max_by(F.struct("state", "area_name", "value"), F.struct("file_id", "record_no")).alias("_last"))
              .select(*key, "_last.*", F.lit(True).alias("delivered"), F.lit(None).cast("string").alias("area_key")))
    stored = None
    for source in SOURCE_ORDER:
        state = TABLE_COLUMNS[source][1]
        rows = longs[source].select(
            F.lit(source).alias("source"), normalize_key(SOURCES[source].key, "area key").alias("fips_code"),
            F.col(state).alias("state"), F.col("Area_name").alias("area_name"), F.col("Attribute").alias("attribute"),
            F.col("Value").cast("string").alias("value"), F.lit(False).alias("delivered"),
            F.col(SOURCES[source].key).cast("string").alias("area_key"))
        stored = rows if stored is None else stored.unionByName(rows)
    columns = ["source", "fips_code", "state", "area_name", "attribute", "value", "delivered", "area_key"]
    return stored.join(latest.select(*key), key, "left_anti").select(columns).unionByName(latest.select(columns))


def updated_long_tables(merged: DataFrame) -> dict[str, DataFrame]:
    """The merged cells as one long table per source again, with that source's column names.

    An area that is stored under two spellings of its key stays two areas, as it is without a delivery;
    delivered cells go to the first of them.
    """
    stored_key = F.min("area_key").over(Window.partitionBy("source", "fips_code"))
    merged = merged.withColumn("area_key", F.coalesce("area_key", stored_key, F.col("fips_code").cast("string")))
    return {s: merged.where(F.col("source") == s).select(
        F.col("area_key").alias(SOURCES[s].key), F.col("attribute").alias("Attribute"), F.col("value").alias("Value"))
        for s in SOURCE_ORDER}


def _delivery_order() -> Column:
    """A number that grows with the file and the record. It is a decimal, since file numbers may take a whole long."""
    return F.col("file_id").cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("record_no")


def with_delivered_facilities(facilities: DataFrame, records: DataFrame) -> DataFrame:
    """Stored facilities and one more for each delivered record. New ones get ids below zero."""
    def typed(name: str) -> Column:
        cell = F.col("cells")[name]
        return (to_number(cell) if name in NUMERIC_COLUMNS else cell).alias(name)

    names = TABLE_COLUMNS["facilities"]
    new = records.where(F.col("source") == "facilities").select((-_delivery_order()).alias("facility_id"), *map(typed, names))
    return facilities.select("facility_id", *names).unionByName(new)


def with_delivered_adjacency(adjacency: DataFrame, records: DataFrame) -> DataFrame:
    """Stored adjacency lines, followed by the delivered ones that have a name and a code."""
    columns = ["county_name", "county_geoid", "neighbor_name", "neighbor_geoid"]
    cells = [F.col("cells")[name].alias(column) for name, column in zip(TABLE_COLUMNS["adjacency"], columns)]
    last = adjacency.agg(F.max("line_no")).first()[0] or 0
    line = F.lit(last) + _delivery_order()
    new = records.where(F.col("source") == "adjacency").select(line.alias("line_no"), *cells).where("county_name IS NOT NULL AND county_geoid IS NOT NULL")
    return adjacency.select("line_no", *columns).unionByName(new)


def unusable_adjacency_records(records: DataFrame) -> DataFrame:
    """Delivered adjacency records without a county name or code."""
    name, code = (F.col("cells")[c] for c in TABLE_COLUMNS["adjacency"][:2])
    return records.where((F.col("source") == "adjacency") & (name.isNull() | code.isNull()))
