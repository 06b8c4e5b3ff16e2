"""List cells stored as text: render the roll-ups as text, restore them, count names.

The roll-ups carry lists (event times, durations and magnitudes per county; facility
names, power use and carbon emission per county). Delimited text cannot hold lists,
so exported roll-ups hold bracketed text, and analyses that start from such files
restore the lists first. The restoring jobs here read the roll-ups the library
builds, render them exactly as the text export does and parse them back, so the
parse is exercised on every county of the tables, not on a fixed sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.lists import count_names_in_text, parse_number_list_lenient, parse_number_list_strict
from countyscope.sources.sinks import lists_as_text

OUTAGE_NUMBER_LISTS = ["durations_hrs", "sums"]
FACILITY_NUMBER_LISTS = ["total_power_usage_kwh", "total_carbon_emission_2023_tons"]


def rollup_text(rollup: DataFrame) -> DataFrame:
    """The county outage roll-up with its four list columns as bracketed text."""
    return lists_as_text(rollup)


def number_list_cells(rollup: DataFrame, facility_lists: DataFrame) -> DataFrame:
    """Long table of number-list text cells: (fips_code, county, state, column_name, text).

    Outage cells come from every roll-up group (a code may appear with several county
    texts, so county and state stay in the key); facility cells come from every county
    with facilities and have NULL county and state. Keeping the cells long (one row
    per group and column) lets the parse run as one projection whatever the number of
    list columns.
    """
    keys = ["fips_code", "county", "state"]
    outage = rollup_text(rollup.select(*keys, *OUTAGE_NUMBER_LISTS))
    facility = lists_as_text(facility_lists.select(
        "fips_code", F.lit(None).cast("string").alias("county"), F.lit(None).cast("string").alias("state"),
        *FACILITY_NUMBER_LISTS))
    return (
        outage.unpivot(keys, OUTAGE_NUMBER_LISTS, "column_name", "text")
        .unionByName(facility.unpivot(keys, FACILITY_NUMBER_LISTS, "column_name", "text"))
    )


def _parsed(cells: DataFrame, parse) -> DataFrame:
    values = parse(F.col("text"))
    return cells.select("fips_code", "county", "state", "column_name", "text", values.alias("values"),
                        F.size(values).cast("bigint").alias("items"))


def parse_cells_lenient(cells: DataFrame) -> DataFrame:
    """Cells with their restored lists: a bad token empties the list, a bare number is one item."""
    return _parsed(cells, parse_number_list_lenient)


def parse_cells_strict(cells: DataFrame) -> DataFrame:
    """Cells with their restored lists; a bad token or an empty list fails the job."""
    return _parsed(cells, parse_number_list_strict)


def facility_name_cells(facility_lists: DataFrame) -> DataFrame:
    """Per county, the facility-name list as text and the number of names it holds."""
    text = lists_as_text(facility_lists.select("fips_code", "data_centers"))
    return text.select("fips_code", "data_centers",
                       count_names_in_text("data_centers").alias("number_of_data_centers"))
