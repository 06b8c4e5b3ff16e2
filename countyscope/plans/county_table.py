"""The county table: outages, facilities, demographics and temperatures on one row per
county, plus the measures, coverage, profiles and correlations built on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions.columns import is_plain_number, to_number
from countyscope.functions.lists import list_mean, list_sum_double, list_sum_long
from countyscope.operators.correlation import correlation_difference, correlation_matrix, matrix_grid
from countyscope.operators.profile import complete_row_count, missing_profile, table_profile, unparsed_text_profile
from countyscope.operators.ranking import top_k

# The eight measures compared in the outage-and-facility correlations, in report order.
EIGHT_MEASURES = ["counts_of_outage", "average_sums", "avg_durations_hrs", "sum_duration_hrs", "sums_sum",
                  "number_of_data_centers", "avg_power_usage", "avg_carbon_emission"]
TEMPERATURE_MEASURES = ["value", "anomaly_1901_2000", "rank", "mean_1901_2000"]
LEADING_COLUMNS = ["fips_code", "counts_of_outage", "average_sums", "number_of_data_centers", "avg_durations_hrs",
                   "sum_duration_hrs", "sums_sum", "avg_power_usage", "avg_carbon_emission"]


def _list_measures() -> dict:
    """The five list-derived measures: 0 for an absent or empty list, NULL if an item is NULL."""
    return {
        "avg_durations_hrs": list_mean("durations_hrs"),
        "sum_duration_hrs": list_sum_double("durations_hrs"),
        "sums_sum": list_sum_long("sums"),
        "avg_power_usage": list_mean("total_power_usage_kwh"),
        "avg_carbon_emission": list_mean("total_carbon_emission_2023_tons"),
    }


def _facility_count() -> Column:
    """Number of data centers, NULL without a list whatever the session's ANSI setting."""
    return F.when(F.col("data_centers").isNotNull(), F.size("data_centers").cast("bigint"))


def _rollup_part(rollup: DataFrame, keep_names: bool = False) -> DataFrame:
    names = ["county", "state"] if keep_names else []
    return rollup.select("fips_code", *names, "counts_of_outage", "average_sums", "durations_hrs", "sums")


def _facility_part(lists: DataFrame) -> DataFrame:
    return lists.select("fips_code", "data_centers", "total_power_usage_kwh", "total_carbon_emission_2023_tons")


def outage_facility_measures(rollup: DataFrame, facility_lists: DataFrame, how: str = "left") -> DataFrame:
    """The eight measures per roll-up row: ``how='left'`` keeps every county with outages
    (no facilities counts as 0 facilities and 0 energy), ``how='inner'`` only counties
    with both."""
    joined = _rollup_part(rollup, keep_names=True).join(_facility_part(facility_lists), on="fips_code", how=how)
    m = _list_measures()
    return joined.select(
        "fips_code", "county", "state", "counts_of_outage", "average_sums",
        m["avg_durations_hrs"].alias("avg_durations_hrs"), m["sum_duration_hrs"].alias("sum_duration_hrs"),
        m["sums_sum"].alias("sums_sum"),
        F.coalesce(_facility_count(), F.lit(0).cast("bigint")).alias("number_of_data_centers"),
        m["avg_power_usage"].alias("avg_power_usage"), m["avg_carbon_emission"].alias("avg_carbon_emission"),
    )


def modelling_table(rollup: DataFrame, facility_lists: DataFrame, demographics: DataFrame,
                    keyed_temperatures: DataFrame) -> DataFrame:
    """Full outer join on fips_code of the four county sources (NULL keys match nothing;
    repeated keys fan out), with list measures computed after the join and text
    measures converted to numbers."""
    demo_cols = [c for c in demographics.columns if c != "fips_code"]
    temps = keyed_temperatures.select(F.col("FIPS").alias("fips_code"), *TEMPERATURE_MEASURES)
    joined = (
        _rollup_part(rollup)
        .join(_facility_part(facility_lists), on="fips_code", how="full")
        .join(demographics, on="fips_code", how="full")
        .join(temps, on="fips_code", how="full")
    )
    m = _list_measures()
    return joined.select(
        "fips_code", "counts_of_outage", "average_sums",
        _facility_count().alias("number_of_data_centers"),
        m["avg_durations_hrs"].alias("avg_durations_hrs"), m["sum_duration_hrs"].alias("sum_duration_hrs"),
        m["sums_sum"].alias("sums_sum"),
        m["avg_power_usage"].alias("avg_power_usage"), m["avg_carbon_emission"].alias("avg_carbon_emission"),
        *[to_number(F.col(f"`{c}`")).alias(c) for c in demo_cols],
        *[to_number(c).alias(c) for c in TEMPERATURE_MEASURES],
    )


def filled_modelling_table(table: DataFrame) -> DataFrame:
    """Counties without data centers counted as having none."""
    return table.withColumn("number_of_data_centers",
                            F.coalesce(F.col("number_of_data_centers"), F.lit(0).cast("bigint")))


def join_coverage(rollup: DataFrame, facility_lists: DataFrame, demographics: DataFrame,
                  keyed_temperatures: DataFrame) -> DataFrame:
    """How county keys overlap across the four sources: one row per presence pattern."""
    flags = ["in_outages", "in_facilities", "in_demographics", "in_temperatures"]
    sources = [rollup.select("fips_code"), facility_lists.select("fips_code"),
               demographics.select("fips_code"), keyed_temperatures.select(F.col("FIPS").alias("fips_code"))]
    tagged = None
    for i, src in enumerate(sources):
        part = src.filter(F.col("fips_code").isNotNull()).select(
            "fips_code", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)])
        tagged = part if tagged is None else tagged.unionByName(part)
    per_key = tagged.groupBy("fips_code").agg(*[F.bool_or(f).alias(f) for f in flags])
    return per_key.groupBy(*flags).agg(F.count(F.lit(1)).cast("bigint").alias("counties"))


def unparsed_values(demographics: DataFrame, keyed_temperatures: DataFrame) -> DataFrame:
    """Per text measure column: present values and those that are not plain numbers."""
    demo_cols = [c for c in demographics.columns if c != "fips_code"]
    return unparsed_text_profile(demographics, demo_cols, is_plain_number).unionByName(
        unparsed_text_profile(keyed_temperatures, TEMPERATURE_MEASURES, is_plain_number))


def numeric_columns(table: DataFrame, exclude=()) -> list:
    """Names of the table's numeric columns in table order, the key included."""
    return [f.name for f in table.schema.fields
            if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "decimal")
            and f.name not in exclude]


def correlations(table: DataFrame, exclude=(), with_facilities_only: bool = False) -> DataFrame:
    """Pairwise-complete correlations of the table's numeric columns."""
    rows = table.filter(F.col("number_of_data_centers") > 0) if with_facilities_only else table
    return correlation_matrix(rows, numeric_columns(table, exclude), with_rows=with_facilities_only)


def correlation_grid(table: DataFrame, exclude=()) -> DataFrame:
    """The all-county correlation matrix as a square grid in table column order."""
    return matrix_grid(correlations(table, exclude), numeric_columns(table, exclude))


def correlation_shift(table: DataFrame) -> DataFrame:
    """Cohort (counties with data centers) minus all-county correlations, cell by cell."""
    return correlation_difference(correlations(table, with_facilities_only=True), correlations(table))


def strongest_correlates(matrix: DataFrame, target: str = "sum_duration_hrs", k: int = 10) -> DataFrame:
    """The k measures most strongly correlated with ``target``."""
    pairs = matrix.filter((F.col("col_a") == target) & (F.col("col_b") != target) & F.col("r").isNotNull())
    order = [F.abs(F.col("r")).desc(), F.col("col_b").asc()]
    return top_k(pairs, order, k).select("rank", F.col("col_b").alias("measure"), "n", "r")


def missing_report(table: DataFrame) -> DataFrame:
    return missing_profile(table)


def complete_rows(table: DataFrame) -> DataFrame:
    return complete_row_count(table)


def profile(table: DataFrame) -> DataFrame:
    return table_profile(table)
