"""The eight outage and facility measures per county against reference SQL."""

import pytest

from countyscope import jobs
from countyscope.plans import county_sql
from support import assert_same_rows, duckdb_result

CASES = [
    ("outage_facility_measures", county_sql.OUTAGE_FACILITY_MEASURES_SQL),
    ("matched_county_measures", county_sql.MATCHED_COUNTY_MEASURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, sql))


TABLE_CASES = [
    ("county_modelling_table", county_sql.COUNTY_MODELLING_TABLE_SQL),
    ("county_modelling_table_filled", county_sql.COUNTY_MODELLING_TABLE_FILLED_SQL),
    ("modelling_missing_report", county_sql.MODELLING_MISSING_REPORT_SQL),
    ("modelling_complete_rows", county_sql.MODELLING_COMPLETE_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", TABLE_CASES)
def test_modelling_table_matches_reference_sql(spark, small_tables, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_tables), duckdb_result(small_tables, sql))


MATRIX_CASES = [
    ("county_correlations_all", county_sql.COUNTY_CORRELATIONS_ALL_SQL),
    ("county_correlations_without_key", county_sql.COUNTY_CORRELATIONS_WITHOUT_KEY_SQL),
    ("county_correlations_with_facilities", county_sql.COUNTY_CORRELATIONS_WITH_FACILITIES_SQL),
    ("strongest_outage_correlates", county_sql.STRONGEST_OUTAGE_CORRELATES_SQL),
]


@pytest.mark.parametrize("name,sql", MATRIX_CASES)
def test_correlations_match_reference_sql(spark, small_tables, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_tables), duckdb_result(small_tables, sql))


MORE_CASES = [
    ("correlation_shift_with_facilities", county_sql.CORRELATION_SHIFT_WITH_FACILITIES_SQL),
    ("outage_facility_correlations_matched", county_sql.OUTAGE_FACILITY_CORRELATIONS_MATCHED_SQL),
    ("outage_facility_correlations_outage_counties", county_sql.OUTAGE_FACILITY_CORRELATIONS_OUTAGE_COUNTIES_SQL),
    ("county_demographics", county_sql.COUNTY_DEMOGRAPHICS_SQL),
    ("county_join_coverage", county_sql.COUNTY_JOIN_COVERAGE_SQL),
    ("cleaned_model_inputs", county_sql.CLEANED_MODEL_INPUTS_SQL),
]


@pytest.mark.parametrize("name,sql", MORE_CASES)
def test_derived_tables_match_reference_sql(spark, small_tables, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_tables), duckdb_result(small_tables, sql))


PROFILE_CASES = [
    ("modelling_table_profile", county_sql.MODELLING_TABLE_PROFILE_SQL),
    ("indicator_unparsed_values", county_sql.INDICATOR_UNPARSED_VALUES_SQL),
    ("standardized_model_features", county_sql.STANDARDIZED_MODEL_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", PROFILE_CASES)
def test_profiles_match_reference_sql(spark, small_tables, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_tables), duckdb_result(small_tables, sql))
