"""Indicator reshaping and temperature keying against reference SQL, plus the
failure rules that SQL cannot state."""

import pytest
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.plans import indicator_sql, indicators, temperature_sql
from support import assert_same_rows, duckdb_result

CASES = [
    ("education_wide", indicator_sql.EDUCATION_WIDE_SQL),
    ("poverty_wide", indicator_sql.POVERTY_WIDE_SQL),
    ("unemployment_wide", indicator_sql.UNEMPLOYMENT_WIDE_SQL),
    ("population_wide", indicator_sql.POPULATION_WIDE_SQL),
    ("indicator_duplicate_cells", indicator_sql.INDICATOR_DUPLICATE_CELLS_SQL),
    ("county_name_lookup", temperature_sql.COUNTY_NAME_LOOKUP_SQL),
    ("county_temperatures_keyed", temperature_sql.COUNTY_TEMPERATURES_KEYED_SQL),
    ("unmatched_temperature_rows", temperature_sql.UNMATCHED_TEMPERATURE_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    try:
        expected = duckdb_result(data_dir, sql)
    except Exception:
        expected = None
    got = getattr(jobs, name)(spark, data_dir)
    if name.endswith("_wide") and folder == "odd":
        # Repeated cells in these made-up copies must fail the reshape, not be aggregated.
        dup = jobs.indicator_duplicate_cells(spark, data_dir).filter("in_2023")
        source = name.removesuffix("_wide")
        if dup.filter(F.col("source") == source).count() > 0:
            with pytest.raises(Exception):
                got.collect()
            return
    assert_same_rows(got, expected)


def test_repeated_cell_fails(spark):
    long = spark.createDataFrame(
        [("01001", "A", "X", "POP_2023", "5"), ("01001", "A", "X", "POP_2023", "6")],
        "FIPStxt string, State string, Area_name string, Attribute string, Value string")
    with pytest.raises(Exception, match="repeated cell"):
        indicators.wide_indicators(long, indicators.SOURCES["population"]).collect()


def test_missing_column_fails(spark):
    long = spark.createDataFrame([("01001", "POP_2023")], "FIPStxt string, Attribute string")
    with pytest.raises(Exception):
        indicators.wide_indicators(long, indicators.SOURCES["population"])


def test_names_cleaned_and_blanks_null(spark):
    long = spark.createDataFrame(
        [("01001", "2023 Urban Influence Code", "3"), ("01001", "CI90LB04_2023", "  "),
         ("01003", "2023 Urban Influence Code", "1"), ("01003", "Rate 2019-23", "9"),
         ("01005", "urban 2022", "7")],
        "FIPS_Code string, Attribute string, Value string")
    got = {r["fips_code"]: r.asDict() for r in indicators.wide_indicators(long, indicators.SOURCES["education"]).collect()}
    assert set(got) == {"01001", "01003"}
    assert got["01001"] == {"fips_code": "01001", "v_2023_Urban_Influence_Code": "3", "CI90LB04_2023": None}
    assert got["01003"]["CI90LB04_2023"] is None
