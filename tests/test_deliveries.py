"""Text deliveries on made-up files: quoting, missing values, records of odd length, and merging."""

import pytest
from pyspark.errors import PySparkException

from countyscope import jobs
from countyscope.plans import deliveries, indicators
from countyscope.sources.sinks import read_stored_table


def _files(spark, *files):
    return spark.createDataFrame([(i, source, bytearray(text)) for i, source, text in files], "file_id long, source string, content binary")


@pytest.mark.parametrize("text,expected", [
    ('a,b\n1,2\n', [["a", "b"], ["1", "2"]]),
    ('a,b\r\n\r\n"x,\r\n""y""",\r\n', [["a", "b"], ['x,\r\n"y"', ""]]),
    ('a\n""\n \nlast', [["a"], [""], [" "], ["last"]]),
    ('5" pipe,"",\n', [['5" pipe', "", ""]]),
    ("a\rb,c\r\n", [["a\rb", "c"]]),
    ("", []),
])
def test_records_of_text(text, expected):
    assert list(deliveries.text_records(text, ",")) == expected


def test_cells_of_files(spark):
    files = _files(spark, (1, "facilities", 'Data_center,power_usage_2023_kwh\nCafé "A",1e3\nNA, NA\nB\n'.encode("latin-1")),
                   (2, "adjacency", "County Name|County GEOID\nBerñecas, PR|01\n".encode()), (3, "poverty", b""))
    rows = {(r.file_id, r.record_no, r.column_name): (r.value, r.number) for r in deliveries.delivered_cells(deliveries.delivered_records(files)).collect()}
    assert rows == {
        (1, 1, "Data_center"): ('Café "A"', None), (1, 1, "power_usage_2023_kwh"): ("1e3", 1000.0),
        (1, 2, "Data_center"): (None, None), (1, 2, "power_usage_2023_kwh"): (" NA", None),
        (1, 3, "Data_center"): ("B", None), (1, 3, "power_usage_2023_kwh"): (None, None),
        (2, 1, "County Name"): ("Berñecas, PR", None), (2, 1, "County GEOID"): ("01", None)}


def test_a_record_longer_than_its_header_fails(spark):
    with pytest.raises(PySparkException, match="record 2: 3 values for 2 columns"):
        deliveries.delivered_records(_files(spark, (1, "poverty", b"a,b\n1,2\n1,2,3\n"))).collect()


def test_merge_keeps_replaces_and_adds(spark):
    def long(key, state, rows):
        return spark.createDataFrame(rows, f"{key} string, {state} string, Area_name string, Attribute string, Value string")

    stored = [("01001", "AL", "A", "X", "1"), ("01003", "AL", "B", "X", "2"), ("01003", "AL", "B", "X", "2"), ("01005", "AL", "C", None, "3")]
    longs = {s: long(deliveries.TABLE_COLUMNS[s][0], deliveries.TABLE_COLUMNS[s][1], stored if s == "poverty" else []) for s in deliveries.TABLE_COLUMNS if s[:4] in ("educ", "pove", "unem", "popu")}
    files = _files(spark, (7, "poverty", b"Value,Attribute,FIPS_Code,Stabr,Area_name\n5,X,1001,AL,A\nNA,X,01001,AL,A\n9,Y,01001,AL,A\n8,,01001,AL,A\n"),
                   (6, "poverty", b"FIPS_Code,Stabr,Area_name,Attribute,Value\n1001,AL,A,X,4\n"))
    records = deliveries.delivered_records(files)
    got = sorted(((r.fips_code, r.attribute or "", r.value, r.delivered) for r in deliveries.merged_indicators(longs, records).collect()), key=str)
    assert got == [(1001, "X", None, True), (1001, "Y", "9", True), (1003, "X", "2", False), (1003, "X", "2", False), (1005, "", "3", False)]
    assert [r.value for r in deliveries.unusable_indicator_records(records).collect()] == ["8"]


def test_an_area_stored_under_two_spellings_stays_two_areas(spark):
    rows = [("01001", "AL", "A", "POV_2023", "1"), ("1001", "AL", "A", "POV_2023", "2"), ("1001", "AL", "A", "INC_2023", "3")]
    longs = {s: spark.createDataFrame(rows if s == "poverty" else [], ", ".join(f"{c} string" for c in deliveries.TABLE_COLUMNS[s])) for s in indicators.SOURCE_ORDER}

    def refreshed(text):
        records = deliveries.delivered_records(_files(spark, (1, "poverty", text)))
        updated = deliveries.updated_long_tables(deliveries.merged_cells(longs, records))
        return sorted(tuple(r) for r in indicators.wide_indicators(updated["poverty"], indicators.SOURCES["poverty"]).collect())

    assert refreshed(b"") == [("01001", None, "1"), ("1001", "3", "2")]
    assert refreshed(b"FIPS_Code,Attribute,Value\n1001,INC_2023,4\n1003,INC_2023,5\n") == [("01001", "4", "1"), ("1001", None, "2"), ("1003", "5", None)]


def test_large_file_numbers_keep_their_order(spark):
    header = b"County Name|County GEOID\n"
    files = _files(spark, (2**63 - 1, "adjacency", header + b"D, TX|4\nE, TX|5\n"), (2**40, "adjacency", header + b"B, TX|2\nC, TX|3\n"),
                   (2**62, "facilities", b"Data_center\nY\nX\n"))
    records = deliveries.delivered_records(files)
    lines = spark.createDataFrame([(2**62, "A, TX", "1", "A, TX", "1")], "line_no long, county_name string, county_geoid string, neighbor_name string, neighbor_geoid string")
    assert [r.county_geoid for r in deliveries.with_delivered_adjacency(lines, records).orderBy("line_no").collect()] == ["1", "2", "3", "4", "5"]
    sites = spark.createDataFrame([(7, "Z", None, None, None, None)], "facility_id long, Data_center string, Latitude_of_data_center string, "
                                  "Longitude_of_data_center string, power_usage_2023_kwh double, carbon_emission_2023_tons double")
    assert [r.Data_center for r in deliveries.with_delivered_facilities(sites, records).orderBy("facility_id").collect()] == ["X", "Y", "Z"]


def test_stored_deliveries(spark, tiny_tables, tmp_path):
    jobs.store_delivered_tables(spark, tiny_tables, str(tmp_path))
    jobs.store_indicator_delivery(spark, tiny_tables, str(tmp_path))
    cells = jobs.delimited_text_ingest(spark, tiny_tables)
    for source, names in deliveries.TABLE_COLUMNS.items():
        table = read_stored_table(spark, f"{tmp_path}/{source}")
        assert table.columns == ["file_id", "record_no", *names]
        assert table.count() * len(names) == cells.where(cells.source == source).count()
    merged = read_stored_table(spark, f"{tmp_path}/indicators")
    assert merged.count() == jobs.indicator_delivery_merge(spark, tiny_tables).count()
