"""Delimited-text sources: round trips through the CSV writer, missing tokens,
Latin-1 text and the pipe separator."""

import os

from pyspark.sql import functions as F

from countyscope.sources.sinks import write_csv
from countyscope.sources.text import read_csv, read_csv_latin1, read_delimited, read_pipe_delimited
from support import assert_same_rows


def test_adjacency_round_trip_through_pipe_text(spark, small_tables, tmp_path):
    table = spark.read.parquet(os.path.join(small_tables, "county_adjacency.parquet"))
    out = str(tmp_path / "adjacency")
    table.write.option("header", True).option("sep", "|").option("escape", '"').csv(out)
    back = read_pipe_delimited(spark, out)
    types = dict(back.dtypes)
    assert types["line_no"] == types["county_geoid"] == "bigint" and types["county_name"] == "string"
    # Codes that are all digits are inferred as integers, as the analysis expects.
    expected = table.select(*[F.col(c).cast(types[c]).alias(c) for c in table.columns])
    assert_same_rows(back, expected.toPandas())


def test_indicators_keep_leading_zeros_as_text(spark, small_tables, tmp_path):
    table = spark.read.parquet(os.path.join(small_tables, "education_long.parquet"))
    out = str(tmp_path / "education")
    table.write.option("header", True).option("escape", '"').option("encoding", "ISO-8859-1").csv(out)
    back = read_csv_latin1(spark, out, all_strings=True)
    assert set(dict(back.dtypes).values()) == {"string"}
    expected = table.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in table.columns])
    assert_same_rows(back, expected.toPandas())


def test_missing_tokens_and_inferred_types(spark, tmp_path):
    path = tmp_path / "cells.csv"
    # Made-up cells covering each inferred type and several missing spellings.
    path.write_text('id,count,rate,label\n1,5,0.5,a\n2,NA,,"b, c"\n3,,n/a,NULL\n4,7,1e-3,nan\n', encoding="utf-8")
    df = read_csv(spark, str(path))
    assert dict(df.dtypes) == {"id": "bigint", "count": "bigint", "rate": "double", "label": "string"}
    rows = sorted(df.collect())
    assert [r["count"] for r in rows] == [5, None, None, 7]
    assert [r["rate"] for r in rows] == [0.5, None, None, 0.001]
    assert [r["label"] for r in rows] == ["a", "b, c", None, None]


def test_latin1_text_decodes(spark, tmp_path):
    path = tmp_path / "names.csv"
    path.write_bytes("name,code\nBerñecas,01\nÉnergie,02\n".encode("latin-1"))
    df = read_delimited(spark, str(path), encoding="latin1", all_strings=True)
    assert sorted(r["name"] for r in df.collect()) == ["Berñecas", "Énergie"]


def test_writer_round_trip(spark, small_tables, tmp_path):
    table = spark.read.parquet(os.path.join(small_tables, "county_temperature.parquet"))
    out = str(tmp_path / "temps")
    write_csv(table, out)
    back = read_delimited(spark, out, all_strings=True)
    expected = table.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in table.columns])
    assert_same_rows(back, expected.toPandas())


def test_rollup_export_reads_back_to_the_same_lists(spark, small_tables, tmp_path):
    from countyscope import jobs
    from countyscope.functions.lists import parse_number_list_lenient

    out = str(tmp_path / "rollup")
    jobs.export_outage_rollup(spark, small_tables, out)
    back = read_delimited(spark, out, all_strings=True).select(
        F.col("fips_code").cast("bigint").alias("fips_code"), "county", "state",
        parse_number_list_lenient("durations_hrs").alias("durations_hrs"),
        parse_number_list_lenient("sums").alias("sums"),
        F.col("counts_of_outage").cast("bigint").alias("counts_of_outage"))
    rollup = jobs.county_outage_rollup(spark, small_tables).select(
        "fips_code", "county", "state", "durations_hrs", F.col("sums").cast("array<double>").alias("sums"),
        "counts_of_outage")
    assert_same_rows(back, rollup.toPandas())


def test_samples_from_text_give_the_same_events(spark, odd, tmp_path):
    from countyscope.plans import outages

    samples = spark.read.parquet(os.path.join(odd, "outage_samples.parquet"))
    out = str(tmp_path / "samples")
    write_csv(samples.withColumn("sum", F.col("sum").cast("bigint")), out)
    typed = outages.typed_samples(read_csv(spark, out))
    assert dict(typed.dtypes)["run_start_time"] == "timestamp_ntz"
    expected = outages.outage_events(samples.withColumn("sum", F.col("sum").cast("bigint")))
    assert_same_rows(outages.outage_events(typed), expected.toPandas())


def test_bad_time_text_fails(spark):
    import pytest

    from countyscope.plans import outages

    # Made-up row with a time that is not a timestamp.
    df = spark.createDataFrame([("1001", "A", "S", "12", "not a time")],
                               "fips_code string, county string, state string, sum string, run_start_time string")
    with pytest.raises(Exception):
        outages.typed_samples(df).collect()
