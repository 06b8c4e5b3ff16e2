import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from countyscope import jobs
from countyscope.plans import outage_sql, outages
from support import assert_same_rows, duckdb_result

CASES = [
    ("county_outage_rollup", outage_sql.COUNTY_OUTAGE_ROLLUP_SQL),
    ("outage_event_list", outage_sql.OUTAGE_EVENT_LIST_SQL),
    ("outage_sample_event_ids", outage_sql.SAMPLE_EVENT_IDS_SQL),
    ("county_outage_totals", outage_sql.COUNTY_OUTAGE_TOTALS_SQL),
    ("state_outage_totals", outage_sql.STATE_OUTAGE_TOTALS_SQL),
    ("monthly_county_outage_hours", outage_sql.MONTHLY_COUNTY_OUTAGE_HOURS_SQL),
    ("county_outage_ranking", outage_sql.COUNTY_OUTAGE_RANKING_SQL),
    ("longest_outage_events", outage_sql.LONGEST_OUTAGE_EVENTS_SQL),
    ("outage_samples_quarantine", outage_sql.OUTAGE_SAMPLES_QUARANTINE_SQL),
    ("outage_feed_duplicates", outage_sql.OUTAGE_FEED_DUPLICATES_SQL),
    ("state_outage_peaks", outage_sql.STATE_OUTAGE_PEAKS_SQL),
    ("neighbor_outage_overlap", outage_sql.NEIGHBOR_OUTAGE_OVERLAP_SQL),
    ("outage_samples_profile", outage_sql.OUTAGE_SAMPLES_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, sql))


SCHEMA = T.StructType([
    T.StructField("fips_code", T.LongType()), T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("sum", T.LongType()),
    T.StructField("run_start_time", T.TimestampNTZType()),
])


def _t(h, m, day=1, month=1):
    return dt.datetime(2023, month, day, h, m)


def test_heavily_repeated_sample_keeps_every_copy(spark):
    copies = 150_000
    one = spark.range(copies).selectExpr("1001L AS fips_code", "'Alder' AS county", "'Alabama' AS state", "20L AS sum",
                                         "timestamp_ntz'2023-01-01 00:00:00' AS run_start_time")
    other = spark.createDataFrame([(1001, "Alder", "Alabama", 30, _t(0, 0)), (1001, "Alder", "Alabama", 30, _t(9, 0))], SCHEMA)
    found = outages.sample_event_ids(one.unionByName(other)).groupBy("sum", "event_no").count().collect()
    assert {tuple(r) for r in found} == {(20, 1, copies), (30, 1, 1), (30, 2, 1)}


def test_hand_worked_boundaries(spark):
    rows = [
        (1001, "Alder", "Alabama", 10, _t(0, 0)),      # on the threshold: kept
        (1001, "Alder", "Alabama", 20, _t(0, 15)),
        (1001, "Alder", "Alabama", 30, _t(2, 30)),     # 135 minutes later: joins
        (1001, "Alder", "Alabama", 9, _t(3, 45)),      # below threshold: must not bridge
        (1001, "Alder", "Alabama", 40, _t(5, 0)),      # 150 minutes later: new event
        (1003, "Birch", "Alabama", 15, _t(1, 45, 12, 3)),
        (1003, "Birch", "Alabama", 15, _t(1, 45, 12, 3)),  # repeated row counts again
        (1003, "Birch", "Alabama", 12, _t(3, 0, 12, 3)),
        (1005, "Cedar", "Alabama", 9, _t(0, 0)),
        (1005, "Cedar", "Alabama", None, _t(0, 15)),
        (1007, None, "Alabama", 50, _t(0, 0)),
        (1009, "Dune", "Alabama", 11, _t(23, 0, 1)),   # event crossing midnight into the next day
        (1009, "Dune", "Alabama", 11, _t(1, 15, 2)),
        (1009, "Dune", "Alabama", 11, _t(1, 15, 5)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["fips_code"]: r for r in outages.county_rollup(df).collect()}
    assert set(got) == {1001, 1003, 1009}
    a = got[1001]
    assert a["start_times"] == [_t(0, 0), _t(5, 0)]
    assert a["end_times"] == [_t(2, 45), _t(5, 15)]
    assert a["durations_hrs"] == [2.75, 0.25]
    assert a["sums"] == [60, 40]
    assert a["counts_of_outage"] == 2 and a["average_sums"] == 50.0
    b = got[1003]
    assert b["durations_hrs"] == [1.5] and b["sums"] == [42]
    d = got[1009]
    assert d["counts_of_outage"] == 2 and d["durations_hrs"] == [2.5, 0.25]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "a", "b", 5)], "fips_code long, county string, state string, sum long")
    with pytest.raises(ValueError):
        outages.county_rollup(df)


def test_customer_hours(spark, small_tables, odd):
    assert_same_rows(jobs.county_customer_hours(spark, small_tables), duckdb_result(small_tables, outage_sql.COUNTY_CUSTOMER_HOURS_SQL))
    with pytest.raises(PySparkException, match="repeated population"):
        jobs.county_customer_hours(spark, odd).count()
