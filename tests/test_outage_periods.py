"""Totals of every level against separate sums, and merged sketches against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.plans import outage_periods, outage_sql
from countyscope.sources.sinks import read_stored_table
from support import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_level_equals_its_own_sums(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.outage_totals_by_level(spark, data_dir), duckdb_result(data_dir, outage_sql.OUTAGE_TOTALS_BY_LEVEL_SQL))


def test_merged_days_count_counties(spark, small_tables, tmp_path):
    """Made-up samples: 20,000 counties in two states, each out on two of 60 days."""
    samples = spark.range(40_000).selectExpr("id % 20000 AS fips_code", "'X' AS county", "if(id % 4 = 0, 'Ohio', 'Utah') AS state", "50L AS sum",
                                             "timestamp_ntz'2023-01-01' + make_interval(0, 0, 0, int(id * 7 % 60)) AS run_start_time")
    sketches = outage_periods.daily_counties(samples)
    found = {r.state: r.counties_hit for r in outage_periods.counties_hit(sketches, F.col("state")).collect()}
    assert found == {"Ohio": pytest.approx(5_000, rel=0.06), "Utah": pytest.approx(15_000, rel=0.06)}
    days = dt.date(2023, 1, 10), dt.date(2023, 1, 19)
    exact = samples.where(F.to_date("run_start_time").between(*days)).agg(F.count_distinct("fips_code")).first()[0]
    assert outage_periods.counties_hit(sketches, first=days[0], last=days[1]).first()[0] == pytest.approx(exact, rel=0.06)

    jobs.store_daily_counties(spark, small_tables, str(tmp_path / "daily"))
    quarter = F.trunc("day", "quarter").alias("quarter")
    stored = outage_periods.counties_hit(read_stored_table(spark, str(tmp_path / "daily")), F.col("state"), quarter)
    assert sorted(stored.collect()) == sorted(jobs.quarterly_counties_hit(spark, small_tables).collect())
