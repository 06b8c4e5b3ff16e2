"""Outages by place and period: totals at every level at once, and counties hit in any stretch of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.plans.outages import TIME, kept_samples, outage_events

# Sketches of 2 ** 12 registers are off by about 1.6 % (one standard error).
SKETCH_BITS = 12


def totals_by_level(samples: DataFrame) -> DataFrame:
    """Events, hours and magnitude by state, by county and by county and month, each with all states
    together in the last row. ``level`` names the kind of a row; columns above it are NULL.

    An event belongs to the month in which it starts. All levels come from one pass over the events.
    """
    events = outage_events(samples).select("state", "fips_code", F.trunc(F.to_date("start_time"), "month").alias("month"), "duration_hrs", "magnitude")
    # Months are added up first, so the grouping sets expand few rows.
    monthly = events.groupBy("state", "fips_code", "month").agg(
        F.count(F.lit(1)).alias("events"), F.sum("duration_hrs").alias("hours"), F.sum("magnitude").alias("magnitude"))
    state, county, month = F.col("state"), F.col("fips_code"), F.col("month")
    level = F.element_at(F.create_map(*[F.lit(v) for v in (0, "month", 1, "county", 3, "state", 7, "all")]), F.grouping_id().cast("int"))
    return monthly.groupingSets([[state, county, month], [state, county], [state], []], state, county, month).agg(
        level.alias("level"), F.sum("events").alias("events"), F.sum("hours").alias("total_hours"), F.sum("magnitude").alias("total_magnitude"))


def daily_counties(samples: DataFrame) -> DataFrame:
    """``state, day, counties``: a mergeable sketch of the counties with an outage sample on each day.

    A few kilobytes a day stand for any number of counties. Days can be added later without reading old samples again.
    """
    return kept_samples(samples).groupBy("state", F.to_date(TIME).alias("day")).agg(F.hll_sketch_agg("fips_code", SKETCH_BITS).alias("counties"))


def counties_hit(sketches: DataFrame, *by: Column, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """About how many different counties had outages from ``first`` to ``last`` day, for each value of ``by``."""
    wanted = sketches
    if first:
        wanted = wanted.where(F.col("day") >= F.lit(first))
    if last:
        wanted = wanted.where(F.col("day") <= F.lit(last))
    return wanted.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("counties")).alias("counties_hit"))
