"""Each county's samples as a series: stored in order, and cut where its outage level changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.operators.runs import events_of_runs, runs_in_place
from countyscope.operators.segments import best_cuts
from countyscope.plans.outages import GROUP_KEYS, MAX_GAP_MINUTES, SAMPLE_COLUMNS, STEP_MINUTES, TIME, VALUE, kept_samples
from countyscope.session import materialize

SHORTEST_DAYS = 7


def ordered_samples(samples: DataFrame) -> DataFrame:
    """The kept samples ordered by county and time, with ``row_no``, the place of each.

    Ranges of county, time and row are dealt to the tasks, so neither a county with very many
    samples nor a repeated one ends up in a single task. The rows are stored before their places
    are read off, so a lost executor can't change them.
    """
    dealt = kept_samples(samples).withColumn("_row", F.monotonically_increasing_id())
    ordered = dealt.repartitionByRange("fips_code", TIME, "_row").sortWithinPartitions("fips_code", TIME)
    ordered = materialize(ordered.select(*SAMPLE_COLUMNS, F.monotonically_increasing_id().alias("_at")))
    # The id holds the partition's number above its lower 33 bits, and the place in it below.
    part = F.shiftright("_at", 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    # One row per partition is small enough to broadcast, which leaves the samples where they are.
    placed = ordered.withColumn("_part", part).join(F.broadcast(before), "_part")
    return placed.select((F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).alias("row_no"), *SAMPLE_COLUMNS)


def events_of_ordered(ordered: DataFrame) -> DataFrame:
    """The outage events of samples stored in order; the samples themselves are not shuffled."""
    runs = runs_in_place(ordered, GROUP_KEYS, TIME, VALUE, MAX_GAP_MINUTES)
    return events_of_runs(runs, GROUP_KEYS, MAX_GAP_MINUTES, STEP_MINUTES)


def _level_segments(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    """The segments of one county's series; ``days`` holds one row per day with samples."""
    number = days["day"].to_numpy().astype("datetime64[D]").astype(int)
    first = number.min()
    hours = np.zeros(number.max() - first + 1)
    hours[number - first] = days["hours"]
    levels = np.log1p(hours)
    starts = best_cuts(levels, SHORTEST_DAYS, 3 * np.log(len(levels)) * levels.var())
    ends = [*starts[1:], len(levels)]
    date = lambda day: (np.datetime64(int(first + day), "D")).item()
    return pd.DataFrame({"fips_code": key[0], "segment_no": range(1, len(starts) + 1), "first_day": [date(s) for s in starts],
                         "last_day": [date(e - 1) for e in ends], "mean_customer_hours": [hours[s:e].mean() for s, e in zip(starts, ends)]})


def level_changes(samples: DataFrame) -> DataFrame:
    """Per county the segments of its daily outage level, from the first to the last day with a sample.

    A day's level is the logarithm of its customer-hours. Samples are added up per day before a
    county's days, one row each, meet in a task.
    """
    hours = (F.sum(VALUE) * F.lit(STEP_MINUTES / 60)).alias("hours")
    daily = kept_samples(samples).groupBy("fips_code", F.to_date(TIME).alias("day")).agg(hours)
    return daily.groupBy("fips_code").applyInPandas(
        _level_segments, "fips_code long, segment_no int, first_day date, last_day date, mean_customer_hours double")
