"""Events of samples that are stored in order, without dealing the samples out again.

A run is a stretch of one group's samples without a gap above the limit. Any samples can be cut
into runs where they lie, and runs that touch can be joined later, in any order; so only runs are
shuffled. Samples stored by group and time give few of them, a handful for each block read, also
where one group holds a large share of all rows. Samples in another order give more runs and the
same events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import add_minutes
from countyscope.operators.sessions import events_from_segments


def runs_in_place(samples: DataFrame, keys, ts: str, value: str, max_gap_minutes: int) -> DataFrame:
    """``keys``, ``_first`` and ``_last`` time, ``_magnitude`` and ``_copies`` of each run of the rows
    that are read together. ``value`` holds whole numbers."""
    keys, gap = list(keys), np.timedelta64(max_gap_minutes, "m")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            rows = rows.assign(_group=rows.groupby(keys, sort=False).ngroup()).sort_values(["_group", ts])
            group, time = rows["_group"].to_numpy(), rows[ts].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (time[1:] - time[:-1] > gap)]))
            ends = np.append(starts[1:], len(rows))
            yield rows[keys].iloc[starts].assign(_first=time[starts], _last=time[ends - 1], _copies=ends - starts,
                                                 _magnitude=np.add.reduceat(rows[value].to_numpy(), starts))

    types = dict(samples.dtypes)
    schema = "".join(f"`{k}` {types[k]}, " for k in keys) + f"_first {types[ts]}, _last {types[ts]}, _copies long, _magnitude long"
    return samples.select(*keys, ts, value).mapInPandas(run, schema)


def events_of_runs(runs: DataFrame, keys, max_gap_minutes: int, step_minutes: int) -> DataFrame:
    """One row per event, as ``sessions.sessionize`` gives them for the samples behind the runs."""
    in_time = Window.partitionBy(*keys).orderBy("_first", "_last")
    reached = F.max("_last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("_first") > add_minutes(reached, max_gap_minutes)), 1).otherwise(0)
    numbered = runs.withColumn("_opens", opens).withColumn(
        "event_no", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    return events_from_segments(numbered, keys, step_minutes)
