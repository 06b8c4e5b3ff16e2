"""Sessionization of time-stamped samples into events.

Rule: within a group, in time order, a sample opens a new event when it lies more
than ``max_gap_minutes`` after the group's latest earlier sample; a gap of exactly
``max_gap_minutes`` joins. Samples with equal times share an event, and repeated
rows count each time.

Design for skew. One group (a county) may hold a large share of all rows, so no
step partitions raw rows by the group alone, and only one step moves them:

1. Samples are dealt out by ``(group, calendar day)`` and put in order there.
2. A running count of gaps over the limit cuts the day into segments.
3. Segments (a handful per group-day) are put in order per group. One opens an event
   if it lies more than the gap limit after the segment before it, which may be one of
   an earlier day. A running sum numbers the events, and events are the sums over
   their segments.

Every window sees at most one group-day of samples, or one group's list
of day segments. No self-join is needed to build events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import add_minutes, hours_between


def by_day(samples: DataFrame, keys, ts: str) -> DataFrame:
    """The samples with their ``_day``, those of one group and day in one partition."""
    return samples.withColumn("_day", F.to_date(ts)).repartition(*keys, "_day")


def _as_points(samples: DataFrame, value: str) -> DataFrame:
    return samples.withColumn("_magnitude", F.col(value)).withColumn("_copies", F.lit(1))


def segment_points(points: DataFrame, keys, ts: str, max_gap_minutes: int) -> DataFrame:
    """``_seg``, the segment number within the group-day, for rows with a ``_day``. Rows with equal (keys, ts) get the same."""
    in_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    rows = points.withColumn("_prev", F.lag(ts).over(in_day))
    cuts = F.when(F.col(ts) > add_minutes("_prev", max_gap_minutes), 1).otherwise(0)
    return rows.withColumn("_cut", cuts).withColumn("_seg", F.sum("_cut").over(in_day)).drop("_prev", "_cut")


def numbered_segments(points: DataFrame, keys, ts: str, max_gap_minutes: int) -> DataFrame:
    """Per (keys, _day, _seg): first and last time, totals and the group's event_no."""
    keys = list(keys)
    segments = points.groupBy(*keys, "_day", "_seg").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.sum("_magnitude").alias("_magnitude"), F.sum("_copies").alias("_copies"))
    by_time = Window.partitionBy(*keys).orderBy("_first")
    joins = F.col("_first") <= add_minutes(F.lag("_last").over(by_time), max_gap_minutes)
    return segments.withColumn("_opens", F.when(joins, 0).otherwise(1)) \
        .withColumn("event_no", F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))


def events_from_segments(segments: DataFrame, keys, step_minutes: int = 15) -> DataFrame:
    """One row per event: start_time, end_time (last sample plus one step), duration_hrs,
    magnitude and sample_count (repeated rows included)."""
    keys = list(keys)
    return (
        segments.groupBy(*keys, "event_no")
        .agg(F.min("_first").alias("start_time"), F.max("_last").alias("_last"),
             F.sum("_magnitude").alias("magnitude"), F.sum("_copies").alias("sample_count"))
        .withColumn("end_time", add_minutes("_last", step_minutes))
        .withColumn("duration_hrs", hours_between("start_time", "end_time"))
        .select(*keys, "event_no", "start_time", "end_time", "duration_hrs", "magnitude", "sample_count")
    )


def sessionize(samples: DataFrame, keys, ts: str, value: str, max_gap_minutes: int = 135,
               step_minutes: int = 15) -> DataFrame:
    """Events of ``samples`` (see module doc), one row per (keys, event_no)."""
    return _events(_as_points(by_day(samples, keys, ts), value), keys, ts, max_gap_minutes, step_minutes)


def _events(points: DataFrame, keys, ts: str, max_gap_minutes: int, step_minutes: int) -> DataFrame:
    segmented = segment_points(points, keys, ts, max_gap_minutes)
    return events_from_segments(numbered_segments(segmented, keys, ts, max_gap_minutes), keys, step_minutes)


def tag_samples(samples: DataFrame, keys, ts: str, value: str, max_gap_minutes: int = 135) -> DataFrame:
    """Every sample (keys, ts, value) with the ``event_no`` of its event, repeated rows included.

    Segments of a day are numbered in order, so a sample's event follows from its segment and from the
    event of the day's first one. Only that number, one per group-day, is joined to the samples,
    which stay where they are. Reading the samples twice is cheaper than storing them in between.
    """
    keys = list(keys)
    points = segment_points(_as_points(by_day(samples, keys, ts), value), keys, ts, max_gap_minutes)
    first = numbered_segments(points, keys, ts, max_gap_minutes).where(F.col("_seg") == 0) \
        .select(*keys, "_day", F.col("event_no").alias("_first_no"))
    tagged = segment_points(by_day(samples, keys, ts), keys, ts, max_gap_minutes).join(first, [*keys, "_day"])
    return tagged.select(*keys, ts, value, (F.col("_first_no") + F.col("_seg")).alias("event_no"))
