"""Outage events built continuously from a stream of outage samples.

Samples may arrive in any order and in any batches; a late sample can extend an
event, open one, or bridge two events into one. The final events equal the batch
definition (``plans.outages.outage_events``) over everything that arrived, and a
stop and restart at any point gives the same rows, each event once.

Layout under ``output_dir`` (every table partitioned by ``bucket``, a hash of the
county group, and ``batch``, the micro-batch id):

- ``points``: the kept samples of each micro-batch. Samples of a group that were read together and
  follow each other within the gap limit are one row with its first and last time, total count and
  copies, and the largest single count at the last time;
- ``events``: events written by each micro-batch (new or recomputed ones). ``replaced`` names those of
  earlier micro-batches, by start time and writing batch, whose place an event takes;
- ``finished``: the micro-batches whose tables are complete;
- ``ongoing``, on request: after each micro-batch the outages still going on, as a stored table.

Every so many micro-batches, and when ``fold_batches`` is called, the stored batches are
folded into one: its current events and its latest points start a new folder with the same tables,
and later micro-batches are written there. A row in ``folds`` makes the folder valid, so a fold
that stops halfway changes nothing. Readers use the newest valid folder only.

The current events are those that no later one replaces. Micro-batch N reads only what
micro-batches before N wrote, plus its own points, and overwrites only its own
``batch=N`` partitions. Replaying N after a failure therefore rewrites the same
rows: nothing is lost and nothing counts twice. Structured Streaming's checkpoint
records which micro-batches are done and which input files each one covers.

Later samples can only lengthen or join events, never part them, so an event's totals
are all that is needed of its samples. Work per micro-batch is bounded by what it touches:
the new points, and for each touched group the events within the gap limit of the new
points (partition pruning on ``bucket``; time bounds as literals, which Parquet statistics
use to skip older files). Samples of earlier micro-batches are never read again.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from countyscope.functions.columns import add_minutes, hours_between
from countyscope.plans.outages import GROUP_KEYS, MAX_GAP_MINUTES, STEP_MINUTES, TIME, VALUE, kept_samples
from countyscope.sources.sinks import append_rows, write_table
from countyscope.sources.tables import read_if_present, stream_table

EVENT_COLUMNS = [*GROUP_KEYS, "start_time", "end_time", "duration_hrs", "magnitude", "sample_count"]
_GROUP_SCHEMA = "fips_code long, county string, state string, start_time timestamp_ntz, "
EVENT_SCHEMA = _GROUP_SCHEMA + "end_time timestamp_ntz, duration_hrs double, magnitude long, sample_count long, last_time timestamp_ntz"
ONGOING_SCHEMA = _GROUP_SCHEMA + "last_sample_time timestamp_ntz, hours_so_far double, customers_out long, magnitude long"
DEFAULT_BUCKETS = 64
SHARE = ["bucket", "_share"]
REPLACED = "array<struct<start_time: timestamp_ntz, last_time: timestamp_ntz, batch: bigint>>"
FOLD_EVERY = 100
ROWS_PER_TASK = 1 << 18
STRETCHES_PER_TASK = 8
ROWS_READ_TOGETHER = 1 << 19


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(buckets)).cast("int")


def _write_partitions(df: DataFrame, path: str) -> None:
    """Overwrite only the (bucket, batch) partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(path)


def _tasks(rows: DataFrame) -> int:
    """How many tasks share ``rows``. Rows in order are packed so well that parts of the usual size in bytes hold too many."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def _pieces(samples: DataFrame) -> DataFrame:
    """Kept samples as rows of ``points``, named by their last time.

    They are put together in the task that reads them, so far fewer rows move than there are samples. The
    order of arrival decides how many pieces an event comes in, not what they add up to.
    """
    time, value = samples.schema[TIME].dataType, samples.schema[VALUE].dataType
    total = T.DoubleType() if isinstance(value, T.FractionalType) else T.LongType()
    schema = T.StructType([*[samples.schema[c] for c in (*GROUP_KEYS, TIME)], T.StructField("_first", time), T.StructField("_magnitude", total),
                           T.StructField("_copies", T.LongType()), T.StructField("_largest", total)])
    arrow_schema, gap = to_arrow_schema(schema), MAX_GAP_MINUTES * 60_000_000

    def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        codes = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in GROUP_KEYS]
        at = rows[TIME].cast(pa.timestamp("us")).cast(pa.int64()).to_numpy()
        counts = rows[VALUE].cast(arrow_schema.field("_magnitude").type).to_numpy()
        order = np.lexsort((counts, at, *codes))
        at, counts = at[order], counts[order]
        opens = np.append(True, np.diff(at) > gap)
        for code in codes:
            opens[1:] |= np.diff(code[order]) != 0
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(at)) - 1
        if np.abs(np.add.reduceat(counts.astype(float), first)).max() >= 2.0 ** 63 and total == T.LongType():
            raise OverflowError("the total count of an outage does not fit a long")
        ends = rows.select([*GROUP_KEYS, TIME]).take(pa.array(order[last])).combine_chunks()
        starts = rows[TIME].take(pa.array(order[first])).combine_chunks()
        columns = [*[ends[c].combine_chunks() for c in ends.column_names], starts, np.add.reduceat(counts, first), last - first + 1, counts[last]]
        return pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow_schema)],
                                          schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held, size = [*held, batch], size + len(batch)
            if size >= ROWS_READ_TOGETHER:
                yield joined(held)
                held, size = [], 0
        if held:
            yield joined(held)

    return samples.mapInArrow(run, schema)


def _pooled_points(rows: DataFrame, buckets: int) -> DataFrame:
    """Pieces of a group with the same last time belong to one event, so they become one row."""
    return _pooled(rows, buckets, F.min("_first").alias("_first"), F.sum("_magnitude").alias("_magnitude"), F.sum("_copies").alias("_copies"),
                   F.max("_largest").alias("_largest"))


def _pooled(rows: DataFrame, buckets: int, *totals) -> DataFrame:
    """One row per group and time. Rows are dealt out by bucket and stretch of time, as they are then written, so they move once.

    A first load may hold years of samples, so buckets alone would make too few parts. There are a
    few times as many stretches as tasks, however many rows there are, so that no task gets many more than its share.
    """
    count, first, last = rows.agg(F.count(F.lit(1)), F.min(TIME), F.max(TIME)).first()
    tasks = max(1, math.ceil(count / ROWS_PER_TASK))
    seconds = (last - first).total_seconds() if count else 0
    length = max(1, math.ceil((seconds + 1) / math.ceil(STRETCHES_PER_TASK * tasks / buckets)))
    since = F.timestamp_diff("SECOND", _ntz(first), F.col(TIME)) if count else F.lit(0)
    dealt = rows.withColumn("_stretch", F.floor(since / length)).repartition(tasks, "bucket", "_stretch")
    return dealt.groupBy("bucket", "_stretch", *GROUP_KEYS, TIME).agg(*totals).drop("_stretch")


def _dealt(rows: DataFrame) -> DataFrame:
    """Rows of a group in one task, and those of a bucket in few. A step by ``SHARE`` and group, and the write after it, move no row again."""
    tasks = _tasks(rows)
    shares = math.ceil(STRETCHES_PER_TASK * tasks / DEFAULT_BUCKETS)
    return rows.withColumn("_share", F.pmod(F.hash(*GROUP_KEYS), F.lit(shares))).repartition(tasks, *SHARE)


def _with_replaced(events: DataFrame) -> DataFrame:
    """``events`` and, marked as ``_gone``, the names of those that they replace."""
    gone = events.select("bucket", *GROUP_KEYS, F.explode("replaced").alias("_old")).select("bucket", *GROUP_KEYS, "_old.*", F.lit(True).alias("_gone"))
    return events.drop("replaced").withColumn("_gone", F.lit(False)).unionByName(gone, allowMissingColumns=True)


def _current(dealt: DataFrame) -> DataFrame:
    """Dealt events not replaced by a later micro-batch; an event is named by its group, start
    time and the micro-batch that wrote it. Kept samples have no NULL group key."""
    named = Window.partitionBy(*SHARE, *GROUP_KEYS, "start_time", "batch")
    return dealt.withColumn("_gone", F.bool_or("_gone").over(named)).where(~F.col("_gone")).drop("_gone")


def _ntz(value, minutes: int = 0) -> F.Column:
    """A zone-less timestamp literal, shifted by ``minutes``."""
    shifted = value + dt.timedelta(minutes=minutes)
    return F.lit(shifted.isoformat(sep=" ")).cast("timestamp_ntz")


def _newest_folder(spark: SparkSession, output_dir: str) -> tuple[str, int]:
    """The folder that holds all events, and the last micro-batch folded into it (-1: none yet)."""
    folds = read_if_present(spark, os.path.join(output_dir, "folds"))
    if folds is None:
        return output_dir, -1
    newest = folds.orderBy(F.col("through").desc(), "folder").first()
    return os.path.join(output_dir, newest["folder"]), newest["through"]


def _last_finished(spark: SparkSession, folder: str, through: int) -> int:
    finished = read_if_present(spark, os.path.join(folder, "finished"))
    return through if finished is None else finished.agg(F.max("batch")).first()[0]


def fold_batches(spark: SparkSession, output_dir: str) -> None:
    """Fold all finished micro-batches into one snapshot. Call it only while no stream writes to
    ``output_dir``; a running stream folds by itself."""
    folder, through = _newest_folder(spark, output_dir)
    last = _last_finished(spark, folder, through)
    points = read_if_present(spark, os.path.join(folder, "points"))
    if last == through or points is None:
        return
    done = F.col("batch") <= last
    name = f"folded-{uuid.uuid4().hex}"
    target = os.path.join(output_dir, name)
    number = F.lit(last).cast("bigint")
    # Of the samples, only those of outages that may still go on are asked for again.
    points = points.where(done)
    latest = points.where(F.col(TIME) >= _ntz(points.agg(F.max(TIME)).first()[0], -MAX_GAP_MINUTES))
    _write_partitions(_pooled_points(latest, DEFAULT_BUCKETS).withColumn("batch", number), os.path.join(target, "points"))
    events = read_if_present(spark, os.path.join(folder, "events")).where(done)
    current = _current(_dealt(_with_replaced(events))).drop("_share")
    _write_partitions(current.withColumn("batch", number).withColumn("replaced", F.lit(None).cast(REPLACED)), os.path.join(target, "events"))
    append_rows(spark.createDataFrame([(last, name)], "through long, folder string").coalesce(1), os.path.join(output_dir, "folds"))


class _BatchWriter:
    """The foreachBatch function: works one micro-batch of samples into the event tables."""

    def __init__(self, output_dir: str, buckets: int, fold_every: int, report_ongoing: bool = False):
        self.output_dir = output_dir
        self.report_ongoing = report_ongoing
        self.folder = output_dir
        self.buckets = buckets
        self.fold_every = fold_every

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.folder, through = _newest_folder(spark, self.output_dir)
        if batch_id <= through:
            return  # finished and folded before a stop, and now delivered again
        if batch_id - through > self.fold_every:
            fold_batches(spark, self.output_dir)
            self.folder, _ = _newest_folder(spark, self.output_dir)
        self._add(spark, batch, batch_id)
        append_rows(spark.createDataFrame([(batch_id,)], "batch long").coalesce(1), self._path("finished"))
        if self.report_ongoing:
            write_table(ongoing_events(spark, self.output_dir), os.path.join(self.output_dir, "ongoing"))

    def _add(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        pieces = _pieces(kept_samples(batch)).withColumn("bucket", _bucket(self.buckets))
        number = F.lit(batch_id).cast("bigint")
        _write_partitions(_pooled_points(pieces, self.buckets).withColumn("batch", number), self._path("points"))

        points = read_if_present(spark, self._path("points"))
        if points is None:
            return
        points = points.where(F.col("batch") == batch_id)
        # Touched buckets: at most ``buckets`` small integers, used for partition pruning.
        lo, hi, touched = points.agg(F.min("_first"), F.max(TIME), F.collect_set("bucket")).first()
        if not touched:
            return
        rows = points.select("bucket", *GROUP_KEYS, F.col("_first").alias("start_time"), F.col(TIME).alias("last_time"),
                             F.col("_magnitude").alias("magnitude"), F.col("_copies").alias("sample_count"), "batch", F.lit(False).alias("_gone"))
        events = read_if_present(spark, self._path("events"))
        if events is not None:
            # Only events ending within the gap limit of the batch's times can be reached.
            # The bounds are literals, so they reach the Parquet scans and row-group
            # statistics skip older history instead of reading it every micro-batch.
            near = (F.col("start_time") <= _ntz(hi, MAX_GAP_MINUTES)) & (F.col("last_time") >= _ntz(lo, -MAX_GAP_MINUTES))
            earlier = events.where(F.col("bucket").isin(touched) & (F.col("batch") < batch_id) & near)
            # Of those, the ones within the gap limit of their own group's times. Ranges, one row per county, are broadcast.
            ranges = points.groupBy("bucket", *GROUP_KEYS).agg(F.min("_first").alias("_lo"), F.max(TIME).alias("_hi"))
            reached = (F.col("start_time") <= add_minutes("_hi", MAX_GAP_MINUTES)) & (F.col("last_time") >= add_minutes("_lo", -MAX_GAP_MINUTES))
            earlier = _with_replaced(earlier).join(F.broadcast(ranges), ["bucket", *GROUP_KEYS]).where(reached)
            rows = rows.unionByName(earlier.select(rows.columns))
            rows = _current(_dealt(rows))
        else:
            rows = _dealt(rows)

        # Pieces may overlap, so a new event begins after the latest time of all rows before.
        group = [*SHARE, *GROUP_KEYS]
        in_order = Window.partitionBy(*group).orderBy("start_time", "last_time", "batch").rowsBetween(Window.unboundedPreceding, -1)
        joins = F.col("start_time") <= add_minutes(F.max("last_time").over(in_order), MAX_GAP_MINUTES)
        opens = rows.withColumn("_opens", F.when(joins, 0).otherwise(1))
        numbered = opens.withColumn("_event", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        old = F.when(F.col("batch") < batch_id, F.struct("start_time", "last_time", "batch"))
        rebuilt = numbered.groupBy(*group, "_event").agg(
            F.min("start_time").alias("start_time"), F.max("last_time").alias("last_time"), F.sum("magnitude").alias("magnitude"),
            F.sum("sample_count").alias("sample_count"), F.max("batch").alias("batch"), F.collect_list(old).alias("replaced"))
        end = add_minutes("last_time", STEP_MINUTES)
        changed = rebuilt.where(F.col("batch") == batch_id).select(
            "bucket", *GROUP_KEYS, "start_time", end.alias("end_time"), hours_between("start_time", end).alias("duration_hrs"),
            "magnitude", "sample_count", "last_time", "batch", F.col("replaced").cast(REPLACED).alias("replaced"))
        _write_partitions(changed, self._path("events"))


def start_event_stream(spark: SparkSession, source_path: str, output_dir: str, checkpoint_dir: str,
                       buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None,
                       available_now: bool = True, fold_every: int = FOLD_EVERY, report_ongoing: bool = False) -> StreamingQuery:
    """Start building events from the Parquet sample files arriving under ``source_path``.

    ``checkpoint_dir`` and ``output_dir`` must be on storage every executor reaches; a
    query restarted with the same two folders resumes where it stopped. With
    ``available_now`` the query processes what has arrived and stops; otherwise it
    keeps running. After every ``fold_every`` micro-batches the stored ones are folded. With
    ``report_ongoing`` each micro-batch ends by storing the outages that are going on.
    """
    samples = stream_table(spark, source_path, (lambda files: max_files_per_trigger) if max_files_per_trigger else None)
    writer = samples.writeStream.foreachBatch(_BatchWriter(output_dir, buckets, fold_every, report_ongoing)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _events_so_far(spark: SparkSession, output_dir: str, since: F.Column | None = None) -> DataFrame:
    """The events of all finished micro-batches, or those with a sample at ``since`` or later."""
    folder, through = _newest_folder(spark, output_dir)
    events = read_if_present(spark, os.path.join(folder, "events"))
    if events is None:
        return spark.createDataFrame([], EVENT_SCHEMA)
    last = _last_finished(spark, folder, through)
    events = events.where(F.col("batch") <= last)
    if since is not None:
        events = events.where(F.col("last_time") >= since)
    if last == through:
        return events  # a snapshot holds no event that was replaced
    return _current(_dealt(_with_replaced(events)))


def current_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The events built so far: one row per event, as the batch definition gives them."""
    return _events_so_far(spark, output_dir).select(*EVENT_COLUMNS)


def ongoing_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """The outages still going on: those whose last sample lies within the gap limit of the feed's
    latest one. Only events and samples from that last stretch of time are read."""
    folder, through = _newest_folder(spark, output_dir)
    points = read_if_present(spark, os.path.join(folder, "points"))
    latest = None
    if points is not None:
        points = points.where(F.col("batch") <= _last_finished(spark, folder, through))
        latest = points.agg(F.max(TIME)).first()[0]
    if latest is None:
        return spark.createDataFrame([], ONGOING_SCHEMA)
    since = _ntz(latest, -MAX_GAP_MINUTES)
    largest = points.where(F.col(TIME) >= since).groupBy(*GROUP_KEYS, F.col(TIME).alias("last_time")).agg(
        F.max("_largest").cast("bigint").alias("customers_out"))
    return _events_so_far(spark, output_dir, since).join(largest, [*GROUP_KEYS, "last_time"]).select(
        *GROUP_KEYS, "start_time", F.col("last_time").alias("last_sample_time"), F.col("duration_hrs").alias("hours_so_far"),
        "customers_out", "magnitude")
