"""The streaming event builder equals the batch definition, whatever the arrival order,
and a stop and restart neither loses nor repeats events."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.plans import outage_sql, outages
from countyscope.sources.sinks import read_stored_table
from countyscope.streaming import events
from countyscope.streaming.events import (EVENT_COLUMNS, _BatchWriter, current_events, fold_batches, ongoing_events,
                                          start_event_stream)
from support import assert_same_rows, duckdb_result


def _write_parts(folder, table, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in parts:
        pq.write_table(table.take(pa.array(part)), os.path.join(folder, f"part-{i:03d}.parquet"))


def _drain(spark, source, out, checkpoint, **options):
    query = start_event_stream(spark, source, out, checkpoint, buckets=8, max_files_per_trigger=1, **options)
    query.awaitTermination()
    assert query.exception() is None


def _batch_events(spark, path):
    return outages.outage_events(spark.read.parquet(path)).select(*EVENT_COLUMNS)


def test_shuffled_batches_with_restart_match_batch_events(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "outage_samples.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    parts = list(enumerate(np.array_split(order, 6)))
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))

    _write_parts(source, table, parts[:3])
    _drain(spark, source, out, checkpoint)
    _write_parts(source, table, parts[3:])
    _drain(spark, source, out, checkpoint)

    expected = _batch_events(spark, os.path.join(odd, "outage_samples.parquet")).toPandas()
    assert_same_rows(current_events(spark, out), expected)


def test_late_sample_bridges_two_events(spark, tmp_path):
    # Made-up samples: one county, 10:00 and 14:00 are two events until 12:00 arrives
    # last and joins them; the repeated 12:00 row counts twice.
    def t(h):
        return dt.datetime(2023, 3, 1, h, 0)

    rows = {
        "fips_code": [1001, 1001, 1001, 1001, 1001],
        "county": ["A", "A", "A", "A", "A"],
        "state": ["S", "S", "S", "S", "S"],
        "sum": [10.0, 20.0, 30.0, 30.0, 5.0],
        "run_start_time": [t(10), t(14), t(12), t(12), t(13)],
    }
    schema = pa.schema([("fips_code", pa.int64()), ("county", pa.string()), ("state", pa.string()),
                        ("sum", pa.float64()), ("run_start_time", pa.timestamp("us"))])
    table = pa.Table.from_pydict(rows, schema=schema)
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    _write_parts(source, table, [(0, [0]), (1, [1])])
    _drain(spark, source, out, checkpoint)
    assert current_events(spark, out).count() == 2
    _write_parts(source, table, [(2, [2, 3, 4])])
    _drain(spark, source, out, checkpoint)

    got = current_events(spark, out).collect()
    assert len(got) == 1
    assert got[0]["start_time"] == t(10)
    assert got[0]["end_time"] == dt.datetime(2023, 3, 1, 14, 15)
    assert got[0]["duration_hrs"] == 4.25
    assert got[0]["magnitude"] == 90


def test_folds_restarts_and_repeated_batches_change_no_event(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "outage_samples.parquet"))
    order = np.random.default_rng(3).permutation(table.num_rows)
    parts = list(enumerate(np.array_split(order, 5)))
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    expected = _batch_events(spark, os.path.join(odd, "outage_samples.parquet")).toPandas()

    _write_parts(source, table, parts[:3])
    _drain(spark, source, out, checkpoint, fold_every=2)
    assert spark.read.parquet(f"{out}/folds").count() == 1
    # A fold that stopped halfway leaves tables that no entry names.
    spark.read.parquet(f"{out}/points").limit(5).write.parquet(f"{out}/folded-halfway/points")
    _write_parts(source, table, parts[3:])
    _drain(spark, source, out, checkpoint, fold_every=2)
    assert_same_rows(current_events(spark, out), expected)

    fold_batches(spark, out)
    fold_batches(spark, out)
    newest = spark.read.parquet(f"{out}/folds").orderBy("through").tail(1)[0]
    assert newest["through"] == 4
    assert_same_rows(spark.read.parquet(f"{out}/{newest['folder']}/events").select(*EVENT_COLUMNS), expected)
    # A stop between a batch's end and its entry in the checkpoint delivers the batch again.
    _BatchWriter(out, 8, 2)(spark.read.parquet(f"{source}/part-004.parquet"), 4)
    assert_same_rows(current_events(spark, out), expected)


def test_outages_still_going_on(spark, small_tables, odd, tmp_path):
    for data_dir in (small_tables, odd):
        assert_same_rows(jobs.ongoing_outages(spark, data_dir), duckdb_result(data_dir, outage_sql.ONGOING_OUTAGES_SQL))
    # Shuffled files and a restart give the same list.
    table = pq.read_table(os.path.join(odd, "outage_samples.parquet"))
    parts = list(enumerate(np.array_split(np.random.default_rng(1).permutation(table.num_rows), 4)))
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    for some in (parts[:2], parts[2:]):
        _write_parts(source, table, some)
        _drain(spark, source, out, checkpoint, report_ongoing=True)
    assert_same_rows(read_stored_table(spark, f"{out}/ongoing"), duckdb_result(odd, outage_sql.ONGOING_OUTAGES_SQL))


def test_an_outage_is_reported_at_once_and_closed_later(spark, tmp_path):
    """Made-up samples: one county's outage is overtaken by another's more than 135 minutes later."""
    at = [dt.datetime(2023, 5, 1, 8, 0), dt.datetime(2023, 5, 1, 10, 15), dt.datetime(2023, 5, 1, 10, 30)]
    table = pa.table({"fips_code": [1, 2, 2], "county": ["A", "B", "B"], "state": ["S"] * 3, "sum": [20, 30, 40],
                      "run_start_time": pa.array(at, pa.timestamp("us"))})
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    going_on = []
    for i in range(3):
        _write_parts(source, table, [(i, [i])])
        _drain(spark, source, out, checkpoint)
        going_on.append({(r.fips_code, r.customers_out, r.hours_so_far) for r in ongoing_events(spark, out).collect()})
    assert going_on == [{(1, 20, 0.25)}, {(1, 20, 0.25), (2, 30, 0.25)}, {(2, 40, 0.5)}]


def test_stream_without_kept_samples_is_empty(spark, odd, tmp_path):
    table = pq.read_table(os.path.join(odd, "outage_samples.parquet"))
    low = table.filter(pa.compute.less(table["sum"], 10))
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    _write_parts(source, low, [(0, range(low.num_rows))])
    _drain(spark, source, out, checkpoint, report_ongoing=True)
    fold_batches(spark, out)
    assert current_events(spark, out).collect() == ongoing_events(spark, out).collect() == []


def test_tasks_grow_with_the_rows(spark):
    assert [events._tasks(spark.range(n)) for n in (0, 5, 3 * events.ROWS_PER_TASK)] == [1, 1, 3]


def test_samples_of_few_days_are_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_TASK", 100)
    samples = spark.range(4000).selectExpr("int(id % 2) AS bucket", "id % 2 AS fips_code", "string(id % 2) AS county", "string(id % 2) AS state",
                                           f"TIMESTAMP_NTZ'2023-01-01' + make_dt_interval(0, 0, id) AS {events.TIME}")
    pooled = events._pooled(samples, 2, F.count(F.lit(1)).alias("n"))
    sizes = [r["count"] for r in pooled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 600


def test_stored_rows_grow_with_the_outages_not_with_their_samples(spark, tmp_path):
    """Made-up samples: one outage of 400 samples, which arrive in three files, the middle of it last."""
    start = dt.datetime(2023, 6, 1)
    table = pa.table({"fips_code": [1] * 400, "county": ["A"] * 400, "state": ["S"] * 400, "sum": [10 + i % 7 for i in range(400)],
                      "run_start_time": pa.array([start + dt.timedelta(minutes=15 * i) for i in range(400)], pa.timestamp("us"))})
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    for i, part in enumerate((range(100), range(300, 400), range(100, 300))):
        _write_parts(source, table, [(i, part)])
        _drain(spark, source, out, checkpoint)
    assert spark.read.parquet(f"{out}/points").count() == 3
    event, = current_events(spark, out).collect()
    assert (event.start_time, event.duration_hrs, event.magnitude, event.sample_count) == (start, 100.0, sum(10 + i % 7 for i in range(400)), 400)
