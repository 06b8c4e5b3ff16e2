"""Spread and reach of outages, ordered samples and level changes against plain searches."""

import math
from itertools import combinations

import numpy as np
import pytest

from countyscope import jobs
from countyscope.operators import components
from countyscope.operators.components import connected_components
from countyscope.operators.segments import best_cuts
from countyscope.plans import outage_links, outage_series, outage_sql, outages
from support import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spread_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.outage_spread(spark, data_dir), duckdb_result(data_dir, outage_sql.OUTAGE_SPREAD_SQL))


def test_samples_move_once(spark, small_tables):
    # A second shuffle of all samples would show as an exchange by county and time besides the one by county and day.
    plan = jobs.outage_event_list(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert sum("_day" in line or "run_start_time" in line for line in moves) == 1


def test_links_of_one_partition_are_joined_at_once(spark):
    links = spark.range(1, 5000).selectExpr("id as u", "id - 1 as v").coalesce(1)
    batches = links.mapInArrow(components._joined_here, "u long, v long").collect()
    assert len(batches) == 4999 and {r.v for r in batches} == {0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regions_match_a_plain_search(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    adjacency = spark.read.parquet(f"{data_dir}/county_adjacency.parquet")
    near = {tuple(r) for r in outages.neighbor_pairs(adjacency).collect()}
    events = sorted(jobs.outage_event_list(spark, data_dir).collect(), key=lambda e: e.start_time)
    parent = list(range(len(events)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, a in enumerate(events):
        for j in range(i + 1, len(events)):
            b = events[j]
            if b.start_time >= a.end_time:
                break
            if a.fips_code == b.fips_code or tuple(sorted((a.fips_code, b.fips_code))) in near:
                parent[root(j)] = root(i)
    regions = {}
    for i, e in enumerate(events):
        regions.setdefault(root(i), []).append(e)
    expected = []
    for own in regions.values():
        start, fips = min((e.start_time, e.fips_code) for e in own)
        end = max(e.end_time for e in own)
        expected.append((fips, start, end, (end - start).total_seconds() / 3600, len({e.fips_code for e in own}), len(own), sum(e.magnitude for e in own)))
    found = jobs.regional_outages(spark, data_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_chained_links_form_one_group(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_in_order(spark, data_root, folder, tmp_path):
    data_dir, path = f"{data_root}/{folder}", str(tmp_path / "ordered")
    jobs.store_sorted_samples(spark, data_dir, path)
    rows = jobs.read_stored_table(spark, path).orderBy("row_no").collect()
    kept = outages.kept_samples(spark.read.parquet(f"{data_dir}/outage_samples.parquet")).collect()
    assert [r.row_no for r in rows] == list(range(len(kept)))
    places = [(r.fips_code, r.run_start_time) for r in rows]
    assert places == sorted(places)
    assert sorted(r[1:] for r in rows) == sorted(map(tuple, kept))

    events = jobs.stored_outage_events(spark, path)
    assert_same_rows(events, duckdb_result(data_dir, outage_sql.OUTAGE_EVENT_LIST_SQL))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") and "MapInPandas" in plan


def test_events_need_no_order(spark, odd):
    kept = outages.kept_samples(spark.read.parquet(f"{odd}/outage_samples.parquet")).repartition(7)
    assert_same_rows(outage_series.events_of_ordered(kept), duckdb_result(odd, outage_sql.OUTAGE_EVENT_LIST_SQL))


def _exhaustive(levels, shortest, penalty):
    n, found = len(levels), []
    for k in range(n // shortest or 1):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if not k or min(np.diff(edges)) >= shortest:
                cost = sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * (k + 1)
                found.append((round(cost, 9), k, edges[:-1]))
    return min(found)[2]


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(6)
    for n in (1, 2, 5, 6, 9, 13):
        for _ in range(15):
            levels = rng.integers(0, 4, n) + (rng.random(n) if rng.random() < 0.5 else 0.0)
            penalty = rng.choice([0.0, 0.5, 3 * math.log(n) * levels.var()])
            assert best_cuts(levels, 3, penalty) == _exhaustive(levels, 3, penalty)
    assert best_cuts(np.full(60, math.log(7.3)), 7, 0.0) == [0]


def test_planted_level_changes(spark):
    """Made-up samples of one county: 40 quiet days, 30 with a hundred times the customers, then 20 quiet ones with gaps."""
    samples = spark.range(90).where("id < 70 OR id % 4 = 1").selectExpr(
        "7L AS fips_code", "if(id % 2 = 0, 'Alder', 'ALDER') AS county", "'Ohio' AS state",
        "if(id BETWEEN 40 AND 69, 4000L, 40L) + id % 3 AS sum", "timestamp_ntz'2023-01-01 10:00:00' + make_interval(0, 0, 0, int(id)) AS run_start_time")
    found = outage_series.level_changes(samples).orderBy("segment_no").collect()
    assert [(r.segment_no, str(r.first_day), str(r.last_day)) for r in found] == [
        (1, "2023-01-01", "2023-02-09"), (2, "2023-02-10", "2023-03-11"), (3, "2023-03-12", "2023-03-31")]
    assert found[0].mean_customer_hours == pytest.approx(0.25 * np.mean([40 + i % 3 for i in range(40)]))


def test_level_changes_cover_each_series(spark, odd):
    daily = {}
    for r in outages.kept_samples(spark.read.parquet(f"{odd}/outage_samples.parquet")).collect():
        days = daily.setdefault(r.fips_code, {})
        days[r.run_start_time.date()] = days.get(r.run_start_time.date(), 0) + r.sum / 4
    rows = jobs.county_outage_level_changes(spark, odd).collect()
    assert {r.fips_code for r in rows} == set(daily)
    for fips, days in daily.items():
        own = sorted((r for r in rows if r.fips_code == fips), key=lambda r: r.segment_no)
        assert own[0].first_day == min(days) and own[-1].last_day == max(days)
        assert all((b.first_day - a.last_day).days == 1 for a, b in zip(own, own[1:]))
        total = sum(r.mean_customer_hours * ((r.last_day - r.first_day).days + 1) for r in own)
        assert total == pytest.approx(sum(days.values()))
