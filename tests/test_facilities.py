"""Facility location and per-county facility tables against brute-force reference SQL,
plus hand-made polygons for edges, vertices, holes and overlaps."""

import pytest
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.operators.spatial import locate_points
from countyscope.plans import facilities, facility_sql
from support import assert_same_rows, duckdb_result

CASES = [
    ("facility_county_assignment", facility_sql.FACILITY_COUNTY_ASSIGNMENT_SQL),
    ("county_facility_lists", facility_sql.COUNTY_FACILITY_LISTS_SQL),
    ("county_facility_energy", facility_sql.COUNTY_FACILITY_ENERGY_SQL),
    ("unlocated_facilities", facility_sql.UNLOCATED_FACILITIES_SQL),
    ("county_boundary_index", facility_sql.COUNTY_BOUNDARY_INDEX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, sql))


def _square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]


RING = "array<array<struct<x:double,y:double>>>"


def test_edges_vertices_holes_and_overlaps(spark):
    polygons = spark.createDataFrame([
        ("B", [_square(0.0, 0.0, 4.0, 4.0), _square(1.0, 1.0, 2.0, 2.0)]),  # square with a hole
        ("A", [_square(3.0, 3.0, 6.0, 6.0)]),                                 # overlaps B's corner
    ], f"id string, rings {RING}")
    points = spark.createDataFrame([
        (1, 0.5, 0.5),   # inside B
        (2, 1.5, 1.5),   # in the hole
        (3, 4.0, 2.0),   # on B's edge
        (4, 0.0, 0.0),   # on a vertex
        (5, 3.5, 3.5),   # in both: smallest id wins
        (6, 5.0, 5.0),   # inside A only
        (7, 9.0, 9.0),   # outside
        (8, 1.0, 1.5),   # on the hole's edge
    ], "pid long, x double, y double")
    got = {r["pid"]: r["id"] for r in locate_points(points, "pid", polygons, "id", cell=1.0, band=0.5).collect()}
    assert got == {1: "B", 5: "A", 6: "A"}


def test_unsupported_crs_fails(spark, data_root):
    shapes = spark.read.parquet(f"{data_root}/sf0.001/county_shapes.parquet").withColumn("crs", F.lit("EPSG:3857"))
    with pytest.raises(Exception):
        facilities.boundary_index(shapes).collect()
    sites = spark.read.parquet(f"{data_root}/sf0.001/facility_sites.parquet")
    with pytest.raises(Exception):
        facilities.located_facilities(sites, shapes).collect()
