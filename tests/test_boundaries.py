"""Delivered boundaries, common borders and nearest counties on files and shapes made up for the tests."""

import math
import struct

import pytest

from countyscope import jobs
from countyscope.operators.nearest import nearest_polygons
from countyscope.plans import facility_sql
from countyscope.sources.sinks import read_stored_table
from countyscope.sources.tables import read_table
from support import assert_same_rows, duckdb_result

NAD83 = b'GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137,298.257222101]]]'
WGS84 = NAD83.replace(b"North_American_1983", b"WGS_1984")
RINGS = "array<array<struct<x:double,y:double>>>"


def _set(set_id, records, prj=NAD83, cpg=b"UTF-8", fields=(("GEOID", "C", 5), ("NAME", "C", 12), ("ALAND", "N", 14))):
    """A shapefile set laid out byte by byte after the public format description. A record is
    (deleted, attribute values, rings or None)."""
    shp, shx = bytearray(100), bytearray(100)
    encoding = cpg.decode().lower()
    for number, (_, _, rings) in enumerate(records, 1):
        content = struct.pack("<i", 0)
        if rings is not None:
            points = [p for ring in rings for p in ring]
            xs, ys = zip(*points)
            starts = [sum(map(len, rings[:i])) for i in range(len(rings))]
            content = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(points))
            content += struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in points)
        shx += struct.pack(">2i", len(shp) // 2, len(content) // 2)
        shp += struct.pack(">2i", number, len(content) // 2) + content
    for data in (shp, shx):
        data[:32] = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, len(data) // 2) + struct.pack("<i", 1000)
        data[32:36] = struct.pack("<i", 5)
    width = 1 + sum(f[2] for f in fields)
    dbf = struct.pack("<4BIHH20x", 3, 124, 1, 1, len(records), 33 + 32 * len(fields), width)
    for name, kind, size in fields:
        dbf += name.encode().ljust(11, b"\0") + kind.encode() + bytes(4) + bytes([size, 0]) + bytes(14)
    dbf += b"\r"
    for deleted, values, _ in records:
        dbf += b"*" if deleted else b" "
        for (name, kind, size) in fields:
            text = str(values.get(name, "")).encode(encoding)
            dbf += text.rjust(size) if kind == "N" else text.ljust(size)
    return set_id, bytes(shp), bytes(shx), dbf + b"\x1a", prj, cpg


def _sets(spark, *sets):
    return spark.createDataFrame([tuple(bytearray(v) if isinstance(v, bytes) else v for v in s) for s in sets],
                                 "set_id long, shp binary, shx binary, dbf binary, prj binary, cpg binary")


def _square(x, y, size=1.0, reverse=False):
    ring = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return ring[::-1] if reverse else ring


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_counties_match_all_distances(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.facility_nearest_counties(spark, data_dir), duckdb_result(data_dir, facility_sql.FACILITY_NEAREST_COUNTIES_SQL), abs_=1e-6)


def test_nearest_polygons_far_and_near(spark):
    shapes = [(3, [_square(10, 10)]), (2, [_square(10, 10)]), (1, [_square(-100, 40, 5), _square(-98, 42, 0.1)]), (4, [[(0, 0)]]), (5, None)]
    polygons = spark.createDataFrame([(i, rings and [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]) for i, rings in shapes], f"id long, rings {RINGS}")
    points = spark.createDataFrame([(10.0, 10.5), (12.0, 10.5), (-180.0, -90.0), (180.0, 89.0), (-97.95, 42.3), (0.0, 0.0), (0.0, 0.0)], "x double, y double")
    found = {(r.x, r.y): (r.id, r.distance_km) for r in nearest_polygons(points, polygons, "id").collect()}
    assert found[10, 10.5] == (2, 0) and found[12, 10.5] == (2, pytest.approx(111.195 * math.cos(math.radians(10.5))))
    assert found[-97.95, 42.3] == (1, pytest.approx(111.195 * 0.2)) and len(found) == 6
    assert found[180, 89] == (1, pytest.approx(111.195 * math.hypot(275 * math.cos(math.radians(89)), 44)))
    assert nearest_polygons(points, polygons.where("id > 3"), "id").count() == 0


def test_refreshed_modelling_table(spark, small_tables, tmp_path):
    plain, fresh = jobs.county_modelling_table(spark, small_tables), jobs.modelling_table_refresh(spark, small_tables)
    assert fresh.dtypes == plain.dtypes
    before, after = ({r.fips_code: r for r in t.collect()} for t in (plain, fresh))
    assert before.keys() <= after.keys() and any(before[k] != after[k] for k in before)
    outage_columns = ["counts_of_outage", "sum_duration_hrs", "sums_sum"]
    assert all(before[k][c] == after[k][c] for k in before for c in outage_columns)
    cells = {(r.fips_code, r.attribute): r.value for r in jobs.indicator_delivery_merge(spark, small_tables).where("attribute = 'POP_ESTIMATE_2023'").collect()}
    plain_number = lambda v: None if v is None or "," in v or not v.strip() else float(v)
    assert all(r.POP_ESTIMATE_2023 == plain_number(cells.get((k, "POP_ESTIMATE_2023"))) for k, r in after.items())


def test_nothing_delivered_changes_nothing(spark, small_tables, tmp_path):
    for name in ("outage_samples", "facility_sites", "county_shapes", "county_temperature", "county_adjacency", *(f"{s}_long" for s in ("education", "poverty", "unemployment", "population"))):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_tables}/{name}.parquet")
    for name in ("source_files", "boundary_files"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(jobs.modelling_table_refresh(spark, str(tmp_path)), jobs.county_modelling_table(spark, small_tables).toPandas())
    jobs.store_refreshed_modelling_table(spark, str(tmp_path), str(tmp_path / "out"))
    assert read_stored_table(spark, str(tmp_path / "out/modelling_table")).count() > 0
    assert read_stored_table(spark, str(tmp_path / "out/set_aside/boundaries")).count() == 0
