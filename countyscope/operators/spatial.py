"""Point-in-polygon join as equi-joins on grid cells and latitude bands.

Polygons are ``array<array<struct<x, y>>>`` rings (closed or not). A point is
strictly inside a polygon when a ray from it towards +x crosses an odd number of
edges over all rings, and it lies on no edge. Holes and islands follow from the
odd-crossing rule. The crossing test uses the sign of a cross product, so it needs
no division and is exact for exactly representable coordinates.

Plan, with no Cartesian product anywhere:

1. Each polygon lists every grid cell its bounding box touches; each point has one
   cell. An equi-join on the cell gives candidate (point, polygon) pairs, each once.
2. Each polygon edge is listed under every latitude band its y-range touches. A
   candidate pair meets only the edges of its polygon in the point's band: those
   are the only edges a horizontal ray through the point can cross or touch.
3. Crossings and on-edge flags are aggregated per pair; the smallest containing
   polygon id wins per point.

A hot cell (many points in one place) only repeats a bounded number of edges per
point; adaptive execution splits the skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_CRS = ("EPSG:4269", "EPSG:4326")


def checked_crs(crs: Column, supported=SUPPORTED_CRS) -> Column:
    """The coordinate system if supported, else a job failure. NAD83 (EPSG:4269) degrees
    are used as WGS84 (EPSG:4326) degrees: the two differ by about a metre."""
    return F.when(crs.isin(*supported), crs).otherwise(
        F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(crs, F.lit("NULL")))))


def polygon_bbox(rings: Column) -> dict:
    pts = F.flatten(rings)
    return {
        "min_x": F.array_min(F.transform(pts, lambda p: p["x"])),
        "min_y": F.array_min(F.transform(pts, lambda p: p["y"])),
        "max_x": F.array_max(F.transform(pts, lambda p: p["x"])),
        "max_y": F.array_max(F.transform(pts, lambda p: p["y"])),
    }


def _closed(ring: Column) -> Column:
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    return F.when((first["x"] == last["x"]) & (first["y"] == last["y"]), ring).otherwise(
        F.concat(ring, F.array(first)))


def ring_edges(polygons: DataFrame, id_col: str) -> DataFrame:
    """(id, x1, y1, x2, y2): every edge of every ring."""
    rings = polygons.select(id_col, F.explode("rings").alias("ring")).filter(F.size("ring") >= 2)
    rings = rings.withColumn("ring", _closed(F.col("ring")))
    return rings.select(
        id_col,
        F.explode(F.transform(F.sequence(F.lit(1), F.size("ring") - 1),
                              lambda i: F.struct(F.element_at("ring", i).alias("a"),
                                                 F.element_at("ring", i + 1).alias("b")))).alias("e"),
    ).select(id_col, F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
             F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def undirected_edges(polygons: DataFrame, id_col: str) -> DataFrame:
    """``ring_edges`` between different points, each with its smaller end point first."""
    a, b = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    return ring_edges(polygons, id_col).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2"))) \
        .select(id_col, F.least(a, b).alias("a"), F.greatest(a, b).alias("b")) \
        .select(id_col, F.col("a.x").alias("x1"), F.col("a.y").alias("y1"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2"))


def polygon_edges(polygons: DataFrame, id_col: str, band: float) -> DataFrame:
    """(id, band, x1, y1, x2, y2): every edge of every ring under each latitude band it touches."""
    lo = F.floor(F.least("y1", "y2") / band)
    hi = F.floor(F.greatest("y1", "y2") / band)
    return ring_edges(polygons, id_col).withColumn("band", F.explode(F.sequence(lo, hi)))


def polygon_cells(polygons: DataFrame, id_col: str, cell: float) -> DataFrame:
    """(id, cx, cy, bbox): every grid cell touched by each polygon's bounding box."""
    box = polygon_bbox(F.col("rings"))
    boxed = polygons.select(id_col, *[v.alias(k) for k, v in box.items()])
    return (
        boxed.withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))))
        .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell))))
    )


def locate_points(points: DataFrame, point_id: str, polygons: DataFrame, polygon_id: str,
                  cell: float = 0.5, band: float = 0.05) -> DataFrame:
    """(point_id, polygon_id) for every point strictly inside at least one polygon,
    taking the smallest polygon id when several contain it.

    ``points`` has ``point_id``, ``x`` and ``y`` (non-NULL); ``polygons`` has
    ``polygon_id`` and ``rings``.
    """
    pts = points.select(point_id, "x", "y",
                        F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"),
                        F.floor(F.col("y") / band).alias("band"))
    cells = polygon_cells(polygons, polygon_id, cell)
    candidates = (
        pts.join(cells, on=["cx", "cy"], how="inner")
        .filter((F.col("x") >= F.col("min_x")) & (F.col("x") <= F.col("max_x"))
                & (F.col("y") >= F.col("min_y")) & (F.col("y") <= F.col("max_y")))
        .select(point_id, polygon_id, "x", "y", "band")
    )
    edges = polygon_edges(polygons, polygon_id, band)
    pairs = candidates.join(edges, on=[polygon_id, "band"], how="inner")
    # d > 0 when the point lies left of the directed edge a->b.
    d = (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) - (F.col("x") - F.col("x1")) * (F.col("y2") - F.col("y1"))
    straddles = (F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))
    crosses = straddles & F.when(F.col("y2") > F.col("y1"), d > 0).otherwise(d < 0)
    on_edge = ((d == 0)
               & (F.col("x") >= F.least("x1", "x2")) & (F.col("x") <= F.greatest("x1", "x2"))
               & (F.col("y") >= F.least("y1", "y2")) & (F.col("y") <= F.greatest("y1", "y2")))
    tests = pairs.groupBy(point_id, polygon_id).agg(
        F.count_if(crosses).alias("_crossings"), F.bool_or(on_edge).alias("_on_edge"))
    inside = tests.filter((F.col("_crossings") % 2 == 1) & ~F.col("_on_edge"))
    return inside.groupBy(point_id).agg(F.min(polygon_id).alias(polygon_id))
