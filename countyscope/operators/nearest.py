"""The nearest polygon of points that lie in none, by narrowing down grid cells.

Every edge is listed under the small grid cells it may touch. Those cells lie in larger ones, and
these in larger ones still. A search starts with the largest cells and keeps, step by step, those
that may hold the nearest edge: a cell that holds a corner proves that something lies no farther
than the cell's far side, and cells beyond that distance drop out. Only the edges in the few
small cells that remain are measured. Every step is an equi-join on cells, so no point meets all
edges, however far away it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.operators.spatial import undirected_edges
from countyscope.session import materialize

KM_PER_DEGREE = 111.195
SMALLEST_CELL = 0.25
CELLS_ACROSS = 8   # a cell holds this many smaller ones in each direction
STEPS = 4          # the largest cells are 1,024 degrees wide, so four of them around zero hold everything


def _km(dx: Column, dy: Column) -> Column:
    """Plane distance at the latitude of the point."""
    return F.lit(KM_PER_DEGREE) * F.hypot(dx * F.col("_cos"), dy)


def _edge_distance() -> Column:
    """From the point (x, y) to the nearest point of its edge; exactly 0 on the edge."""
    x1, y1, x2, y2 = ((F.col(a) - F.col(p)) * f for a, p, f in (
        ("x1", "x", F.col("_cos")), ("y1", "y", F.lit(1.0)), ("x2", "x", F.col("_cos")), ("y2", "y", F.lit(1.0))))
    dx, dy = x2 - x1, y2 - y1
    along = F.try_divide(-(x1 * dx + y1 * dy), dx * dx + dy * dy)
    nearest = F.when(F.coalesce(along, F.lit(0.0)) <= 0, F.hypot(x1, y1)).when(along >= 1, F.hypot(x2, y2)) \
        .otherwise(F.hypot(x1 + along * dx, y1 + along * dy))
    turn = (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) - (F.col("x") - F.col("x1")) * (F.col("y2") - F.col("y1"))
    on_edge = (turn == 0) & F.col("x").between(F.col("x1"), F.col("x2")) & F.col("y").between(F.least("y1", "y2"), F.greatest("y1", "y2"))
    return F.lit(KM_PER_DEGREE) * F.when(on_edge, 0.0).otherwise(nearest)


def nearest_polygons(points: DataFrame, polygons: DataFrame, polygon_id: str) -> DataFrame:
    """``x, y, polygon_id, distance_km`` for each distinct point; ties go to the smallest polygon id.

    ``points`` has ``x`` and ``y`` in degrees, ``polygons`` has ``polygon_id`` and ``rings``. A degree
    of longitude is as long as at the point's latitude. Without any edge there are no rows.
    """
    size = SMALLEST_CELL
    cell = lambda c: F.floor(c / F.lit(size))
    edges = undirected_edges(polygons, polygon_id).withColumn("cx", F.explode(F.sequence(cell(F.least("x1", "x2")), cell(F.greatest("x1", "x2"))))) \
        .withColumn("cy", F.explode(F.sequence(cell(F.least("y1", "y2")), cell(F.greatest("y1", "y2")))))
    edges = materialize(edges)
    corner = (F.col("cx") == cell(F.col("x1"))) & (F.col("cy") == cell(F.col("y1")))
    levels = [edges.groupBy("cx", "cy").agg(F.max(corner).alias("_corner"))]
    for _ in range(STEPS):
        levels.append(levels[-1].groupBy(F.floor(F.col("cx") / CELLS_ACROSS).alias("cx"), F.floor(F.col("cy") / CELLS_ACROSS).alias("cy"))
                      .agg(F.max("_corner").alias("_corner")))

    around_zero = F.explode(F.array(F.lit(-1).cast("bigint"), F.lit(0).cast("bigint")))
    found = points.select("x", "y", F.cos(F.radians("y")).alias("_cos")).distinct().withColumn("cx", around_zero).withColumn("cy", around_zero)
    for step in range(STEPS, -1, -1):
        width = size * CELLS_ACROSS ** step
        cells = levels[step]
        if step < STEPS:
            cells = cells.select(F.col("cx").alias("_x"), F.col("cy").alias("_y"), "_corner", F.floor(F.col("cx") / CELLS_ACROSS).alias("cx"),
                                 F.floor(F.col("cy") / CELLS_ACROSS).alias("cy"))
            found = found.join(cells, ["cx", "cy"]).select("x", "y", "_cos", F.col("_x").alias("cx"), F.col("_y").alias("cy"), "_corner")
        else:
            found = found.join(cells, ["cx", "cy"])
        left, low = F.col("cx") * width - F.col("x"), F.col("cy") * width - F.col("y")
        near = _km(F.greatest(left, -left - width, F.lit(0.0)), F.greatest(low, -low - width, F.lit(0.0)))
        far = _km(F.greatest(F.abs(left), F.abs(left + width)), F.greatest(F.abs(low), F.abs(low + width)))
        reach = F.min(F.when(F.col("_corner"), far)).over(Window.partitionBy("x", "y"))
        # A hair more than the bound, so that rounding drops nothing.
        found = found.withColumn("_near", near).withColumn("_reach", reach).where(F.col("_near") <= F.col("_reach") * 1.000001) \
            .select("x", "y", "_cos", "cx", "cy")
    best = F.min(F.struct(_edge_distance().alias("distance_km"), polygon_id)).alias("_best")
    return found.join(edges, ["cx", "cy"]).groupBy("x", "y").agg(best).select("x", "y", f"_best.{polygon_id}", "_best.distance_km")
