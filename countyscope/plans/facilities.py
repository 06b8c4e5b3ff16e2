"""Data-center facilities: coordinates to counties, then per-county lists and measures.

Facility coordinates arrive as text. Only plain decimal numbers count; a facility
with any other coordinate text is set aside. A kept facility gets the county whose
boundary strictly contains it (see ``operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.functions.columns import is_plain_number, nan_to_null, normalize_key, point_wkt, to_number
from countyscope.operators.nearest import nearest_polygons
from countyscope.operators.spatial import checked_crs, locate_points, polygon_bbox
from countyscope.sources.tables import require_columns

LON, LAT = "Longitude_of_data_center", "Latitude_of_data_center"
POWER, CARBON = "power_usage_2023_kwh", "carbon_emission_2023_tons"
FACILITY_COLUMNS = ["facility_id", "Data_center", LON, LAT, POWER, CARBON]


def checked_boundaries(shapes: DataFrame) -> DataFrame:
    """Boundaries whose coordinate system is supported; any other fails the job when the
    rings are used (the check sits inside the ring expression, so it cannot be pruned)."""
    require_columns(shapes, ["GEOID", "rings", "crs"], "county boundaries")
    ok = checked_crs(F.col("crs")) == F.col("crs")
    return shapes.select("GEOID", F.when(ok, F.col("rings")).alias("rings"))


def parsed_facilities(facilities: DataFrame) -> DataFrame:
    """All facilities with numeric longitude/latitude (NULL unless plain numbers)."""
    require_columns(facilities, FACILITY_COLUMNS, "facility sites")
    return facilities.select(
        *FACILITY_COLUMNS,
        to_number(LON).alias("longitude"), to_number(LAT).alias("latitude"),
    )


def located_facilities(facilities: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per facility with usable coordinates: numbers, NaN as NULL, county code or
    NULL, and the point as well-known text."""
    parsed = parsed_facilities(facilities).filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    points = parsed.select("facility_id", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    hits = locate_points(points, "facility_id", checked_boundaries(shapes), "GEOID")
    return parsed.join(hits, on="facility_id", how="left").select(
        "facility_id", "Data_center", "longitude", "latitude",
        nan_to_null(POWER).alias(POWER), nan_to_null(CARBON).alias(CARBON),
        normalize_key("GEOID", "GEOID").alias("fips_code"),
        point_wkt("longitude", "latitude").alias("geometry"),
    )


def county_facility_lists(located: DataFrame) -> DataFrame:
    """Per county: names, power and carbon as lists aligned in facility_id order.
    NULL items stay; the lists are one entry per facility, not totals."""
    return (
        located.filter(F.col("fips_code").isNotNull())
        .groupBy("fips_code")
        .agg(F.array_sort(F.collect_list(F.struct("facility_id", "Data_center", POWER, CARBON))).alias("_f"))
        .select("fips_code",
                F.col("_f.Data_center").alias("data_centers"),
                F.col(f"_f.{POWER}").alias("total_power_usage_kwh"),
                F.col(f"_f.{CARBON}").alias("total_carbon_emission_2023_tons"))
    )


def county_facility_energy(located: DataFrame) -> DataFrame:
    """Per county: facility count and mean power and carbon (NULL if any value is missing)."""
    def strict_mean(c):
        return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))

    return (
        located.filter(F.col("fips_code").isNotNull())
        .groupBy("fips_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_data_centers"),
             strict_mean(POWER).alias("avg_power_usage"),
             strict_mean(CARBON).alias("avg_carbon_emission"))
    )


def unlocated_facilities(facilities: DataFrame, shapes: DataFrame) -> DataFrame:
    """Facilities without a county: bad_coordinates or no_county."""
    raw = facilities.select("facility_id", "Data_center", LON, LAT)
    bad = raw.filter(~F.coalesce(is_plain_number(LON) & is_plain_number(LAT), F.lit(False))) \
        .withColumn("reason", F.lit("bad_coordinates"))
    located = located_facilities(facilities, shapes).filter(F.col("fips_code").isNull()).select("facility_id")
    lost = raw.join(located, on="facility_id", how="left_semi").withColumn("reason", F.lit("no_county"))
    return bad.unionByName(lost)


def nearest_counties(facilities: DataFrame, shapes: DataFrame) -> DataFrame:
    """Facilities with coordinates in no county, with the county whose boundary comes closest.

    Coordinates off the globe get none.
    """
    lost = located_facilities(facilities, shapes).where(F.col("fips_code").isNull()).select("facility_id", "Data_center", "longitude", "latitude")
    on_globe = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    points = lost.where(on_globe).select(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    counties = checked_boundaries(shapes).select(normalize_key("GEOID", "GEOID").alias("nearest_fips_code"), "rings")
    found = nearest_polygons(points, counties, "nearest_fips_code").withColumnsRenamed({"x": "longitude", "y": "latitude"})
    return lost.join(found, ["longitude", "latitude"], "left").select(
        "facility_id", "Data_center", "longitude", "latitude", "nearest_fips_code", "distance_km")


def boundary_index(shapes: DataFrame) -> DataFrame:
    """Per county boundary: integer code, ring count, point count and bounding box.
    Fails on an unsupported coordinate system."""
    require_columns(shapes, ["GEOID", "rings", "crs"], "county boundaries")
    box = polygon_bbox(F.col("rings"))
    return shapes.select(
        "GEOID",
        normalize_key("GEOID", "GEOID").alias("fips_code"),
        F.size("rings").cast("int").alias("rings"),
        F.aggregate("rings", F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(r)).alias("points"),
        box["min_x"].alias("min_x"), box["min_y"].alias("min_y"),
        box["max_x"].alias("max_x"), box["max_y"].alias("max_y"),
        checked_crs(F.col("crs")).alias("crs"),
    )
