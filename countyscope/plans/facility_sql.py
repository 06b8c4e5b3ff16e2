"""Reference SQL (DuckDB dialect) for the facility and boundary jobs.

The containment test here is deliberately brute force: every kept facility meets
every ring edge of every county (no grid, no bands), and a crossing is decided by
comparing the point with the edge's x at the point's latitude. The tests use it
as an independent statement of what the distributed point-in-polygon join returns.
"""

from __future__ import annotations

from countyscope.functions.columns import PLAIN_NUMBER


def _number(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{PLAIN_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _text(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


LOCATED_FACILITIES_CTE = f"""
parsed AS (
  SELECT facility_id, Data_center, Longitude_of_data_center, Latitude_of_data_center,
         {_number('Longitude_of_data_center')} AS longitude, {_number('Latitude_of_data_center')} AS latitude,
         CASE WHEN NOT isnan(power_usage_2023_kwh) THEN power_usage_2023_kwh END AS power_usage_2023_kwh,
         CASE WHEN NOT isnan(carbon_emission_2023_tons) THEN carbon_emission_2023_tons END AS carbon_emission_2023_tons
  FROM facility_sites
),
kept_sites AS (SELECT * FROM parsed WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
shape_rings AS (SELECT GEOID, UNNEST(rings) AS ring FROM county_shapes),
vertices AS (SELECT GEOID, ring, UNNEST(range(1, len(ring) + 1)) AS i FROM shape_rings),
edges AS (
  SELECT GEOID, ring[i].x AS x1, ring[i].y AS y1,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].x AS x2,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END].y AS y2
  FROM vertices
),
tests AS (
  SELECT k.facility_id, e.GEOID,
         SUM(CASE WHEN (e.y1 > k.latitude) <> (e.y2 > k.latitude)
                   AND k.longitude < e.x1 + (k.latitude - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) AS crossings,
         BOOL_OR((e.x2 - e.x1) * (k.latitude - e.y1) - (k.longitude - e.x1) * (e.y2 - e.y1) = 0
                 AND k.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND k.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM kept_sites k CROSS JOIN edges e
  GROUP BY k.facility_id, e.GEOID
),
hits AS (
  SELECT facility_id, MIN(GEOID) AS GEOID FROM tests
  WHERE crossings % 2 = 1 AND NOT on_edge GROUP BY facility_id
),
located AS (
  SELECT k.facility_id, k.Data_center, k.longitude, k.latitude, k.power_usage_2023_kwh,
         k.carbon_emission_2023_tons, CAST(h.GEOID AS BIGINT) AS fips_code,
         'POINT (' || {_text('k.longitude')} || ' ' || {_text('k.latitude')} || ')' AS geometry
  FROM kept_sites k LEFT JOIN hits h ON k.facility_id = h.facility_id
)
"""

FACILITY_COUNTY_ASSIGNMENT_SQL = "WITH " + LOCATED_FACILITIES_CTE + "SELECT * FROM located"

COUNTY_FACILITY_LISTS_SQL = "WITH " + LOCATED_FACILITIES_CTE + """
SELECT fips_code,
       list(Data_center ORDER BY facility_id) AS data_centers,
       list(power_usage_2023_kwh ORDER BY facility_id) AS total_power_usage_kwh,
       list(carbon_emission_2023_tons ORDER BY facility_id) AS total_carbon_emission_2023_tons
FROM located WHERE fips_code IS NOT NULL GROUP BY fips_code
"""

COUNTY_FACILITY_ENERGY_SQL = "WITH " + LOCATED_FACILITIES_CTE + """
SELECT fips_code, CAST(COUNT(*) AS BIGINT) AS number_of_data_centers,
       CASE WHEN COUNT(power_usage_2023_kwh) = COUNT(*) THEN AVG(power_usage_2023_kwh) END AS avg_power_usage,
       CASE WHEN COUNT(carbon_emission_2023_tons) = COUNT(*) THEN AVG(carbon_emission_2023_tons) END
         AS avg_carbon_emission
FROM located WHERE fips_code IS NOT NULL GROUP BY fips_code
"""

UNLOCATED_FACILITIES_SQL = "WITH " + LOCATED_FACILITIES_CTE + """
SELECT facility_id, Data_center, Longitude_of_data_center, Latitude_of_data_center,
       CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'bad_coordinates' ELSE 'no_county' END AS reason
FROM parsed p
WHERE longitude IS NULL OR latitude IS NULL
   OR NOT EXISTS (SELECT 1 FROM located l WHERE l.facility_id = p.facility_id AND l.fips_code IS NOT NULL)
"""

COUNTY_BOUNDARY_INDEX_SQL = """
SELECT GEOID, CAST(GEOID AS BIGINT) AS fips_code, CAST(len(rings) AS INTEGER) AS rings,
       CAST(COALESCE(list_sum(list_transform(rings, lambda r: len(r))), 0) AS BIGINT) AS points,
       list_min(list_transform(flatten(rings), lambda p: p.x)) AS min_x,
       list_min(list_transform(flatten(rings), lambda p: p.y)) AS min_y,
       list_max(list_transform(flatten(rings), lambda p: p.x)) AS max_x,
       list_max(list_transform(flatten(rings), lambda p: p.y)) AS max_y,
       crs
FROM county_shapes
"""

# Measures every lost facility against every edge, with the nearest point found by projection.
FACILITY_NEAREST_COUNTIES_SQL = "WITH " + LOCATED_FACILITIES_CTE + """,
scaled AS (
  SELECT l.facility_id, CAST(e.GEOID AS BIGINT) AS code, (x1 - longitude) * cos(radians(latitude)) AS ax, y1 - latitude AS ay,
         (x2 - x1) * cos(radians(latitude)) AS dx, y2 - y1 AS dy
  FROM located l CROSS JOIN edges e
  WHERE l.fips_code IS NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND (x1 <> x2 OR y1 <> y2)
),
placed AS (SELECT *, greatest(0, least(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) AS t FROM scaled),
nearest AS (
  SELECT facility_id, MIN({'km': round(111.195 * sqrt((ax + t * dx) ** 2 + (ay + t * dy) ** 2), 9), 'code': code}) AS best
  FROM placed GROUP BY facility_id
)
SELECT facility_id, Data_center, longitude, latitude, best.code AS nearest_fips_code, best.km AS distance_km
FROM located LEFT JOIN nearest USING (facility_id) WHERE fips_code IS NULL
"""
