"""Reference SQL (DuckDB dialect) for the county-name lookup and the temperature keying,
used by the tests as an independent statement of what each job returns."""

from __future__ import annotations

from countyscope.functions.columns import STATE_CODES

_STATES = ", ".join(f"('{name}', '{code}')" for name, code in STATE_CODES.items())

TEMPERATURE_LOOKUP_CTE = f"""
states(state_name, code) AS (VALUES {_STATES}),
pairs AS (
  SELECT county_name, county_geoid, MIN(line_no) AS first_seen
  FROM county_adjacency GROUP BY county_name, county_geoid
),
lookup AS (
  SELECT county_name, arg_max(county_geoid, first_seen) AS county_geoid, CAST(COUNT(*) AS BIGINT) AS codes
  FROM pairs GROUP BY county_name
),
labeled AS (
  SELECT t.id, t.name, t.state, t.value, t.anomaly_1901_2000, t.rank, t.mean_1901_2000,
         s.code AS _code, t.name || ', ' || s.code AS _label
  FROM county_temperature t LEFT JOIN states s ON t.state = s.state_name
)
"""

COUNTY_NAME_LOOKUP_SQL = "WITH " + TEMPERATURE_LOOKUP_CTE + "SELECT county_name, county_geoid, codes FROM lookup"

COUNTY_TEMPERATURES_KEYED_SQL = "WITH " + TEMPERATURE_LOOKUP_CTE + """
SELECT id, name, state, value, anomaly_1901_2000, rank, mean_1901_2000,
       CAST(CAST(trim(l.county_geoid) AS DECIMAL(38, 6)) AS BIGINT) AS FIPS
FROM labeled JOIN lookup l ON labeled._label = l.county_name
"""

UNMATCHED_TEMPERATURE_ROWS_SQL = "WITH " + TEMPERATURE_LOOKUP_CTE + """
SELECT id, name, state, value, anomaly_1901_2000, rank, mean_1901_2000,
       CASE WHEN _code IS NULL THEN 'state_not_mapped' ELSE 'name_not_found' END AS reason
FROM labeled WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.county_name = labeled._label)
"""
