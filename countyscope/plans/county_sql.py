"""Reference SQL (DuckDB dialect) for the county measures and the county modelling
table, built on the outage-event, facility-location, indicator and temperature
statements."""

from __future__ import annotations

from countyscope.functions.columns import PLAIN_NUMBER
from countyscope.plans.facility_sql import LOCATED_FACILITIES_CTE
from countyscope.plans.indicator_sql import wide_pivot_sql
from countyscope.plans.outage_sql import OUTAGE_EVENTS_CTE
from countyscope.plans.temperature_sql import TEMPERATURE_LOOKUP_CTE


def _list_mean(c: str) -> str:
    """Mean of a list: 0 for a missing or empty list, NULL when an item is NULL."""
    return (f"CASE WHEN {c} IS NULL OR len({c}) = 0 THEN 0.0 "
            f"WHEN len(list_filter({c}, lambda v: v IS NULL)) > 0 THEN NULL "
            f"ELSE list_sum({c}) / len({c}) END")


def _list_sum(c: str, kind: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR len({c}) = 0 THEN CAST(0 AS {kind}) "
            f"WHEN len(list_filter({c}, lambda v: v IS NULL)) > 0 THEN NULL "
            f"ELSE CAST(list_sum({c}) AS {kind}) END")


MEASURES = ["counts_of_outage", "average_sums", "avg_durations_hrs", "sum_duration_hrs", "sums_sum",
            "number_of_data_centers", "avg_power_usage", "avg_carbon_emission"]


def _measures_cte(join: str) -> str:
    return OUTAGE_EVENTS_CTE + "," + LOCATED_FACILITIES_CTE + f""",
rollup AS (
  SELECT fips_code, county, state,
         list(duration_hrs ORDER BY start_time) AS durations_hrs,
         list(magnitude ORDER BY start_time) AS sums,
         CAST(COUNT(*) AS BIGINT) AS counts_of_outage, AVG(magnitude) AS average_sums
  FROM events GROUP BY fips_code, county, state
),
lists AS (
  SELECT fips_code, list(Data_center ORDER BY facility_id) AS data_centers,
         list(power_usage_2023_kwh ORDER BY facility_id) AS power,
         list(carbon_emission_2023_tons ORDER BY facility_id) AS carbon
  FROM located WHERE fips_code IS NOT NULL GROUP BY fips_code
),
measures AS (
  SELECT r.fips_code, r.county, r.state, r.counts_of_outage, r.average_sums,
         {_list_mean('r.durations_hrs')} AS avg_durations_hrs,
         {_list_sum('r.durations_hrs', 'DOUBLE')} AS sum_duration_hrs,
         {_list_sum('r.sums', 'BIGINT')} AS sums_sum,
         CAST(COALESCE(len(l.data_centers), 0) AS BIGINT) AS number_of_data_centers,
         {_list_mean('l.power')} AS avg_power_usage,
         {_list_mean('l.carbon')} AS avg_carbon_emission
  FROM rollup r {join} lists l ON r.fips_code = l.fips_code
)
"""


OUTAGE_FACILITY_MEASURES_SQL = "WITH " + _measures_cte("LEFT JOIN") + "SELECT * FROM measures"
MATCHED_COUNTY_MEASURES_SQL = "WITH " + _measures_cte("JOIN") + "SELECT * FROM measures"


def _key(c: str) -> str:
    """Area key text to an integer key: '01001', '1001' and '1001.0' alike; blank is NULL."""
    return f"CASE WHEN trim({c}) = '' THEN NULL ELSE CAST(CAST(trim({c}) AS DECIMAL(38, 6)) AS BIGINT) END"


def _number(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{PLAIN_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


# The only wide column name two indicator sources share (unemployment and population);
# the outer join gives it the suffixes _x and _y.
SHARED_INDICATOR = "Rural_Urban_Continuum_Code_2023"

_MODELLING_CTE = OUTAGE_EVENTS_CTE + "," + LOCATED_FACILITIES_CTE + "," + TEMPERATURE_LOOKUP_CTE + f""",
rollup AS (
  SELECT fips_code, list(duration_hrs ORDER BY start_time) AS durations_hrs,
         list(magnitude ORDER BY start_time) AS sums,
         CAST(COUNT(*) AS BIGINT) AS counts_of_outage, AVG(magnitude) AS average_sums
  FROM events GROUP BY fips_code, county, state
),
lists AS (
  SELECT fips_code, list(Data_center ORDER BY facility_id) AS data_centers,
         list(power_usage_2023_kwh ORDER BY facility_id) AS power,
         list(carbon_emission_2023_tons ORDER BY facility_id) AS carbon
  FROM located WHERE fips_code IS NOT NULL GROUP BY fips_code
),
edu AS ({wide_pivot_sql("education_long", "FIPS_Code", True)}),
pov AS ({wide_pivot_sql("poverty_long", "FIPS_Code", False)}),
unemp AS ({wide_pivot_sql("unemployment_long", "FIPS_Code", False)}),
pop AS ({wide_pivot_sql("population_long", "FIPStxt", False)}),
demo AS (
  SELECT * FROM (SELECT * REPLACE ({_key('fips_code')} AS fips_code) FROM edu)
  FULL JOIN (SELECT * REPLACE ({_key('fips_code')} AS fips_code) FROM pov) USING (fips_code)
  FULL JOIN (SELECT * REPLACE ({_key('fips_code')} AS fips_code)
                      RENAME ({SHARED_INDICATOR} AS {SHARED_INDICATOR}_x) FROM unemp) USING (fips_code)
  FULL JOIN (SELECT * REPLACE ({_key('fips_code')} AS fips_code)
                      RENAME ({SHARED_INDICATOR} AS {SHARED_INDICATOR}_y) FROM pop) USING (fips_code)
),
temps AS (
  SELECT CAST(CAST(trim(l.county_geoid) AS DECIMAL(38, 6)) AS BIGINT) AS fips_code,
         value, anomaly_1901_2000, rank, mean_1901_2000
  FROM labeled JOIN lookup l ON labeled._label = l.county_name
),
joined AS (
  SELECT * FROM (SELECT fips_code, counts_of_outage, average_sums, durations_hrs, sums FROM rollup)
  FULL JOIN (SELECT fips_code, data_centers, power, carbon FROM lists) USING (fips_code)
  FULL JOIN demo USING (fips_code)
  FULL JOIN temps USING (fips_code)
),
modelling AS (
  SELECT fips_code, counts_of_outage, average_sums,
         CAST(len(data_centers) AS BIGINT) AS number_of_data_centers,
         {_list_mean('durations_hrs')} AS avg_durations_hrs,
         {_list_sum('durations_hrs', 'DOUBLE')} AS sum_duration_hrs,
         {_list_sum('sums', 'BIGINT')} AS sums_sum,
         {_list_mean('power')} AS avg_power_usage,
         {_list_mean('carbon')} AS avg_carbon_emission,
         {_number('COLUMNS(* EXCLUDE (fips_code, counts_of_outage, average_sums, durations_hrs, sums, '
                  'data_centers, power, carbon))')}
  FROM joined
)
"""

COUNTY_MODELLING_TABLE_SQL = "WITH " + _MODELLING_CTE + "SELECT * FROM modelling"

COUNTY_MODELLING_TABLE_FILLED_SQL = "WITH " + _MODELLING_CTE + """
SELECT * REPLACE (COALESCE(number_of_data_centers, 0) AS number_of_data_centers) FROM modelling
"""

MODELLING_MISSING_REPORT_SQL = "WITH " + _MODELLING_CTE + """,
counts AS (SELECT CAST(COUNT(*) - COUNT(COLUMNS(*)) AS BIGINT) FROM modelling)
SELECT column_name, missing FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
"""

# In a WHERE clause DuckDB joins the expansions of COLUMNS(*) with AND: no NULL anywhere.
MODELLING_COMPLETE_ROWS_SQL = "WITH " + _MODELLING_CTE + """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM modelling) AS rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM modelling WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
"""


def _matrix_cte(source: str, exclude: str = "", name: str = "matrix") -> str:
    """Pairwise-complete Pearson matrix of every column of ``source``: each column
    unpivoted to (row, column, value) with NULLs dropped, rows joined to themselves."""
    drop = f" EXCLUDE ({exclude})" if exclude else ""
    return f""",
{name}_rows AS (SELECT row_number() OVER () AS _row, CAST(COLUMNS(*{drop}) AS DOUBLE) FROM {source}),
{name}_names AS (
  SELECT column_name FROM (UNPIVOT (SELECT COUNT(*) AS _n, COUNT(COLUMNS(* EXCLUDE (_row))) FROM {name}_rows)
                           ON COLUMNS(* EXCLUDE (_n)) INTO NAME column_name VALUE present)
),
{name}_cells AS (SELECT * FROM (UNPIVOT {name}_rows ON COLUMNS(* EXCLUDE (_row)) INTO NAME col VALUE v)),
{name}_stats AS (
  SELECT a.col AS col_a, b.col AS col_b, COUNT(*) AS n, corr(b.v, a.v) AS r,
         MIN(a.v) < MAX(a.v) AND MIN(b.v) < MAX(b.v) AS varies
  FROM {name}_cells a JOIN {name}_cells b ON a._row = b._row GROUP BY a.col, b.col
),
{name} AS (
  SELECT x.column_name AS col_a, y.column_name AS col_b, CAST(COALESCE(s.n, 0) AS BIGINT) AS n,
         CASE WHEN s.n >= 2 AND s.varies THEN
              CASE WHEN x.column_name = y.column_name THEN 1.0 ELSE greatest(-1.0, least(1.0, s.r)) END
         END AS r
  FROM {name}_names x CROSS JOIN {name}_names y
  LEFT JOIN {name}_stats s ON s.col_a = x.column_name AND s.col_b = y.column_name
)
"""


COUNTY_CORRELATIONS_ALL_SQL = "WITH " + _MODELLING_CTE + _matrix_cte("modelling") + "SELECT * FROM matrix"

COUNTY_CORRELATIONS_WITHOUT_KEY_SQL = ("WITH " + _MODELLING_CTE + _matrix_cte("modelling", "fips_code")
                                       + "SELECT * FROM matrix")

COUNTY_CORRELATIONS_WITH_FACILITIES_SQL = "WITH " + _MODELLING_CTE + """,
cohort AS (SELECT * FROM modelling WHERE number_of_data_centers > 0)
""" + _matrix_cte("cohort") + """
SELECT *, (SELECT CAST(COUNT(*) AS BIGINT) FROM cohort) AS cohort_size FROM matrix
"""

STRONGEST_OUTAGE_CORRELATES_SQL = "WITH " + _MODELLING_CTE + _matrix_cte("modelling") + """
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_b) AS INTEGER) AS rank, col_b AS measure, n, r
FROM matrix WHERE col_a = 'sum_duration_hrs' AND col_b <> 'sum_duration_hrs' AND r IS NOT NULL
ORDER BY abs(r) DESC, col_b LIMIT 10
"""

CORRELATION_SHIFT_WITH_FACILITIES_SQL = "WITH " + _MODELLING_CTE + """,
cohort AS (SELECT * FROM modelling WHERE number_of_data_centers > 0)
""" + _matrix_cte("modelling", name="everyone") + _matrix_cte("cohort", name="within") + """
SELECT e.col_a, e.col_b, e.r AS r_all, w.r AS r_cohort, w.r - e.r AS difference
FROM everyone e FULL JOIN within w ON e.col_a = w.col_a AND e.col_b = w.col_b
"""

_MEASURE_LIST = ", ".join(MEASURES)

OUTAGE_FACILITY_CORRELATIONS_MATCHED_SQL = ("WITH " + _measures_cte("JOIN")
                                            + _matrix_cte(f"(SELECT {_MEASURE_LIST} FROM measures)")
                                            + "SELECT * FROM matrix")

OUTAGE_FACILITY_CORRELATIONS_OUTAGE_COUNTIES_SQL = ("WITH " + _measures_cte("LEFT JOIN")
                                                    + _matrix_cte(f"(SELECT {_MEASURE_LIST} FROM measures)")
                                                    + "SELECT * FROM matrix")

COUNTY_DEMOGRAPHICS_SQL = "WITH " + _MODELLING_CTE + "SELECT * FROM demo"

COUNTY_JOIN_COVERAGE_SQL = "WITH " + _MODELLING_CTE + """,
keys AS (
  SELECT fips_code, 0 AS src FROM rollup UNION ALL SELECT fips_code, 1 FROM lists
  UNION ALL SELECT fips_code, 2 FROM demo UNION ALL SELECT fips_code, 3 FROM temps
),
per_key AS (
  SELECT fips_code, bool_or(src = 0) AS in_outages, bool_or(src = 1) AS in_facilities,
         bool_or(src = 2) AS in_demographics, bool_or(src = 3) AS in_temperatures
  FROM keys WHERE fips_code IS NOT NULL GROUP BY fips_code
)
SELECT in_outages, in_facilities, in_demographics, in_temperatures, CAST(COUNT(*) AS BIGINT) AS counties
FROM per_key GROUP BY ALL
"""

# Columns the model does not use: outage measures derived from the label's events,
# the energy means, and poverty counts and bounds that restate the rates kept.
MODEL_DROPPED = ("average_sums, sums_sum, avg_durations_hrs, counts_of_outage, avg_carbon_emission, "
                 "avg_power_usage, CI90LB04_2023, CI90LB04P_2023, CI90UB04P_2023, CI90UB04_2023, "
                 "PCTPOV04_2023, POV04_2023")

CLEANED_MODEL_INPUTS_SQL = "WITH " + _MODELLING_CTE + f""",
model_kept AS (
  SELECT * EXCLUDE ({MODEL_DROPPED}) FROM modelling
),
complete AS (
  SELECT * REPLACE (COALESCE(number_of_data_centers, 0) AS number_of_data_centers) FROM model_kept
  WHERE COLUMNS(* EXCLUDE (number_of_data_centers)) IS NOT NULL
),
features AS (
  SELECT fips_code, CAST(sum_duration_hrs AS DOUBLE) AS label,
         CAST(COLUMNS(* EXCLUDE (fips_code, sum_duration_hrs)) AS DOUBLE)
  FROM complete
)
SELECT fips_code, label,
       CASE WHEN max(COLUMNS(* EXCLUDE (fips_code, label))) OVER () = min(COLUMNS(* EXCLUDE (fips_code, label))) OVER ()
            THEN 0.0
            ELSE (COLUMNS(* EXCLUDE (fips_code, label)) - min(COLUMNS(* EXCLUDE (fips_code, label))) OVER ())
                 / (max(COLUMNS(* EXCLUDE (fips_code, label))) OVER () - min(COLUMNS(* EXCLUDE (fips_code, label))) OVER ())
       END
FROM features
"""

MODELLING_TABLE_PROFILE_SQL = "WITH " + _MODELLING_CTE + """,
present AS (SELECT CAST(COUNT(COLUMNS(*)) AS BIGINT) FROM modelling),
kinds AS (SELECT lower(any_value(typeof(COLUMNS(*)))) FROM modelling),
present_long AS (UNPIVOT present ON COLUMNS(*) INTO NAME column_name VALUE non_null),
kinds_long AS (UNPIVOT kinds ON COLUMNS(*) INTO NAME column_name VALUE data_type)
SELECT p.column_name, k.data_type, p.non_null, (SELECT CAST(COUNT(*) AS BIGINT) FROM modelling) AS row_count
FROM present_long p JOIN kinds_long k USING (column_name)
"""

INDICATOR_UNPARSED_VALUES_SQL = "WITH " + _MODELLING_CTE + f""",
text_cells AS (
  SELECT column_name, v FROM (UNPIVOT (SELECT * EXCLUDE (fips_code) FROM demo) ON COLUMNS(*)
                              INTO NAME column_name VALUE v)
  UNION ALL
  SELECT column_name, v FROM (UNPIVOT (SELECT value, anomaly_1901_2000, rank, mean_1901_2000 FROM temps)
                              ON COLUMNS(*) INTO NAME column_name VALUE v)
)
SELECT column_name, CAST(COUNT(*) AS BIGINT) AS present,
       CAST(COUNT(*) FILTER (WHERE NOT regexp_matches(trim(v), '{PLAIN_NUMBER}')) AS BIGINT) AS unparsed
FROM text_cells GROUP BY column_name
HAVING COUNT(*) FILTER (WHERE NOT regexp_matches(trim(v), '{PLAIN_NUMBER}')) > 0
"""

STANDARDIZED_MODEL_FEATURES_SQL = "WITH " + _MODELLING_CTE + f""",
model_kept AS (SELECT * EXCLUDE ({MODEL_DROPPED}) FROM modelling),
complete AS (
  SELECT * REPLACE (COALESCE(number_of_data_centers, 0) AS number_of_data_centers) FROM model_kept
  WHERE COLUMNS(* EXCLUDE (number_of_data_centers)) IS NOT NULL
),
feature_cells AS (
  UNPIVOT (SELECT fips_code, CAST(COLUMNS(* EXCLUDE (fips_code, sum_duration_hrs)) AS DOUBLE) FROM complete)
  ON COLUMNS(* EXCLUDE (fips_code)) INTO NAME feature VALUE x
)
SELECT fips_code, feature,
       CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) = 0 THEN 0.0
            ELSE (x - avg(x) OVER (PARTITION BY feature)) / stddev_pop(x) OVER (PARTITION BY feature) END AS z
FROM feature_cells
"""
