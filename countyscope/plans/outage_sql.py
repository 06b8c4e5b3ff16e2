"""Reference SQL (DuckDB dialect) for the outage jobs, used by the tests as an
independent statement of each result. It sessionizes with one ``lag`` over the
whole group, a different method from the two-level Spark plan.

Each statement reads a view named ``outage_samples``.
"""

OUTAGE_EVENTS_CTE = """
kept AS (
  SELECT fips_code, county, state, "sum", run_start_time FROM outage_samples
  WHERE fips_code IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL
    AND "sum" IS NOT NULL AND run_start_time IS NOT NULL AND "sum" >= 10
),
pts AS (
  SELECT fips_code, county, state, run_start_time AS ts, SUM("sum") AS mag, COUNT(*) AS n
  FROM kept GROUP BY fips_code, county, state, run_start_time
),
flagged AS (
  SELECT *, CASE WHEN LAG(ts) OVER w IS NULL OR ts > LAG(ts) OVER w + INTERVAL 135 MINUTE
            THEN 1 ELSE 0 END AS s
  FROM pts WINDOW w AS (PARTITION BY fips_code, county, state ORDER BY ts)
),
numbered AS (
  SELECT *, SUM(s) OVER (PARTITION BY fips_code, county, state ORDER BY ts
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_no
  FROM flagged
),
events AS (
  SELECT fips_code, county, state, CAST(event_no AS BIGINT) AS event_no,
         MIN(ts) AS start_time, MAX(ts) + INTERVAL 15 MINUTE AS end_time,
         date_diff('microsecond', MIN(ts), MAX(ts) + INTERVAL 15 MINUTE) / 3.6e9 AS duration_hrs,
         CAST(SUM(mag) AS BIGINT) AS magnitude, CAST(SUM(n) AS BIGINT) AS sample_count
  FROM numbered GROUP BY fips_code, county, state, event_no
)
"""

OUTAGE_EVENT_LIST_SQL = "WITH " + OUTAGE_EVENTS_CTE + "SELECT * FROM events"

# What the streaming event builder must hold once drained: the batch events.
STREAMED_EVENTS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT fips_code, county, state, start_time, end_time, duration_hrs, magnitude FROM events
"""

SAMPLE_EVENT_IDS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT k.fips_code, k.county, k.state, k.run_start_time, k."sum", CAST(n.event_no AS BIGINT) AS event_no
FROM kept k JOIN numbered n
  ON k.fips_code = n.fips_code AND k.county = n.county AND k.state = n.state AND k.run_start_time = n.ts
"""

COUNTY_OUTAGE_TOTALS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT fips_code, county, state, CAST(COUNT(*) AS BIGINT) AS events, SUM(duration_hrs) AS total_hours,
       SUM(duration_hrs) / COUNT(*) AS avg_duration_hrs, CAST(SUM(magnitude) AS BIGINT) AS total_magnitude,
       MIN(start_time) AS first_start, MAX(end_time) AS last_end
FROM events GROUP BY fips_code, county, state
"""

MONTHLY_COUNTY_OUTAGE_HOURS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT fips_code, county, state, CAST(date_trunc('month', start_time) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS events, SUM(duration_hrs) AS total_hours,
       CAST(SUM(magnitude) AS BIGINT) AS total_magnitude
FROM events GROUP BY fips_code, county, state, month
"""

STATE_OUTAGE_TOTALS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT state, CAST(COUNT(DISTINCT fips_code) AS BIGINT) AS counties, CAST(COUNT(*) AS BIGINT) AS events,
       SUM(duration_hrs) AS total_hours, CAST(SUM(magnitude) AS BIGINT) AS total_magnitude,
       MAX(duration_hrs) AS longest_event_hrs
FROM events GROUP BY state
"""

COUNTY_OUTAGE_RANKING_SQL = "WITH " + OUTAGE_EVENTS_CTE + """,
totals AS (
  SELECT fips_code, county, state, SUM(duration_hrs) AS total_hours, CAST(COUNT(*) AS BIGINT) AS events,
         CAST(SUM(magnitude) AS BIGINT) AS total_magnitude
  FROM events GROUP BY fips_code, county, state
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_hours DESC, fips_code, county, state) AS INTEGER) AS rank,
       fips_code, county, state, total_hours, events, total_magnitude
FROM totals ORDER BY total_hours DESC, fips_code, county, state LIMIT 20
"""

LONGEST_OUTAGE_EVENTS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY duration_hrs DESC, fips_code, start_time, county, state) AS INTEGER) AS rank,
       fips_code, county, state, start_time, end_time, duration_hrs, magnitude
FROM events ORDER BY duration_hrs DESC, fips_code, start_time, county, state LIMIT 10
"""

COUNTY_OUTAGE_ROLLUP_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT fips_code, county, state,
       list(start_time ORDER BY start_time) AS start_times,
       list(end_time ORDER BY start_time) AS end_times,
       list(duration_hrs ORDER BY start_time) AS durations_hrs,
       list(magnitude ORDER BY start_time) AS sums,
       CAST(COUNT(*) AS BIGINT) AS counts_of_outage,
       AVG(magnitude) AS average_sums
FROM events GROUP BY fips_code, county, state
"""

OUTAGE_SAMPLES_QUARANTINE_SQL = """
SELECT fips_code, county, state, "sum", run_start_time,
  CASE WHEN fips_code IS NULL OR county IS NULL OR state IS NULL THEN 'null_key'
       WHEN run_start_time IS NULL THEN 'null_time'
       WHEN "sum" IS NULL THEN 'null_sum'
       WHEN "sum" < 10 THEN 'below_threshold' END AS reason
FROM outage_samples
WHERE fips_code IS NULL OR county IS NULL OR state IS NULL OR run_start_time IS NULL OR "sum" IS NULL
   OR "sum" < 10
"""

OUTAGE_FEED_DUPLICATES_SQL = """
SELECT fips_code, county, state, "sum", run_start_time, CAST(COUNT(*) AS BIGINT) AS copies
FROM outage_samples GROUP BY fips_code, county, state, "sum", run_start_time HAVING COUNT(*) > 1
"""

OUTAGE_SAMPLES_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('fips_code', 'bigint', (SELECT COUNT(fips_code) FROM outage_samples), (SELECT COUNT(*) FROM outage_samples)),
  ('county', 'string', (SELECT COUNT(county) FROM outage_samples), (SELECT COUNT(*) FROM outage_samples)),
  ('state', 'string', (SELECT COUNT(state) FROM outage_samples), (SELECT COUNT(*) FROM outage_samples)),
  ('sum', 'bigint', (SELECT COUNT("sum") FROM outage_samples), (SELECT COUNT(*) FROM outage_samples)),
  ('run_start_time', 'timestamp_ntz', (SELECT COUNT(run_start_time) FROM outage_samples),
   (SELECT COUNT(*) FROM outage_samples))
) AS t(column_name, data_type, non_null, row_count)
"""

COUNTY_CUSTOMER_HOURS_SQL = """
WITH hours AS (
  SELECT fips_code, CAST(SUM("sum") AS DOUBLE) * 0.25 AS customer_hours FROM outage_samples
  WHERE fips_code IS NOT NULL AND county IS NOT NULL AND state IS NOT NULL AND run_start_time IS NOT NULL AND "sum" >= 10
  GROUP BY fips_code),
people AS (
  SELECT CAST(TRIM(FIPStxt) AS BIGINT) AS key,
         CASE WHEN regexp_full_match(TRIM("Value"), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(TRIM("Value") AS DOUBLE) END AS population
  FROM population_long WHERE Attribute = 'POP_ESTIMATE_2023')
SELECT fips_code, customer_hours, population, customer_hours / NULLIF(population, 0) AS hours_per_resident
FROM hours LEFT JOIN people ON fips_code = key
"""

STATE_OUTAGE_PEAKS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """,
counties AS (
  SELECT state, time_bucket(INTERVAL 15 MINUTE, run_start_time) AS t, fips_code, MAX("sum") AS customers
  FROM kept GROUP BY ALL
),
totals AS (SELECT state, t, SUM(customers) AS total, COUNT(*) AS counties FROM counties GROUP BY ALL)
SELECT state, t AS peak_time, CAST(total AS BIGINT) AS peak_customers, CAST(counties AS BIGINT) AS counties
FROM totals QUALIFY row_number() OVER (PARTITION BY state ORDER BY total DESC, t) = 1
"""

# Each pair of codes of neighbouring counties once.
NEIGHBOR_PAIRS_CTE = """,
codes AS (
  SELECT county_name, CAST(arg_max(county_geoid, first_seen) AS BIGINT) AS code
  FROM (SELECT county_name, county_geoid, MIN(line_no) AS first_seen FROM county_adjacency GROUP BY ALL) GROUP BY county_name
),
pairs AS (
  SELECT DISTINCT least(a.code, b.code) AS fips_a, greatest(a.code, b.code) AS fips_b
  FROM county_adjacency l JOIN codes a ON l.county_name = a.county_name JOIN codes b ON l.neighbor_name = b.county_name
  WHERE a.code <> b.code
),
"""

# Adds up the stretches between neighbouring event limits of a pair, instead of cutting events by day.
NEIGHBOR_OUTAGE_OVERLAP_SQL = "WITH " + OUTAGE_EVENTS_CTE + NEIGHBOR_PAIRS_CTE + """
changes AS (
  SELECT fips_a, fips_b, t, SUM(da) AS da, SUM(db) AS db FROM (
    SELECT p.*, unnest([start_time, end_time]) AS t, unnest([1, -1]) AS da, 0 AS db FROM pairs p JOIN events ON fips_code = fips_a
    UNION ALL
    SELECT p.*, unnest([start_time, end_time]), 0, unnest([1, -1]) FROM pairs p JOIN events ON fips_code = fips_b
  ) GROUP BY ALL
),
stretches AS (
  SELECT fips_a, fips_b, SUM(da) OVER w > 0 AS a, SUM(db) OVER w > 0 AS b,
         date_diff('microsecond', t, LEAD(t) OVER w) / 3.6e9 AS hours
  FROM changes WINDOW w AS (PARTITION BY fips_a, fips_b ORDER BY t)
),
summed AS (
  SELECT fips_a, fips_b, SUM(hours) FILTER (a) AS hours_a, SUM(hours) FILTER (b) AS hours_b,
         coalesce(SUM(hours) FILTER (a AND b), 0) AS both_hours, SUM(hours) FILTER (a OR b) AS either
  FROM stretches GROUP BY ALL
)
SELECT fips_a, fips_b, hours_a, hours_b, both_hours, both_hours / either AS share
FROM summed WHERE hours_a > 0 AND hours_b > 0
"""

# What a compacted event stream must hold: the batch events with their sample counts.
COMPACTED_EVENTS_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT fips_code, county, state, start_time, end_time, duration_hrs, magnitude, sample_count FROM events
"""

OUTAGE_SPREAD_SQL = "WITH " + OUTAGE_EVENTS_CTE + NEIGHBOR_PAIRS_CTE + """
starts AS (SELECT fips_code AS other, start_time AS began, MAX(end_time) AS ended FROM events GROUP BY ALL),
nearby AS (
  SELECT fips, began, MIN(other) AS other FROM starts JOIN (
    SELECT fips_a AS fips, fips_b AS other FROM pairs UNION ALL SELECT fips_b, fips_a FROM pairs) USING (other) GROUP BY ALL
)
SELECT e.fips_code, e.county, e.state, e.start_time, n.other AS prior_fips_code, n.began AS prior_start_time,
       date_diff('microsecond', n.began, e.start_time) / 3.6e9 AS lag_hrs, s.ended > e.start_time AS still_out
FROM events e ASOF LEFT JOIN nearby n ON e.fips_code = n.fips AND e.start_time > n.began
LEFT JOIN starts s ON s.other = n.other AND s.began = n.began
"""

ONGOING_OUTAGES_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT e.fips_code, e.county, e.state, e.start_time, e.end_time - INTERVAL 15 MINUTE AS last_sample_time,
       e.duration_hrs AS hours_so_far, MAX(k."sum") AS customers_out, e.magnitude
FROM events e JOIN kept k ON e.fips_code = k.fips_code AND e.county = k.county AND e.state = k.state
  AND k.run_start_time = e.end_time - INTERVAL 15 MINUTE
WHERE e.end_time + INTERVAL 120 MINUTE >= (SELECT MAX(run_start_time) FROM kept)
GROUP BY ALL
"""

OUTAGE_TOTALS_BY_LEVEL_SQL = "WITH " + OUTAGE_EVENTS_CTE + """
SELECT state, fips_code, CAST(date_trunc('month', start_time) AS DATE) AS month, 'month' AS level,
       COUNT(*) AS events, SUM(duration_hrs) AS total_hours, CAST(SUM(magnitude) AS BIGINT) AS total_magnitude FROM events GROUP BY ALL
UNION ALL SELECT state, fips_code, NULL, 'county', COUNT(*), SUM(duration_hrs), CAST(SUM(magnitude) AS BIGINT) FROM events GROUP BY ALL
UNION ALL SELECT state, NULL, NULL, 'state', COUNT(*), SUM(duration_hrs), CAST(SUM(magnitude) AS BIGINT) FROM events GROUP BY ALL
UNION ALL SELECT NULL, NULL, NULL, 'all', COUNT(*), SUM(duration_hrs), CAST(SUM(magnitude) AS BIGINT) FROM events
"""
