"""Reference SQL (DuckDB dialect) for the indicator reshaping jobs, used by the tests
as an independent statement of what each job returns."""

from __future__ import annotations


def wide_pivot_sql(table: str, key: str, clean_names: bool) -> str:
    """The strict long-to-wide pivot of one indicator table (text values)."""
    name = "Attribute"
    if clean_names:
        base = "regexp_replace(Attribute, '[^A-Za-z0-9_]+', '_', 'g')"
        name = f"CASE WHEN regexp_matches({base}, '^[0-9]') THEN 'v_' || {base} ELSE {base} END"
    return f"""
PIVOT (
  SELECT {key} AS fips_code, {name} AS _name,
         CASE WHEN trim(Value) <> '' THEN Value END AS _value
  FROM {table} WHERE Attribute LIKE '%2023%'
) ON _name USING max(_value) GROUP BY fips_code
"""


EDUCATION_WIDE_SQL = wide_pivot_sql("education_long", "FIPS_Code", True)
POVERTY_WIDE_SQL = wide_pivot_sql("poverty_long", "FIPS_Code", False)
UNEMPLOYMENT_WIDE_SQL = wide_pivot_sql("unemployment_long", "FIPS_Code", False)
POPULATION_WIDE_SQL = wide_pivot_sql("population_long", "FIPStxt", False)

INDICATOR_DUPLICATE_CELLS_SQL = """
WITH cells AS (
  SELECT 'education' AS source, FIPS_Code AS key, Attribute AS attribute FROM education_long
  UNION ALL SELECT 'poverty', FIPS_Code, Attribute FROM poverty_long
  UNION ALL SELECT 'unemployment', FIPS_Code, Attribute FROM unemployment_long
  UNION ALL SELECT 'population', FIPStxt, Attribute FROM population_long
)
SELECT source, key, attribute, CAST(COUNT(*) AS BIGINT) AS copies, attribute LIKE '%2023%' AS in_2023
FROM cells WHERE attribute IS NOT NULL
GROUP BY source, key, attribute HAVING COUNT(*) > 1
"""
