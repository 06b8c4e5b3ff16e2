"""County-level outage analysis on Spark.

The package turns raw 15-minute outage samples, data-center sites, county
boundaries, long indicator tables and county temperatures into one numeric row
per county, then correlates and models it.

Layout:

- ``sources``: reading tables, delimited text and shapefile sets; writing results.
- ``functions``: ``Column`` helpers (number and key parsing, list cells, points).
- ``operators``: reusable DataFrame operators (sessionization, strict pivot,
  point-in-polygon join, pairwise-complete correlation, exact hash split, Lasso
  and its explainers).
- ``plans``: the domain pipelines built from the operators.
- ``streaming``: the incremental form of outage event building.
- ``jobs``: one function per published query, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
