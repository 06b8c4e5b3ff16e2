"""County temperatures keyed by county code through the adjacency list.

The temperature table names counties ('Name County') and states ('Texas'); the
adjacency list labels counties 'Name County, TX' with a county code. The lookup
resolves each label to one code; a temperature row is keyed by its label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import county_key, normalize_key, state_code

MOST_EDITS = 2
COMPARED_LETTERS = 10
TEMPERATURE_COLUMNS = ["id", "name", "state", "value", "anomaly_1901_2000", "rank", "mean_1901_2000"]


def name_lookup(adjacency: DataFrame) -> DataFrame:
    """Per county label: the code whose (label, code) pair first appears latest, and the
    number of distinct codes seen with the label. Names compare exactly."""
    pairs = adjacency.groupBy("county_name", "county_geoid").agg(F.min("line_no").alias("_first"))
    return pairs.groupBy("county_name").agg(
        F.max_by("county_geoid", "_first").alias("county_geoid"),
        F.count(F.lit(1)).cast("bigint").alias("codes"),
    )


def _with_label(temperatures: DataFrame) -> DataFrame:
    return temperatures.select(*TEMPERATURE_COLUMNS, county_key("name", "state").alias("_label"))


def keyed_temperatures(temperatures: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Temperature rows whose label is found, all columns as given plus integer FIPS.

    The lookup holds one row per label, so a row never fans out. It is as large as
    the number of counties; adaptive execution broadcasts it when it is small.
    """
    lookup = name_lookup(adjacency).select(F.col("county_name").alias("_label"), "county_geoid")
    return (
        _with_label(temperatures).join(lookup, on="_label", how="inner")
        .select(*TEMPERATURE_COLUMNS, normalize_key("county_geoid", "county code").alias("FIPS"))
    )


def unmatched_temperatures(temperatures: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Temperature rows without a code and why: state_not_mapped or name_not_found."""
    lookup = name_lookup(adjacency).select(F.col("county_name").alias("_label"))
    unmatched = _with_label(temperatures).join(lookup, on="_label", how="left_anti")
    reason = F.when(state_code("state").isNull(), "state_not_mapped").otherwise("name_not_found")
    return unmatched.select(*TEMPERATURE_COLUMNS, reason.alias("reason"))


def _shortened(text: F.Column) -> F.Column:
    """The first letters of a text with none, one or two of them left out.

    Texts that two edits or fewer turn into each other have such a form in common, and the number
    of forms does not grow with the text.
    """
    head = F.left(text, F.lit(COMPARED_LETTERS))

    def without(i: F.Column, j: F.Column) -> F.Column:
        return F.concat(F.substring(head, 1, i - 1), F.substring(head, i + 1, j - i - 1), F.substring(head, j + 1, F.lit(COMPARED_LETTERS)))

    places = F.sequence(F.lit(0), F.length(head))
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, F.length(head)), lambda j: without(i, j)))))


def name_suggestions(temperatures: DataFrame, adjacency: DataFrame) -> DataFrame:
    """For each name that matches no county of its state, the known names at the smallest edit
    distance, if two edits or fewer are enough; else one row without a suggestion."""
    unmatched = unmatched_temperatures(temperatures, adjacency).where(F.col("reason") == "name_not_found")
    names = unmatched.select("name", "state").distinct().withColumn("_name", F.lower(F.trim("name")))
    labels = name_lookup(adjacency).where(F.col("county_name").rlike("(?s), ..$")).select(
        F.col("county_name").alias("suggestion"), "county_geoid", F.right("county_name", F.lit(2)).alias("_code"),
        F.lower(F.trim(F.expr("left(county_name, length(county_name) - 4)"))).alias("_label"))
    keyed = names.withColumn("_code", state_code("state")).withColumn("_form", F.explode(_shortened(F.col("_name"))))
    close = keyed.join(labels.withColumn("_form", F.explode(_shortened(F.col("_label")))), ["_code", "_form"]) \
        .withColumn("distance", F.levenshtein("_name", "_label", MOST_EDITS)).where(F.col("distance") >= 0)
    found = close.groupBy("name", "state", "suggestion", "county_geoid").agg(F.min("distance").alias("distance"))
    best = found.withColumn("_least", F.min("distance").over(Window.partitionBy("name", "state"))).where("distance = _least")
    best = best.select(F.col("name").alias("_n"), F.col("state").alias("_s"), "suggestion", "county_geoid", "distance")
    return names.join(best, F.col("name").eqNullSafe(F.col("_n")) & F.col("state").eqNullSafe(F.col("_s")), "left").select(
        "name", "state", "suggestion", "county_geoid", "distance")
