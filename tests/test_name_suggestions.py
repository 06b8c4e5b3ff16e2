"""Suggestions for misspelled county names against comparing each name with all labels of its state."""

import pytest

from countyscope import jobs
from countyscope.functions.columns import STATE_CODES
from countyscope.plans import temperatures


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(names, labels):
    expected = set()
    for name, state in names:
        close = [(_edits(name.strip(" ").lower(), label[:-4].strip(" ").lower()), label, code) for label, code in labels
                 if label.endswith(f", {STATE_CODES[state]}")]
        best = min((d for d, *_ in close), default=9)
        found = {(name, state, label, code, d) for d, label, code in close if d == best <= 2}
        expected |= found or {(name, state, None, None, None)}
    return expected


def _check(spark, temps, adjacency):
    labels = [(r.county_name, r.county_geoid) for r in temperatures.name_lookup(adjacency).collect()]
    unmatched = temperatures.unmatched_temperatures(temps, adjacency).where("reason = 'name_not_found'")
    names = {(r.name, r.state) for r in unmatched.collect()}
    found = temperatures.name_suggestions(temps, adjacency).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _plain(names, labels)
    return found


def test_planted_misspellings(spark):
    known = ["Alder County", "Alden County", "Al County", "Østerdal County", "Saint Clair County", "A", "Very " * 40 + "Long County"]
    adjacency = spark.createDataFrame([(i, f"{n}, OH", str(39000 + i)) for i, n in enumerate(known)] + [(90, "Birch County, TX", "48001"), (91, "No state", "1")],
                                      "line_no long, county_name string, county_geoid string")
    asked = ["Aldr County", "alder county ", "Alde County", "Osterdal Conty", "Saint Claire Country", "", "B", "Birch County", "lder Countyy", "Very " * 40 + "Lng Count",
             "xyAlder County", "Aldxyer County", "Alder County"]
    temps = spark.createDataFrame([(n, "Ohio") for n in asked] * 2, "name string, state string").selectExpr(
        "'x' AS id", "name", "state", "'1' AS value", "'1' AS anomaly_1901_2000", "'1' AS rank", "'1' AS mean_1901_2000")
    found = _check(spark, temps, adjacency)
    assert {r.suggestion for r in found if r.name == "Alde County"} == {"Alder County, OH", "Alden County, OH"}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_given_tables(spark, data_root, folder):
    read = lambda name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")
    _check(spark, read("county_temperature"), read("county_adjacency"))
    assert jobs.county_name_suggestions(spark, f"{data_root}/{folder}").columns == ["name", "state", "suggestion", "county_geoid", "distance"]
