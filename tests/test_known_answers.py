"""Explanations, list cells, strict pivots and stored tables on small rows with known answers."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.functions.lists import count_names_in_text
from countyscope.operators import explain, percentiles, split
from countyscope.operators.linear import LinearFit
from countyscope.operators.reshape import pivot_strict
from countyscope.session import shuffle_setting
from countyscope.sources.sinks import append_rows, read_stored_table, write_table

MODEL = LinearFit(("a", "b", "c"), 1.0, (2.0, 0.0, -0.5))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.random((120, 3)).round(3)
    data = [(i, float(1 + 2 * a - 0.5 * c), *map(float, (a, b, c))) for i, (a, b, c) in enumerate(x)]
    return spark.createDataFrame(data + data[:2], "fips_code long, label double, a double, b double, c double").repartition(3)


def test_permutation_importance(rows):
    found = {r.feature: r for r in explain.permutation_importance(MODEL, rows, repeats=20).collect()}
    pdf = rows.toPandas()
    spread = ((pdf.label - pdf.label.mean()) ** 2).sum()
    for feature, weight in (("a", 2.0), ("c", -0.5)):
        # A random permutation moves each value by twice its variance on average.
        expected = 2 * weight ** 2 * ((pdf[feature] - pdf[feature].mean()) ** 2).sum() / spread
        assert found[feature].importance_mean == pytest.approx(expected, rel=0.15)
    assert (found["b"].importance_mean, found["b"].importance_std) == (0.0, 0.0)
    assert [found[f]["rank"] for f in "acb"] == [1, 2, 3]


def test_ranks_form_a_permutation(spark):
    drawn = spark.range(5000).select(F.xxhash64("id").alias("_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("repeat"))
    ranked = split.overall_rank(drawn, "_id", "_rank").where("repeat = 1").orderBy("_id").collect()
    assert [r["_rank"] for r in ranked] == list(range(1, 5001))


def test_partial_dependence(rows):
    pdf = rows.toPandas()
    for r in explain.partial_dependence(MODEL, rows, ["a"]).collect():
        expected = (1 + 2 * r.grid_value - 0.5 * pdf.c).mean()
        assert r.average_prediction == pytest.approx(expected)


def test_percentiles_match_a_sorted_column(spark):
    rng = np.random.default_rng(2)
    columns = {"few": rng.integers(0, 5, 3000).astype(float), "many": rng.normal(size=3000)}
    df = spark.createDataFrame([(a, b, None) for a, b in zip(*[c.tolist() for c in columns.values()])] + [(None, 7.0, None)],
                               "few double, many double, none double").repartition(4)
    columns["many"] = np.append(columns["many"], 7.0)
    few, many, none = percentiles.exact_percentiles(df, ["few", "many", "none"], [0, 0.05, 0.5, 0.95, 1])
    assert few == pytest.approx(np.percentile(columns["few"], [0, 5, 50, 95, 100]))
    assert many == pytest.approx(np.percentile(columns["many"], [0, 5, 50, 95, 100]))
    assert none is None


def test_elimination_drops_the_weakest_first(rows):
    found = {r.feature: (r.kept, r.dropped_round) for r in explain.recursive_elimination(rows, ["a", "b", "c"], keep=1, alpha=0.001).collect()}
    assert found == {"b": (False, 1), "c": (False, 2), "a": (True, None)}


def test_forest_puts_the_dominant_feature_first(rows):
    found = explain.forest_importance(rows, ["a", "b", "c"], trees=5).orderBy("rank").collect()
    assert found[0].feature == "a" and sum(r.importance for r in found) == pytest.approx(1)


def test_local_explanations_keep_repeated_rows(rows):
    asked = rows.where("fips_code < 3")
    found = explain.lime_explanations(MODEL, rows, asked, "fips_code", samples=500, num_features=2).collect()
    assert len(found) == 2 * asked.count() == 10
    assert {r.feature for r in found} == {"a", "c"}
    assert all(r.model_prediction == pytest.approx(r.local_prediction, abs=0.6) for r in found)


def test_ridge_penalty_is_the_documented_one():
    rng = np.random.default_rng(1)
    x, y, w = rng.normal(size=(40, 2)), rng.normal(size=40), rng.random(40)
    coef, intercept, _ = explain._weighted_ridge(x, y, w, 1.0)
    residual = y - intercept - x @ coef
    assert np.allclose((x * w[:, None]).T @ residual, coef) and w @ residual == pytest.approx(0)


@pytest.mark.parametrize("text, count", [
    ("['" + "x" * 100_000 + "']", 1), ("[" + ", ".join(["'a'"] * 20_000) + "]", 20_000), ("""['a, b', "O'N", 'it\\'s']""", 3),
    ("[]", 0), (None, 0), ("nan", 0), ("['open", 0), ("['a' 'b']", 0), ("['a', ]", 1),
])
def test_names_in_list_cells(spark, text, count):
    assert spark.createDataFrame([(text,)], "t string").select(count_names_in_text("t")).first()[0] == count


def test_repeated_cell_fails_every_read(spark):
    cells = spark.createDataFrame([("1", "x", "5"), ("1", "x", "6"), ("2", "x", "7"), ("2", None, None), ("2", None, None)], "k string, a string, v string")
    for read in (lambda w: w.count(), lambda w: w.select("fips_code").collect(), lambda w: w.collect()):
        with pytest.raises(PySparkException, match="repeated cell at key 1"):
            read(pivot_strict(cells, "k", F.col("a"), "v"))
    assert pivot_strict(cells.where("k = '2'"), "k", F.col("a"), "v").collect() == [("2", "7")]


def test_cluster_keeps_its_shuffle_partitions():
    assert shuffle_setting("yarn", None) == shuffle_setting("local-cluster[2,1,1024]", None) == {}
    assert shuffle_setting("local[4]", None) == {"spark.sql.shuffle.partitions": "8"}
    assert shuffle_setting("yarn", 500) == {"spark.sql.shuffle.partitions": "500"}


def test_failed_job_leaves_the_stored_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    with pytest.raises(PySparkException):
        write_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("no"))).otherwise(F.col("id")).alias("id")), path)
    assert read_stored_table(spark, path).count() == 5


def test_jobs_are_stored_and_runs_recorded(spark, tiny_tables, tmp_path):
    jobs.store(jobs.county_outage_rollup, spark, tiny_tables, str(tmp_path / "rollup"))
    stored = read_stored_table(spark, str(tmp_path / "rollup"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.county_outage_rollup(spark, tiny_tables).collect()))
    history = str(tmp_path / "runs")
    first = spark.createDataFrame([(1,)], "n int")
    append_rows(first, history)
    append_rows(first, history)
    assert spark.read.parquet(history).count() == 2
