"""Explanations of any fitted model, and the model reports, against plain computations on made-up tables."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from countyscope.operators import explain
from countyscope.operators.linear import LinearFit
from countyscope.plans import county_table, modelling

NAMES = [f"f{i}" for i in range(40)]


@pytest.fixture(scope="module")
def wide_rows(spark):
    x = np.random.default_rng(5).random((90, 40)).round(3)
    data = [(i, float(v @ np.arange(40)), *map(float, v)) for i, v in enumerate(x)]
    return spark.createDataFrame(data, "fips_code long, label double, " + ", ".join(f"{n} double" for n in NAMES)).repartition(3)


@pytest.fixture(scope="module")
def models(wide_rows):
    """A linear model in two forms, and a forest that has seen the same rows."""
    assembler = VectorAssembler(inputCols=NAMES, outputCol="_features")
    pipeline = Pipeline(stages=[assembler, LinearRegression(featuresCol="_features")]).fit(wide_rows)
    fitted = pipeline.stages[-1]
    own = LinearFit(tuple(NAMES), float(fitted.intercept), tuple(map(float, fitted.coefficients)))
    return {"own": own, "pipeline": pipeline, "forest": explain.fit_forest(wide_rows, NAMES, trees=10)}


def test_forty_features_permuted(wide_rows, models):
    found = {(r.model, r.feature): r for r in explain.permutation_importance(models, wide_rows, repeats=4).collect()}
    assert len(found) == 3 * 40
    for name in NAMES:
        assert found["own", name].importance_mean == pytest.approx(found["pipeline", name].importance_mean, abs=1e-9)
    assert found["own", "f39"]["rank"] <= 5 and found["forest", "f39"].importance_mean > 0
    unused = {f for f, v in zip(NAMES, models["forest"].stages[-1].featureImportances.toArray()) if v == 0}
    assert all(found["forest", f].importance_mean == 0 for f in unused)


def test_constant_labels_have_no_importance(wide_rows, models):
    flat = wide_rows.withColumn("label", wide_rows.fips_code * 0.0)
    assert {r.importance_mean for r in explain.permutation_importance(models["own"], flat, repeats=2).collect()} == {None}


def test_curves_equal_rescored_rows(spark, wide_rows, models):
    curves = explain.partial_dependence(models, wide_rows, ["f39", "f2"], grid_size=5).collect()
    assert len(curves) == 3 * 2 * 5
    pdf = wide_rows.toPandas()
    for r in curves:
        changed = spark.createDataFrame(pdf.assign(**{r.feature: r.grid_value}))
        expected = np.mean([p[0] for p in explain.with_prediction(models[r.model], changed).select("prediction").collect()])
        assert r.average_prediction == pytest.approx(expected)


def test_curves_of_known_models_make_no_changed_rows(wide_rows, models, monkeypatch):
    rescored, made = explain._rescored, []
    monkeypatch.setattr(explain, "_rescored", lambda *args: made.append(args) or rescored(*args))
    known = {name: models[name] for name in ("own", "forest")}
    assert explain.partial_dependence(known, wide_rows, ["f39", "f2"], grid_size=5).count() == 2 * 2 * 5
    assert len(made) == 1  # the rows as they are


def test_local_explanations_of_a_forest(wide_rows, models):
    asked = wide_rows.where("fips_code < 4")
    found = explain.lime_explanations(models, wide_rows, asked, "fips_code", samples=400, num_features=3).collect()
    assert len(found) == 3 * 4 * 3
    scored = {r.fips_code: r.prediction for r in explain.with_prediction(models["forest"], asked).collect()}
    assert all(r.model_prediction == pytest.approx(scored[r.fips_code]) for r in found if r.model == "forest")
    own, same = ([tuple(r)[1:5] for r in found if r.model == m] for m in ("own", "pipeline"))
    assert sorted(own) == sorted(same)


def test_neighbours_are_fitted_where_they_are_drawn(wide_rows, models, capsys):
    asked = wide_rows.where("fips_code < 2")
    # More neighbours than an Arrow batch holds.
    found = explain.lime_explanations(models["own"], wide_rows, asked, "fips_code", samples=10_500, num_features=2)
    found.explain()
    between = capsys.readouterr().out.split("MapInArrow")[1]
    assert "Exchange" not in between and found.count() == 2 * 2


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(8)
    names = [modelling.ID, modelling.TARGET, modelling.FILLED, *"abcdef", *modelling.DROPPED_COLUMNS]
    x = rng.random((50, 6))
    rows = [(i, float(20 * v[0] - 9 * v[3] + v[5]), i % 3, *map(float, v), *[0.0] * len(modelling.DROPPED_COLUMNS)) for i, v in enumerate(x)]
    return modelling.fit_model(spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n in names[:3:2] else 'double'}" for n in names)))


def test_reports_of_a_fitted_model(fitted):
    test, weights = fitted.test.toPandas(), np.array(fitted.fit.weights)
    error = (test.label - fitted.fit.intercept - test[fitted.features] @ weights).to_numpy()
    errors = (np.abs(error).mean(), np.sqrt((error ** 2).mean()))
    metrics = modelling.test_metrics(fitted).first()
    assert metrics[:2] == (40, 10) and metrics[2:] == pytest.approx(errors)

    ranking = [tuple(r) for r in modelling.coefficient_ranking(fitted).orderBy("rank").collect()]
    order = sorted(range(7), key=lambda j: (-abs(weights[j]), fitted.features[j]))
    assert ranking == [(fitted.features[j], weights[j], abs(weights[j]), k + 1) for k, j in enumerate(order)]

    report = modelling.run_report(fitted).first()
    assert report[1:4] == (50, 40, 10) and report[4:6] == pytest.approx(errors)
    assert len(report.chosen_features) == 5 and {"a", "d"} <= set(report.chosen_features)
    assert report.chosen_features == [f for f in fitted.features if f in report.chosen_features]

    means = fitted.train.toPandas()[fitted.features].mean()
    expected = (np.abs(test[fitted.features] - means) * np.abs(weights)).mean()
    summary = modelling.shap_summary(fitted).toPandas().set_index("feature")
    assert np.allclose(summary.mean_abs_shap[fitted.features], expected)


def test_explanations_cover_both_models(fitted):
    models = modelling.both_models(fitted)
    features, curves = modelling.model_explanations(fitted, models)
    rows = {(r.model, r.feature): r for r in features.collect()}
    assert len(rows) == 2 * 7 and all(r.effect >= 0 for r in rows.values())
    unused = [f for f, w in zip(fitted.features, fitted.fit.weights) if w == 0]
    assert all(rows["lasso", f][2:4] == (0, 0) and rows["lasso", f].effect == 0 for f in unused)
    assert rows["lasso", "a"]["rank"] == rows["forest", "a"]["rank"] == 1
    swept = curves.where("model = 'lasso' AND feature = 'a'").toPandas()
    assert np.allclose(np.ptp(swept.average_prediction), rows["lasso", "a"].effect)


def test_correlation_grid_as_text(spark):
    x = np.random.default_rng(3).random((30, 3))
    table = spark.createDataFrame([tuple(map(float, v)) for v in x], "a double, b double, c double")
    grid = county_table.correlation_grid(table).orderBy("position").toPandas()
    assert np.allclose(grid[["a", "b", "c"]].astype(float), np.corrcoef(x.T))
