"""Correlation, scaling, split and the Lasso fit against brute-force computations,
and list cells through text and back."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countyscope import jobs
from countyscope.functions.lists import parse_number_list_lenient, parse_number_list_strict, render_list_text
from countyscope.operators.correlation import correlation_matrix
from countyscope.operators.linear import fit_lasso
from countyscope.operators.split import assign_split
from countyscope.plans import modelling


def _pairwise(pdf: pd.DataFrame, a: str, b: str):
    both = pd.DataFrame({"a": pdf[a], "b": pdf[b]}).dropna()
    n = len(both)
    if n < 2 or both["a"].nunique() < 2 or both["b"].nunique() < 2:
        return n, None
    return n, float(np.corrcoef(both["a"], both["b"])[0, 1])


def _check_matrix(matrix, pdf, columns):
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in matrix.collect()}
    assert len(got) == len(columns) ** 2
    for a in columns:
        for b in columns:
            n, r = _pairwise(pdf, a, b)
            gn, gr = got[(a, b)]
            assert gn == n, (a, b)
            if r is None:
                assert gr is None, (a, b, gr)
            else:
                assert gr == pytest.approx(r, rel=1e-9, abs=1e-9), (a, b)


def test_correlation_with_gaps_and_constants(spark):
    rows = [
        (1.0, 2.0, 5.0, None), (2.0, None, 5.0, 1.0), (3.0, 7.0, 5.0, 2.0),
        (None, 1.0, 5.0, 3.0), (5.0, 3.0, 5.0, None), (6.0, 8.0, None, 9.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3)
    _check_matrix(correlation_matrix(df, ["a", "b", "c", "d"]), pd.DataFrame(rows, columns=list("abcd")), list("abcd"))


def test_correlation_of_the_county_table(spark, small_tables):
    table = jobs.county_modelling_table(spark, small_tables)
    columns = [f.name for f in table.schema.fields if f.dataType.typeName() in ("long", "double", "integer")]
    pdf = table.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]).toPandas()
    _check_matrix(jobs.county_correlations_all(spark, small_tables), pdf, columns)


def test_split_is_exact_and_ignores_order(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("fips_code"), (F.col("id") % 7).cast("double").alias("x"))
    a = {r["fips_code"]: r["is_test"] for r in assign_split(df, 0.2, 1).collect()}
    b = {r["fips_code"]: r["is_test"] for r in assign_split(df.repartition(5).orderBy(F.rand(3)), 0.2, 1).collect()}
    assert sum(a.values()) == math.ceil(0.2 * 1003)
    assert a == b
    c = {r["fips_code"]: r["is_test"] for r in assign_split(df, 0.2, 2).collect()}
    assert sum(c.values()) == sum(a.values()) and c != a


def test_standardized_features_use_population_deviation(spark, small_tables):
    table = jobs.county_modelling_table(spark, small_tables)
    rows, features = modelling.complete_feature_rows(table)
    pdf = rows.toPandas()
    got = jobs.standardized_model_features(spark, small_tables).toPandas()
    for f in features[:6]:
        sd = pdf[f].std(ddof=0)
        expected = sorted(((pdf[f] - pdf[f].mean()) / sd).tolist()) if sd > 0 else [0.0] * len(pdf)
        assert sorted(got[got["feature"] == f]["z"]) == pytest.approx(expected, abs=1e-9)


def test_lasso_meets_its_optimality_conditions(spark, small_tables):
    table = jobs.county_modelling_table(spark, small_tables)
    model = modelling.fit_model(table)
    train = model.train.toPandas()
    x = train[list(model.features)].to_numpy()
    y = train["label"].to_numpy()
    w, b = np.array(model.fit.weights), model.fit.intercept
    residual = y - b - x @ w
    assert abs(residual.mean()) < 1e-6 * max(1.0, abs(y).max())
    grad = x.T @ residual / len(y)
    alpha = modelling.ALPHA
    scale = max(1.0, abs(y).max())
    for g, wj in zip(grad, w):
        if wj != 0:
            assert g == pytest.approx(alpha * np.sign(wj), abs=1e-4 * scale)
        else:
            assert abs(g) <= alpha + 1e-4 * scale


def test_one_feature_lasso_closed_form(spark):
    xs = np.linspace(0.0, 1.0, 41)
    ys = 3.0 * xs + 1.0 + np.sin(np.arange(41))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, label double")
    fit = fit_lasso(df, ["x"], "label", alpha=0.1)
    xc, yc = xs - xs.mean(), ys - ys.mean()
    sxy, sxx = (xc * yc).mean(), (xc * xc).mean()
    w = np.sign(sxy) * max(abs(sxy) - 0.1, 0.0) / sxx
    assert fit.weights[0] == pytest.approx(w, abs=1e-6)
    assert fit.intercept == pytest.approx(ys.mean() - w * xs.mean(), abs=1e-6)


def test_number_lists_through_text_and_back(spark):
    df = spark.createDataFrame([([1.5, 2.0, None],), ([],), (None,), ([0.1, -3e-05],)], "v array<double>")
    text = df.select("v", render_list_text("v").alias("t"))
    back = text.select("v", "t", parse_number_list_lenient("t").alias("lenient")).collect()
    for r in back:
        if r["v"] is None:
            assert r["t"] is None and r["lenient"] == [None]
        else:
            assert r["lenient"] == r["v"], (r["t"], r["lenient"])


def test_lenient_and_strict_rules(spark):
    cells = spark.createDataFrame([("[1, x]",), ("7",), ("[]",), ("[nan, 2]",)], "t string")
    got = [r["p"] for r in cells.select(parse_number_list_lenient("t").alias("p")).collect()]
    assert got == [[], [7.0], [], [None, 2.0]]
    with pytest.raises(Exception):
        spark.createDataFrame([("[1, x]",)], "t string").select(parse_number_list_strict("t")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("[]",)], "t string").select(parse_number_list_strict("t")).collect()


def test_regression_metrics(spark):
    from countyscope.operators.linear import regression_metrics

    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0), (5.0, 5.0)], "label double, prediction double")
    row = regression_metrics(df).first()
    assert row["mae"] == pytest.approx(1.0)
    assert row["rmse"] == pytest.approx(math.sqrt(5.0 / 3.0))
