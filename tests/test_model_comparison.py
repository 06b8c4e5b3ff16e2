"""Model comparison and county matching on made-up county tables."""

import threading

import numpy as np
import pytest

from countyscope.operators.split import assign_folds
from countyscope.plans import modelling


def _table(spark, x, facilities, hours):
    names = [modelling.ID, modelling.TARGET, modelling.FILLED, "a", "b", *modelling.DROPPED_COLUMNS]
    rows = [(i // 2, float(h), f, *map(float, v), *[0.0] * len(modelling.DROPPED_COLUMNS)) for i, (v, f, h) in enumerate(zip(x, facilities, hours))]
    types = ["long", "double", "long"] + ["double"] * (len(names) - 3)
    return spark.createDataFrame(rows, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 12, (60, 2)).astype(float)
    return x, [None if i % 3 else 1 + i % 2 for i in range(60)], 10 * x[:, 0] + rng.random(60)


def test_each_county_meets_its_nearest(spark, numbers):
    x, facilities, hours = numbers
    scaled = (x - x.min(0)) / (x.max(0) - x.min(0))
    expected = []
    for i in range(0, 60, 3):
        others = [(np.sqrt(((scaled[i] - scaled[j]) ** 2).sum()), j // 2, hours[j]) for j in range(60) if j % 3]
        distance, fips, match = min(others)
        expected.append((i // 2, hours[i], fips, match, distance, hours[i] - match))
    got = sorted(map(tuple, modelling.matched_comparison(_table(spark, x, facilities, hours)).collect()))
    assert np.allclose(got, sorted(expected))


def test_blocks_of_any_size_give_the_same_matches(spark, numbers):
    table = _table(spark, *numbers)
    whole, cut = (sorted(map(tuple, modelling.matched_comparison(table, block_rows=n).collect())) for n in (8192, 7))
    assert len(whole) == 20 and whole == cut


def test_without_a_county_to_match(spark, numbers):
    x, _, hours = numbers
    rows = modelling.matched_comparison(_table(spark, x[:4], [1, 2, 3, 4], hours[:4])).collect()
    assert len(rows) == 4 and all(tuple(r)[2:] == (None,) * 4 for r in rows)


def test_folds_are_even_and_ignore_row_order(spark):
    df = spark.range(103).selectExpr("id", "id % 7 as v")
    folds = {r.id: r.fold for r in assign_folds(df).collect()}
    assert sorted(np.bincount(list(folds.values()))) == [20, 20, 21, 21, 21]
    assert folds == {r.id: r.fold for r in assign_folds(df.orderBy("v").repartition(5)).collect()}


def test_comparison_prefers_a_model_where_one_fits(spark, numbers):
    scores = {r.model: r for r in modelling.model_comparison(_table(spark, *numbers)).collect()}
    assert {r.n_rows for r in scores.values()} == {60}
    assert all(r.mae <= r.rmse for r in scores.values())
    assert scores["lasso"].r2 > 0.9 and scores["forest"].r2 > 0.8 and scores["mean"].r2 <= 0 and scores["mean"]["rank"] == 3


def test_folds_are_fitted_side_by_side(spark, numbers, monkeypatch):
    fit, all_started = modelling.fit_forest, threading.Barrier(5)

    def waiting(*args, **options):
        all_started.wait(timeout=60)
        return fit(*args, **options)

    monkeypatch.setattr(modelling, "fit_forest", waiting)
    assert modelling.model_comparison(_table(spark, *numbers)).count() == 3
