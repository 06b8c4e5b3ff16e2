"""The random forest on made-up rows: trees cut in tasks or from added histograms, and rows dealt out in any way."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from countyscope.operators import explain
from countyscope.operators.forest import fit_trees, grown


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(4).random((900, 4)).round(2)
    return spark.createDataFrame([(float(30 * a + (b > 0.5) * c), *map(float, (a, b, c, d))) for a, b, c, d in x],
                                 "label double, a double, b double, c double, d double")


def _fitted(rows, **options):
    assembled = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="_features").transform(rows)
    model = fit_trees(assembled, "_features", "label", 5, 1, 30, 64, **options)
    return model, np.array(sorted(r.prediction for r in model.transform(assembled).collect()))


def test_wide_nodes_are_cut_alike_in_tasks_and_from_histograms(rows):
    (whole, one), (parted, two) = _fitted(rows), _fitted(rows, task_rows=100)
    assert np.allclose(one, two) and np.allclose(whole.featureImportances.toArray(), parted.featureImportances.toArray())
    assert whole.featureImportances.toArray().argmax() == 0


def test_the_same_rows_give_the_same_forest(rows):
    first, second = (explain.forest_importance(r, list("abcd"), trees=5).collect() for r in (rows.repartition(3), rows.orderBy("b").repartition(7)))
    assert first == second


def test_constant_labels_make_a_single_leaf(rows):
    for size in (1 << 18, 100):
        model, predicted = _fitted(rows.selectExpr("7.1D as label", "a", "b", "c", "d"), task_rows=size)
        assert [len(t.left) for t in model.trees] == [1] * 5 and np.allclose(predicted, 7.1)


def test_a_tree_parts_all_rows_that_differ():
    bins = np.array([[i % 16, i // 16] for i in range(256)], np.uint8)
    y = np.random.default_rng(0).random(256)
    tree, gains = grown(bins, y, np.ones(256), 30)
    assert np.allclose(tree.value[tree.leaves(bins)], y) and gains.sum() == pytest.approx(256 * y.var())


def test_changes_of_a_swept_feature_equal_changed_rows():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 9, (200, 3)).astype(np.uint8)
    tree, _ = grown(bins, rng.random(200) + bins[:, 0], np.ones(200), 30)
    changes = np.zeros((3, 257))
    tree.add_changes(bins, changes)
    for j in range(3):
        for value in range(10):
            moved = bins.copy()
            moved[:, j] = value
            expected = tree.value[tree.leaves(moved)].sum() - tree.value[tree.leaves(bins)].sum()
            assert np.cumsum(changes[j])[value] == pytest.approx(expected, abs=1e-9)
