"""Boosting against a plain computation on small made-up tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from gridcast.operators import boosting
from gridcast.operators.boosting import boost

PLAIN = dict(max_rounds=3, learning_rate=0.1, max_depth=1, min_rows_per_leaf=1, row_sample=1.0, feature_sample=1.0, patience=3)


def fitted(spark, rows, preset):
    table = spark.createDataFrame(rows, "x double, y double, fit boolean, valid boolean")
    model, rmse = boost(table, ["x"], "y", "fit", "valid", preset, seed=1)
    return model, rmse, [r["Predicted"] for r in model.predict(table).orderBy("y").collect()]


def test_every_tree_is_shrunk(spark):
    # Each round takes a tenth of what is left to the two group means, 0 and 10, from the mean 5.
    _, rmse, predicted = fitted(spark, [(1.0, 0.0, True, True), (2.0, 10.0, True, True)], PLAIN)
    assert predicted == pytest.approx([5 * 0.9 ** 3, 10 - 5 * 0.9 ** 3])
    assert rmse == pytest.approx([5 * 0.9, 5 * 0.81, 5 * 0.729])


def test_patience_ends_the_fit(spark):
    # Validation labels contradict the others, so the first round is the best.
    rows = [(1.0, 0.0, True, False), (2.0, 10.0, True, False), (1.0, 10.0, False, True), (2.0, 0.0, False, True)]
    model, rmse, _ = fitted(spark, rows, PLAIN | {"max_rounds": 50, "patience": 4})
    assert len(rmse) == 5 and rmse == sorted(rmse) and len(model.trees) == 2


def test_missing_values_and_constant_labels(spark):
    rows = [(None, 8.0, True, True), (float("nan"), 8.0, True, True), (1.0, 2.0, True, True), (3.0, 2.0, True, True)]
    _, rmse, predicted = fitted(spark, rows, PLAIN | {"max_rounds": 60, "patience": 60})
    assert np.allclose(predicted, [2, 2, 8, 8], atol=0.1) and len(rmse) == 60
    same = [(None, 4.0, True, True), (None, 4.0, True, True)]
    assert fitted(spark, same, PLAIN)[2] == [4.0, 4.0]


def test_edges_are_quantiles_whatever_the_number_of_partitions(spark):
    rng = np.random.default_rng(3)
    few, many = rng.integers(0, 9, 20_000).astype(float), rng.normal(size=20_000)
    few[::7] = np.nan
    rows = spark.createDataFrame(pd.DataFrame({"few": few, "many": many, "none": np.nan})).repartition(7)
    found = boosting.bin_edges(rows, ["few", "many", "none"])
    assert set(found[0]) <= set(range(9)) and len(found[0]) >= 8 and len(found[2]) == 0
    ranks = np.searchsorted(np.sort(many), found[1], side="right") / len(many)
    assert np.allclose(ranks, np.arange(1, 64) / 64, atol=1 / 1000)


def test_driver_gets_one_histogram_for_all_partitions(spark, monkeypatch):
    x, seen = np.tile([0, 1], 50)[:, None].astype(np.uint8), []
    block = (0, x, x[:, 0] - 0.5, np.ones(100, bool), np.ones(100, bool))
    blocks = spark.sparkContext.parallelize([block] * 40, 20)
    collect = RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: seen.append(collect(rdd)) or seen[-1])
    one = boosting.histogram(boosting.Tree.of_size(1), [0], np.array([0]), 1.0, [1])
    found, error = boosting.summed(blocks, one)
    assert sum(part.size for _, (part, _) in seen[0]) == found.size and len(seen) == 1
    assert found[:, 0, 0, :2].tolist() == [[2000, 2000], [-1000, 1000]] and error == 1000


def tabulated(x, cuts):
    """Bins as the learner makes them: the last one holds missing values."""
    return np.stack([np.where(np.isnan(c), boosting.BINS, np.searchsorted(e, c)) for c, e in zip(x.T, cuts)], axis=1).astype(np.uint8)


def grown(x, y, preset, cuts):
    """A tree on all rows at once, and the number of passes it took."""
    preset = boosting.DEFAULTS | {"learning_rate": 1.0, "min_rows_per_leaf": 1} | preset
    bins, passes, used = tabulated(x, cuts), [], np.arange(x.shape[1])
    block = (0, bins, y, np.ones(len(y), bool), np.ones(len(y), bool))

    def count(tree, nodes):
        passes.append(nodes)
        return boosting.histogram(tree, nodes, used, 1.0, [1])(block)[0]

    return boosting.grow(count(boosting.Tree.of_size(1), [0]), count, used, cuts, preset), len(passes)


def all_splits(x, y, rows, cuts, least):
    """Every split of some rows: ``(gain, mask of those going left)``, by the definition."""
    def loss(part):
        return ((y[part] - y[part].mean()) ** 2).sum() if part.any() else 0.0

    for f, edges in enumerate(cuts):
        for cut in [*edges, np.inf]:
            for missing_left in (False, True):
                left = rows & np.where(np.isnan(x[:, f]), missing_left, x[:, f] <= cut)
                if min(left.sum(), (rows & ~left).sum()) >= least:
                    yield loss(rows) - loss(left) - loss(rows & ~left), left


@pytest.fixture(scope="module")
def table():
    # Made-up rows with a steep corner, so that one branch grows much deeper than others.
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, (600, 3)).astype(float)
    y = np.where(x[:, 0] > 14, 2.0 ** (x[:, 0] - 10) + x[:, 1], x[:, 2] / 10) + rng.random(600)
    x[rng.random((600, 3)) < 0.1] = np.nan
    return x, y - y.mean(), [np.arange(0.0, 19.0)] * 3


def test_leaf_growth_takes_the_leaf_that_gains_most(table):
    x, y, cuts = table
    parts = [np.ones(len(y), bool)]
    while len(parts) < 24:
        found = [max(all_splits(x, y, rows, cuts, 5), key=lambda s: s[0], default=(0, None)) for rows in parts]
        n = max(range(len(parts)), key=lambda i: found[i][0])
        parts[n:n + 1] = [found[n][1], parts[n] & ~found[n][1]]
    expected = np.zeros(len(y))
    for rows in parts:
        expected[rows] = y[rows].mean()
    tree, passes = grown(x, y, dict(growth="leaf", max_leaves=24, min_rows_per_leaf=5), cuts)
    assert (tree.feature < 0).sum() == 24 and passes < 16
    assert np.allclose(tree.value[boosting.leaves(x, tree.routes(tree.threshold))], expected)
    assert np.allclose(tree.value[boosting.leaves(tabulated(x, cuts), tree.routes(tree.bin))], expected)


def test_symmetric_growth_splits_whole_levels(table):
    x, y, cuts = table
    code = np.zeros(len(y), int)
    for _ in range(4):
        # Each level takes the split that leaves the least squared error over all of its cells.
        def left_over(side):
            cell = 2 * code + side
            sizes, sums = np.bincount(cell), np.bincount(cell, y)
            return (y ** 2).sum() - (sums ** 2 / np.maximum(sizes, 1)).sum()

        sides = [np.where(np.isnan(x[:, f]), right, x[:, f] > cut) for f in range(3) for cut in [*cuts[f], np.inf] for right in (0, 1)]
        code = 2 * code + min(sides, key=left_over).astype(int)
    expected = (np.bincount(code, y) / np.maximum(np.bincount(code), 1))[code]
    tree, passes = grown(x, y, dict(growth="symmetric", max_depth=4), cuts)
    assert tree.levels == 4 and passes == 4 and len(tree.left) == 31
    at = boosting.leaves(x, tree.routes(tree.threshold))
    assert np.allclose(tree.value[at], expected)
    tree.levels = 0
    assert (boosting.leaves(x, tree.routes(tree.threshold)) == at).all()


def test_penalties_by_hand():
    # Two rows of -3 and three of 4: sums -6 and 12, less 1 each, over 2 + 2 and 3 + 2.
    x, y, cuts = np.array([[1.0], [1], [2], [2], [2]]), np.array([-3.0, -3, 4, 4, 4]), [np.array([1.0])]
    # Gain: 25 / 4 + 121 / 5 - 25 / 7.
    gain = 25 / 4 + 121 / 5 - 25 / 7
    tree, _ = grown(x, y, dict(max_depth=1, l1=1.0, l2=2.0, min_gain=gain - 0.01), cuts)
    assert tree.value[1:].tolist() == pytest.approx([-5 / 4, 11 / 5]) and tree.gain[0] == pytest.approx(gain)
    assert len(grown(x, y, dict(max_depth=1, l1=1.0, l2=2.0, min_gain=gain + 0.01), cuts)[0].left) == 1


def test_missing_values_go_where_they_belong():
    x = np.array([[np.nan], [1], [2], [3], [4]])
    tree, _ = grown(x, np.array([-1.0, -1, -1, 1.5, 1.5]), dict(max_depth=3), [np.array([1.0, 2, 3])])
    assert len(tree.left) == 3 and tree.missing_left[0] and tree.threshold[0] == 2
    tree, _ = grown(x, np.array([4.0, -1, -1, -1, -1]), dict(max_depth=3), [np.array([1.0, 2, 3])])
    assert len(tree.left) == 3 and not tree.missing_left[0] and tree.value[2] == 4


@pytest.mark.parametrize("growth", [dict(growth="symmetric", max_depth=2), dict(growth="level", max_depth=2), dict(growth="leaf", max_leaves=4)])
def test_prediction_changes(spark, tmp_path, growth):
    # a moves the label by 6 and b by 2, each in half of the rows: squares of 3 and 1 on every row.
    x = np.array([[a, b] for a in (0.0, 1.0) for b in (0.0, 1.0)] * 5)
    y = 6 * x[:, 0] + 2 * x[:, 1] - 4
    tree, _ = grown(x, y, growth, [np.array([0.0]), np.array([0.0])])
    model = boosting.BoostedTrees(["a", "b"], [tree])
    assert model.prediction_changes() == pytest.approx({"a": 9.0 * 20, "b": 1.0 * 20})
    model.save(spark, str(tmp_path / "model"))
    again = boosting.BoostedTrees.load(spark, str(tmp_path / "model"))
    assert again.prediction_changes() == model.prediction_changes() and again.trees[0].levels == tree.levels
    table = spark.createDataFrame([(0.0, 1.0), (1.0, 0.0)], "a double, b double")
    assert sorted(r.Predicted for r in again.predict(table).collect()) == pytest.approx([-2, 2])


def test_prediction_changes_part_features_that_go_together():
    # a moves the label by 4 and b by 2: 80% and 20% in squares. The first split gets most of the gain, as b mostly follows a.
    x = np.array([[0.0, 0]] * 9 + [[1, 1]] * 9 + [[0, 1], [1, 0]])
    tree, _ = grown(x, 4 * x[:, 0] + 2 * x[:, 1] - 3, dict(growth="symmetric", max_depth=2), [np.array([0.0]), np.array([0.0])])
    change = boosting.BoostedTrees(["a", "b"], [tree]).prediction_changes()
    assert change["a"] / sum(change.values()) == pytest.approx(0.8)
    assert tree.gain[tree.feature == 0].sum() / tree.gain.sum() == pytest.approx(156.8 / 164)
