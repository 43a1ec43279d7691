"""The per-customer learners against brute force and their stated laws."""

from __future__ import annotations

import io

import numpy as np
import pytest

from spendcast.operators import learners as L


def _best_split_brute(X, y):
    best = (0.0, None, None)
    base = ((y - y.mean()) ** 2).sum()
    for f in range(X.shape[1]):
        vals = np.unique(X[:, f])
        for a, b in zip(vals[:-1], vals[1:]):
            t = (a + b) / 2
            left, right = y[X[:, f] <= t], y[X[:, f] > t]
            sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
            if base - sse > best[0] + 1e-9:
                best = (base - sse, f, t)
    return best


@pytest.mark.parametrize("seed", range(5))
def test_first_split_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    X = rng.integers(0, 6, size=(30, 4)).astype(float)
    y = rng.normal(size=30) + 3 * (X[:, 2] > 2)
    tree = L.grow_trees(X, y, np.ones((1, 30)), max_depth=1)
    gain, f, t = _best_split_brute(X, y)
    assert tree.feature[0, 0] == f
    assert tree.threshold[0, 0] == pytest.approx(t)


def test_deep_tree_fits_distinct_rows_exactly():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(20, 3))
    y = rng.normal(size=20)
    tree = L.grow_trees(X, y, np.ones((1, 20)), max_depth=10)
    assert np.allclose(tree.predict(X)[0], y)


def test_forest_predictions_stay_in_train_range_and_roundtrip():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(25, 9))
    y = rng.normal(size=25) * 100
    forest = L.fit_forest(X, y, n_trees=50, max_depth=6, seed=42)
    grid = rng.normal(size=(200, 9)) * 10
    p = L.predict(forest, grid)
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9
    again = L.loads(L.dumps(forest))
    assert np.array_equal(L.predict(again, grid), p)
    assert np.array_equal(L.predict(L.fit_forest(X, y, 50, 6, 42), grid), p)


def test_models_saved_as_compressed_archives_still_load():
    forest = L.fit_forest(np.arange(12.0).reshape(6, 2), np.arange(6.0), n_trees=5, max_depth=3)
    at = np.flatnonzero((forest.feature >= 0) | (forest.value != 0))
    saved = io.BytesIO()
    np.savez_compressed(saved, kind=np.array("forest"), shape=np.array(forest.feature.shape), at=at, depth=np.array(3),
                        **{name: getattr(forest, name).ravel()[at] for name in ("feature", "threshold", "value")})
    for model in (L.loads(saved.getvalue()), L.loads(L.dumps(forest))):
        assert model.depth == 3
        assert all(np.array_equal(getattr(model, name), getattr(forest, name)) for name in ("feature", "threshold", "value"))


def test_boosted_is_the_mean_below_twice_the_leaf_minimum():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(39, 6))
    y = rng.normal(size=39)
    model = L.fit_boosted(X, y)
    assert np.allclose(model.predict(rng.normal(size=(5, 6))), y.mean())
    assert np.allclose(L.predict(L.loads(L.dumps(model)), X[:3]), y.mean())


def test_boosted_learns_a_planted_signal():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(400, 6))
    y = 5 * (X[:, 0] > 0) + X[:, 1] + rng.normal(scale=0.1, size=400)
    model = L.fit_boosted(X[:300], y[:300], rounds=200)
    mse = np.mean((model.predict(X[300:]) - y[300:]) ** 2)
    assert mse < 0.2 * np.var(y[300:])
    tree_leaves = model.trees.feature < 0
    assert tree_leaves.any()


def test_linear_fit_is_the_projection():
    rng = np.random.default_rng(5)
    X = np.column_stack([rng.normal(size=30), np.full(30, 7.0), rng.normal(size=30)])
    y = 2 * X[:, 0] - X[:, 2] + 4
    coef, fitted = L.fit_linear(X, y)
    assert np.allclose(fitted, y)


def test_saved_forest_keeps_only_nodes_that_exist():
    rng = np.random.default_rng(6)
    X, y = rng.normal(size=(12, 5)), rng.normal(size=12)
    packed = L._packed(L.fit_forest(X, y, n_trees=20, max_depth=6))
    assert len(packed["value"]) < 20 * (2 ** 7 - 1) / 3


def test_rows_of_no_weight_change_no_tree():
    rng = np.random.default_rng(7)
    X, y = rng.integers(0, 9, size=(20, 4)).astype(float), rng.normal(size=20)
    weights = rng.integers(0, 3, size=(30, 20)).astype(float)
    weights[:, 0] = 1.0
    trees = L.grow_trees(X, y, weights, max_depth=6)
    for t in range(30):
        alone = L.grow_trees(X, y, weights[t:t + 1], max_depth=6)
        assert np.array_equal(alone.predict(X)[0], trees.predict(X)[t])
        assert ((trees.predict(X)[t] - y) ** 2 * weights[t]).sum() <= ((y - np.average(y, weights=weights[t])) ** 2 * weights[t]).sum()
