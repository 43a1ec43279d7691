"""Small regression learners for per-customer models, run inside grouped tasks.

One customer's training rows are its months, a few dozen at most, so these
kernels work on small dense NumPy arrays. Trees grow level by level and all
trees of a forest grow together: a bootstrap only changes row weights, so the
per-feature sort order is shared and every (tree, node, threshold) candidate
is scored in one array operation per feature and level. Only nodes that can
still split take part, so deep levels cost little.

Trees are stored in heap layout: node ``k`` has children ``2k+1`` and
``2k+2``; ``feature == -1`` marks a leaf.
"""

from __future__ import annotations

import io
import zlib
from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray    # (T, N) int32, -1 for a leaf
    threshold: np.ndarray  # (T, N) float64; rows with x <= threshold go left
    value: np.ndarray      # (T, N) float64, mean target of the node
    depth: int

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Per-tree predictions, shape (T, m)."""
        T = self.feature.shape[0]
        m = X.shape[0]
        node = np.zeros((T, m), dtype=np.int64)
        rows = np.arange(m)[None, :]
        trees = np.arange(T)[:, None]
        for _ in range(self.depth):
            f = self.feature[trees, node]
            leaf = f < 0
            x = X[rows, np.where(leaf, 0, f)]
            right = x > self.threshold[trees, node]
            node = np.where(leaf, node, 2 * node + 1 + right)
        return self.value[trees, node]


def grow_trees(X: np.ndarray, y: np.ndarray, weights: np.ndarray, max_depth: int,
               min_leaf: float = 1.0, feature_mask: np.ndarray | None = None) -> Trees:
    """Grow ``T = len(weights)`` squared-error regression trees at once.

    ``weights`` (T, n) are row multiplicities per tree (bootstrap counts or
    ones). A node splits at the threshold with the largest decrease in
    squared error, midway between neighbouring distinct values, while both
    sides keep ``min_leaf`` weight and the depth allows it.
    """
    T, n = weights.shape
    size = 2 ** (max_depth + 1) - 1
    feature = np.full((T, size), -1, dtype=np.int32)
    threshold = np.zeros((T, size))
    value = np.zeros((T, size))
    cuts = []  # per feature that varies: its rows in order, where its value changes, and the midpoints there
    for f in range(X.shape[1]):
        order = np.argsort(X[:, f], kind="stable")
        xs = X[order, f]
        at = np.flatnonzero(xs[:-1] < xs[1:])
        if len(at):
            cuts.append((f, order, at, (xs[at] + xs[at + 1]) / 2.0))
    tree, node = np.arange(T), np.zeros(T, dtype=np.int64)  # the nodes of this level that hold rows
    member = weights.astype("float64")                      # and the weight of each row in them
    for level in range(max_depth + 1):
        W = member.sum(axis=1)
        S = (member * y).sum(axis=1)
        value[tree, node] = S / W
        open_ = np.flatnonzero(((member > 0).sum(axis=1) > 1) & (W >= 2 * min_leaf))
        if level == max_depth or not len(open_) or not cuts:
            break
        tree, node, member, W, S = tree[open_], node[open_], member[open_], W[open_], S[open_]
        parent = S * S / W
        best_gain = 1e-9 * (1.0 + np.abs(parent))
        best_f = np.full(len(tree), -1, dtype=np.int32)
        best_t = np.zeros(len(tree))
        by_row = np.ascontiguousarray(member.T)
        sums = by_row * y[:, None]
        for f, order, at, middle in cuts:
            wl = np.cumsum(by_row[order], axis=0)[at]
            sl = np.cumsum(sums[order], axis=0)[at]
            wr, sr = W - wl, S - sl
            with np.errstate(invalid="ignore", divide="ignore"):
                score = np.where((wl >= min_leaf) & (wr >= min_leaf), sl * sl / wl + sr * sr / wr, -np.inf)
            gain = score.max(axis=0) - parent
            if feature_mask is not None:
                gain = np.where(feature_mask[tree, f], gain, -np.inf)
            better = np.flatnonzero(gain > best_gain)
            best_gain[better] = gain[better]
            best_f[better] = f
            best_t[better] = middle[np.argmax(score[:, better], axis=0)]
        split = np.flatnonzero(best_f >= 0)
        tree, node, member, best_f, best_t = tree[split], node[split], member[split], best_f[split], best_t[split]
        feature[tree, node], threshold[tree, node] = best_f, best_t
        right = X.T[best_f] > best_t[:, None]
        tree = np.concatenate([tree, tree])
        node = np.concatenate([2 * node + 1, 2 * node + 2])
        member = np.concatenate([np.where(right, 0.0, member), np.where(right, member, 0.0)])
    return Trees(feature, threshold, value, max_depth)


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 200, max_depth: int = 6,
               seed: int = 42) -> Trees:
    """Random forest: bootstrap rows per tree, every feature a candidate at every split."""
    rng = np.random.default_rng(seed)
    n = len(y)
    draws = rng.integers(0, n, size=(n_trees, n))
    weights = np.zeros((n_trees, n))
    np.add.at(weights, (np.repeat(np.arange(n_trees), n), draws.ravel()), 1.0)
    return grow_trees(X, y, weights, max_depth)


def forest_predict(trees: Trees, X: np.ndarray) -> np.ndarray:
    return trees.predict(X).mean(axis=0)


@dataclass
class Boosted:
    base: float
    rate: float
    trees: Trees | None

    def predict(self, X: np.ndarray) -> np.ndarray:
        out = np.full(X.shape[0], self.base)
        if self.trees is not None and self.trees.feature.shape[0]:
            out = out + self.rate * self.trees.predict(X).sum(axis=0)
        return out


def fit_boosted(X: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.05,
                max_depth: int = 6, min_leaf: int = 20, feature_fraction: float = 0.9,
                seed: int = 42) -> Boosted:
    """Gradient-boosted squared-error trees starting from the mean target.

    Each round fits one tree to the residuals on a random ``feature_fraction``
    of the features; no row sampling. With fewer than ``2 * min_leaf`` rows no
    tree can split, so the model is exactly the mean target.
    """
    base = float(np.mean(y))
    n, p = X.shape
    if n < 2 * min_leaf:
        return Boosted(base, rate, None)
    rng = np.random.default_rng(seed)
    keep = max(1, int(round(feature_fraction * p)))
    pred = np.full(n, base)
    grown = []
    ones = np.ones((1, n))
    for _ in range(rounds):
        mask = np.zeros((1, p), dtype=bool)
        mask[0, rng.choice(p, size=keep, replace=False)] = True
        tree = grow_trees(X, y - pred, ones, max_depth, min_leaf, mask)
        if (tree.feature < 0).all() and abs(tree.value[0, 0]) < 1e-12:
            break
        grown.append(tree)
        pred = pred + rate * tree.predict(X)[0]
    if not grown:
        return Boosted(base, rate, None)
    stacked = Trees(np.concatenate([t.feature for t in grown]), np.concatenate([t.threshold for t in grown]),
                    np.concatenate([t.value for t in grown]), max_depth)
    return Boosted(base, rate, stacked)


def fit_linear(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least squares with intercept; returns (coefficients then intercept, fitted values)."""
    A = np.column_stack([X, np.ones(len(y))])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    return coef, A @ coef


def _packed(t: Trees) -> dict[str, np.ndarray]:
    """The nodes of ``t`` that exist; most places of the heap layout are empty."""
    at = np.flatnonzero((t.feature >= 0) | (t.value != 0))
    return {"shape": np.array(t.feature.shape), "at": at.astype(np.int32), "feature": t.feature.ravel()[at],
            "threshold": t.threshold.ravel()[at], "value": t.value.ravel()[at], "depth": np.array(t.depth)}


def _unpacked(z) -> Trees:
    if "at" not in z:  # models saved with every place of the heap layout
        return Trees(z["feature"], z["threshold"], z["value"], int(z["depth"]))
    shape, at = tuple(z["shape"]), z["at"]
    feature, threshold, value = np.full(shape, -1, dtype=np.int32), np.zeros(shape), np.zeros(shape)
    for full, name in ((feature, "feature"), (threshold, "threshold"), (value, "value")):
        full.reshape(-1)[at] = z[name]
    return Trees(feature, threshold, value, int(z["depth"]))


def dumps(model) -> bytes:
    """Serialise a forest or boosted model to compressed bytes, quickly: there is one model per customer."""
    buf = io.BytesIO()
    if isinstance(model, Trees):
        np.savez(buf, kind=np.array("forest"), **_packed(model))
    else:
        trees = model.trees or Trees(np.zeros((0, 1), np.int32), np.zeros((0, 1)), np.zeros((0, 1)), 0)
        np.savez(buf, kind=np.array("boosted"), base=np.array(model.base), rate=np.array(model.rate),
                            **_packed(trees))
    return zlib.compress(buf.getvalue(), 1)


def loads(blob: bytes):
    if not blob.startswith(b"PK"):  # older models are archives with compressed parts
        blob = zlib.decompress(blob)
    z = np.load(io.BytesIO(blob), allow_pickle=False)
    trees = _unpacked(z)
    if str(z["kind"]) == "forest":
        return trees
    return Boosted(float(z["base"]), float(z["rate"]), trees if trees.feature.shape[0] else None)


def predict(model, X: np.ndarray) -> np.ndarray:
    return forest_predict(model, X) if isinstance(model, Trees) else model.predict(X)
