"""A compact random-forest classifier for training many small models in parallel inside Spark tasks.

Each symbol (or symbol and fold) is one group of a grouped pandas step, so Spark spreads the fits over the
cluster; inside a task the forest grows all trees together, level by level, with NumPy histograms over blocks of
trees that fit in a core's cache, which keeps Python overhead per tree level and block rather than per node. Settings follow the models' specification: Gini impurity,
bootstrap samples, ``sqrt(p)`` candidate features per split, a node needs ``min_samples_split`` distinct in-bag
rows to split, balanced class weights are passed in as row weights, and a fixed seed. Split points are the
quantile edges of each feature (``max_bins`` buckets), as in Spark MLlib's trees.
"""

from __future__ import annotations

import io

import numpy as np


class Forest:
    """Fitted trees as flat node arrays; ``predict_proba`` returns the mean leaf class-1 share over trees."""

    def __init__(self, edges, feature, split_bin, left, right, value, importances):
        self.edges = edges              # list of per-feature sorted split edges
        self.feature = feature          # int16, -1 for leaves
        self.split_bin = split_bin      # uint8, go left when bin <= split_bin
        self.left, self.right = left, right
        self.value = value              # float64 class-1 share of each node
        self.importances = importances  # mean normalised impurity decrease per feature
        self.tree_roots = None          # node id of each tree's root

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1) \
            .astype(np.uint8)

    def predict_proba(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        codes = self.bins(np.asarray(x, dtype=np.float64))
        roots = self.tree_roots if roots is None else roots
        nodes, inner = np.arange(len(self.feature)), self.feature >= 0
        # Each node's test, its feature and last bin to go left in one number; leaves have -1 and lead to themselves.
        tests = np.where(inner, self.feature.astype(np.int64) * 256 + self.split_bin, -1)
        children = np.stack([np.where(inner, self.left, nodes), np.where(inner, self.right, nodes)], axis=1).ravel()
        step = max(1, _SCORED_CELLS // max(1, len(roots)))
        return np.concatenate([self._mean_leaves(codes[lo:lo + step], roots, tests, children)
                               for lo in range(0, max(1, len(codes)), step)])

    def _mean_leaves(self, codes: np.ndarray, roots: np.ndarray, tests: np.ndarray, children: np.ndarray) -> np.ndarray:
        """Mean leaf value of each row over the trees; every few levels, rows that have reached a leaf leave the walk."""
        n, p = codes.shape
        codes = codes.ravel()
        cur, start = np.repeat(roots, n), np.tile(np.arange(n) * p, len(roots))
        leaf, walking = cur.copy(), np.arange(cur.size)
        while cur.size:
            for _ in range(_LEVELS_WALKED):
                test = _take(tests, cur)
                at = test >> 8
                at += start
                test &= 255
                goes_right = _take(codes, at) > test
                cur *= 2
                cur += goes_right
                cur = _take(children, cur)
            leaf[walking] = cur
            inner = np.flatnonzero(_take(tests, cur) >= 0)
            walking, cur, start = _take(walking, inner), _take(cur, inner), _take(start, inner)
        return self.value.take(leaf).reshape(len(roots), n).mean(axis=0)

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {f"edge_{j}": e for j, e in enumerate(self.edges)}
        np.savez_compressed(buf, feature=self.feature, split_bin=self.split_bin, left=self.left, right=self.right,
                            value=self.value, importances=self.importances, tree_roots=self.tree_roots, **arrays)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, blob: bytes) -> "Forest":
        z = np.load(io.BytesIO(blob))
        edges = [z[f"edge_{j}"] for j in range(len([k for k in z.files if k.startswith("edge_")]))]
        f = cls(edges, z["feature"], z["split_bin"], z["left"], z["right"], z["value"], z["importances"])
        f.tree_roots = z["tree_roots"]
        return f


_SCORED_CELLS = 100_000  # rows times trees walked together
_LEVELS_WALKED = 4       # between two looks at which rows have reached a leaf


def _edges(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    qs = np.linspace(0, 1, max_bins + 1)[1:-1]
    return [np.unique(np.quantile(x[:, j], qs, method="inverted_cdf")) for j in range(x.shape[1])]


_BLOCK_ROWS = 48_000  # in-bag rows handled together, so that their arrays stay in a core's cache


def _take(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values.take(at, mode="clip")  # skips the bounds check: all positions are valid


def _bagged_blocks(rng: np.random.Generator, n_trees: int, w: np.ndarray, y: np.ndarray, p: int) -> list[tuple]:
    """Bootstrap samples of whole trees, block by block: the number of nodes, then each distinct row's node (times two,
    plus its class), the place of its first bin code and its weight."""
    n = len(y)
    step, blocks = max(1, _BLOCK_ROWS // n), []
    for lo in range(0, n_trees, step):
        size = min(step, n_trees - lo)
        draws = rng.integers(0, n, size=(size, n)) + np.arange(0, size * n, n)[:, None]
        counts = np.bincount(draws.ravel(), minlength=size * n).reshape(size, n)
        tree, row = np.nonzero(counts)
        blocks.append((size, tree * 2 + y[row], row * p, counts[tree, row] * w[row]))
    return blocks


def _merged(blocks: list[tuple]) -> list[tuple]:
    """Neighbouring blocks joined where both fit into one."""
    out, group, rows = [], [], 0
    for block in [*blocks, None]:
        if group and (block is None or rows + block[1].size > _BLOCK_ROWS):
            if len(group) > 1:
                firsts = np.cumsum([0] + [b[0] for b in group])
                group = [(int(firsts[-1]), np.concatenate([b[1] + 2 * f for b, f in zip(group, firsts)]),
                          np.concatenate([b[2] for b in group]), np.concatenate([b[3] for b in group]))]
            out += group
            group, rows = [], 0
        if block is not None:
            group.append(block)
            rows += block[1].size
    return out


def _best_splits(codes, node, start, weight, feats, nb):
    """For each node the best candidate feature's place in ``feats``, its last bin to go left, and the score."""
    size, k = feats.shape
    by_class = np.repeat(feats.T, 2, axis=1)
    left = np.empty((nb, k, 2 * size))
    for slot in range(k):
        at = _take(by_class[slot], node)
        at += start
        at = _take(codes, at).astype(np.int64)
        at *= 2 * size
        at += node
        left[:, slot] = np.bincount(at, weights=weight, minlength=nb * size * 2).reshape(nb, size * 2)
    # Class weights of every node, summed over the bins up to each.
    for b in range(1, nb):
        np.add(left[b], left[b - 1], out=left[b])
    right = left[-1] - left
    lw, rw = left[..., ::2] + left[..., 1::2], right[..., ::2] + right[..., 1::2]
    left *= left
    right *= right
    with np.errstate(invalid="ignore"):  # 0 / 0 where one side is empty
        score = left[..., ::2] + left[..., 1::2]
        score /= lw
        other = right[..., ::2] + right[..., 1::2]
        other /= rw
        score += other
    np.copyto(score, -np.inf, where=np.isnan(score))
    tops = score.max(axis=0)
    slot = tops.argmax(axis=0)
    nodes = np.arange(size)
    return slot, score[:, slot, nodes].argmax(axis=0), tops[slot, nodes]


def fit_forest(x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, n_trees: int = 500,
               min_samples_split: int = 50, max_bins: int = 32, seed: int = 1) -> Forest:
    """Fit ``n_trees`` Gini trees on bootstrap samples of ``(x, y)`` with row weights ``w``."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.int64)
    n, p = x.shape
    w = np.ones(n) if w is None else np.asarray(w, dtype=np.float64)
    k = max(1, int(np.sqrt(p)))
    rng = np.random.default_rng(seed)
    edges = _edges(x, max_bins)
    codes = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1).astype(np.uint8).ravel()
    blocks = _bagged_blocks(rng, n_trees, w, y, p)
    levels, trees, first = [], np.arange(n_trees), 0
    imp = np.zeros((n_trees, p))
    while blocks:
        # All nodes of one level have the ids first .. first + m - 1, block after block.
        m = trees.size
        by_class = np.concatenate([np.bincount(node, weights=weight, minlength=2 * size) for size, node, _, weight in blocks])
        distinct = np.concatenate([np.bincount(node, minlength=2 * size) for size, node, _, _ in blocks])
        w0, w1 = by_class[::2], by_class[1::2]
        tot = w0 + w1
        value = np.divide(w1, tot, out=np.zeros(m), where=tot > 0)
        feature, split_bin, left = np.full(m, -1), np.zeros(m, dtype=np.int64), np.full(m, -1)
        levels.append((feature, split_bin, left, value))
        can = (distinct[::2] + distinct[1::2] >= min_samples_split) & (w0 > 0) & (w1 > 0)
        feats = np.argsort(rng.random((np.count_nonzero(can), p)), axis=1)[:, :k]
        grown, lo, used, made = [], 0, 0, first + m
        for size, node, start, weight in blocks:
            cand = np.flatnonzero(can[lo:lo + size])
            if cand.size:
                place = np.full(size, -1)
                place[cand] = np.arange(cand.size)
                node = _take((place[:, None] * 2 + [0, 1]).ravel(), node)
                if cand.size < size:
                    keep = np.flatnonzero(node >= 0)
                    node, start, weight = _take(node, keep), _take(start, keep), _take(weight, keep)
                block_feats = feats[used:used + cand.size]
                slot, last_bin, score = _best_splits(codes, node, start, weight, block_feats, max_bins)
                used += cand.size
                cand += lo
                parent = (w0[cand] ** 2 + w1[cand] ** 2) / tot[cand]
                ok = np.isfinite(score) & (score > parent + 1e-12 * tot[cand])
                chosen, n_split = block_feats[np.arange(cand.size), slot], np.count_nonzero(ok)
                split = cand[ok]
                feature[split], split_bin[split] = chosen[ok], last_bin[ok]
                left[split] = made + 2 * np.arange(n_split)
                made += 2 * n_split
                np.add.at(imp, (trees[split], chosen[ok]), (score - parent)[ok])
                if n_split < cand.size:
                    keep = np.flatnonzero(_take(np.repeat(ok, 2), node))
                    node, start, weight = _take(node, keep), _take(start, keep), _take(weight, keep)
                if n_split:
                    at = _take(np.repeat(chosen, 2), node)
                    at += start
                    goes_right = _take(codes, at) > _take(np.repeat(last_bin, 2), node)
                    node = _take(((np.cumsum(ok) - 1)[:, None] * 4 + [0, 1]).ravel(), node)
                    node += goes_right * 2
                    grown.append((2 * n_split, node, start, weight))
            lo += size
        trees = np.repeat(trees[feature >= 0], 2)
        first += m
        blocks = _merged(grown)
    feature, split_bin, left, value = (np.concatenate(part) for part in zip(*levels))
    right = np.where(left >= 0, left + 1, -1)
    sums = imp.sum(axis=1, keepdims=True)
    per_tree = np.divide(imp, sums, out=np.zeros_like(imp), where=sums > 0)
    importances = per_tree.mean(axis=0)
    total = importances.sum()
    if total > 0:
        importances = importances / total
    forest = Forest(edges, feature.astype(np.int16), split_bin.astype(np.uint8), left, right, value, importances)
    forest.tree_roots = np.arange(n_trees)
    return forest
