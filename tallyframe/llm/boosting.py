"""Gradient-boosted trees for two classes, on features cut into bins."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, each fitted to what the ones before it got wrong."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    bins: int = 32
    penalty: float = 1.0
    base: float = 0.0
    fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, known: np.ndarray) -> BoostedTrees:
        """``known`` holds log-odds that are given beforehand; the trees learn what they leave open."""
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins + 1)[1:-1])) for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], axis=1)
        share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        margin = self.base + known
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = weight * (chance - y), weight * chance * (1 - chance)
            split_on = np.zeros(2**self.depth - 1, np.int64)
            split_at = np.full(2**self.depth - 1, np.inf)
            leaf = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                self._split(level, cuts, binned, slope, bend, leaf, split_on, split_at)
                node = leaf + 2**level - 1
                leaf = 2 * leaf + (x[np.arange(len(y)), split_on[node]] > split_at[node])
            down = np.bincount(leaf, slope, 2**self.depth)
            value = -self.rate * down / (np.bincount(leaf, bend, 2**self.depth) + self.penalty)
            self.fitted.append((split_on, split_at, value))
            margin += value[leaf]
        return self

    def _split(self, level, cuts, binned, slope, bend, leaf, split_on, split_at) -> None:
        """The best cut for each node of a level, by gain in the second-order loss."""
        nodes, best = 2**level, np.full(2**level, 1e-6)
        for f, cut in enumerate(cuts):
            if not len(cut):
                continue
            cell = leaf * (len(cut) + 1) + binned[:, f]
            g = np.bincount(cell, slope, nodes * (len(cut) + 1)).reshape(nodes, -1)
            h = np.bincount(cell, bend, nodes * (len(cut) + 1)).reshape(nodes, -1)
            gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
            gt, ht = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
            gain = gl**2 / (hl + self.penalty) + (gt - gl) ** 2 / (ht - hl + self.penalty) - gt**2 / (ht + self.penalty)
            top = gain.argmax(1)
            for n in np.flatnonzero(gain[np.arange(nodes), top] > best):
                best[n] = gain[n, top[n]]
                split_on[n + nodes - 1], split_at[n + nodes - 1] = f, cut[top[n]]

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row."""
        out = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for split_on, split_at, value in self.fitted:
            leaf = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                node = leaf + 2**level - 1
                leaf = 2 * leaf + (x[rows, split_on[node]] > split_at[node])
            out += value[leaf]
        return out
