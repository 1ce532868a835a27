"""Gradient-boosted trees for binary classification, fitted on a bounded sample and small enough to ship with tasks.

Spark ML's boosted trees score rows in the JVM. These score a document's candidates in the task that generates
them, which avoids exploding the candidates into rows and shuffling them back to their documents.
"""

from dataclasses import dataclass

import numpy as np

from farmtally.llm.calibration import sigmoid

_BINS = 32


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``n`` routes to ``2n + 1`` if the feature exceeds its threshold, else to ``2n``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(samples), np.int64)
        row_indices = np.arange(len(samples))
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                samples[row_indices, self.features[nodes]] > self.cuts[nodes]
            )
        return self.leaves[nodes - len(self.leaves)]


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Tree, ...]

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each sample."""
        return sum((tree(samples) for tree in self.trees), np.zeros(len(samples)))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees using histogram-based splits. Each tree takes a Newton step on the logistic loss."""
    if len(samples) == 0:
        return BoostedTrees(())
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _BINS), method="lower")
            for column in samples.T
        ]
    )
    bins = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)],
        axis=1,
    )
    trees, margins = [], np.zeros(len(samples))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        trees.append(
            _fit_tree(
                bins,
                bin_edges,
                labels - probs,
                probs * (1 - probs),
                depth,
                learning_rate,
                l2_penalty,
            )
        )
        margins += trees[-1](samples)
    return BoostedTrees(tuple(trees))


def _fit_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
    l2_penalty: float,
) -> Tree:
    tree = Tree(
        np.zeros(1 << depth, np.int64), np.zeros(1 << depth), np.zeros(1 << depth)
    )
    flat_bins = bins + np.arange(len(bin_edges)) * _BINS
    repeated_stats = [
        np.repeat(values, len(bin_edges)) for values in (residuals, hessians)
    ]
    node_indices = np.zeros(len(bins), np.int64)
    for num_nodes in (1 << level for level in range(depth)):
        keys = (node_indices[:, None] * bin_edges.size + flat_bins).ravel()
        histograms = (
            np.bincount(keys, values, num_nodes * bin_edges.size)
            for values in repeated_stats
        )
        resid_sum, hess_sum = (
            histogram.reshape(num_nodes, *bin_edges.shape).cumsum(axis=2)
            for histogram in histograms
        )
        gain = resid_sum**2 / (hess_sum + l2_penalty) + (
            resid_sum[..., -1:] - resid_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2_penalty)
        feature, split_bin = np.divmod(
            gain.reshape(num_nodes, -1).argmax(axis=1), _BINS
        )
        (
            tree.features[num_nodes : 2 * num_nodes],
            tree.cuts[num_nodes : 2 * num_nodes],
        ) = (feature, bin_edges[feature, split_bin])
        node_indices = 2 * node_indices + (
            bins[np.arange(len(bins)), feature[node_indices]] > split_bin[node_indices]
        )
    resid_sum, hess_sum = (
        np.bincount(node_indices, values, 1 << depth)
        for values in (residuals, hessians)
    )
    tree.leaves[:] = learning_rate * resid_sum / (hess_sum + l2_penalty)
    return tree
