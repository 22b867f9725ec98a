"""A generative label model that estimates the accuracy of noisy labeling functions (LFs).

Each LF fires at a rate that depends on a latent label. Correlated LFs fire together and would be
double-counted if treated as independent. Each LF may therefore depend on one parent, following the
tree that maximises mutual information given the label (Chow and Liu, 1968). The rates and the tree
are fitted to the counts of the vote patterns by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 100
# Treat LFs as independent at first, so that agreement is attributed to the label where possible.
INDEPENDENT_ITERATIONS = 5
# Additive smoothing that keeps rates away from 0 and 1.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted model, where ``rates[label, lf, parent_vote]`` is the probability that an LF fires.

    An LF with no dependency has parent -1. ``accuracies`` holds each LF's accuracy when it fires,
    and ``correlations`` holds the pairwise correlations between LFs, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_odds = log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> LabelModel:
    """Fit a model to vote patterns and their ``counts``. ``known_labels`` is NaN where unknown."""
    posterior = 1 - 0.99 * 0.5 ** votes.sum(axis=1)
    for iteration in range(ITERATIONS):
        posterior = np.where(np.isnan(known_labels), posterior, known_labels)
        edge_penalty = (
            np.inf if iteration < INDEPENDENT_ITERATIONS else np.log(counts.sum() + 2)
        )
        model = _estimate_parameters(
            votes, np.stack([1 - posterior, posterior]) * counts, edge_penalty
        )
        posterior = model.posterior(votes)
    return model


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, edge_penalty: float
) -> LabelModel:
    """Run the M-step: fit the model to the expected row counts per label and vote pattern."""
    lf_indices = np.arange(votes.shape[1])
    outcomes = np.stack([1 - votes, votes]).astype(float)
    # Axes: label, LF i, vote of LF i, LF j, vote of LF j.
    joint = (
        np.einsum("yn,ani,bnj->yiajb", weights, outcomes, outcomes, optimize=True)
        + PSEUDO_COUNT
    )
    marginal = joint.sum(axis=4, keepdims=True)
    label_totals = joint.sum(axis=(2, 4), keepdims=True)
    independent = marginal * joint.sum(axis=2, keepdims=True) / label_totals
    mutual_info = (joint * np.log(joint / independent)).sum(axis=(0, 2, 4))
    parents = _maximum_spanning_forest(mutual_info, edge_penalty)

    conditional_rates = (joint / marginal)[:, parents, :, lf_indices, 1].transpose(
        1, 0, 2
    )
    marginal_rates = (marginal / label_totals)[:, :, 1, 0]
    fire_counts = marginal[:, :, 1, 0, 0]
    covariances = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return LabelModel(
        prior=(weights[1].sum() + 1) / (weights.sum() + 2),
        parents=parents,
        rates=np.where((parents >= 0)[:, None], conditional_rates, marginal_rates),
        accuracies=fire_counts[1] / fire_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of edges above ``min_weight``."""
    parents = np.full(len(weights), -1)
    best_weights = np.full(len(weights), min_weight)
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
