"""Generative label model for noisy, correlated labelling functions (LFs), fitted by expectation maximisation.

Each document has a latent class, and each LF fires or abstains with a probability conditioned on that class and on
one other LF. These dependencies form a tree (Chow and Liu, 1968) that is learned jointly with the accuracies, so
that correlated LFs are not double-counted.

A tree cannot fit every corpus. For example, it misestimates an LF that is the only one for its language, which is
accurate but never agrees with the others. So when labelled documents have the same vote pattern, the tree's posterior
is averaged with their labels and weighted as one additional document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from profilemill.llm.arrays import lookup_sorted

# Prior firing rates of an LF: 0.1% on clean documents and 10% on toxic documents.
_PRIOR_RATES = np.array([0.001, 0.1])
_PRIOR_DOCUMENTS = 10.0
_PRIOR_DOCUMENTS_PER_BRANCH = 2.0
_TOLERANCE = 1e-7


class VoteLabelCounts(NamedTuple):
    """Counts of ``labelled`` and ``toxic`` documents for the sorted, bitmask-encoded vote patterns in ``ballots``."""

    ballots: np.ndarray
    labelled: np.ndarray
    toxic: np.ndarray


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. ``rates[c, j]`` is the probability that LF ``j`` fires in class ``c``.
    ``branches[c, j, v]`` is that probability given that LF ``parents[j]`` voted ``v``. The first LF has no parent.
    """

    prevalence: float
    rates: np.ndarray
    parents: np.ndarray
    branches: np.ndarray
    precedents: VoteLabelCounts

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of class 1 given that it fires."""
        clean, toxic = self.rates * np.array([[1 - self.prevalence], [self.prevalence]])
        return toxic / (clean + toxic)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of 0/1 votes."""
        firing_probs = self.branches[
            :, np.arange(votes.shape[1]), votes[:, self.parents]
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        tree_posteriors = sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.prevalence / (1 - self.prevalence))
        )
        idx, found = lookup_sorted(
            self.precedents.ballots, _encode_vote_patterns(votes)
        )
        return (tree_posteriors + found * self.precedents.toxic[idx]) / (
            1 + found * self.precedents.labelled[idx]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of 0/1 ``votes``, weighted by ``doc_counts``, with ``labels`` of 0, 1 or NaN.

    Alternate between fitting the dependency tree and the probabilities until a tree structure repeats.
    """
    unlabelled = np.isnan(labels)
    posteriors = np.where(unlabelled, 1 - 0.25 ** votes.sum(axis=1), labels)
    # The sentinel pattern -1 matches no document and keeps the lookup table non-empty.
    patterns, inverse = np.unique(
        np.append(_encode_vote_patterns(votes), -1), return_inverse=True
    )
    counts = (
        np.bincount(inverse[:-1], doc_counts * mask, len(patterns))
        for mask in (~unlabelled, np.nan_to_num(labels))
    )
    label_counts = VoteLabelCounts(patterns, *counts)
    seen_trees = set()
    while (
        parents := tuple(
            _fit_dependency_tree(votes, _expected_class_counts(posteriors, doc_counts))
        )
    ) not in seen_trees:
        seen_trees.add(parents)
        delta = np.inf
        while delta > _TOLERANCE * doc_counts.sum():
            model = _maximisation_step(
                votes,
                _expected_class_counts(posteriors, doc_counts),
                np.array(parents),
                label_counts,
            )
            prev_posteriors = posteriors
            posteriors = np.where(unlabelled, model.posterior(votes), labels)
            delta = np.abs(posteriors - prev_posteriors) @ doc_counts
    return model


def _encode_vote_patterns(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def _expected_class_counts(
    posteriors: np.ndarray, doc_counts: np.ndarray
) -> np.ndarray:
    return np.stack([1 - posteriors, posteriors]) * doc_counts


def _maximisation_step(
    votes: np.ndarray,
    class_counts: np.ndarray,
    parents: np.ndarray,
    label_counts: VoteLabelCounts,
) -> LabelModel:
    class_totals = class_counts.sum(axis=1, keepdims=True)
    rates = (class_counts @ votes + _PRIOR_DOCUMENTS * _PRIOR_RATES[:, None]) / (
        class_totals + _PRIOR_DOCUMENTS
    )
    conditional_rates = np.stack([rates, rates], axis=2)
    for vote in (0, 1):
        parent_mask = votes[:, parents] == vote
        firing_counts = (
            class_counts @ (votes * parent_mask) + _PRIOR_DOCUMENTS_PER_BRANCH * rates
        )
        conditional_rates[:, 1:, vote] = (
            firing_counts / (class_counts @ parent_mask + _PRIOR_DOCUMENTS_PER_BRANCH)
        )[:, 1:]
    return LabelModel(
        (class_totals[1, 0] + 1) / (class_totals.sum() + 10),
        rates,
        parents,
        conditional_rates,
        label_counts,
    )


def _fit_dependency_tree(votes: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of class-conditional mutual information."""
    one_hot = np.stack([1 - votes, votes])
    joint = np.einsum("cn,anj,bnk->cabjk", class_counts, one_hot, one_hot) + 1e-9
    independent = (
        joint.sum(1, keepdims=True)
        * joint.sum(2, keepdims=True)
        / joint.sum((1, 2), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum((0, 1, 2))

    parents = np.zeros(votes.shape[1], np.int64)
    in_tree = np.arange(votes.shape[1]) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
