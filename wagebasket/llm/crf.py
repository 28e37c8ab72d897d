"""A linear-chain conditional random field with two labels and named binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from math import fsum
from typing import NamedTuple

import numpy as np


class LabelledSequence(NamedTuple):
    """A labelled sequence. An item's relation to the previous one selects its transition matrix."""

    features: Sequence[Sequence[str]]
    relations: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with emission ``weights`` for the label True and per-relation transition scores.

    Transitions are indexed as ``transitions[relation][prev_label][label]``. The label before the
    first item is False.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], relations: Sequence[int]
    ) -> list[bool]:
        """Return the most probable labels using the Viterbi algorithm. Ties resolve to False."""
        off_score = 0.0
        on_score = -np.inf
        backpointers = []
        for names, relation in zip(features, relations):
            (off_off, off_on), (on_off, on_on) = self.transitions[relation]
            emission = fsum(map(self.weights.get, names, repeat(0.0)))
            backpointers.append(
                (
                    on_score + on_off > off_score + off_off,
                    on_score + on_on > off_score + off_on,
                )
            )
            off_score, on_score = (
                max(off_score + off_off, on_score + on_off),
                max(off_score + off_on, on_score + on_on) + emission,
            )
        label, labels = on_score > off_score, []
        for best_prev in reversed(backpointers):
            labels.append(label)
            label = best_prev[label]
        return labels[::-1]


def fit_crf(
    examples: Sequence[LabelledSequence],
    n_relations: int,
    steps: int = 120,
    learning_rate: float = 0.2,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Maximise the conditional log-likelihood with an L2 ``penalty``, using full-batch Adam."""
    items = [names for example in examples for names in example.features]
    if not items:
        raise ValueError("there is no labelled item to learn from")
    vocab = {name: i for i, name in enumerate(sorted(set(chain.from_iterable(items))))}
    feature_idx = np.array(
        [vocab[name] for names in items for name in sorted(names)], np.intp
    )
    item_idx = np.repeat(np.arange(len(items)), [len(names) for names in items])
    lengths = np.array([len(example.labels) for example in examples if example.labels])
    relations = np.array(
        [relation for example in examples for relation in example.relations]
    )
    observed = np.zeros((len(items), 2, 2))
    pairs = [
        pair
        for example in examples
        for pair in zip([False, *example.labels], example.labels)
    ]
    observed[(np.arange(len(items)), *np.array(pairs, np.intp).T)] = 1

    parameters = np.zeros(len(vocab) + 4 * n_relations)
    weights = parameters[: len(vocab)]
    transitions = parameters[len(vocab) :].reshape(-1, 2, 2)
    transition_idx = (4 * relations[:, None] + np.arange(4)).ravel()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        scores = transitions[relations]
        scores[:, :, 1] += np.bincount(item_idx, weights[feature_idx], len(items))[
            :, None
        ]
        residuals = compute_pair_marginals(scores, lengths) - observed
        weight_grad = np.bincount(
            feature_idx, residuals[:, :, 1].sum(axis=1)[item_idx], len(vocab)
        )
        transition_grad = np.bincount(
            transition_idx, residuals.ravel(), 4 * n_relations
        )
        gradient = np.concatenate([weight_grad, transition_grad]) + penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = learning_rate * (1 - (step - 1) / steps) / (1 - 0.9**step) ** 0.5
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return LinearChainCRF(dict(zip(vocab, weights.tolist())), transitions.tolist())


def compute_pair_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the ``[item, prev_label, label]`` marginals with the forward-backward algorithm.

    ``scores`` has the same shape and holds concatenated sequences of positive ``lengths``. The
    computation is vectorised across sequences.
    """
    potentials = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    starts = lengths.cumsum() - lengths
    rows_by_timestep = [starts[lengths > t] + t for t in range(1, lengths.max())]
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for rows in rows_by_timestep:
        alpha = np.einsum("ia,iab->ib", forward[rows - 1], potentials[rows - 1])
        forward[rows] = alpha / alpha.sum(axis=1, keepdims=True)
    for rows in reversed(rows_by_timestep):
        beta = np.einsum("iab,ib->ia", potentials[rows], backward[rows])
        backward[rows - 1] = beta / beta.sum(axis=1, keepdims=True)
    joint = forward[:, :, None] * potentials * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
