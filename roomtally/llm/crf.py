"""A linear-chain conditional random field, vectorised over a batch of sequences.

Sequences are stored in one flat array and addressed by start offset and length. They are sorted by
descending length and processed together, so each time step is one array operation over all active
sequences. Label 0 is the start and end state of every sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roomtally.llm.arrays import lengths_to_offsets, concat_ranges
from roomtally.llm.optimizing import minimize


@dataclass(frozen=True)
class SequenceFeatures:
    """Per-position values of each feature template, with sequence start offsets and lengths."""

    features: Sequence[np.ndarray]
    starts: np.ndarray
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token positions at each time step, longest sequence first."""
        order = np.argsort(-self.lengths, kind="stable")
        active_counts = np.searchsorted(
            -self.lengths[order], -np.arange(self.lengths.max(initial=0))
        )
        starts = self.starts[order]
        return [starts[:n_active] + step for step, n_active in enumerate(active_counts)]


@dataclass(frozen=True)
class Crf:
    """A CRF with (value, label) weights per template and (label, next label) transition weights."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    def emissions(self, sequences: SequenceFeatures) -> np.ndarray:
        scores = np.zeros(
            (len(sequences.features[0]), len(self.transitions)), self.transitions.dtype
        )
        for weights, values in zip(self.weights, sequences.features):
            scores += weights.take(values, axis=0)
        return scores

    def viterbi(self, sequences: SequenceFeatures) -> np.ndarray:
        """Decode each sequence's most likely labels. Positions outside any sequence get 0."""
        emissions = self.emissions(sequences)
        steps = sequences.steps()
        best_scores = []
        incoming = self.transitions[0][:, None]
        for positions in steps:
            best_scores.append(
                np.add(incoming[:, : len(positions)], emissions[positions].T, order="C")
            )
            incoming = (best_scores[-1][:, None, :] + self.transitions[:, :, None]).max(
                axis=0
            )

        labels = np.zeros(len(emissions), np.int64)
        next_labels = np.zeros(len(sequences.starts), np.int64)
        for positions, scores in zip(reversed(steps), reversed(best_scores)):
            active = next_labels[: len(positions)]
            labels[positions] = active[:] = (
                scores + self.transitions[:, active]
            ).argmax(axis=0)
        return labels

    def expectations(
        self, sequences: SequenceFeatures
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm.

        Returns the log partition function, the label marginals and the expected transition counts.
        """
        emissions = self.emissions(sequences)
        steps = sequences.steps()
        max_emissions = emissions.max(axis=1)
        potentials = np.exp(emissions - max_emissions[:, None])
        exp_transitions = np.exp(self.transitions)
        alphas = [np.eye(len(exp_transitions))[np.zeros(len(sequences.starts), int)]]
        final_alpha, log_z = alphas[0].copy(), 0.0
        for positions in steps:
            alpha = (
                alphas[-1][: len(positions)] @ exp_transitions * potentials[positions]
            )
            scale = alpha.sum(axis=1, keepdims=True)
            log_z += np.log(scale).sum() + max_emissions[positions].sum()
            alphas.append(alpha / scale)
            final_alpha[: len(positions)] = alphas[-1]

        end_potentials = final_alpha * exp_transitions[:, 0]
        marginals = np.zeros_like(emissions)
        transition_counts = np.zeros_like(exp_transitions)
        transition_counts[:, 0] = (
            end_potentials / end_potentials.sum(axis=1, keepdims=True)
        ).sum(axis=0)
        beta = np.tile(exp_transitions[:, 0], (len(final_alpha), 1))
        for positions, prev_alpha in reversed(list(zip(steps, alphas))):
            n_active = len(positions)
            incoming = prev_alpha[:n_active] @ exp_transitions
            outgoing = potentials[positions] * beta[:n_active]
            outgoing /= (incoming * outgoing).sum(axis=1, keepdims=True)
            marginals[positions] = incoming * outgoing
            transition_counts += prev_alpha[:n_active].T @ outgoing * exp_transitions
            beta[:n_active] = outgoing @ exp_transitions.T
        return (
            log_z + np.log(end_potentials.sum(axis=1)).sum(),
            marginals,
            transition_counts,
        )


def fit_crf(
    sequences: SequenceFeatures,
    labels: np.ndarray,
    cardinalities: Sequence[int],
    n_labels: int,
    l2: float,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood of the labels.

    ``cardinalities`` gives the number of possible values of each feature template.
    """
    split_offsets = lengths_to_offsets(cardinalities)[1:]

    def unpack_params(params: np.ndarray) -> Crf:
        *weights, transitions = np.split(params.reshape(-1, n_labels), split_offsets)
        return Crf(weights, transitions)

    def count_features(marginals: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        by_label = np.ascontiguousarray(marginals.T)
        by_template = [
            np.stack(
                [
                    np.bincount(values, label_probs, cardinality)
                    for label_probs in by_label
                ],
                axis=1,
            )
            for values, cardinality in zip(sequences.features, cardinalities)
        ]
        return np.concatenate([*by_template, transitions]).ravel()

    positions = concat_ranges(sequences.starts, sequences.lengths)
    one_hot_labels = np.zeros((len(labels), n_labels))
    transition_counts = np.zeros((n_labels, n_labels))
    one_hot_labels[positions, labels[positions]] = 1
    padded_labels = np.insert(
        labels[positions], lengths_to_offsets(sequences.lengths), 0
    )
    np.add.at(transition_counts, (padded_labels[:-1], padded_labels[1:]), 1)
    observed = count_features(one_hot_labels, transition_counts)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_z, *expected = unpack_params(params).expectations(sequences)
        loss = log_z - observed @ params + l2 / 2 * (params @ params)
        return loss, count_features(*expected) - observed + l2 * params

    best_params = minimize(objective, np.zeros(len(observed)), tolerance=1e-2)
    return unpack_params(best_params.astype(np.float32))
