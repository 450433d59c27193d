"""Sampling of distinct text segmentations using Gumbel-perturbed A* search over lattices.

Adding Gumbel noise to every segmentation's log probability and taking the top k is equivalent to
sampling without replacement (Kool, van Hoof and Welling, 2019). The noise is sampled top-down: a
partial path holds the maximum perturbed value of its completions, one child inherits that value,
and the others sample values truncated at it. With the exact probability mass of all completions as
its heuristic, A* therefore extends the best agenda (priority queue) entry to the end of the text
without backtracking. Each step is vectorised over all texts and words in a chunk.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from roomtally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    changes,
    derive_random_bits,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    uniform,
)
from roomtally.llm.pieces import PieceModel

# Upper bound on the Gumbel noise that any output of ``uniform`` can produce.
_MAX_GUMBEL_NOISE = 37.0

_WORD_END = -1

# A partial path follows the completed path ``parent`` up to byte ``at``, then branches to ``arc``.
_ENTRY_DTYPE = np.dtype(
    [("value", "f8"), ("mass", "f8"), ("parent", "i8"), ("at", "i8"), ("arc", "i8")]
)


class Lattice:
    """Segmentation lattice for a batch of words: one node per byte, one arc per matching piece.

    Nodes are ordered by distance from the end of their word. Each node's arcs are stored
    contiguously, longest first. Arc probabilities are conditional on reaching the source node.
    """

    def __init__(
        self, model: PieceModel, data: np.ndarray, offsets: np.ndarray, alpha: float
    ):
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        starts = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        remaining_bytes = remaining_bytes.take(starts)
        self._add_arcs(model, data, starts, remaining_bytes)

        position_to_node = np.empty(len(data) + 1, np.int64)
        position_to_node[starts] = np.arange(len(data))
        self.roots = position_to_node[offsets[:-1]]
        position_to_node[offsets] = _WORD_END
        self.target = position_to_node.take(starts.take(self.source) + self.size)
        self._weigh((alpha * model.scores).take(self.piece), remaining_bytes)

    def _add_arcs(
        self,
        model: PieceModel,
        data: np.ndarray,
        starts: np.ndarray,
        remaining_bytes: np.ndarray,
    ) -> None:
        matches = list(model.matches(data, starts, remaining_bytes))
        out_degree = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=len(data)
        )
        unmatched_nodes = np.flatnonzero(out_degree == 0)
        matches.append((unmatched_nodes, model.byte_ids[data[starts[unmatched_nodes]]]))
        self.first = lengths_to_offsets(np.maximum(out_degree, 1))
        self.piece, write_offsets = (
            np.empty(self.first[-1], np.int64),
            self.first[1:].copy(),
        )
        for nodes, pieces in matches:
            write_offsets[nodes] = arcs = write_offsets.take(nodes) - 1
            self.piece[arcs] = pieces
        self.source, self.size = offsets_to_segment_ids(self.first), model.sizes.take(
            self.piece
        )

    def _weigh(self, scores: np.ndarray, remaining_bytes: np.ndarray) -> None:
        """Run the backward pass. The extra last entry of ``log_beta`` is the end-of-word node."""
        log_beta = np.zeros(len(remaining_bytes) + 1)
        for start, stop in pairwise(
            [*np.flatnonzero(changes(remaining_bytes)), len(remaining_bytes)]
        ):
            arcs = slice(self.first[start], self.first[stop])
            scores[arcs] += log_beta.take(self.target[arcs])
            nodes = self.source[arcs] - start
            max_scores = np.full(stop - start, -np.inf)
            np.maximum.at(max_scores, nodes, scores[arcs])
            exp_scores = np.exp(scores[arcs] - max_scores.take(nodes))
            log_beta[start:stop] = max_scores + np.log(np.bincount(nodes, exp_scores))
        self.log_probability = scores - log_beta.take(self.source)
        self._share = np.exp(self.log_probability)
        self._share[self.first[1:] - 1] = np.inf

    def choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Select one outgoing arc per node by inverse transform sampling."""
        arcs = self.first.take(nodes)
        pending = np.arange(len(nodes))
        uniforms = uniforms - self._share.take(arcs)
        while len(active := np.flatnonzero(uniforms > 0)):
            pending = pending.take(active)
            arcs[pending] = next_arcs = arcs.take(pending) + 1
            uniforms = uniforms.take(active) - self._share.take(next_arcs)
        return arcs


@dataclass(frozen=True)
class SegmentationSample:
    """One sampled segmentation for each text whose segmentations are not yet exhausted."""

    exists: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    log_probability: np.ndarray


class SegmentationSearch:
    """Search state for sampling up to ``count`` segmentations per text.

    Pieces never span words, so a text's lattice is the concatenation of its word lattices, built
    once per distinct word. Samples depend on a text's seed and content, not on the rest of the batch.
    """

    def __init__(
        self, model: PieceModel, texts, seeds: np.ndarray, count: int, alpha: float
    ):
        data, self.offsets = model.prepare(texts)
        is_boundary = np.append((data == ord(" ")) & changes(data), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        self.lattice = Lattice(model, *flatten_bytes(words.dictionary), alpha)
        self.word_roots = self.lattice.roots.take(words.indices.to_numpy())
        self.word_starts, self.word_texts = boundaries[:-1], offsets_to_segment_ids(
            np.searchsorted(boundaries, self.offsets)
        )

        self.seeds, self.drawn = seeds, 0
        self.paths = np.full((count, len(data)), -1, np.int32)
        self.agenda = np.zeros((len(seeds), count), _ENTRY_DTYPE)
        self.agenda["value"][:, 1:] = -np.inf
        self.agenda["value"][:, 0] = _gumbel_noise(derive_random_bits(seeds, 0))

    def next_draw(self) -> SegmentationSample:
        """Complete each text's best partial path and push its alternatives onto the agenda."""
        entries = self.agenda[:, 0].copy()
        path = self.paths[self.drawn]
        self.agenda = np.roll(self.agenda, -1, axis=1)
        self.agenda["value"][:, -1] = -np.inf
        has_sample = entries["value"] > -np.inf
        seeds = derive_random_bits(self.seeds, 2 * self.drawn + 1)

        resume_offsets = (
            self._branch(path, entries, has_sample, seeds)
            if self.drawn
            else self.offsets[:-1]
        )
        pending_words = np.flatnonzero(
            self.word_starts >= resume_offsets.take(self.word_texts)
        )
        text_ids = self.word_texts.take(pending_words)
        self._descend(
            path,
            self.word_roots.take(pending_words),
            self.word_starts.take(pending_words),
            text_ids,
            seeds,
        )

        positions = np.flatnonzero(path >= 0)
        arcs = path.take(positions).astype(np.int64)
        bounds = np.searchsorted(positions, self.offsets)
        self._expand(
            entries,
            positions,
            arcs,
            np.searchsorted(positions, resume_offsets),
            bounds[1:],
        )
        self.drawn += 1
        log_probs = np.bincount(
            offsets_to_segment_ids(bounds),
            self.lattice.log_probability.take(arcs),
            len(has_sample),
        )
        return SegmentationSample(
            has_sample, self.lattice.piece.take(arcs), bounds, log_probs.astype(float)
        )

    def log_inclusion(self, sample: SegmentationSample) -> np.ndarray:
        """Return log inclusion probabilities, using the best remaining agenda value as threshold.

        Call only after the last sample has been drawn.
        """
        margin = sample.log_probability - self.agenda["value"][:, 0]
        return np.where(
            margin < -40, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -40, 40))))
        )

    def _branch(
        self,
        path: np.ndarray,
        entries: np.ndarray,
        has_sample: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Build each entry's path to the end of its word; return the byte offset after its arc."""
        text_ids = np.flatnonzero(has_sample)
        entries = entries[has_sample]
        prefix_lengths = entries["at"] - self.offsets[text_ids]
        prefix_positions = concat_ranges(self.offsets[text_ids], prefix_lengths)
        path[prefix_positions] = self.paths[
            np.repeat(entries["parent"], prefix_lengths), prefix_positions
        ]
        path[entries["at"]] = entries["arc"]
        resume_offsets = self.offsets[1:].copy()
        resume_offsets[text_ids] = entries["at"] + self.lattice.size[entries["arc"]]
        self._descend(
            path,
            self.lattice.target[entries["arc"]],
            resume_offsets[text_ids],
            text_ids,
            seeds,
        )
        return resume_offsets

    def _descend(self, path, nodes, positions, text_ids, seeds) -> None:
        """Follow the children that inherit the perturbed value to the end of each word."""
        while len(active := np.flatnonzero(nodes != _WORD_END)):
            nodes = nodes.take(active)
            positions = positions.take(active)
            text_ids = text_ids.take(active)
            uniforms = uniform(
                derive_random_bits(
                    seeds.take(text_ids), positions - self.offsets.take(text_ids)
                )
            )
            path[positions] = arcs = self.lattice.choose(nodes, uniforms)
            nodes = self.lattice.target.take(arcs)
            positions = positions + self.lattice.size.take(arcs)

    def _expand(self, entries, positions, arcs, start, stop) -> None:
        """Enqueue alternative arcs from step ``start`` until none could qualify even at max noise."""
        lattice = self.lattice
        seeds = derive_random_bits(self.seeds, 2 * self.drawn + 2)
        log_mass, window_size = entries["mass"].copy(), 8
        while True:
            can_qualify = (
                _below(entries["value"], log_mass + _MAX_GUMBEL_NOISE)
                > self.agenda["value"][:, -1]
            )
            active_texts = np.flatnonzero((start < stop) & can_qualify)
            if not len(active_texts):
                return
            window = start[active_texts, None] + np.arange(window_size)
            in_bounds = window < stop[active_texts, None]
            log_probs = (
                lattice.log_probability[arcs.take(window, mode="clip")] * in_bounds
            )
            cum_log_probs = log_mass[active_texts, None] + np.cumsum(log_probs, axis=1)

            nodes = lattice.source[arcs[window[in_bounds]]]
            out_degree = lattice.first[nodes + 1] - lattice.first[nodes]
            steps = np.repeat(window[in_bounds], out_degree)
            text_ids = np.repeat(active_texts[np.nonzero(in_bounds)[0]], out_degree)
            candidates = np.empty(len(steps), _ENTRY_DTYPE)
            candidates["arc"] = candidate_arcs = concat_ranges(
                lattice.first[nodes], out_degree
            )
            candidates["parent"], candidates["at"] = self.drawn, positions[steps]
            candidates["mass"] = np.repeat(
                (cum_log_probs - log_probs)[in_bounds], out_degree
            )
            candidates["mass"] += lattice.log_probability[candidate_arcs]
            position_seeds = derive_random_bits(
                seeds[text_ids], candidates["at"] - self.offsets[text_ids]
            )
            noise = _gumbel_noise(
                derive_random_bits(position_seeds, lattice.size[candidate_arcs])
            )
            candidates["value"] = _below(
                entries["value"][text_ids], candidates["mass"] + noise
            )
            qualifies = (candidate_arcs != arcs[steps]) & (
                candidates["value"] > self.agenda["value"][text_ids, -1]
            )
            self._push(text_ids[qualifies], candidates[qualifies])
            log_mass[active_texts], start, window_size = (
                cum_log_probs[:, -1],
                start + window_size,
                min(2 * window_size, 64),
            )

    def _push(self, text_ids: np.ndarray, candidates: np.ndarray) -> None:
        """Merge candidates into the agenda. Only the top ``count`` per text are ever needed."""
        n_texts, count = self.agenda.shape
        text_ids = np.concatenate([np.repeat(np.arange(n_texts), count), text_ids])
        entries = np.concatenate([self.agenda.ravel(), candidates])
        order = np.lexsort((-entries["value"], text_ids))
        self.agenda = entries[
            order[
                lengths_to_offsets(np.bincount(text_ids))[:-1, None] + np.arange(count)
            ]
        ]


def _gumbel_noise(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform(bits)))


def _below(upper_bound: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Convert a Gumbel sample to one with the same location, truncated at ``upper_bound``."""
    return -np.logaddexp(-upper_bound, -value)
