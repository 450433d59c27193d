"""Executor-side logic for an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different rotation of the signature. The first four hashes
identify an LSH bucket, called a *region*; each level below it is labelled with two bits of the next
hash. Documents in the same leaf are candidate pairs, and each region is split until its leaves are
small enough.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from roomtally.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    changes,
    derive_random_bits,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    mix64,
    hash_spans,
)
from roomtally.llm.columns import Fields

# A document whose region is oversized in more than this many trees also needs a fallback search.
EXTRA_TREES = 3

_REGION_HASHES = 4
_PATH_BYTES = 8
_LOW_BITS = np.uint64(0x5555555555555555)
_LABEL_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LshForest:
    """Near-duplicate search with a configurable similarity threshold and false negative rate.

    Two texts match if the Jaccard similarity of their shingles is at least ``min_percent``.
    The number of trees is chosen so that even a pair exactly at the threshold is missed with
    probability below ``miss_rate``. A region with more than ``leaf_size`` documents is oversized
    (flagged ``is_crowded``).
    """

    shingle_words: int = 5
    min_percent: int = 80
    leaf_size: int = 8
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.leaf_size) < 1 or self.miss_rate <= 0:
            raise ValueError("shingle_words, leaf_size and miss_rate must be positive")
        if not 40 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 40 to 100")

    @cached_property
    def trees(self) -> int:
        collision_prob = (self.min_percent / 100) ** _REGION_HASHES

        def compute_miss_probability(n_trees: int) -> float:
            return sum(
                math.comb(n_trees, k)
                * collision_prob**k
                * (1 - collision_prob) ** (n_trees - k)
                for k in range(EXTRA_TREES + 1)
            )

        return next(
            n_trees
            for n_trees in count(16, 8)
            if compute_miss_probability(n_trees) < self.miss_rate
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's distinct word shingles. Text with too few words forms a single one."""
        words = text.lower().split()
        full_shingles = set(
            zip(*(words[offset:] for offset in range(self.shingle_words)))
        )
        return full_shingles or ({tuple(words)} if words else set())

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether each pair meets the Jaccard threshold, using exact, unhashed shingles."""
        matches = []
        for pair in zip(
            left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
        ):
            left, right = (self.shingles(text.as_py()) for text in pair)
            n_shared = len(left & right)
            matches.append(
                0
                < 100 * n_shared
                >= self.min_percent * (len(left) + len(right) - n_shared)
            )
        return pa.array(matches, pa.bool_())

    def hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct ``shingles`` as 64-bit hashes."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        data = np.insert(data, offsets[1:], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_starts, word_ends = find_true_runs(
            (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
        )
        word_offsets = np.searchsorted(word_starts, offsets)
        counts = np.maximum(
            np.diff(word_offsets) - self.shingle_words + 1, np.diff(word_offsets) > 0
        )
        shingle_starts = concat_ranges(word_offsets[:-1], counts)
        shingle_ends = np.minimum(
            shingle_starts + self.shingle_words, np.repeat(word_offsets[1:], counts)
        )
        hashes = hash_spans(
            hash_spans(data, word_starts, word_ends), shingle_starts, shingle_ends
        ).view(np.int64)
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [doc_hashes[changes(doc_hashes)] for doc_hashes in sorted_hashes]

    def signatures(self, texts: pa.Array) -> Fields:
        """Compute each text's shingle set ``size``, ``regions`` and ``labels`` (a byte per tree)."""
        shingle_sets = self.hashed_shingles(texts)
        n_hashes = self.trees * _REGION_HASHES
        multipliers = (
            derive_random_bits(np.uint64(0), np.arange(n_hashes)).astype(np.uint32) | 1
        )
        minhashes = np.full((len(shingle_sets), n_hashes), 0xFFFFFFFF, np.uint32)
        for doc_hashes, signature in zip(shingle_sets, minhashes):
            doc_hashes = doc_hashes.astype(np.uint32)[:, None] | 1
            for start in range(0, len(doc_hashes), _SHINGLE_BATCH_SIZE):
                permuted = doc_hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        mixed = mix64(minhashes.astype(np.uint64)).reshape(-1, _REGION_HASHES)
        labels = ((mixed.astype(np.uint8) & 3) << _LABEL_SHIFTS).sum(
            axis=1, dtype=np.uint8
        )
        offsets = np.arange(len(shingle_sets) + 1) * self.trees
        return {
            "size": list(map(len, shingle_sets)),
            "regions": to_list_array(mixed.sum(axis=1).view(np.int64), offsets),
            "labels": to_binary_array(labels, offsets),
        }

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs from batches sorted by region; see ``_Regions.candidates``."""
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            regions = rows["region"].to_numpy()
            last_region_start = np.searchsorted(regions, regions[-1])
            pending = [rows[last_region_start:]]
            yield from _Regions(self, rows[:last_region_start]).candidates()
        for rows in pending:
            yield from _Regions(self, rows).candidates()


class _Regions:
    """A batch of complete regions with at least two documents, each sorted by tree path."""

    def __init__(self, forest: LshForest, rows: pa.RecordBatch):
        is_region_start = changes(rows["region"].to_numpy())
        is_singleton = is_region_start & np.roll(is_region_start, -1)
        rows = rows.filter(pc.or_(pa.array(~is_singleton), rows["is_split"]))
        labels = flatten_bytes(rows["labels"])[0].reshape(-1, forest.trees)
        path_indices = (
            rows["tree"].to_numpy()[:, None] + 1 + np.arange(_PATH_BYTES)
        ) % forest.trees
        paths = (
            np.take_along_axis(labels, path_indices, axis=1)
            .view(">u8")
            .ravel()
            .astype(np.uint64)
        )
        order = np.lexsort((rows["id"].to_numpy(), paths, rows["region"].to_numpy()))

        self.forest = forest
        self.labels = labels[order]
        self.paths = paths[order]
        self.ids, self.sizes, self.regions, self.is_split = (
            rows[name].to_numpy(zero_copy_only=False)[order]
            for name in ("id", "size", "region", "is_split")
        )

    def candidates(self) -> Iterator[pa.RecordBatch]:
        """Yield candidate ``id`` and ``partner`` pairs, with their label distance in ``differ``.

        In addition to its leaf, each member of an oversized region is compared with the region's
        most representative document, its hub. This emits one row flagged ``is_crowded``, whose
        partner may be null. Members that are similar to the hub are not paired with each other.
        """
        if not len(self.ids):
            return
        prefix_lengths = self._common_prefixes()
        depths = self._leaf_depths(prefix_lengths)
        oversized_indices = np.flatnonzero((depths > 0) | self.is_split)
        hubs = self._hubs(oversized_indices)
        distances, is_candidate = self._compare(oversized_indices, hubs)
        yield self._rows(
            oversized_indices, hubs, distances, is_candidate, is_crowded=True
        )

        matches_hub = np.zeros(len(self.ids), bool)
        matches_hub[oversized_indices] = is_candidate
        left, right = self._neighbours(prefix_lengths, depths)
        distances, is_candidate = self._compare(left, right)
        keep_mask = is_candidate & ~(matches_hub[left] & matches_hub[right])
        yield self._rows(
            left[keep_mask],
            right[keep_mask],
            distances[keep_mask],
            keep_mask[keep_mask],
            is_crowded=False,
        )

    def _common_prefixes(self) -> np.ndarray:
        """Return the common prefix length of adjacent rows in levels, or -1 across regions."""
        diff_bits = self.paths[:-1] ^ self.paths[1:]
        n_levels = 4 * _PATH_BYTES
        suffix_lengths = np.searchsorted(
            4 ** np.arange(n_levels, dtype=np.uint64), diff_bits, "right"
        )
        return np.where(changes(self.regions)[1:], -1, n_levels - suffix_lengths)

    def _leaf_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum depth at which at most ``leaf_size`` rows share each row's prefix."""
        leaf_size = self.forest.leaf_size
        shared_depths = sliding_window_view(
            np.pad(prefix_lengths, leaf_size, constant_values=-1), leaf_size
        ).min(axis=1)
        return sliding_window_view(shared_depths, leaf_size + 1).max(axis=1) + 1

    def _neighbours(
        self, prefix_lengths: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of rows that are adjacent within a region or share a leaf."""
        adjacent = np.flatnonzero(prefix_lengths >= 0)
        left = [adjacent]
        right = [adjacent + 1]
        shared_depths = prefix_lengths
        for offset in range(2, self.forest.leaf_size):
            shared_depths = np.minimum(shared_depths[:-1], prefix_lengths[offset - 1 :])
            left.append(np.flatnonzero(shared_depths >= depths[: len(shared_depths)]))
            right.append(left[-1] + offset)
        return np.concatenate(left), np.concatenate(right)

    def _hubs(self, oversized_indices: np.ndarray) -> np.ndarray:
        """Return each given row's hub: the row whose labels are most frequent in its region."""
        hubs = np.empty_like(oversized_indices)
        for start, end in pairwise(
            [
                *np.flatnonzero(changes(self.regions[oversized_indices])),
                len(oversized_indices),
            ]
        ):
            members = oversized_indices[start:end]
            label_bins = self.labels[members] + 256 * np.arange(self.forest.trees)
            scores = np.bincount(label_bins.ravel())[label_bins].sum(axis=1)
            top_members = members[scores == scores.max()]
            hubs[start:end] = top_members[self.ids[top_members].argmin()]
        return hubs

    def _compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Hamming distance between each pair's labels and a mask of candidate pairs.

        A candidate has compatible set sizes and a distance at most five standard deviations above
        the value expected at the similarity threshold.
        """
        packed_labels = self.labels.view(np.uint64)
        min_percent = self.forest.min_percent
        diff_bits = packed_labels[left] ^ packed_labels[right]
        distances = np.bitwise_count(
            (diff_bits | diff_bits >> np.uint64(1)) & _LOW_BITS
        ).sum(axis=1)
        mismatch_prob = 0.75 * (1 - min_percent / 100)
        expected = mismatch_prob * self.forest.trees * _REGION_HASHES
        sizes = self.sizes[left], self.sizes[right]
        passes_size_filter = 100 * np.minimum(*sizes) >= min_percent * np.maximum(
            *sizes
        )
        return distances, passes_size_filter & (
            distances <= expected + 5 * math.sqrt(expected * (1 - mismatch_prob))
        )

    def _rows(
        self, left, right, distances, has_partner, is_crowded: bool
    ) -> pa.RecordBatch:
        columns = {
            "id": self.ids[left],
            "partner": pa.array(self.ids[right], mask=~has_partner | (left == right)),
            "differ": distances.astype(np.int32),
            "is_crowded": np.full(len(left), is_crowded),
        }
        return pa.record_batch(columns)
