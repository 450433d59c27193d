"""Vectorised canonical, length-limited Huffman coding of token ids."""

from functools import cached_property

import numpy as np

from roomtally.llm.arrays import changes, lengths_to_offsets, concat_ranges

# A code must fit in four bytes regardless of its bit offset within the first byte.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_length`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"Cannot give {len(used_ids)} ids codes of at most {max_length} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths, ordered by length and then id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_tokens = block_tokens
        self.width = int(lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each ``width``-bit pattern to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            used_ids, 1 << self.width - self.lengths[used_ids].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        run_starts = np.flatnonzero(changes(self._table))
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[run_starts]] = run_starts.astype(np.uint64) << np.uint64(
            64 - self.width
        )
        return codes

    @cached_property
    def _entries(self) -> np.ndarray:
        """Packed lookup table with the id in the high bits and the code length in the low five."""
        return (self._table << 5 | self.lengths[self._table]).astype(np.uint32)

    def encode(
        self, token_ids: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode concatenated documents of the given lengths, aligning each to a byte boundary.

        Returns the encoded bytes, each document's byte offsets, the checkpoints (each block's bit
        offset within its document), and each document's offsets into the checkpoints.
        """
        doc_offsets = lengths_to_offsets(doc_lengths)
        bit_offsets = lengths_to_offsets(self.lengths.take(token_ids))
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets[doc_offsets]) // 8))
        code_starts = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[doc_offsets])[:-1], doc_lengths
        )

        # Sum the codes that start in the same 32-bit word; they may overflow into the next word.
        shifted_codes = self._codes.take(token_ids) >> (code_starts & 31).view(
            np.uint64
        )
        run_starts = np.flatnonzero(changes(code_starts >> 5))
        packed_codes = np.add.reduceat(shifted_codes, run_starts)
        word_indices = code_starts[run_starts] >> 5
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices] = packed_codes >> np.uint64(32)
        words[word_indices + 1] |= packed_codes.astype(np.uint32)

        doc_indices, block_starts, block_offsets = self._blocks(doc_lengths)
        checkpoints = (
            bit_offsets[doc_offsets[doc_indices] + block_starts]
            - bit_offsets[doc_offsets[doc_indices]]
        )
        return (
            words.astype(">u4").view(np.uint8),
            byte_offsets,
            checkpoints,
            block_offsets,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        doc_lengths: np.ndarray,
    ) -> np.ndarray:
        """Decode concatenated documents, vectorised across blocks with one lookup per token."""
        doc_indices, block_starts, _ = self._blocks(doc_lengths)
        block_lengths = np.minimum(
            doc_lengths[doc_indices] - block_starts, self.block_tokens
        )
        order = np.argsort(-block_lengths, kind="stable")
        bit_offsets = (8 * byte_offsets[doc_indices] + checkpoints)[order]
        output_offsets = (lengths_to_offsets(doc_lengths)[doc_indices] + block_starts)[
            order
        ]
        windows = np.ndarray(len(data), ">u4", np.pad(data, (0, 4)), strides=1).astype(
            np.int64
        )

        token_ids = np.empty(doc_lengths.sum(), np.uint32)
        active_counts = np.searchsorted(
            -block_lengths[order], -np.arange(block_lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_counts):
            bit_offsets = bit_offsets[:n_active]
            lookahead = (
                windows.take(bit_offsets >> 3) >> 32 - self.width - (bit_offsets & 7)
                & (1 << self.width) - 1
            )
            entries = self._entries.take(lookahead)
            token_ids[step:][output_offsets[:n_active]] = entries >> 5
            bit_offsets = bit_offsets + (entries & 31)
        return token_ids

    def _blocks(
        self, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents into blocks of at most ``block_tokens`` tokens.

        Returns each block's document index, its token offset within that document, and each
        document's offsets into the blocks.
        """
        block_counts = -(-doc_lengths // self.block_tokens)
        block_starts = (
            concat_ranges(np.zeros_like(block_counts), block_counts) * self.block_tokens
        )
        return (
            np.repeat(np.arange(len(doc_lengths)), block_counts),
            block_starts,
            lengths_to_offsets(block_counts),
        )
