"""Array-backed SentencePiece vocabulary: piece bytes, log probabilities and a lookup trie."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from roomtally.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

_SPACE_MARK = "▁"


class PieceModel:
    """Vocabulary of a SentencePiece model, which must have byte fallback and no multi-word pieces.

    Unigram scores are already log probabilities. BPE scores are only ranks, so probabilities are
    derived from Zipf's law. Texts are not normalised, so decoding is lossless; a literal U+2581,
    which SentencePiece itself treats as a space, is encoded as raw bytes.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.unknown_id = model.unk_id()
        if self.unknown_id in self.byte_ids:
            raise ValueError(f"{path} has no byte fallback")
        if any(
            b" " in piece_bytes.lstrip(b" ") for piece_bytes in regular_pieces.values()
        ):
            raise ValueError(f"{path} has pieces that span words")

        id_to_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        } | regular_pieces
        id_to_bytes[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.sizes = pc.binary_length(self.spellings).to_numpy().copy()
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)
        self.scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (self.scores == self.scores.round()).all():
            zipf = 1 / np.arange(1, len(ids) + 1)
            self.scores = np.log(zipf / zipf.sum())
        self._build_trie(regular_pieces)

    def _build_trie(self, id_to_bytes: dict[int, bytes]) -> None:
        """Build a double-array trie: byte b maps slot s to ``base[s] + b`` if its ``parent`` is s."""
        bytes_to_id = {
            piece_bytes: piece_id for piece_id, piece_bytes in id_to_bytes.items()
        }
        transitions: dict[bytes, set[int]] = {}
        for piece_bytes in bytes_to_id:
            for prefix_length, byte in enumerate(piece_bytes):
                transitions.setdefault(piece_bytes[:prefix_length], set()).add(byte)
        slot_offsets = 256 + lengths_to_offsets(
            [max(edges) - min(edges) + 1 for edges in transitions.values()]
        )
        self.base = np.zeros(slot_offsets[-1] + 256, np.int32)
        self.parent, self.piece = np.full((2, len(self.base)), -1, np.int32)
        prefix_to_slot = {b"": 0}
        for (prefix, edges), slot_offset in zip(
            transitions.items(), slot_offsets.tolist()
        ):
            self.base[prefix_to_slot[prefix]] = base = slot_offset - min(edges)
            for byte in edges:
                prefix_to_slot[child_prefix := prefix + bytes([byte])] = base + byte
                self.parent[base + byte] = prefix_to_slot[prefix]
                self.piece[base + byte] = bytes_to_id.get(child_prefix, -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each piece length, yield the matching indices into ``starts`` and their piece ids.

        ``max_lengths`` is the maximum piece length in bytes at each start, and must be ascending.
        """
        active = np.arange(len(starts))
        slots = np.zeros(len(starts), np.int64)
        for min_index in np.searchsorted(
            max_lengths, np.arange(self.sizes.max()), "right"
        ):
            first = np.searchsorted(active, min_index)
            next_slots = np.add(
                self.base.take(slots[first:]), data.take(starts[first:]), dtype=int
            )
            valid = np.flatnonzero(self.parent.take(next_slots) == slots[first:])
            active = active[first:].take(valid)
            starts = starts[first:].take(valid) + 1
            slots = next_slots.take(valid)
            piece_ids = self.piece.take(slots)
            terminal = np.flatnonzero(piece_ids >= 0)
            yield active.take(terminal), piece_ids.take(terminal)

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to segment and their offsets, adding the model's leading space."""
        data, offsets = flatten_bytes(texts)
        needs_prefix = (np.diff(offsets) > 0) & self.adds_space
        return np.insert(
            data, offsets[:-1][needs_prefix], ord(" ")
        ), offsets + lengths_to_offsets(needs_prefix)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, stripping the model's leading space."""
        data, offsets = flatten_bytes(self.spellings.take(ids))
        offsets = offsets[bounds]
        has_prefix = (np.diff(offsets) > 0) & self.adds_space
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
        return to_binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )
