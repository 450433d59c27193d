"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roomtally.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from roomtally.llm.columns import (
    Fields,
    map_texts_with_setup,
    text_or_empty,
    with_struct_fields,
)

TOKEN_DTYPE = np.dtype("<u4")

# Larger chunks have a lower share of distinct words, so deduplication saves more work.
_CHUNK_BYTES = 8 << 20
_WORD_BATCH_SIZE = 64

# This byte never occurs in UTF-8, so it prevents BPE merges across word boundaries.
_SEPARATOR_BYTE = 0xFF

# Byte-level BPE alphabet: printable bytes map to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = (
    bytes(range(256))
    .decode("latin-1")
    .translate(dict(zip(_NON_PRINTABLE_BYTES, range(256, 512))))
)

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_ALPHANUMERIC = bytes(byte for byte in _VISIBLE_ASCII if chr(byte).isalnum())
# Exclude C2 and E1 to E3, the only lead bytes that can start non-ASCII whitespace.
_WORD_START_BYTES = _ALPHANUMERIC + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int, text_column: str = "text"
) -> DataFrame:
    """Add ``tokens``: each text's token ids followed by ``end_id``, as little-endian uint32.

    Texts are not truncated and no other special tokens are added. Null or empty text yields only
    ``end_id``. The tokenizer file is read on the driver and serialized with the tasks. All rows
    are preserved.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokens = map_texts_with_setup(
        text_or_empty(text_column),
        "tokens binary",
        lambda: _Encoder(tokenizer_json, end_id),
        _CHUNK_BYTES,
    )
    return with_struct_fields(documents, tokens)


class _Encoder:
    """Encodes each distinct word once where safe, several times faster than encoding full texts."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _can_encode_words_separately(json.loads(tokenizer_json))
        self.end = np.array(end_id, TOKEN_DTYPE).tobytes()

    def __call__(self, texts: pa.Array) -> Fields:
        tokens = self._word_by_word(texts) if self.by_word else self._encode(texts)
        return {"tokens": pc.binary_join_element_wise(tokens, self.end, b"")}

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        word_starts = _find_word_starts(data.tobytes(), offsets)
        words = to_binary_array(data, word_starts).dictionary_encode()

        distinct_words = words.dictionary.cast(pa.string())
        is_alpha = pc.match_substring_regex(distinct_words, r"^ ?\pL+$")
        alpha_words = distinct_words.filter(is_alpha)
        other_words = distinct_words.filter(pc.invert(is_alpha))
        encoded = pa.concat_arrays(
            [self._encode(other_words), self._merge(alpha_words)]
        )
        encoded = encoded.take(pc.sort_indices(pc.sort_indices(is_alpha)))
        tokens, token_offsets = flatten_bytes(encoded.take(words.indices))
        return to_binary_array(
            tokens, token_offsets[np.searchsorted(word_starts, offsets)]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encode = self.tokenizer.encode
        ids_per_text = [
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), TOKEN_DTYPE)
        return to_binary_array(ids, lengths_to_offsets(list(map(len, ids_per_text))))

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges directly, in batches, to words that need no further pre-tokenization."""
        data, offsets = flatten_bytes(words)
        chars, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR_BYTE), None, _BYTE_TO_UNICODE
        )
        batch_starts = (offsets + np.arange(len(offsets)))[
            :-1:_WORD_BATCH_SIZE
        ].tolist()
        batches = (
            chars[start:end] for start, end in pairwise([*batch_starts, len(chars)])
        )
        tokens = chain.from_iterable(map(self.tokenizer.model.tokenize, batches))
        ids = np.fromiter(map(attrgetter("id"), tokens), TOKEN_DTYPE)
        sep_indices = np.flatnonzero(
            ids == self.tokenizer.token_to_id(_BYTE_TO_UNICODE[_SEPARATOR_BYTE])
        )
        return to_binary_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def _find_word_starts(data: bytes, offsets: np.ndarray | list[int]) -> np.ndarray:
    """Return the concatenated texts' offsets plus most byte-level pre-tokenizer split points."""

    def byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_whitespace = byte_mask(b" \n")
    precedes_word = byte_mask(_WORD_START_BYTES)[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= is_whitespace[:-1] & precedes_word
    is_boundary[1:-1] |= byte_mask(b"\n")[:-1] & precedes_word
    is_boundary[1:-1] |= byte_mask(_VISIBLE_ASCII)[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= byte_mask(_ALPHANUMERIC)[:-1] & byte_mask(b".,;:!?")[1:]
    return np.flatnonzero(is_boundary)


def _can_encode_words_separately(config: dict) -> bool:
    """Return whether splitting at ``_find_word_starts`` is guaranteed to preserve token ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )

    def is_split_safe(token: dict) -> bool:
        content = token["content"].encode()
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        is_unsplit = (
            set(content) <= set(_VISIBLE_ASCII)
            and not _find_word_starts(content, [0]).any()
        )
        return is_unsplit and not needs_context and content[0] not in _WORD_START_BYTES

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and [
            piece
            for piece in model["vocab"]
            if _BYTE_TO_UNICODE[_SEPARATOR_BYTE] in piece
        ]
        == [_BYTE_TO_UNICODE[_SEPARATOR_BYTE]]
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )
