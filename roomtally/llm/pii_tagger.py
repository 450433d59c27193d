"""CRF tagger for PII that the regex patterns do not cover, using word shape and context features.

A token is either an alphanumeric run, optionally joined by single characters such as ``-`` or
``.``, or a run of other punctuation. Each line is one CRF sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    changes,
    to_code_points,
    find_sorted_indices,
    lengths_to_offsets,
    iter_passages,
    hash_spans,
    translate,
)
from roomtally.llm.columns import column, text_or_empty
from roomtally.llm.crf import SequenceFeatures, Crf, fit_crf

Span = tuple[int, int, str]

# Relative token offsets per attribute: shape, length bucket with character classes, and word.
_CONTEXT_WINDOWS = (range(-2, 3), range(-1, 2), range(-3, 3))
_MARGIN = 3

_JOINER_CHARS = ".-_@+/'"
_SPACE = 0
_MARK = 1
_JOINER = 2
_LOWER = 4
_UPPER = 8
_DIGIT = 16
_LENGTH_BUCKETS = np.array([1, 2, 3, 4, 5, 6, 8, 12, 16, 24])
_NO_TOKEN, _RARE = 0, 1


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF with the PII kinds its labels map to and its attribute vocabularies."""

    kinds: tuple[str, ...]
    known: tuple[np.ndarray, ...]
    crf: Crf

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's (start, end, kind) spans, merging adjacent tokens with the same label."""
        spans_by_text = [[] for _ in texts]
        for passage, offsets in iter_passages(texts, "\n"):
            for start, end, label in self._runs(_Tokens([passage])):
                text_index = np.searchsorted(offsets, start, "right") - 1
                offset = offsets[text_index]
                spans_by_text[text_index].append(
                    (int(start - offset), int(end - offset), self.kinds[label - 1])
                )
        return spans_by_text

    def _runs(self, tokens: "_Tokens") -> Iterator[tuple[int, int, int]]:
        labels = self.crf.viterbi(tokens.chains(self.known))[tokens.positions]
        is_run_start = changes(labels) | changes(tokens.lines)
        first_tokens = np.flatnonzero(is_run_start & (labels > 0))
        last_tokens = np.flatnonzero(np.roll(is_run_start, -1) & (labels > 0))
        return zip(
            tokens.starts[first_tokens], tokens.ends[last_tokens], labels[first_tokens]
        )


def fit_tagger(
    labelled: DataFrame,
    max_examples: int = 20_000,
    min_count: int = 8,
    l2: float = 0.3,
    text_column: str = "text",
    spans_column: str = "spans",
) -> PiiTagger:
    """Train on short texts labelled with spans: ``kind``, and ``start`` and ``end`` in code points.

    Up to ``max_examples`` rows are sampled by hash. Shapes and words seen fewer than ``min_count``
    times are treated as out of vocabulary and share one weight. Null spans are ignored, and a
    tagger trained without any spans detects nothing.
    """
    training_df = labelled.select(
        text_or_empty(text_column).alias("text"), column(spans_column).alias("spans")
    )
    examples = (
        training_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    tokens = _Tokens([example.text for example in examples])
    spans = [
        (span.start + offset, min(span.end, len(example.text)) + offset, span.kind)
        for example, offset in zip(examples, tokens.offsets)
        for span in example.spans or ()
        if span and None not in (span.kind, span.start, span.end)
    ]
    kinds = tuple(sorted({kind for _, _, kind in spans}))
    value_counts = (
        np.unique(values, return_counts=True) for values in tokens.attributes
    )
    vocabularies = tuple(values[counts >= min_count] for values, counts in value_counts)

    sequences = tokens.chains(vocabularies)
    labels = np.zeros(len(sequences.features[0]), np.int64)
    for start, end, kind in spans:
        first_token = np.searchsorted(tokens.ends, start, "right")
        stop_token = np.searchsorted(tokens.starts, end)
        labels[tokens.positions[first_token:stop_token]] = kinds.index(kind) + 1
    feature_sizes = [
        len(values) + 2
        for values, window in zip(vocabularies, _CONTEXT_WINDOWS)
        for _ in window
    ]
    return PiiTagger(
        kinds,
        vocabularies,
        fit_crf(sequences, labels, feature_sizes, len(kinds) + 1, l2),
    )


class _Tokens:
    """Tokens for a batch of texts, with sequence positions that include padding between lines."""

    def __init__(self, texts: list[str]):
        code_points, self.offsets = to_code_points(texts)
        classes, shapes, lowercase = translate(
            code_points, _get_char_features, "u1, u4, u4"
        )
        is_word = classes >= _LOWER
        is_word[1:-1] |= (classes[1:-1] == _JOINER) & is_word[:-2] & is_word[2:]
        is_boundary = changes(is_word.view(np.uint8) + (classes != _SPACE))
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries] != _SPACE)
        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.lines = np.searchsorted(
            np.flatnonzero(code_points == ord("\n")), self.starts
        )
        self.positions = np.arange(len(token_runs)) + _MARGIN * (
            np.cumsum(changes(self.lines)) - 1
        )

        # Word shapes collapse repeated shape characters except digits: "McCoy-42" is "AaAa-00".
        in_shape = is_boundary | changes(shapes) | (classes == _DIGIT)
        shape_offsets = lengths_to_offsets(in_shape)
        class_masks = np.bitwise_or.reduceat(classes, boundaries)[token_runs]
        self.attributes = (
            hash_spans(
                shapes[in_shape], shape_offsets[self.starts], shape_offsets[self.ends]
            ),
            np.searchsorted(_LENGTH_BUCKETS, self.ends - self.starts, "right") << 8
            | class_masks,
            hash_spans(lowercase, self.starts, self.ends),
        )

    def chains(self, vocabularies: tuple[np.ndarray, ...]) -> SequenceFeatures:
        size = self.positions.max(initial=-1) + 1
        features = []
        for values, vocabulary, window in zip(
            self.attributes, vocabularies, _CONTEXT_WINDOWS
        ):
            feature_ids = np.full(size + 2 * _MARGIN, _NO_TOKEN)
            feature_ids[self.positions + _MARGIN] = (
                find_sorted_indices(vocabulary, values) + 1 + _RARE
            )
            features += [feature_ids[_MARGIN + offset :][:size] for offset in window]
        line_starts = np.flatnonzero(changes(self.lines))
        return SequenceFeatures(
            features,
            self.positions[line_starts],
            np.diff(line_starts, append=len(self.lines)),
        )


def _get_char_features(character: str) -> tuple[int, int, int]:
    """Return a character's class, shape code point and lowercase code point."""
    if character.isdigit():
        char_class, shape = _DIGIT, "0"
    elif character.isalpha():
        char_class, shape = (_UPPER, "A") if character.isupper() else (_LOWER, "a")
    elif character.isspace():
        char_class, shape = _SPACE, " "
    else:
        char_class = _JOINER if character in _JOINER_CHARS else _MARK
        shape = character
    return char_class, ord(shape), ord(character.lower()[0])
