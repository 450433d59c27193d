"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's most frequent n-grams, breaking ties in code point order. The n-grams are
one to three characters long and are extracted from lowercased, space-padded runs of letters.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    changes,
    iter_chunk_slices,
    to_code_points,
    find_sorted_indices,
    lengths_to_offsets,
)
from roomtally.llm.columns import (
    Fields,
    column,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from roomtally.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Each n-gram is packed into one integer, 21 bits per character, preserving lexicographic order.
_NGRAM_BIT_SHIFTS = np.array([42, 21, 0])


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, in descending order of frequency."""

    ngrams: dict[str, list[int]]
    size: int

    def spelled(self, language: str) -> list[str]:
        """Decode a language's packed n-grams to strings."""
        code_points = (
            np.array(self.ngrams[language])[:, None] >> _NGRAM_BIT_SHIFTS
            & (1 << 21) - 1
        )
        return ["".join(chr(code) for code in codes if code) for codes in code_points]


def fit_language_profiles(
    labelled_df: DataFrame,
    size: int = 400,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Count n-grams over the full texts and keep the ``size`` most frequent per language.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time. Empty
    input yields no profiles. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    training_df = labelled_df.select(
        column(language_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).dropna()
    partial_counts = training_df.mapInArrow(
        _count_ngrams_by_language, "lang string, ngram long, n long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    top_ngrams = top_n_per_group(counts, ["lang"], [F.desc("n"), "ngram"], size, "rank")
    sorted_ngrams = F.array_sort(F.collect_list(F.struct("rank", "ngram")))["ngram"]
    rows = (
        top_ngrams.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    return LanguageProfiles(dict(rows), size)


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the smallest out-of-place distance, and its ``score``.

    The distance sums the rank difference of each n-gram in the text's profile, using the profile
    size as the penalty if the language lacks it. The score ranges from 1 (zero distance) to 0
    (maximum distance). Ties are broken by language name. Null texts and texts without letters get
    ``und`` and 0, as do all texts if there are no profiles. Preserves all rows and does not shuffle.
    """
    prediction = map_texts(
        text_or_empty(text_column),
        "lang_pred string, score double",
        _LanguageClassifier(profiles),
    )
    return with_struct_fields(documents, prediction)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all profiled languages. Rows are returned unchanged. Texts without
    letters are always dropped. If there are no profiles to classify with, all other rows are kept.
    """
    if not profiles.ngrams:
        return documents.filter(text_or_empty(text_column).rlike(r"\p{L}"))
    allowed_languages = list(profiles.ngrams if languages is None else languages)
    classifier = _LanguageClassifier(profiles)

    def check_language(texts: pa.Array) -> Fields:
        result = classifier(texts)
        return {
            "accepted": np.isin(result["lang_pred"], allowed_languages)
            & (result["score"] >= min_score)
        }

    return documents.filter(
        map_texts(text_or_empty(text_column), "accepted boolean", check_language)[
            "accepted"
        ]
    )


class _LanguageClassifier:
    def __init__(self, profiles: LanguageProfiles):
        self.size = profiles.size
        self.languages = sorted(profiles.ngrams)
        ngram_arrays = [
            np.array(profiles.ngrams[language]) for language in self.languages
        ]
        self.known = np.unique(np.concatenate([np.zeros(0, np.int64), *ngram_arrays]))
        self.places = [
            find_sorted_indices(self.known, ngrams) for ngrams in ngram_arrays
        ]

    def __call__(self, texts: pa.Array) -> Fields:
        text_ids, ngrams, text_ranks = _build_text_profiles(
            texts.to_pylist(), self.size
        )
        vocab_indices = find_sorted_indices(self.known, ngrams)
        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        best_language = np.full(len(texts), UNDETERMINED, object)
        min_distance = np.full(len(texts), np.inf)
        for language, profile_indices in zip(self.languages, self.places):
            # The extra last entry handles out-of-vocabulary n-grams.
            language_ranks = np.full(len(self.known) + 1, 2 * self.size)
            language_ranks[profile_indices] = np.arange(len(profile_indices))
            out_of_place = np.minimum(
                np.abs(language_ranks[vocab_indices] - text_ranks), self.size
            )
            distance = np.bincount(text_ids, out_of_place, len(texts))
            is_closer = (distance < min_distance) & (max_distance > 0)
            best_language[is_closer], min_distance[is_closer] = (
                language,
                distance[is_closer],
            )
        return {
            "lang_pred": best_language,
            "score": np.maximum(0.0, 1 - min_distance / np.maximum(max_distance, 1)),
        }


def _build_text_profiles(
    texts: list[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all text profiles as parallel arrays of text index, n-gram and zero-based rank."""
    text_ids, ngrams, counts = _count_ngrams(texts)
    order = np.lexsort((ngrams, text_ids * (counts.max(initial=0) + 1) - counts))
    text_ids, ngrams = text_ids[order], ngrams[order]
    ranks = (
        np.arange(len(text_ids)) - lengths_to_offsets(np.bincount(text_ids))[text_ids]
    )
    return text_ids[ranks < size], ngrams[ranks < size], ranks[ranks < size]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            texts_by_language = defaultdict(list)
            for row in batch[chunk].to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            language_ids, ngrams, counts = _count_ngrams(
                [" ".join(texts) for texts in texts_by_language.values()]
            )
            languages = pa.array(list(texts_by_language), batch["lang"].type).take(
                language_ids
            )
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "n": counts})


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of text index, n-gram and count.

    Only trigrams are sorted; bigram and unigram counts are aggregated from their prefixes.
    """
    codes, offsets = to_code_points([" " + text.lower() for text in texts])
    distinct_codes = np.flatnonzero(np.bincount(codes))
    alphabet = np.array(
        [ord(" "), *(code for code in distinct_codes if chr(code).isalpha())]
    )
    base = len(alphabet)
    dtype = np.int32 if len(texts) * base**3 < 1 << 31 else np.int64
    code_to_digit = np.zeros(distinct_codes[-1] + 1, dtype)
    code_to_digit[alphabet] = np.arange(base)
    digits = np.pad(code_to_digit.take(codes), (0, 2))

    keys = np.repeat(np.arange(len(texts), dtype=dtype), np.diff(offsets))
    for shift in range(3):
        keys = keys * base + digits[shift : shift + len(codes)]
    keys, counts = np.unique(keys, return_counts=True)

    results = []
    for length in (3, 2, 1):
        text_ids, *ngram_digits = np.unravel_index(keys, (len(texts), *[base] * length))
        is_in_word = (
            ngram_digits[0] + ngram_digits[1]
            if length == 2
            else ngram_digits[length // 2]
        ) > 0
        ngrams = sum(
            alphabet[digit] << shift
            for digit, shift in zip(ngram_digits, _NGRAM_BIT_SHIFTS)
        )
        results.append((text_ids[is_in_word], ngrams[is_in_word], counts[is_in_word]))
        group_starts = np.flatnonzero(changes(keys // base))
        keys = keys[group_starts] // base
        counts = np.add.reduceat(counts, group_starts)
    return tuple(map(np.concatenate, zip(*results)))
