"""Tests for language identification, using synthetic languages."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from roomtally.llm.language import (
    identify_language,
    filter_by_language,
    fit_language_profiles,
)
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tests.rows import table

PROFILE_SIZE = 60
LABELLED_TEXTS = [
    (lang, generate_text(40, seed, lang)) for lang in SYLLABLES for seed in range(10)
]


def _build_reference_profile(text: str) -> list[str]:
    words = [
        f" {''.join(chars)} "
        for is_alpha, chars in groupby(text.lower(), str.isalpha)
        if is_alpha
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :PROFILE_SIZE
    ]


def _train_profiles(spark, rows):
    return fit_language_profiles(
        table(spark, "lang string, text string", rows).repartition(3), PROFILE_SIZE
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return _train_profiles(
        spark,
        [*LABELLED_TEXTS, (None, "zzz " * 500), ("north", None), ("digits", "123")],
    )


def test_profiles_rank_ngrams_across_all_labelled_texts(profiles):
    assert {lang: profiles.spelled(lang) for lang in profiles.ngrams} == {
        lang: _build_reference_profile(
            " ".join(text for label, text in LABELLED_TEXTS if label == lang)
        )
        for lang in SYLLABLES
    }


def test_predictions_and_scores_match_reference_out_of_place_distance(spark, profiles):
    def predict_reference(text: str | None) -> tuple:
        ngrams = _build_reference_profile(text or "")
        distances = {}
        for lang in sorted(SYLLABLES):
            ranks = {ngram: rank for rank, ngram in enumerate(profiles.spelled(lang))}
            distances[lang] = sum(
                abs(ranks.get(ngram, i + PROFILE_SIZE) - i)
                for i, ngram in enumerate(ngrams)
            )
        best = min(distances, key=distances.get)
        return (
            (best, pytest.approx(1 - distances[best] / len(ngrams) / PROFILE_SIZE))
            if ngrams
            else ("und", 0)
        )

    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, cjk_text, "THER osar, кова!", "qqq"]
    actual = identify_language(documents(spark, texts), profiles)
    assert [
        row[1:] for row in collect_sorted_tuples(actual, "doc_id", "lang_pred", "score")
    ] == [predict_reference(text) for text in texts]


def test_identifies_language_of_unseen_texts(spark, profiles):
    languages = list(SYLLABLES) * 30
    texts = [generate_text(15, 100 + seed, lang) for seed, lang in enumerate(languages)]
    assert (
        collect_by_id(identify_language(documents(spark, texts), profiles), "lang_pred")
        == languages
    )


def test_filter_keeps_only_requested_languages(spark, profiles):
    df = documents(
        spark,
        [generate_text(30, 1), generate_text(30, 1, "east"), "αβγ δεζ", "123", None],
    )
    assert collect_sorted_tuples(filter_by_language(df, profiles), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_tuples(
        filter_by_language(df, profiles, languages=["east"]), "doc_id"
    ) == [(1,)]


def test_breaks_ties_by_language_name_and_handles_conflicting_columns(spark):
    identical_profiles = _train_profiles(spark, [("b", "ab"), ("a", "ab")])
    df = table(spark, "doc_id long, text string", [(None, "ab")] * 2)
    actual = identify_language(
        df.withColumns({"score": F.lit("x"), "fields": F.lit(3)}), identical_profiles
    )
    assert (
        collect_sorted_tuples(actual, "lang_pred", "score", "fields")
        == [("a", 1, 3)] * 2
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = _train_profiles(spark, [])
    df = documents(spark, ["words", "123"])
    assert (
        collect_sorted_tuples(
            identify_language(df, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(filter_by_language(df, empty_profiles), "text") == [
        ("words",)
    ]
    assert identify_language(documents(spark, []), empty_profiles).isEmpty()
