"""Tests for toxicity severity grading. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.errors import NotConvergedError
from roomtally.llm.optimizing import minimize
from roomtally.llm.ordinal import SparseMatrix, fit_ordinal
from roomtally.llm.toxicity import fit_severity, score_toxicity
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, collect_by_id, documents, words
from tests.rows import table

_INSULTS = {
    0: [],
    1: ["blug"] * 2,
    2: ["blug", "zork"] * 2,
    3: ["blug", "zork", "vexy"] * 2,
}
GRADES = [i % 8 if i % 8 < 4 else 0 for i in range(600)]


def _text(at: int) -> str:
    rng = random.Random(at)
    insults = [
        stem + "".join(rng.choices("aeiou", k=3)) for stem in _INSULTS[GRADES[at]]
    ]
    doc_words = words(rng.randrange(20, 200), at) + insults
    return " ".join(rng.sample(doc_words, len(doc_words)))


def _make_labels_df(spark, rows):
    return table(spark, "doc_id long, grade int", rows)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(_text, range(len(GRADES))))


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows = [*enumerate(GRADES[:400]), (None, 3), (401, None), (3, 0), (9999, 1)]
    return fit_severity(corpus, _make_labels_df(spark, rows), "grade")


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        [-1, 0.5, 3], dense @ [2, 0, -1] + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    weights, thresholds = fit_ordinal(features, grades, np.array([0, 300, 0]), l2=0)
    assert [*weights, *thresholds] == pytest.approx([2, 0, -1, -1, 0.5, 3], abs=0.08)
    assert weights[1] == 0


def test_minimize_raises_when_not_converged():
    with pytest.raises(NotConvergedError):
        minimize(
            lambda point: (point.sum(), np.ones(2)), np.zeros(2), max_iterations=20
        )


def test_predicts_grades_for_held_out_texts_with_unseen_inflections(corpus, model):
    held_out_df = score_toxicity(corpus.filter("doc_id >= 400"), model)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert collect_by_id(held_out_df, "grade") == GRADES[400:]
    assert collect_by_id(held_out_df, "expected_severity") == pytest.approx(
        GRADES[400:], abs=0.3
    )


def test_binary_labels_yield_severity_that_increases_with_insult_count(spark, corpus):
    labels_df = _make_labels_df(
        spark, [(doc_id, min(grade, 1)) for doc_id, grade in enumerate(GRADES[:400])]
    )
    refined_model = fit_severity(
        corpus, labels_df, "grade", top_grades=3, max_examples=300
    )
    texts = [" ".join(words(100, 1) + ["blugo"] * count) for count in (0, 2, 20)]
    scored_df = score_toxicity(documents(spark, texts), refined_model)
    clean, mild, severe = collect_by_id(scored_df, "expected_severity")
    assert (
        collect_by_id(scored_df, "toxic") == [False, True, True]
        and clean < mild < severe <= 3
    )


def test_edge_case_texts_are_not_toxic_and_long_text_is_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " BLUG zork vexy" * 2]
    docs_df = documents(spark, texts).withColumns(
        {"toxic": F.lit("?"), "fields": F.lit(1)}
    )
    assert collect_by_id(score_toxicity(docs_df, model), "toxic") == [False] * (
        len(texts) - 1
    ) + [True]


def test_empty_or_single_class_labels_give_constant_predictions(spark):
    docs_df = documents(spark, ["same", "same", None])
    for labels, expected in (([], (0, 0, False)), ([(0, 2), (1, 2)], (2, 2, True))):
        model = fit_severity(
            docs_df, _make_labels_df(spark, labels), "grade", top_grades=3
        )
        actual = collect_sorted_tuples(
            score_toxicity(docs_df, model), "expected_severity", "grade", "toxic"
        )
        assert actual == [expected] * 3
    assert score_toxicity(documents(spark, []), model).isEmpty()
