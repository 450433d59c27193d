"""Finding personal data. Every address, number and credential here is made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.llm.crf import SequenceFeatures, Crf
from roomtally.llm.pii import detect_pii, mask_pii
from roomtally.llm.pii_examples import generate_synthetic_examples
from roomtally.llm.pii_tagger import fit_tagger
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.rows import table


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def _find_reference_matches(text: str) -> list[tuple]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_luhn_valid(value: str) -> bool:
        doubled = "".join(
            str(digit << i % 2) for i, digit in enumerate(get_reversed_digits(value))
        )
        return (
            14 <= len(get_reversed_digits(value)) <= 19
            and sum(map(int, doubled)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_luhn_valid),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf([rng.normal(size=(5, 3))], rng.normal(size=(3, 3)))
    sequences = SequenceFeatures(
        [rng.integers(5, size=14)], np.array([0, 3, 5, 11]), np.array([2, 1, 5, 3])
    )
    emissions = crf.emissions(sequences)
    best_labels = crf.viterbi(sequences)
    log_partition = 0.0
    marginals = np.zeros((14, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(sequences.starts, sequences.lengths):
        positions = np.arange(start, start + length)
        weights = {
            labels: np.exp(
                emissions[positions, labels].sum()
                + crf.transitions[[0, *labels], [*labels, 0]].sum()
            )
            for labels in product(range(3), repeat=length)
        }
        assert tuple(best_labels[positions]) == max(weights, key=weights.get)
        log_partition += np.log(total := sum(weights.values()))
        for labels, weight in weights.items():
            marginals[positions, labels] += weight / total
            np.add.at(transition_counts, ([0, *labels], [*labels, 0]), weight / total)
    for actual, expected in zip(
        crf.expectations(sequences), (log_partition, marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected)


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, 500, seed=99).collect()
    expected = [
        [(span.start, span.end, span.kind) for span in line.spans] for line in held_out
    ]
    actual = tagger.spans([line.text for line in held_out])
    assert (
        np.mean([predicted == gold for predicted, gold in zip(actual, expected)]) > 0.96
    )


def test_rule_based_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"a_@.+-( 0é🙂",
        "x@y.zz",
        "1.2",
        ".255",
        ".256",
        "4111 1111",
        "11111111",
        "+1 555",
    ]
    fragments += ["4111111111111111", "010.0.0.0001", "+1 (555) 010-9999"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    detected = collect_by_id(detect_pii(documents(spark, texts), tagger), "spans")
    rule_matches = [
        [span[:3] for span in spans if not span.is_learnt] for spans in detected
    ]
    assert rule_matches == list(map(_find_reference_matches, texts))
    assert {span[0] for spans in rule_matches for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_masks_rule_based_and_model_predicted_spans(spark, tagger):
    cases = {
        "🙂 write to ann.1@mail.invalid today": "🙂 write to [EMAIL] today",
        "call +1 (555) 010-9999 or 555-010-9999.": "call [PHONE] or [PHONE].",
        "ask Dr. Ilsa Vorn at 12 Quill Street now": "ask Dr. [NAME] at [ADDRESS] now",
        "set password=9f3a77c01be2d4 and\n10.0.0.1": "set password=[SECRET] and\n[IP]",
        "to root@10.0.0.1 only": "to [EMAIL] only",
    }
    assert collect_by_id(mask_pii(documents(spark, cases), tagger), "text") == [
        *cases.values()
    ]


def test_spans_are_independent_of_chunk_boundaries(spark, tagger, monkeypatch):
    lines = [
        line.text for line in generate_synthetic_examples(spark, 90, seed=5).collect()
    ]
    texts = ["\n".join(lines[:60]), "", "\n".join(lines[60:])]
    expected = tagger.spans(texts)
    monkeypatch.setattr("roomtally.llm.arrays.CHUNK_BYTES", 100)
    assert tagger.spans(texts) == expected and len(expected[0]) > 20


def test_preserves_non_pii_content_in_edge_case_and_long_texts(spark, tagger):
    sentences = ". ".join(generate_text(6, seed).capitalize() for seed in range(300))
    texts = [
        *EDGE_CASE_TEXTS,
        sentences,
        "The " * 200,
        "On 2024-07-05 we sold 1,200 for 19.99 each.",
    ]
    texts += ["a" * 200_000 + " 7", "7" * 200_000]
    masked = mask_pii(documents(spark, [*texts, LONG_TEXT + " a@b.cc"]), tagger)
    assert collect_by_id(masked, "text") == [*texts, LONG_TEXT + " [EMAIL]"]


def test_preserves_all_rows_and_replaces_only_output_column(spark, tagger):
    df = table(spark, "doc_id long, text string", [(None, "a@b.cc")] * 2)
    actual = detect_pii(df.withColumns({"spans": F.lit(1), "fields": F.lit(2)}), tagger)
    assert (
        collect_sorted_tuples(actual, "doc_id", "fields", "spans")
        == [(None, 2, [("email", 0, 6, False)])] * 2
    )
    assert detect_pii(documents(spark, []), tagger).isEmpty()


def test_tagger_trained_without_labels_predicts_no_spans(spark):
    ddl = "text string, spans array<struct<kind: string, start: int, end: int>>"
    for rows in (
        [],
        [(None, None), ("plain words", [None, {"kind": None, "start": 0, "end": 5}])],
    ):
        assert fit_tagger(table(spark, ddl, rows)).spans(["Dr. Ilsa Vorn", ""]) == [
            [],
            [],
        ]
