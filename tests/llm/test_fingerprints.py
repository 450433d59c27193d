"""Tests comparing scaled sketches with full shingle sets."""

import pytest
from pyspark.sql import functions as F

from roomtally.llm import fingerprints
from roomtally.llm.fingerprints import compute_fingerprint, with_fingerprints
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.rows import table


def _compare_pairs(spark, pairs, **settings) -> list[tuple]:
    df = table(
        spark,
        "doc_id long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    fingerprinted = df.withColumns(
        {name: compute_fingerprint(F.col(name), **settings) for name in "ab"}
    )
    a, b = F.col("a"), F.col("b")
    scores = F.struct(
        fingerprints.containment(a, b), fingerprints.estimate_jaccard_similarity(a, b)
    )
    return list(
        map(tuple, collect_by_id(fingerprinted.withColumn("shares", scores), "shares"))
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(500, 1), "a b c d e " * 9])
    unscaled = [
        sketch.hashes
        for sketch in collect_by_id(with_fingerprints(df, scale=1), "fingerprint")
    ]
    assert list(map(len, unscaled)) == [0, 0, 0, 1, 1, 1, 1, 1, 496, 5]
    scaled = [
        sketch.hashes
        for sketch in collect_by_id(with_fingerprints(df, scale=8), "fingerprint")
    ]
    assert scaled == [
        [value for value in hashes if value < 2**60] for hashes in unscaled
    ]
    assert not uses_python_udf(with_fingerprints(df.repartition(2)))


def test_containment_and_jaccard_are_exact_without_scaling(spark):
    pairs = [("a b c d", "A  b\nc x y z")]
    assert _compare_pairs(spark, pairs, shingle_words=2, scale=1) == [(2 / 3, 2 / 6)]


def test_containment_detects_passage_in_much_longer_text(spark):
    passage = " ".join(LONG_TEXT.split()[50_000:51_000])
    pairs = [
        (text, LONG_TEXT)
        for text in (
            passage,
            f"{passage} {generate_text(1000, 5)}",
            generate_text(1000, 6),
        )
    ]
    (full_overlap, jaccard), (half_overlap, _), (no_overlap, _) = _compare_pairs(
        spark, pairs
    )
    assert (
        (full_overlap, no_overlap) == (1, 0)
        and jaccard < 0.02
        and half_overlap == pytest.approx(0.5, abs=0.1)
    )


def test_texts_with_empty_sketches_match_only_if_equal(spark):
    pairs = [(None, ""), ("a b", "A b"), ("a b", "a c")]
    assert _compare_pairs(spark, pairs, scale=10**9) == [(1, 1), (1, 1), (0, 0)]


def test_merged_sketch_is_union_of_input_sketches(spark):
    corpus = with_fingerprints(
        documents(spark, ["a b", "b c", "b c", None]), 1, scale=1
    )
    queries = with_fingerprints(documents(spark, ["c b a", "a x y z", ""]), 1, scale=1)
    merged = fingerprints.merge_sketches(
        corpus.withColumn("source", F.lit("s")), ["source"]
    )
    assert collect_sorted_tuples(merged) == [
        ("s", value) for value in collect_by_id(queries, "fingerprint")[0].hashes
    ]
    actual = fingerprints.compute_corpus_containment(queries, corpus)
    assert collect_sorted_tuples(actual) == [(0, 3, 1), (1, 4, 0.25), (2, 0, None)]


def test_duplicate_rows_get_same_fingerprint_and_existing_column_is_replaced(spark):
    df = table(
        spark,
        "doc_id long, text string, fingerprint int",
        [(None, generate_text(90, 1), 1)] * 2,
    )
    first, second = collect_sorted_tuples(
        with_fingerprints(df).select(
            fingerprints.fingerprint_to_hex(F.col("fingerprint"))
        )
    )
    assert first == second and "," in first[0]
    assert with_fingerprints(documents(spark, [])).isEmpty()
