"""Tests for segmentation sampling against full enumeration and the SentencePiece library."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomtally.llm.pieces import PieceModel
from roomtally.llm.queries import PIECE_MODEL
from roomtally.llm.segmentation import decode_pieces, sample_segmentations
from roomtally.llm.tokenizing import get_tokenizer_path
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
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def _enumerate_segmentations(
    model, processor, text: str, alpha: float = 0.2
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        prefix_ids = {
            size: processor.piece_to_id(suffix[:size])
            for size in range(1, len(suffix) + 1)
        }
        segmentations = [
            (head, *tail)
            for size, head in prefix_ids.items()
            if head
            for tail in segment(suffix[size:])
        ]
        return segmentations if suffix else [()]

    weights = {
        ids: math.exp(alpha * model.scores[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_count_exceeds_total(spark, model, library):
    probabilities = _enumerate_segmentations(model, library, "the  cat")
    samples = sample_segmentations(
        documents(spark, ["the  cat"]), model, count=200
    ).collect()
    assert len(samples) == len(probabilities) > 20
    actual = {tuple(row.ids): math.exp(row.log_probability) for row in samples}
    assert actual == pytest.approx(probabilities)
    assert {row.log_inclusion for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, model, library):
    probabilities = _enumerate_segmentations(model, library, "a to")
    num_docs = 20_000
    samples_df = sample_segmentations(
        documents(spark, ["a to"] * num_docs), model, count=3
    )
    samples_by_doc = defaultdict(dict)
    estimates = Counter()
    for row in samples_df.toArrow().to_pylist():
        samples_by_doc[row["doc_id"]][row["sample"]] = ids = tuple(row["ids"])
        estimates[ids] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / num_docs
        )
    counts = Counter(
        (samples[1], samples[2], samples[3]) for samples in samples_by_doc.values()
    )
    for order in permutations(probabilities, 3):
        a, b, c = map(probabilities.get, order)
        expected = num_docs * a * b / (1 - a) * c / (1 - a - b)
        assert counts.pop(order, 0) == pytest.approx(
            expected, abs=4 * math.sqrt(expected) + 3
        )
    assert not counts and dict(estimates) == pytest.approx(probabilities, abs=0.01)


def test_samples_round_trip_through_decode_pieces_and_sentencepiece(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a" * 3000,
        " " * 40,
        "<s> <0x41>",
        generate_text(50, 1, "east"),
        "a▁b",
    ]
    samples = decode_pieces(
        sample_segmentations(documents(spark, texts), model), model
    ).collect()
    assert {row.doc_id for row in samples} == set(range(len(texts)))
    assert len({(row.doc_id, *row.ids) for row in samples}) == len(samples)
    for row in samples:
        assert row.exact and row.decoded == (texts[row.doc_id] or "")
        assert library.decode(row.ids) == row.decoded
    assert [tuple(row)[1:5] for row in samples if row.doc_id < 2] == [(1, [], 0, 0)] * 2


def test_high_alpha_returns_n_best_segmentations_in_order(spark, model, library):
    probabilities = _enumerate_segmentations(model, library, "the rooms")
    samples_df = sample_segmentations(
        documents(spark, ["the rooms"]), model, count=3, alpha=500
    )
    expected = sorted(probabilities, key=probabilities.get, reverse=True)[:3]
    assert [
        tuple(ids) for _, ids in collect_sorted_tuples(samples_df, "sample", "ids")
    ] == expected


def test_samples_depend_on_key_and_seed_but_not_partitioning(spark, model):
    def collect_samples(df, **options) -> list[tuple]:
        return collect_sorted_tuples(
            sample_segmentations(df, model, **options), "doc_id", "sample", "ids"
        )

    docs_df = documents(spark, [generate_text(80, 1)] * 30)
    baseline = collect_samples(docs_df)
    assert len({tuple(ids) for _, _, ids in baseline}) == 60
    assert (
        collect_samples(docs_df.repartition(7))
        == baseline
        != collect_samples(docs_df, seed=1)
    )


def test_null_id_duplicates_get_same_sample_and_empty_input_returns_no_rows(
    spark, model
):
    docs_df = table(
        spark, "doc_id string, text string", [(None, generate_text(20, 1))] * 2
    )
    samples = collect_sorted_tuples(
        sample_segmentations(docs_df.withColumn("seed", F.rand()), model, count=1)
    )
    assert samples[0] == samples[1]
    assert sample_segmentations(documents(spark, []), model).isEmpty()


def test_decode_handles_null_empty_and_invalid_id_arrays(spark, model, library):
    hello_ids = library.encode("hello")
    id_arrays = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 99_999],
        [*hello_ids, 3 + 0xFF],
    ]
    decoded_df = decode_pieces(
        table(spark, "doc_id long, ids array<int>", enumerate(id_arrays)), model
    )
    assert collect_by_id(decoded_df, "decoded") == [
        None,
        "",
        "hello",
        "hello ⁇  ⁇ ",
        "hello�",
    ]
