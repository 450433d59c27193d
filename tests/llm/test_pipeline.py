"""Tests for each stage of the corpus pipeline. The documents and email address are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roomtally.llm.pieces import PieceModel
from roomtally.llm.queries import PIECE_MODEL
from roomtally.llm.segmentation import decode_pieces
from roomtally.llm.tokenizing import get_tokenizer_path
from roomtally.scratch import get_checkpoint_dir, staged
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, generate_text
from tests.rows import table

_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def results(spark):
    """Return each stage's output by name. Ids from 10 are clean; the rest are edge cases."""
    texts = [
        None,
        "",
        "12 34",
        "αβγ δεζ",
        generate_text(99, 50),
        generate_text(100, 50),
        generate_text(99, 50),
        LONG_TEXT,
    ]
    texts += [f"{generate_text(20, 51)} ann@mail.invalid", generate_text(30, 52)]
    texts += [generate_text(60, seed) for seed in range(40)]
    rows = [
        (i, text, "north", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]
    rows[3] = (3, texts[3], None, "s0", 7)
    rows[9:10] = [(9, texts[9], None, None, None)] * 2 + [
        (None, generate_text(9, 53), None, None, None)
    ]
    outputs = {
        "input": table(spark, _DDL, rows).withColumns(
            {"score": F.lit(1), "id": F.lit(2)}
        )
    }
    docs_df = outputs["input"]
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = staged(stage(spark, docs_df, ""))
    return outputs


def _changes(results, before: str, after: str) -> tuple[Counter, Counter]:
    old, new = (
        Counter(collect_sorted_tuples(results[name])) for name in (before, after)
    )
    return old - new, new - old


def test_filters_drop_only_expected_documents(results):
    for before, after, expected_ids in (
        ("input", "language_id", [0, 1, 2, 3]),
        ("language_id", "near_dedup", [5, 6, 9]),
    ):
        removed, added = _changes(results, before, after)
        assert [row[0] for row in removed] == expected_ids and not added


def test_pii_masking_changes_only_document_with_email(results):
    removed, added = _changes(results, "near_dedup", "pii")
    masked = f"{generate_text(20, 51)} [EMAIL]"
    assert len(removed) == 1 and list(added) == [
        (8, masked, "north", "s2", len(masked), 1, 2)
    ]


def test_mixing_upsamples_whole_rows_and_all_are_encoded(results):
    row_counts = Counter(collect_sorted_tuples(results["mixing"]))
    assert (
        set(row_counts) <= set(collect_sorted_tuples(results["pii"]))
        and max(row_counts.values()) == 3
    )
    model = PieceModel(get_tokenizer_path(PIECE_MODEL))
    decoded_df = decode_pieces(results["sentencepiece"].filter("sample = 1"), model)
    assert collect_sorted_tuples(
        decoded_df, "doc_id", "decoded"
    ) == collect_sorted_tuples(results["mixing"], "doc_id", "text")


def test_pipeline_handles_empty_input(spark, warehouse):
    warehouse.load("documents", table(spark, _DDL, []))
    assert corpus_pipeline.run(spark, warehouse.location).isEmpty()


def test_run_resumes_from_first_missing_table_and_cleans_up_staging(
    spark, warehouse, monkeypatch
):
    def make_filter_stage(excluded_id: int):
        return lambda _spark, df, _data_dir: staged(df).filter(
            F.col("id") != excluded_id
        )

    initial_staging_dirs = set(Path(get_checkpoint_dir(spark)).glob("staged-*"))
    warehouse.load("documents", spark.range(6))
    for first_id, expected in ((0, [3, 4, 5]), (3, [1, 2, 3])):
        stages = [
            (name, make_filter_stage(first_id + i))
            for i, name in enumerate(["one", "two", "three"])
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, warehouse.location, warehouse)
        assert collect_sorted_tuples(result_df) == [(doc_id,) for doc_id in expected]
        warehouse.drop("two")
    assert set(Path(get_checkpoint_dir(spark)).glob("staged-*")) == initial_staging_dirs
