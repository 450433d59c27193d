"""Tests for the built-in text queries on the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from roomtally.llm import queries
from roomtally.llm.tokenizing import TOKEN_DTYPE, get_tokenizer_path
from roomtally.queries import get_query_sql
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def beside_documents(spark, sample_dir):
    """Return a function that runs a query and joins its result to the documents on doc_id."""
    documents_pdf = pd.read_parquet(sample_dir / "documents.parquet")[
        ["doc_id", "text", "lang"]
    ]

    def run_and_join(query) -> pd.DataFrame:
        result = query(spark, str(sample_dir)).toArrow().to_pandas()
        assert set(result.doc_id) == set(documents_pdf.doc_id)
        return result.merge(documents_pdf, on="doc_id").sort_values("doc_id")

    return run_and_join


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, str(sample_dir)),
        run_duckdb_query(get_query_sql(query), str(sample_dir)),
    )


def test_pii_query_reports_counts_and_spans(beside_documents):
    result = beside_documents(queries.personal_data)
    assert (
        list(result.n_email) == list(result.text.str.count("@"))
        and result.n_email.any()
    )
    matched = result[
        result.spans.str.count(":") == 2 * result.filter(like="n_").sum(axis=1)
    ]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in matched.spans]
    assert list(matched.base_sha256) == digests and len(matched) > 0.9 * len(result)


def test_predicts_language_of_held_out_documents(beside_documents):
    result = beside_documents(queries.predicted_languages)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.9


def test_source_mix_preserves_total_size_and_respects_limits(beside_documents):
    result = beside_documents(queries.source_mix)
    sources = result.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(result["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()
    assert (result.taken <= 3 * result["size"]).all()


def test_every_segmentation_is_exact(beside_documents):
    assert beside_documents(queries.sampled_pieces).exact.all()


def test_toxicity_predictions_match_labels(beside_documents, sample_dir):
    labels_pdf = pd.read_parquet(sample_dir / "labels.parquet")
    result = beside_documents(queries.toxicity_grades).merge(labels_pdf, on="doc_id")
    assert (result.toxic_x == result.toxic_y).mean() > 0.95


def test_stored_tokens_match_reference_tokenizer(beside_documents):
    result = beside_documents(queries.stored_tokens)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    expected_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in result.text
    ]
    assert list(result.ids_crc32) == [
        zlib.crc32(np.array(ids, TOKEN_DTYPE)) for ids in expected_ids
    ]
    assert list(result.start + result.n_tokens) == list(
        np.cumsum(list(map(len, expected_ids)))
    )
