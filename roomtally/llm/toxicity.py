"""Toxicity severity scoring with cumulative-link ordinal regression on sparse features.

Terms are lowercased runs of letters plus their prefixes, which approximate the stems of inflected
words. A term that occurs n times has the value log2(1 + n), with no length normalization, so a few
insults carry the same weight in long and short texts. An additional log word count feature lets
the model correct for incidental matches in long texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.arrays import (
    changes,
    to_code_points,
    find_sorted_indices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_passages,
    find_true_runs,
    hash_spans,
    translate,
)
from roomtally.llm.columns import (
    Fields,
    column,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from roomtally.llm.ordinal import (
    SparseMatrix,
    compute_exceedance_probabilities,
    fit_ordinal,
)
from roomtally.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    released_afterwards,
    staged,
)

_STEM_LENGTHS = np.array([3, 4, 5, 6, 7])
_REFERENCE_WORD_COUNT = 256


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per sorted hash in ``terms`` and a final text length weight."""

    terms: np.ndarray
    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> Fields:
        exceedance_probs = compute_exceedance_probabilities(
            _extract_features(self.terms, texts).times(self.weights), self.thresholds
        )
        grade_probs = 0 - np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
        grade = self.grades[(exceedance_probs > 0.5).sum(axis=1)]
        return {
            "expected_severity": grade_probs @ self.grades,
            "grade": grade,
            "toxic_probability": grade_probs @ (self.grades > 0),
            "toxic": grade > 0,
        }


@released_afterwards()
def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str,
    top_grades: int = 1,
    max_examples: int = 20_000,
    max_terms: int = 1000,
    l1: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a severity model on documents with integer grades in ``labels``, where 0 is non-toxic.

    To refine binary labels, set ``top_grades`` above 1. The highest grade is then split into that
    many equal-frequency grades, based on each text's score from an initial fit.

    Training uses at most ``max_examples`` labels, sampled by hash, and the ``max_terms`` terms most
    correlated with high grades. Labels with a null id or grade are ignored. Ids and texts are
    deduplicated, keeping the highest grade. If the training data has only one grade, the model
    always predicts it; if it is empty, the model always predicts 0.
    """
    grades_df = labels.select(
        column(id_column).alias("id"), column(grade_column).alias("grade")
    )
    grades_df = (
        grades_df.dropna().groupBy("id").agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled_df = F.broadcast(_sample_ids_by_hash(grades_df, max_examples))
    texts = documents.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    examples = staged(
        texts.join(sampled_df, "id").groupBy("text").agg(F.max("grade").alias("grade"))
    )

    terms = _select_predictive_terms(examples, max_terms)
    features, targets = _collect_training_data(examples, terms)
    penalties = np.append(np.full(len(terms), l1), 0.0)

    def fit(grades: np.ndarray) -> SeverityModel:
        levels, level_indices = np.unique(
            grades if len(grades) else [0], return_inverse=True
        )
        return SeverityModel(
            terms, levels, *fit_ordinal(features, level_indices, penalties, l1 / 30)
        )

    model = fit(targets)
    if top_grades > 1 and len(model.grades) > 1:
        top_indices = np.flatnonzero(targets == model.grades[-1])
        ranked_indices = top_indices[
            np.argsort(features.times(model.weights)[top_indices], kind="stable")
        ]
        targets[ranked_indices] += (
            np.arange(len(top_indices)) * top_grades // len(top_indices)
        )
        model = fit(targets)
    return model


def score_toxicity(
    documents: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    A text is toxic if P(grade > 0) exceeds 0.5. Null or empty text is scored as a short text with
    no known terms. All rows are preserved, texts are never truncated, and no shuffle is required.
    """
    schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return with_struct_fields(
        documents, map_texts(text_or_empty(text_column), schema, model.predict)
    )


def _sample_ids_by_hash(grades_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` lowest-hash ids, prefiltering candidates to reduce task output."""
    grades_df, metrics = checkpoint_with_metrics(grades_df, ids=F.count("*"))
    uniform_hash = F.xxhash64("id") / 2.0**64 + 0.5
    candidates = grades_df.filter(
        uniform_hash * metrics["ids"] <= sample_size + 10 * math.sqrt(sample_size) + 30
    )
    return checkpointed(candidates.orderBy(uniform_hash, "id").limit(sample_size))


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most correlated with high grades among those in at least two examples."""
    num_examples, mean_grade = examples.agg(F.count("*"), F.avg("grade")).first()
    terms = map_texts(F.col("text"), "terms array<long>", _extract_distinct_terms)[
        "terms"
    ]
    postings = examples.select("grade", terms.alias("terms")).select(
        "grade", F.explode("terms")
    )
    term_stats = postings.groupBy("col").agg(
        F.count("*").alias("n"), F.avg("grade").alias("mean")
    )
    lift = (F.col("mean") - F.lit(mean_grade)) * F.sqrt(
        F.try_divide("n", num_examples - F.col("n"))
    )
    top_terms = (
        term_stats.filter((F.col("n") > 1) & (lift > 0))
        .orderBy(lift.desc(), "col")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["col"].to_numpy())


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and grades to the driver, in an order independent of partitioning."""
    schema = "columns array<long>, values array<double>"
    entries = with_struct_fields(
        examples, map_texts(F.col("text"), schema, partial(_entries, terms))
    )
    table = entries.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    rows = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseMatrix(rows, columns, values, (len(table), len(terms) + 1))
    return features, table["grade"].to_numpy().astype(np.int64)


def _entries(terms: np.ndarray, texts: pa.Array) -> Fields:
    features = _extract_features(terms, texts)
    offsets = lengths_to_offsets(np.bincount(features.rows))
    return {
        "columns": to_list_array(features.columns, offsets),
        "values": to_list_array(features.values, offsets),
    }


def _extract_features(vocabulary: np.ndarray, texts: pa.Array) -> SparseMatrix:
    num_features, word_counts = len(vocabulary) + 1, 0
    flat_indices = [np.arange(len(texts)) * num_features + len(vocabulary)]
    for terms, offsets, passage_word_counts in _iter_term_hashes(texts):
        term_indices = find_sorted_indices(vocabulary, terms)
        flat_indices.append(
            (offsets_to_segment_ids(offsets) * num_features + term_indices)[
                term_indices >= 0
            ]
        )
        word_counts += passage_word_counts
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    (rows, columns), values = np.divmod(unique_indices, num_features), np.log2(
        1 + counts
    )
    values[columns == len(vocabulary)] = np.log2(
        1 + word_counts / _REFERENCE_WORD_COUNT
    )
    return SparseMatrix(rows, columns, values, (len(texts), num_features))


def _extract_distinct_terms(texts: pa.Array) -> Fields:
    terms, offsets, _ = zip(*_iter_term_hashes(texts))
    sorted_terms = map(np.sort, np.split(np.concatenate(terms), sum(offsets)[1:-1]))
    return {"terms": [text_terms[changes(text_terms)] for text_terms in sorted_terms]}


def _iter_term_hashes(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each passage's term hashes, per-text offsets into them, and per-text word counts."""
    for passage, offsets in iter_passages(
        [text.lower() for text in texts.to_pylist()], " "
    ):
        code_points, _ = to_code_points([passage])
        (is_letter,) = translate(
            code_points, lambda character: (character.isalpha(),), "?,"
        )
        starts, ends = find_true_runs(is_letter)
        # Hash whole words with their trailing separator to distinguish them from identical stems.
        span_ends = np.column_stack([ends + 1, starts[:, None] + _STEM_LENGTHS])
        is_valid_span = span_ends <= ends[:, None]
        is_valid_span[:, 0] = True
        terms_per_word = is_valid_span.sum(axis=1)
        word_offsets = np.searchsorted(starts, offsets)
        hashes = hash_spans(
            code_points * is_letter,
            np.repeat(starts, terms_per_word),
            span_ends[is_valid_span],
        )
        yield hashes.view(np.int64), lengths_to_offsets(terms_per_word)[
            word_offsets
        ], np.diff(word_offsets)
