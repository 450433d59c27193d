"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from roomtally.llm import near_duplicates
from roomtally.llm.components import connected_components
from roomtally.llm.forest import LshForest
from roomtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text, words
from tests.rows import table


def _brute_force_clusters(texts: list, width: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingles, labels = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (overlap := len(shingles[a] & shingles[b])):
            if 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def _replace_random_words(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(original)), num_edits))
    return [
        f"w{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(original)
    ]


def _make_corpus() -> list[str]:
    """Build variants of one text, an edit chain, texts sharing a passage, and exact duplicates."""
    rng = random.Random(0)
    variants = [
        _replace_random_words(words(120, 1), rng.randrange(10), rng) for _ in range(150)
    ]
    edit_chain = [words(150, 2)]
    for _ in range(30):
        edit_chain.append(_replace_random_words(edit_chain[-1], 3, rng))
    overlapping = [
        words(80, 3) + words(rng.randrange(5, 40), 100 + i) for i in range(100)
    ]
    texts = [" ".join(tokens) for tokens in (*variants, *edit_chain, *overlapping)] + [
        generate_text(50, 4)
    ] * 100
    texts += [generate_text(60, 1000 + i) for i in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, width):
    actual = group_near_duplicates(
        documents(spark, _make_corpus()), LshForest(shingle_words=width)
    )
    assert collect_sorted_tuples(actual) == _brute_force_clusters(_make_corpus(), width)


def test_splits_skewed_regions_across_tasks_without_losing_edges(spark, as_if_large):
    actual = group_near_duplicates(documents(spark, _make_corpus()).repartition(4))
    assert collect_sorted_tuples(actual) == _brute_force_clusters(_make_corpus(), 5)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    texts = [
        " ".join(_replace_random_words(words(200, 1), 1, rng)) for _ in range(1500)
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,)]
    assert sum(pair_counts) < 4 * len(texts)


@pytest.fixture
def joined(monkeypatch) -> list[int]:
    """Record the pre-filter row count of each candidate-pair join in the exact step."""
    counts = []
    original_join = near_duplicates.lookup_join

    def join_spy(*args):
        df = original_join(*args)
        if "other" in df.columns:
            counts.append(df.count())
        return df

    monkeypatch.setattr(near_duplicates, "lookup_join", join_spy)
    return counts


def test_avoids_pairwise_join_between_large_clusters_just_below_threshold(
    spark, joined
):
    rng = random.Random(2)
    base_tokens = [words(172, 1) + words(28, seed) for seed in (2, 3)]
    texts = [
        " ".join(_replace_random_words(base_tokens[i % 2], 1, rng)) for i in range(1200)
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (1,)]
    assert 0 < sum(joined) < len(texts)


def test_avoids_pairwise_join_of_non_duplicates_sharing_a_template(spark, joined):
    texts = [f"{generate_text(90, 1)} {generate_text(15, 100 + i)}" for i in range(600)]
    assert drop_near_duplicates(documents(spark, texts)).count() == len(texts)
    assert joined and sum(joined) < len(texts)


@pytest.mark.parametrize("width", [2, 5])
def test_exact_join_finds_all_edges_without_lsh_candidates(spark, monkeypatch, width):
    def return_no_candidates(signatures, forest):
        return signatures.selectExpr(
            "id", "slice(array(id), 1, 0) AS partners", "true AS is_buried"
        )

    monkeypatch.setattr(near_duplicates, "_proposals", return_no_candidates)
    texts = [*_make_corpus(), generate_text(width + 3, 7), generate_text(width + 4, 7)]
    actual = group_near_duplicates(
        documents(spark, texts), LshForest(shingle_words=width)
    )
    assert collect_sorted_tuples(actual) == _brute_force_clusters(texts, width)


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        LONG_TEXT,
        LONG_TEXT[:-50_000].upper(),
    ]
    texts += ["a b c d e", "A  b\nc d e f", "k l m n", "k l m n o"]
    actual = group_near_duplicates(documents(spark, texts), LshForest(shingle_words=2))
    assert collect_sorted_tuples(actual) == _brute_force_clusters(texts, 2)


def test_removes_duplicate_rows_and_preserves_all_columns_and_null_ids(spark):
    expected = [(None, "a"), (None, "a"), (1, "a"), (3, "b"), (3, "c"), (4, None)]
    df = table(
        spark,
        "doc_id long, text string",
        [*expected, *expected[2:], (2, "a"), (2, "a")],
    )
    conflicting_df = df.withColumns(
        {"id": F.lit(7), "rank": F.lit(8), "kept": F.lit(9)}
    )
    assert collect_sorted_tuples(drop_near_duplicates(conflicting_df)) == [
        (*row, 7, 8, 9) for row in expected
    ]


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    confirmed_counts = []
    original_confirm = near_duplicates._confirmed

    def confirm_spy(*args):
        confirmed_counts.append(original_confirm(*args).count())
        return original_confirm(*args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    df = table(
        spark,
        "doc_id long, text string",
        [(1, generate_text(99, 1)), (2, generate_text(100, 1))] * 300,
    )
    actual = collect_sorted_tuples(group_near_duplicates(df), "doc_id", "component_id")
    assert actual == [(1, 1)] * 300 + [(2, 1)] * 300 and sum(confirmed_counts) == 1


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    actual = dict(connected_components(table(spark, "a long, b long", edges)).collect())
    assert actual == dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 200), 100)
