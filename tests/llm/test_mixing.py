"""Tests for source mixing: targets, sampled word counts and block-to-shard assignment."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roomtally.llm.mixing import mix_sources
from roomtally.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.comparison import collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, uses_python_udf
from tests.rows import table

_RNG = random.Random(0)
_SOURCES = ["hot"] * 600 + ["b"] * 200 + ["tiny"] * 10 + [None] * 100
ROWS = [
    (doc_id, source, "w " * _RNG.randint(1, 60))
    for doc_id, source in enumerate(_SOURCES)
]
LAYOUT = {"block_words": 100, "shard_blocks": 25}


def _make_documents_df(spark, rows):
    return table(spark, "doc_id long, source string, text string", rows)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(_make_documents_df(spark, ROWS), [1, 2, 3], **LAYOUT)


def test_redistributes_capped_source_excess_and_approximates_targets(mix):
    usage = mix.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    copies = defaultdict(set)
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        copies[row.source].add(row.copies)
    remaining = sizes.total() - 3 * sizes["tiny"]
    targets = {
        "b": remaining / 4,
        "hot": remaining / 2,
        "tiny": 3 * sizes["tiny"],
        None: remaining / 4,
    }
    assert len(usage) == len(ROWS) and not uses_python_udf(mix.usage())
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=2)
    assert copies == {"b": {1, 2}, "hot": {0, 1}, "tiny": {3}, None: {2, 3}}


def test_shards_are_balanced_and_contain_multiple_sources(mix):
    samples = collect_sorted_tuples(mix.draws, "doc_id", "epoch", "shard")
    word_counts, sources = Counter(), defaultdict(set)
    for doc_id, _, shard in samples:
        word_counts[shard] += len(ROWS[doc_id][2].split())
        sources[shard].add(ROWS[doc_id][1])
    assert len({sample[:2] for sample in samples}) == len(samples)
    for shard in range(max(word_counts)):
        assert (
            word_counts[shard] == pytest.approx(2500, rel=0.15)
            and len(sources[shard]) >= 3
        )


def test_mix_is_unchanged_by_repartitioning_and_large_input_code_paths(
    spark, mix, as_if_large
):
    actual = mix_sources(
        _make_documents_df(spark, ROWS[::-1]).repartition(5), [1, 2, 3], **LAYOUT
    )
    assert collect_sorted_tuples(actual.draws) == collect_sorted_tuples(mix.draws)


def test_splitting_tree_assigns_each_block_once_and_fills_shards(spark):
    quotas = table(spark, "source_index int, blocks long", enumerate([700, 0, 190, 11]))
    assignments = collect_sorted_tuples(
        assign_blocks_to_shards(quotas, shards=301, shard_blocks=3, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (source, block) for source, quota in quotas.collect() for block in range(quota)
    ]
    assert Counter(shard for _, _, shard in assignments) == {
        **dict.fromkeys(range(300), 3),
        300: 1,
    }


def test_splits_follow_the_hypergeometric_distribution(spark):
    def sample(*sizes: int):
        return sample_hypergeometric(
            *(F.lit(size).cast("bigint") for size in sizes), F.col("id")
        )

    outcomes = spark.range(20_000).select(sample(4, 10, 7).alias("k"))
    counts = dict(outcomes.groupBy("k").count().collect())
    expected_pmf = {
        k: math.comb(4, k) * math.comb(6, 7 - k) / math.comb(10, 7) for k in range(1, 5)
    }
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )
    large_outcomes = spark.range(400).select(
        sample(10**4, 10**10, 5 * 10**9).alias("k")
    )
    assert tuple(large_outcomes.agg(F.avg("k"), F.std("k")).first()) == pytest.approx(
        (5000, 50), abs=8
    )


def test_handles_edge_case_rows_named_weights_and_conflicting_columns(spark):
    rows = [(1, "a", None), (2, "a", " \n"), (3, None, "x y z"), (3, None, "x y z")]
    rows += [(None, None, "no id"), (4, "unnamed", LONG_TEXT)]
    conflicting_df = _make_documents_df(spark, rows).withColumns(
        {"size": F.lit("s"), "draw": F.lit("d")}
    )
    mix = mix_sources(conflicting_df, {"a": 5, None: 1})
    usage = collect_sorted_tuples(mix.usage(), "doc_id", "size", "target", "taken")
    assert usage == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 2, 6, 6), (4, 110_000, 0, 0)]
    assert (
        collect_sorted_tuples(mix.arrange(conflicting_df))
        == [(3, None, "x y z", "s", "d")] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(_make_documents_df(spark, []), [1]).usage().isEmpty()
