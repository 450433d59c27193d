"""Tests that the operators used to mitigate data skew produce exact results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtally.operators import joins, ranking
from roomtally.operators.joins import Lookup, find_skewed_keys
from roomtally.operators.quantiles import compute_exact_quantiles
from roomtally.session import BROADCAST_THRESHOLD_KEY, overridden
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.rows import NAN, table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half the rows share one key and some keys are null."""
    keys = ["hot"] * 300 + [None] * 30 + [f"rare {n % 90}" for n in range(270)]
    return table(spark, "row_id long, key string", enumerate(keys))


@pytest.fixture
def labels(spark):
    return table(
        spark,
        "key string, label long",
        [("hot", 1), ("rare 7", 2), (None, 3), ("x", 4)],
    )


def test_lookup_broadcast_uses_measured_size_not_estimate(spark, facts, capsys):
    def is_broadcast(text: str) -> bool:
        notes_df = table(spark, "key string, note string", [("hot", text)])
        Lookup(notes_df, ["key"]).join_to(facts).explain()
        return "Broadcast" in capsys.readouterr().out

    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert is_broadcast("x" * 500)
        assert not is_broadcast("x" * 1500)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, labels, as_if_large, how):
    joined_df = Lookup(labels, ["key"]).join_to(facts, how)
    assert_same_rows(
        joined_df, facts.join(labels, "key", how).select(*joined_df.columns)
    )


def test_salted_join_distributes_skewed_key_across_all_partitions(
    facts, labels, as_if_large
):
    joined_df = (
        Lookup(labels, ["key"])
        .join_to(facts)
        .withColumn("task", F.spark_partition_id())
    )
    assert len({row.task for row in joined_df.collect() if row.key == "hot"}) == 3


@pytest.mark.parametrize("words", [1, 16, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, facts, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    ids = [None, *range(0, 6000, 20)]
    lookup = Lookup(table(spark, "row_id int", [(n,) for n in ids]), ["row_id"])
    candidates_df, unmatched_df = lookup.sift(facts)
    assert_same_rows(candidates_df.union(unmatched_df), facts)
    assert {row.row_id for row in unmatched_df.collect()}.isdisjoint(ids)
    assert candidates_df.count() < (600 if words == 1 else 40)


def test_find_skewed_keys_returns_none_below_threshold(facts):
    assert find_skewed_keys(facts, ["key"]) is None


def test_row_numbers_and_running_totals_span_range_partitions(spark, as_if_large):
    amounts = random.Random(0).choices(range(-5, 50), k=200)
    df = table(spark, "place long, amount long", enumerate(amounts)).repartition(4)
    numbered_df = ranking.with_global_row_number(df, ["place"])
    assert collect_sorted_tuples(numbered_df, "place", "row_position") == [
        (n, n + 1) for n in range(200)
    ]
    totals_df = ranking.with_running_total(df, ["place"], "amount", "total")
    assert collect_sorted_tuples(totals_df, "place", "total") == list(
        enumerate(accumulate(amounts))
    )


def test_top_n_is_consistent_above_and_below_window_group_limit_threshold(
    spark, facts, as_if_large
):
    below_threshold_df = ranking.top_n_per_group(
        facts, ["key"], [F.desc("row_id")], 40, "rank"
    )
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        above_threshold_df = ranking.top_n_per_group(
            facts, ["key"], [F.desc("row_id")], 40, "rank"
        )
    assert_same_rows(above_threshold_df, below_threshold_df)


def test_quantiles_are_exact_across_distributions(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        "crowded": [100 + rng.random() * 1e-7 for _ in range(900)] + [101.0],
        "signed": [rng.gauss(0, 50) for _ in range(400)],
        "wide": [10.0 ** rng.randrange(-200, 200) for _ in range(101)],
        "tied": [7.5] * 300 + [1.0, 99.0],
        "pair": [1.0, 1000.0],
        "single": [-3.0],
    }
    ignored_rows = [("tied", NAN), ("tied", None), (None, 5.0), ("empty", None)]
    valid_rows = [(key, value) for key, values in groups.items() for value in values]
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}
    df = table(spark, "key string, value double", valid_rows + ignored_rows)
    quantiles_df = compute_exact_quantiles(df, ["key"], "value", probabilities)
    actual = {key: quantiles for key, *quantiles in quantiles_df.collect()}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert actual[key] == pytest.approx(expected, rel=1e-14, abs=0)
