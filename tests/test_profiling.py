"""Tests for exact and approximate profiling, previews and sampling, checked against plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from roomtally.operators import profiling, selection, sketches
from roomtally.operators.duplicates import STATUS_COLUMNS
from roomtally.schema import BOOKING_COLUMNS
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.rows import (
    NAN,
    VALID_BOOKING,
    history,
    add_row_ids,
    make_dirty_bookings,
    table,
)

ROWS = add_row_ids(make_dirty_bookings(6000))


def _nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def _get_imputed_value(row: dict, column: str):
    value = _nan_to_none(row[column])
    return (
        ("Unknown" if isinstance(VALID_BOOKING[column], str) else 0)
        if value is None
        else value
    )


def _is_near_percentile(estimate: float, values: list[float], pct: int) -> bool:
    """Return whether the estimate is within a 1% rank error of the exact percentile."""
    sorted_values, n = sorted(values), len(values)
    low = math.floor((pct - 1) * n / 100)
    high = math.ceil((pct + 1) * n / 100) + 1
    return sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


@pytest.fixture(scope="module")
def raw(spark):
    return history(spark, ROWS).checkpoint()


def test_column_profile_handles_special_characters_in_column_names(spark):
    values = [(NAN, ""), (1.0, None), (None, "NULL")]
    df = table(spark, "`it's a b` double, `c{0}` string", values)
    assert collect_sorted_tuples(profiling.build_column_profile(df)) == [
        ("c{0}", 2, "string", 3, 2, 1),
        ("it's a b", 1, "double", 3, 1, 2),
    ]


def test_distinct_values_keep_first_seen_order_and_count_null_once(spark):
    values = [("b", 0.125), (None, NAN), ("a", None), ("b", 1234.5)]
    df = table(
        spark,
        "row_id long, x string, y double",
        [(n, *v) for n, v in enumerate(values)],
    )
    profile_df = profiling.profile_distinct_values(df)
    assert collect_sorted_tuples(
        profile_df, "column_name", "seen_order", "value_text", "distinct_count"
    ) == [
        ("x", 1, "b", 3),
        ("x", 2, None, 3),
        ("x", 3, "a", 3),
        ("y", 1, "0.13", 3),
        ("y", 2, None, 3),
        ("y", 3, "1234.50", 3),
    ]


def test_estimated_distinct_counts_are_within_five_percent(raw):
    estimates = collect_sorted_tuples(sketches.estimate_distinct_values(raw))
    assert [column for column, _, _ in estimates] == sorted(BOOKING_COLUMNS)
    for column, non_null_count, estimate in estimates:
        values = [_nan_to_none(row[column]) for row in ROWS]
        assert non_null_count == sum(value is not None for value in values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_estimated_duplicate_share_is_within_four_percent(raw):
    dedup_keys = defaultdict(list)
    for row in ROWS:
        key = tuple(
            _get_imputed_value(row, column)
            for column in BOOKING_COLUMNS
            if column not in STATUS_COLUMNS
        )
        dedup_keys[_get_imputed_value(row, "market_segment")].append(key)
    estimates = collect_sorted_tuples(sketches.estimate_duplicate_share(raw))
    assert len(estimates) == len(dedup_keys)
    for segment, bookings, estimate, pct in estimates:
        assert bookings == len(dedup_keys[segment])
        assert estimate == pytest.approx(len(set(dedup_keys[segment])), rel=0.04)
        assert pct == pytest.approx(100 * (bookings - estimate) / bookings)


def test_imputed_rates_approximate_group_median(raw):
    rates_by_group = defaultdict(list)
    missing_rate_groups = {}
    for row in ROWS:
        group = row["hotel"], row["customer_type"]
        if _nan_to_none(row["adr"]) is None:
            missing_rate_groups[row["row_id"]] = group
        elif None not in group:
            rates_by_group[group].append(row["adr"])
    estimates = collect_sorted_tuples(sketches.estimate_missing_rates(raw))
    assert [row_id for row_id, _, _ in estimates] == sorted(missing_rate_groups)
    for row_id, count, estimate in estimates:
        rates = rates_by_group[missing_rate_groups[row_id]]
        assert count == len(rates)
        assert _is_near_percentile(estimate, rates, 50) if rates else estimate == 0


def test_estimated_percentiles_are_within_rank_tolerance(raw):
    values = defaultdict(list)
    for row in ROWS:
        hotel = _get_imputed_value(row, "hotel")
        canceled = bool(row["is_canceled"])
        for measure in ("adr", "lead_time"):
            if _nan_to_none(row[measure]) is not None:
                values[hotel, canceled, measure].append(row[measure])
    estimates = collect_sorted_tuples(sketches.estimate_percentiles(raw))
    assert len(estimates) == len(sketches.PERCENTILES) * len(values)
    for *group, pct, count, estimate in estimates:
        assert count == len(values[tuple(group)])
        assert _is_near_percentile(estimate, values[tuple(group)], pct)


@pytest.mark.parametrize("count", [10, 1500])
def test_sample_has_exact_size_and_is_deterministic_per_seed(raw, count):
    sample_df = selection.sample_random_rows(raw, count, seed=1)
    assert sample_df.count() == count
    assert_same_rows(
        sample_df, raw.join(sample_df.select("row_id"), "row_id", "left_semi")
    )
    assert_same_rows(
        selection.sample_random_rows(raw.repartition(7), count, seed=1), sample_df
    )
    assert collect_sorted_tuples(
        selection.sample_random_rows(raw, count, seed=2), "row_id"
    ) != collect_sorted_tuples(sample_df, "row_id")


def test_sample_is_uniformly_distributed(raw):
    sampled_ids = collect_sorted_tuples(
        selection.sample_random_rows(raw, 900), "row_id"
    )
    bucket_counts = Counter((row_id - 1) // 2000 for (row_id,) in sampled_ids)
    assert all(240 < bucket_counts[bucket] < 360 for bucket in range(3))


def test_sample_and_preview_return_all_rows_of_small_table(spark):
    ids = random.Random(0).sample(range(100), 3)
    df = table(spark, "row_id long", [(row_id,) for row_id in ids])
    assert selection.sample_random_rows(df).count() == 3
    assert collect_sorted_tuples(selection.get_first_rows(df)) == list(
        enumerate(sorted(ids), start=1)
    )
