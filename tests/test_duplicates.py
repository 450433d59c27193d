"""Tests for distinguishing booking form duplicates from legitimate repeats, and for the removal threshold."""

import pytest

from roomtally.errors import TooManyDuplicatesError
from roomtally.operators import duplicates
from roomtally.operators.cleaning import fill_missing_values
from roomtally.operators.duplicates import DuplicateGuard, deduplicate_bookings
from tests.comparison import (
    assert_same_rows,
    collect_in_load_order,
    collect_sorted_tuples,
)
from tests.rows import NAN, booking, history, make_dirty_bookings, table

DROP_ON_EXCEED_GUARD = DuplicateGuard(on_exceed="drop")


def _get_remaining_ids(spark, rows) -> list[int]:
    deduped_df, _ = deduplicate_bookings(history(spark, rows), DROP_ON_EXCEED_GUARD)
    return collect_in_load_order(deduped_df, "row_id")


def _make_bookings_with_duplicates(spark, num_copies: int):
    unique_rows = [booking(lead_time=days) for days in range(100, 200 - num_copies)]
    return history(spark, [booking()] * num_copies + unique_rows)


def test_keeps_first_of_three_duplicates_unchanged(spark):
    rows = [
        booking(row_id=9, agent=NAN),
        booking(row_id=4, agent=None, reservation_status="Canceled"),
        booking(row_id=7, reservation_status_date="2024-07-10"),
    ]
    deduped_df, report = deduplicate_bookings(
        history(spark, rows), DROP_ON_EXCEED_GUARD
    )
    assert collect_sorted_tuples(
        deduped_df, "row_id", "agent", "reservation_status"
    ) == [(4, None, "Canceled")]
    assert (report.rows_in, report.surplus_rows, report.rows_out) == (3, 2, 1)


def test_pairs_and_block_bookings_are_not_deduplicated(spark):
    block_bookings = [
        booking(agent=9.0),
        booking(company=40.0),
        booking(market_segment="direct"),
        booking(distribution_channel=None),
        booking(customer_type="Group"),
    ]
    rows = block_bookings * 3 + [booking(adr=80.0)] * 2 + [booking()] * 3
    assert _get_remaining_ids(spark, rows) == list(range(1, 19))


def test_deduplication_is_idempotent_and_independent_of_partitioning(spark):
    raw_df = history(spark, make_dirty_bookings(600))
    deduped_df, first_report = deduplicate_bookings(raw_df, DROP_ON_EXCEED_GUARD)
    _, second_report = deduplicate_bookings(deduped_df, DROP_ON_EXCEED_GUARD)
    assert first_report.surplus_rows > 0 and second_report.surplus_rows == 0
    assert_same_rows(
        deduplicate_bookings(raw_df.repartition(7), DROP_ON_EXCEED_GUARD)[0], deduped_df
    )


def test_guard_allows_duplicate_rate_equal_to_threshold(spark):
    guard = DuplicateGuard(5, "raise")
    deduped_df, report = deduplicate_bookings(
        _make_bookings_with_duplicates(spark, 6), guard
    )
    assert (deduped_df.count(), report.surplus_pct, report.exceeded) == (95, 5.0, False)


@pytest.mark.parametrize(("policy", "rows_out"), [("drop", 94), ("keep", 100)])
def test_guard_warns_and_applies_policy_above_threshold(
    spark, caplog, policy, rows_out
):
    guard = DuplicateGuard(5, policy)
    result_df, report = deduplicate_bookings(
        _make_bookings_with_duplicates(spark, 7), guard
    )
    assert (result_df.count(), report.rows_out, report.exceeded) == (
        rows_out,
        rows_out,
        True,
    )
    assert "above the limit of 5%" in caplog.text


def test_raise_policy_fails_above_threshold(spark):
    with pytest.raises(TooManyDuplicatesError, match="6.00% of 100 bookings"):
        deduplicate_bookings(
            _make_bookings_with_duplicates(spark, 7), DuplicateGuard(5, "raise")
        )


def test_guard_rejects_unknown_policy():
    with pytest.raises(ValueError, match="on_exceed"):
        DuplicateGuard(on_exceed="ask")


def test_agency_booking_can_be_the_original_of_near_duplicates(spark):
    rows = [booking(agent=9.0), booking(meal="HB"), booking(agent=9.0), booking()]
    rows += [booking(adr=None)] * 3
    flagged_df = duplicates.flag_near_copies(fill_missing_values(history(spark, rows)))
    assert (
        collect_in_load_order(flagged_df, "system_error")
        == [False, True, False, True] + [False] * 3
    )


def test_exact_duplicate_count_respects_null_positions_and_column_boundaries(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, None),
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(values + [("a", None)] * 2)]
    df = table(spark, "row_id long, x string, y string", rows)
    assert duplicates.count_exact_duplicates(df).first().asDict() == {
        "total_rows": 8,
        "distinct_rows": 6,
        "duplicate_rows": 2,
        "repeated_groups": 1,
        "largest_group": 3,
    }


def test_duplicates_match_on_column_values_not_concatenated_text(spark):
    rows = [
        booking(meal="a,1,b", country="c"),
        booking(meal="a", country="b,1,c"),
        booking(adults=1, children=11.0),
        booking(adults=11, children=1.0),
        booking(agent=-0.0),
        booking(agent=NAN),
    ]
    marked_df = duplicates.mark_duplicates(history(spark, rows))
    assert collect_in_load_order(marked_df, "first_row_id") == [1, 2, 3, 4, 5, 5]


def test_marks_and_audits_skewed_duplicate_group(spark, as_if_large):
    rows = [booking(lead_time=n) if n % 3 else booking(adr=55.0) for n in range(1, 301)]
    raw_df = history(spark, rows).repartition(5)
    duplicates_df = duplicates.mark_duplicates(raw_df).filter("is_repeated")
    assert collect_sorted_tuples(
        duplicates_df, "row_id", "first_row_id", "group_size", "copy_number"
    ) == [(3 * n, 3, 100, n) for n in range(1, 101)]
    audit_df = duplicates.audit_duplicates(raw_df)
    assert collect_sorted_tuples(audit_df, "row_id", "kept_row_id") == [
        (3 * n, 3) for n in range(2, 101)
    ]
