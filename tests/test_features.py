"""Tests for row-level booking transformations: dates, rounding and derived columns."""

from datetime import date, datetime, timezone

from roomtally.functions import bookings, dates
from roomtally.functions.numbers import mean_to_cents, round_half_even
from roomtally.operators.cleaning import cast_integers
from roomtally.operators.features import add_exploratory_features, add_features
from roomtally.session import overridden
from tests.comparison import collect_in_load_order, collect_sorted_tuples
from tests.rows import booking, history, table


def test_arrival_date_requires_valid_day_full_month_name_and_four_digit_year(spark):
    cases = {
        (2024, "February", 29): date(2024, 2, 29),
        (2024, "dEcEmBeR", 31): date(2024, 12, 31),
        (2023, "February", 29): None,
        (2024, "April", 31): None,
        (2024, "July", 0): None,
        (2024, "July", 2**40): None,
        (24, "July", 5): None,
        (2024, "Jul", 5): None,
        (2024, "July ", 5): None,
        (2024, None, 5): None,
    }
    rows = [
        booking(
            arrival_date_year=year,
            arrival_date_month=month,
            arrival_date_day_of_month=day,
        )
        for year, month, day in cases
    ]
    assert collect_in_load_order(history(spark, rows), dates.arrival_date()) == list(
        cases.values()
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps_df = table(
        spark, "at timestamp", [(datetime(2025, 7, 1, 23, 30, tzinfo=timezone.utc),)]
    )
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert timestamps_df.select(dates.to_utc_date("at")).first()[0] == date(
            2025, 7, 1
        )


def test_amounts_are_scaled_then_rounded_half_to_even(spark):
    amounts_df = table(
        spark, "row_id long, amount double", enumerate([0.125, 0.375, -0.125, 2.675])
    )
    assert collect_in_load_order(amounts_df, round_half_even("amount", 2)) == [
        0.12,
        0.38,
        -0.12,
        2.68,
    ]


def test_mean_to_cents_rounds_half_to_even(spark):
    amounts = [(1, 10.02), (1, 10.03), (2, 10.01), (2, 10.02), (3, -10.02), (3, -10.03)]
    means_df = (
        table(spark, "key long, adr double", amounts)
        .groupBy("key")
        .agg(mean_to_cents("adr"))
    )
    assert collect_sorted_tuples(means_df) == [(1, 10.02), (2, 10.02), (3, -10.02)]


def test_ratios_fall_back_when_their_divisor_is_not_positive(spark):
    rows = [
        booking(
            booking_changes=2,
            previous_cancellations=1,
            previous_bookings_not_canceled=3,
        ),
        booking(
            booking_changes=2,
            adults=0,
            stays_in_weekend_nights=0,
            stays_in_week_nights=0,
        ),
        booking(booking_changes=2, children=2.9, stays_in_week_nights=-3),
    ]
    features_df = add_features(cast_integers(history(spark, rows)))
    assert collect_in_load_order(features_df, "potencial_revenue") == [400, 0, -200]
    assert collect_in_load_order(features_df, "adr_per_guest") == [50, 0, 25]
    assert collect_in_load_order(features_df, "lead_stay_ratio") == [7.5, 30, 30]
    assert collect_in_load_order(features_df, "changes_per_night") == [0.5, 2, 2]
    assert collect_in_load_order(features_df, "cancellation_ratio") == [0.25, 0, 0]


def test_classifies_fine_and_coarse_stay_patterns(spark):
    cases = {
        (2, 0): ("Pure Weekend", "Weekend Heavy"),
        (2, 1): ("Weekend Heavy", "Weekend Heavy"),
        (0, 3): ("Pure Week", "Weekday Heavy"),
        (1, 3): ("Weekday Heavy", "Weekday Heavy"),
        (2, 2): ("Mixed Stay", "Mixed"),
        (0, 0): ("Day use", "Day Use"),
        (0, -1): ("Weekend Heavy", "Weekend Heavy"),
    }
    stays_df = history(
        spark,
        [
            booking(stays_in_weekend_nights=weekend, stays_in_week_nights=week)
            for weekend, week in cases
        ],
    )
    expected_fine, expected_coarse = map(list, zip(*cases.values()))
    assert collect_in_load_order(stays_df, bookings.stay_pattern()) == expected_fine
    assert (
        collect_in_load_order(stays_df, bookings.coarse_stay_pattern())
        == expected_coarse
    )


def test_assigned_status_compares_room_types_lexicographically_and_handles_null(spark):
    room_types = [("A", "A"), ("A", "D"), ("D", "A"), ("Z", "a"), ("A", None)]
    rows = [
        booking(reserved_room_type=reserved, assigned_room_type=assigned)
        for reserved, assigned in room_types
    ]
    features_df = add_exploratory_features(history(spark, rows))
    expected_statuses = ["Normal", "Upgrade", "Downgrade", "Upgrade", "Desconocido"]
    assert collect_in_load_order(features_df, "assigned_status") == expected_statuses
    assert collect_in_load_order(features_df, "room_type_match") == [
        True,
        False,
        False,
        False,
        False,
    ]
