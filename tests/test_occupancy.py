"""Tests for room nights, capacity, booking pace and overbooking."""

import random
from collections import Counter
from datetime import date
from math import comb

import pytest
from pyspark.sql import functions as F

from roomtally.operators import occupancy, overbooking, pace
from roomtally.operators.intervals import explode_spans, sum_overlapping_intervals
from tests.comparison import (
    assert_same_rows,
    collect_in_load_order,
    collect_sorted_tuples,
)
from tests.rows import booking, history, make_dirty_bookings, stay, table


def test_room_nights_include_leap_day_and_exclude_departure_day(spark):
    nights_df = occupancy.room_nights(
        history(spark, [stay("2024-02-28", 3, assigned_room_type="D")])
    )
    assert collect_sorted_tuples(nights_df, "room_type", "stay_date") == [
        ("D", date(2024, 2, 28)),
        ("D", date(2024, 2, 29)),
        ("D", date(2024, 3, 1)),
    ]


def test_room_nights_include_only_uncanceled_overnight_stays_with_valid_dates(spark):
    rows = [
        stay("2024-07-05", 0),
        stay("2024-07-05", -2),
        stay("2024-07-05", 1, is_canceled=1),
        booking(arrival_date_day_of_month=32),
        stay("2024-07-05", 1, is_canceled=None, reservation_status="Canceled"),
    ]
    assert collect_sorted_tuples(
        occupancy.room_nights(history(spark, rows)), "row_id"
    ) == [(5,)]


def test_back_to_back_stays_need_one_room(spark):
    rows = [stay("2024-07-05", 2), stay("2024-07-07", 2)]
    spans_df = occupancy.build_occupancy_spans(history(spark, rows))
    assert collect_sorted_tuples(occupancy.compute_peak_capacity(spans_df)) == [
        ("Harbour", "A", 1)
    ]


def test_daily_occupancy_matches_exploded_room_night_counts(spark):
    raw_df = history(spark, make_dirty_bookings(400))
    expected_df = (
        occupancy.room_nights(raw_df).groupBy("hotel", "room_type", "stay_date").count()
    )
    daily_df = occupancy.daily_occupancy(raw_df)
    assert_same_rows(daily_df, expected_df.withColumnRenamed("count", "rooms_occupied"))


def test_overlapping_intervals_sum_signed_weights_at_each_point(spark):
    rng = random.Random(5)
    intervals = [
        (rng.choice("ab"), start, start + rng.randrange(1, 9), rng.choice([-1, 1, 3]))
        for start in rng.choices(range(-40, 40), k=60)
    ]
    expected = Counter()
    for key, start, end, weight in intervals:
        expected.update({(key, point): weight for point in range(start, end)})
    intervals_df = table(spark, "key string, a long, b long, weight long", intervals)
    spans_df = sum_overlapping_intervals(
        intervals_df, ["key"], F.col("a"), F.col("b"), {"weight": F.col("weight")}
    )
    assert collect_sorted_tuples(
        explode_spans(spans_df, "point"), "key", "point", "weight"
    ) == sorted(
        (*key_and_point, weight) for key_and_point, weight in expected.items() if weight
    )


def test_unoccupied_night_ends_high_occupancy_period(spark):
    periods_df = occupancy.find_high_occupancy_periods(
        history(spark, [stay("2024-07-01", 2), stay("2024-07-04", 1)])
    )
    assert collect_sorted_tuples(periods_df, "first_date", "nights") == [
        (date(2024, 7, 1), 2),
        (date(2024, 7, 4), 1),
    ]


def test_stay_density_handles_multi_month_stays_and_unoccupied_room_types(spark):
    rows = [
        stay("2024-01-01", 400),
        stay("2024-06-10", 40),
        stay("2025-02-03", 4, is_canceled=1),
        stay("2024-06-10", 2, is_canceled=1, assigned_room_type="B"),
    ]
    density_df = occupancy.compute_stay_density(history(spark, rows))
    assert collect_in_load_order(density_df, "mean_density") == pytest.approx(
        [0.55, 1.0, 0.125, None]
    )
    assert collect_in_load_order(density_df, "peak_density") == [1.0, 1.0, 0.5, None]


def test_monthly_revpar_allocates_revenue_by_stay_date_and_includes_empty_months(spark):
    rows = [stay("2023-12-30", 3, adr=50.0), stay("2024-03-01", 1, adr=62.0)]
    monthly_df = occupancy.compute_monthly_revpar(history(spark, rows))
    assert collect_sorted_tuples(
        monthly_df, "month_start", "rooms_available", "room_revenue", "achieved_adr"
    ) == [
        (date(2023, 12, 1), 31, 100.0, 50.0),
        (date(2024, 1, 1), 31, 50.0, 50.0),
        (date(2024, 2, 1), 29, 0.0, None),
        (date(2024, 3, 1), 31, 62.0, 62.0),
    ]


def test_cancellation_produces_negative_pickup(spark):
    cancellation_fields = {"is_canceled": 1, "reservation_status_date": "2024-07-06"}
    curve_df = pace.compute_pickup_curves(
        history(spark, [stay("2024-07-20", 1, lead_time=60, **cancellation_fields)])
    )
    assert collect_sorted_tuples(
        curve_df.filter("pickup != 0"), "days_before", "pickup"
    ) == [(14, -1), (60, 1)]


def test_overbooking_exposure_requires_bookings_active_on_same_day(spark):
    def make_booking_pair(arrival: str, canceled_on: str) -> list[dict]:
        cancellation_fields = {"is_canceled": 1, "reservation_status_date": canceled_on}
        return [
            stay(arrival, 1, lead_time=10),
            stay(arrival, 1, lead_time=19, **cancellation_fields),
        ]

    rows = make_booking_pair("2024-07-20", "2024-07-11") + make_booking_pair(
        "2024-08-20", "2024-08-10"
    )
    exposure_df = overbooking.compute_exposure(history(spark, rows))
    assert collect_sorted_tuples(
        exposure_df, "stay_date", "peak_on_books", "peak_day"
    ) == [(date(2024, 7, 20), 2, date(2024, 7, 10))]


def test_booking_limit_is_largest_within_risk_threshold(spark):
    def compute_walk_probability(
        capacity: int, accepted: int, show_rate: float
    ) -> float:
        guest_counts = range(capacity + 1, accepted + 1)
        return sum(
            comb(accepted, n) * show_rate**n * (1 - show_rate) ** (accepted - n)
            for n in guest_counts
        )

    rows = [
        booking(assigned_room_type=room_type, is_canceled=flag)
        for room_type, uncanceled_count, canceled_count in [
            ("A", 40, 20),
            ("B", 1, 30),
            ("C", 5, 0),
        ]
        for flag in [0] * uncanceled_count + [1] * canceled_count
    ]
    limits_df = overbooking.compute_booking_limits(history(spark, rows))
    assert limits_df.count() == 3
    for capacity, limit, show_rate in collect_sorted_tuples(
        limits_df, "capacity", "booking_limit", "show_rate"
    ):
        assert compute_walk_probability(capacity, limit, show_rate) <= 0.01
        assert compute_walk_probability(capacity, limit + 1, show_rate) > 0.01
