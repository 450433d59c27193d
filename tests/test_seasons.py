"""Tests for classifying each hotel's months as low, medium or high season."""

import random
from bisect import bisect_left
from fractions import Fraction
from statistics import quantiles

import pytest

from roomtally.functions.dates import MONTHS
from roomtally.operators import seasons
from tests.comparison import collect_in_load_order, collect_sorted_tuples
from tests.rows import booking, history


def _make_monthly_bookings(rates, hotel="Harbour") -> list[dict]:
    return [
        booking(hotel=hotel, arrival_date_month=month, adr=float(rate))
        for month, rate in zip(MONTHS, rates)
    ]


def test_seasons_match_per_hotel_terciles_for_any_number_of_months(spark):
    rates_by_hotel = {
        f"Hotel {n}": random.Random(n).sample(range(50, 500), n) for n in range(2, 13)
    }
    rows = [
        row
        for hotel, rates in rates_by_hotel.items()
        for row in _make_monthly_bookings(rates, hotel)
    ]
    expected = [
        seasons.SEASONS[
            bisect_left(quantiles(map(Fraction, rates), n=3, method="inclusive"), rate)
        ]
        for rates in rates_by_hotel.values()
        for rate in rates
    ]
    assert (
        collect_in_load_order(
            seasons.attach_seasons(history(spark, rows)), "seasonality"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ([10, 20, 20, 30, 40, 50], ["Low", "Low", "Low", "Medium", "High", "High"]),
        ([10, 10, 10], ["Low", "Low", "Low"]),
        ([10], ["Low"]),
    ],
)
def test_tied_months_are_assigned_lower_season(spark, rates, expected):
    labeled_df = seasons.attach_seasons(history(spark, _make_monthly_bookings(rates)))
    assert collect_in_load_order(labeled_df, "seasonality") == expected


def test_booking_with_invalid_month_is_retained_with_null_season(spark):
    rows = _make_monthly_bookings([10, 20]) + [
        booking(arrival_date_month="JULY", adr=900.0)
    ]
    labeled_df = seasons.attach_seasons(history(spark, rows))
    assert collect_in_load_order(labeled_df, "seasonality") == ["Low", "High", None]


def test_season_catalog_includes_all_months_and_ranks_empty_months_last(spark):
    catalog_df = seasons.season_catalog(
        history(spark, _make_monthly_bookings([20, 30, 20]))
    )
    assert collect_sorted_tuples(
        catalog_df, "month_rank", "arrival_date_month", "total_reservas"
    ) == [
        (1, "February", 1),
        (2, "January", 1),
        (3, "March", 1),
        *((rank, month, None) for rank, month in enumerate(MONTHS[3:], start=4)),
    ]
