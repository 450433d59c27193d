"""Tests for best rates, price tiers and room costs."""

import pytest

from roomtally.operators import rates
from tests.comparison import collect_sorted_tuples
from tests.rows import NAN, booking, history, table

# Worked example for two hotels: (hotel, room type, best rate, mean rate, expected tier, expected cost).
EXAMPLE_COSTS = [
    ("City Hotel", "A", 300.00, 97.29, "Standard", 26.27),
    ("City Hotel", "B", 263.55, 93.72, "Economy", 30.93),
    ("City Hotel", "C", 213.00, 99.83, "Economy", 32.94),
    ("City Hotel", "D", 375.50, 115.87, "Superior", 25.49),
    ("City Hotel", "E", 451.50, 138.56, "Premium", 24.94),
    ("City Hotel", "F", 349.63, 171.04, "Superior", 37.63),
    ("City Hotel", "G", 510.00, 176.85, "Premium", 31.83),
    ("City Hotel", "K", 283.23, 52.77, "Standard", 14.25),
    ("Resort Hotel", "A", 337.00, 80.08, "Standard", 21.62),
    ("Resort Hotel", "B", 276.00, 102.29, "Economy", 33.76),
    ("Resort Hotel", "C", 508.00, 107.08, "Premium", 19.27),
    ("Resort Hotel", "D", 350.75, 81.24, "Superior", 17.87),
    ("Resort Hotel", "E", 349.67, 100.95, "Standard", 27.26),
    ("Resort Hotel", "F", 368.10, 117.31, "Superior", 25.81),
    ("Resort Hotel", "G", 426.25, 149.09, "Premium", 26.84),
    ("Resort Hotel", "H", 402.00, 157.96, "Premium", 28.43),
    ("Resort Hotel", "I", 310.20, 40.11, "Economy", 13.24),
]

_BEST_RATES_DDL = (
    "hotel string, room_type string, bar double, adr_promedio_referencia double"
)


def test_tiers_and_costs_match_worked_example(spark):
    best_rates_df = table(spark, _BEST_RATES_DDL, [row[:4] for row in EXAMPLE_COSTS])
    assert collect_sorted_tuples(rates.with_costs(best_rates_df)) == EXAMPLE_COSTS


@pytest.mark.parametrize(
    "tiers",
    [
        ["Premium"],
        ["Premium", "Standard"],
        ["Premium", "Premium", "Superior", "Standard", "Standard", "Economy"],
    ],
)
def test_tiers_are_assigned_by_rank_with_ties_broken_by_room_type(spark, tiers):
    tied_rows = [
        ("Harbour", room_type, 100.0, 80.0) for room_type in "ABCDEF"[: len(tiers)]
    ]
    tiered_df = rates.with_tiers(table(spark, _BEST_RATES_DDL, tied_rows))
    assert [
        tier for _, tier in collect_sorted_tuples(tiered_df, "room_type", "categoria")
    ] == tiers


def test_tiers_and_cost_ratios_are_configurable(spark):
    best_rates_df = table(
        spark,
        _BEST_RATES_DDL,
        [("Harbour", "A", 90.0, 80.0), ("Harbour", "B", 99.0, 80.0)],
    )
    costs_df = rates.with_costs(best_rates_df, {"Upper": 0.1, "Lower": 0.5})
    assert collect_sorted_tuples(costs_df, "room_type", "categoria", "cpor") == [
        ("A", "Lower", 40),
        ("B", "Upper", 8),
    ]


def test_second_highest_rate_is_ranked_by_booking_and_allows_ties(spark):
    adrs_by_type = {
        "A": [200, 150, 100],
        "B": [200, 200, 110],
        "C": [90],
        "D": [0, 0],
        "E": [-5, -9],
    }
    rows = [
        booking(assigned_room_type=t, adr=float(adr))
        for t in adrs_by_type
        for adr in adrs_by_type[t]
    ]
    rows += [booking(adr=900.0, is_canceled=1), booking(adr=NAN)]
    assert collect_sorted_tuples(
        rates.compute_best_rates(history(spark, rows)).drop("hotel")
    ) == [
        ("A", 200, 150, 25, 150, 3),
        ("B", 200, 200, 0, 170, 3),
        ("C", 90, 90, 0, 90, 1),
        ("D", 0, 0, 0, 0, 2),
        ("E", -5, -9, 0, -7, 2),
    ]


def test_only_rates_strictly_beyond_iqr_fence_are_outliers(spark):
    adrs = [100.0] * 4 + [110.0] * 3 + [140.0, 5400.0]
    outliers_df = rates.outliers(history(spark, [booking(adr=adr) for adr in adrs]))
    assert collect_sorted_tuples(
        outliers_df, "q1", "q3", "outliers", "bar", "believable_bar"
    ) == [(100, 110, 1, 5400, 140)]
