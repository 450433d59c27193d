"""Tests for the resale watchlist, using synthetic bookings with known cancellation risk."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from roomtally import schema
from roomtally.cli import main
from roomtally.learning.watchlist import rank_open_bookings
from roomtally.plans.publishing import WATCHLIST
from tests.comparison import collect_sorted_tuples
from tests.rows import history, stay

CUTOFF = date(2025, 1, 1)
FIRST_RISK = {"Direct": 0.2, "Groups": 0.7}


def _mark_canceled(row: dict, cancellation_date: str) -> dict:
    return row | {"is_canceled": 1, "reservation_status_date": cancellation_date}


def _make_bookings(count: int) -> list[dict]:
    """Generate bookings with cancellations uniformly distributed between booking and arrival."""
    rng, rows = random.Random(3), []
    for _ in range(count):
        arrival = CUTOFF + timedelta(rng.randrange(-500, 250))
        lead_time = rng.randrange(1, 300)
        segment = rng.choice(list(FIRST_RISK))
        row = stay(
            arrival.isoformat(),
            rng.randrange(4),
            lead_time=lead_time,
            market_segment=segment,
        )
        if rng.random() < FIRST_RISK[segment]:
            row = _mark_canceled(
                row, (arrival - timedelta(rng.randrange(lead_time))).isoformat()
            )
        rows.append(row | {"hotel": rng.choice(["Harbour", "Harbour", "Dunes"])})
    return rows


ROWS = _make_bookings(6000)


@pytest.fixture(scope="module")
def watched(spark):
    return rank_open_bookings(history(spark, ROWS), CUTOFF).collect()


def test_risk_is_conditional_on_survival_to_cutoff(watched):
    errors = []
    for row in watched:
        source_row = ROWS[row.row_id - 1]
        initial_risk = FIRST_RISK[source_row["market_segment"]]
        future_cancel_prob = initial_risk * row.days_left / source_row["lead_time"]
        errors.append(
            row.risk - future_cancel_prob / (future_cancel_prob + 1 - initial_risk)
        )
    assert len(errors) > 500 and np.mean(np.abs(errors)) < 0.04


def test_bookings_are_ranked_per_hotel_by_revenue_at_risk_then_row_id(watched):
    for hotel in ("Harbour", "Dunes"):
        hotel_rows = [row for row in watched if row.hotel == hotel]
        hotel_rows.sort(key=lambda row: (-row.revenue_at_risk, row.row_id))
        assert [row.priority for row in hotel_rows] == list(
            range(1, len(hotel_rows) + 1)
        )


def test_risk_has_no_leakage_from_data_on_or_after_cutoff(spark, watched, as_if_large):
    future_mask = [row["reservation_status_date"] >= CUTOFF.isoformat() for row in ROWS]
    rows = [
        row | {"is_canceled": 0} if is_future else row
        for row, is_future in zip(ROWS, future_mask)
    ]
    rows += [_mark_canceled(stay("2025-06-01", 2, lead_time=90), "2025-04-01")] * 500
    rescored_df = rank_open_bookings(history(spark, rows), CUTOFF)
    expected_risks = {row.row_id: row.risk for row in watched}
    assert dict(collect_sorted_tuples(rescored_df, "row_id", "risk")) == pytest.approx(
        expected_risks
    )


def test_watchlist_eligibility_boundaries(spark, warehouse):
    base_row = stay("2025-02-01", 2, lead_time=32)
    included_rows = [
        base_row,
        _mark_canceled(base_row, "2025-01-01"),
        base_row | {"stays_in_week_nights": -1},
    ]
    excluded_rows = [
        base_row | {"lead_time": 31},
        base_row | {"arrival_date_day_of_month": 30},
        stay("2025-01-31", 2, lead_time=99),
        _mark_canceled(base_row, "2024-12-31"),
        _mark_canceled(base_row, "soon"),
    ]
    warehouse.load(schema.RAW_BOOKINGS, history(spark, included_rows + excluded_rows))
    assert main(["watchlist", warehouse.location, "2025-01-01"]) == 0
    # With no training history, the predicted risk is 0.5.
    assert collect_sorted_tuples(warehouse.read(WATCHLIST)) == [
        (1, "Harbour", 31, 200, 0.5, 100, 1),
        (2, "Harbour", 31, 200, 0.5, 100, 2),
        (3, "Harbour", 31, 0, 0.5, 0, 3),
    ]


def test_empty_input_returns_empty_watchlist(spark):
    assert rank_open_bookings(history(spark, []), CUTOFF).isEmpty()
