"""Tests for deposit settlement against hand-calculated results, and for the settlement job."""

from roomtally import schema
from roomtally.cli import main
from roomtally.operators.deposits import settle
from roomtally.plans import incremental
from roomtally.plans.settlement import (
    DEPOSIT_TOTALS,
    UNMATCHED_DEPOSITS,
    settle_deposits,
)
from tests.comparison import collect_sorted_tuples
from tests.rows import (
    NAN,
    booking,
    change,
    changes,
    make_feed_row,
    make_feed_df,
    history,
    table,
)
from tests.shuffles import NOTE_BYTES, measure_shuffle_bytes, make_wide_bookings_df

DUE_DATE = "2024-06-01"


def _make_deposits_df(spark, rows):
    return table(spark, "row_id long, nightly_deposit double, due_date string", rows)


def _make_canceled_booking(canceled_on: str | None = DUE_DATE, **overrides) -> dict:
    return (
        booking(
            is_canceled=1,
            reservation_status_date=canceled_on,
            deposit_type="Non Refund",
        )
        | overrides
    )


def test_settlement_outcomes_with_boundary_and_missing_values(spark):
    # Bookings default to four nights at a rate of 100.
    cases = [
        (booking(), 25.0, None, (100, "credited", 0, 0)),
        (
            booking(is_canceled=None, reservation_status="check-out"),
            25.0,
            DUE_DATE,
            (100, "open", 0, 0),
        ),
        (_make_canceled_booking(), 25.0, "01/06/2024", (100, "unclear", 400, 400)),
        (
            _make_canceled_booking("2024-02-30"),
            25.0,
            DUE_DATE,
            (100, "unclear", 400, 400),
        ),
        (
            _make_canceled_booking("2024-05-31"),
            25.0,
            DUE_DATE,
            (100, "never_due", 400, 400),
        ),
        (_make_canceled_booking(), 25.0, DUE_DATE, (100, "forfeited", 400, 300)),
        (
            _make_canceled_booking(is_canceled=2, adr=NAN),
            25.0,
            DUE_DATE,
            (100, "forfeited", 0, -100),
        ),
        (_make_canceled_booking(), -5.0, DUE_DATE, (0, "forfeited", 400, 400)),
        (_make_canceled_booking(), NAN, DUE_DATE, (0, "forfeited", 400, 400)),
        (
            _make_canceled_booking(stays_in_week_nights=-9),
            25.0,
            DUE_DATE,
            (0, "forfeited", 0, 0),
        ),
        (
            _make_canceled_booking(deposit_type=None),
            25.0,
            DUE_DATE,
            (100, "refunded", 400, 400),
        ),
    ]
    bookings, amounts, due_dates, expected = zip(*cases)
    deposits_df = _make_deposits_df(
        spark, zip(range(1, len(cases) + 1), amounts, due_dates)
    )
    settled = collect_sorted_tuples(
        settle(deposits_df, history(spark, [*bookings, booking()]))
    )
    assert tuple(row[2:] for row in settled) == expected


def test_bookings_without_a_deposit_are_not_shuffled(spark, as_if_large):
    bookings_df = (
        make_wide_bookings_df(spark, 10_000)
        .drop("hotel")
        .withColumnRenamed("country", "hotel")
    )
    ids = range(1, 10_000, 100)
    deposits_df = _make_deposits_df(
        spark, [(n, 25.0, DUE_DATE) for n in [*ids, 20_000]]
    )
    settled = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: settled.extend(collect_sorted_tuples(settle(deposits_df, bookings_df))),
    )
    assert [(row[0], *row[2:]) for row in settled] == [
        (n, 100, "credited", 0, 0) for n in ids
    ]
    assert 0 < shuffle_bytes < 1_000 * NOTE_BYTES


def test_unmatched_deposit_is_quarantined_until_booking_arrives(
    spark, warehouse, capsys
):
    warehouse.load(
        schema.BOOKING_DEPOSITS,
        _make_deposits_df(spark, [(1, 25.0, DUE_DATE), (2, None, DUE_DATE)]),
    )
    incremental.bootstrap_from_history(
        warehouse, history(spark, [_make_canceled_booking(hotel=None)])
    )
    assert [load.rows_stored for load in settle_deposits(warehouse, warehouse)] == [
        1,
        1,
        1,
    ]
    assert collect_sorted_tuples(warehouse.read(UNMATCHED_DEPOSITS)) == [
        (2, None, DUE_DATE)
    ]

    late_feeds = make_feed_df(spark, [make_feed_row(2)] * 2), changes(
        spark, [change(1, 2, 1)]
    )
    incremental.merge_deliveries(warehouse, *late_feeds)
    assert main(["settle", warehouse.location, warehouse.location]) == 0
    assert "forfeited" in capsys.readouterr().out
    assert warehouse.read(UNMATCHED_DEPOSITS).isEmpty()
    assert collect_sorted_tuples(warehouse.read(DEPOSIT_TOTALS)) == [
        ("Harbour", "refunded", 1, 0, 400, 400),
        ("Unknown", "forfeited", 1, 100, 400, 300),
    ]
