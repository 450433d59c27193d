"""Tests for the predefined queries, using small synthetic inputs and hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from roomtally import schema
from roomtally.queries import get_all_queries
from tests.comparison import collect_in_load_order, collect_sorted_tuples
from tests.rows import NAN, make_arrow_table, booking, add_row_ids, stay


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, bookings: list[dict], room_names: list[tuple] = ()):
        room_name_rows = [
            dict(zip(schema.ROOM_TYPE_NAMES_SCHEMA.names, values))
            for values in room_names
        ]
        tables = {
            schema.RAW_BOOKINGS: make_arrow_table(
                add_row_ids(bookings), schema.RAW_BOOKINGS_SCHEMA
            ),
            schema.ROOM_TYPE_NAMES: make_arrow_table(
                room_name_rows, schema.ROOM_TYPE_NAMES_SCHEMA
            ),
        }
        for table_name, arrow_table in tables.items():
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return get_all_queries()[query_name](spark, str(tmp_path))

    return run_query


def _approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def _july_date(day: int) -> date:
    return date(2024, 7, day)


def test_imputation_report_counts_missing_values_by_rule(run):
    rows = [
        booking(),
        booking(adr=NAN, reservation_status_date="soon"),
        booking(adr=None, customer_type="Group", reservation_status_date=None),
        booking(adr=None, customer_type=None),
        booking(hotel=None),
        booking(hotel=None, adr=None),
    ]
    assert collect_sorted_tuples(run("imputation_report", rows)) == [
        ("Harbour", "adr", 3, 1, 2, 0),
        ("Harbour", "customer_type", 1, 0, 1, 0),
        ("Harbour", "reservation_status_date", 1, 0, 0, 1),
        ("Unknown", "adr", 1, 0, 1, 0),
        ("Unknown", "hotel", 2, 0, 2, 0),
    ]


def test_null_counts_include_nan_but_not_zero_or_empty_string(run):
    rows = [
        booking(adr=NAN, country=""),
        booking(adr=None, meal=None),
        booking(adr=0.0),
    ]
    assert collect_sorted_tuples(run("null_counts", rows)) == [("adr", 2), ("meal", 1)]


def test_value_counts_break_ties_by_code_point(run):
    rows = [booking(meal=meal) for meal in ("bb", "SC", "SC", "BB ", "BB")]
    rows += [
        booking(meal=None, assigned_room_type=room_type)
        for room_type in (None, "B", "")
    ]
    counts_df = run("value_counts", rows).filter(
        "column_name RLIKE 'meal|assigned|year'"
    )
    assert collect_sorted_tuples(
        counts_df, "column_name", "frequency_rank", "value_text", "bookings"
    ) == [
        ("arrival_date_year", 1, "2024", 8),
        ("assigned_status", 1, "Normal", 5),
        ("assigned_status", 2, "Desconocido", 1),
        ("assigned_status", 3, "Downgrade", 1),
        ("assigned_status", 4, "Upgrade", 1),
        ("meal", 1, "SC", 2),
        ("meal", 2, "BB", 1),
        ("meal", 3, "BB ", 1),
        ("meal", 4, "bb", 1),
    ]


def test_label_variants_map_to_most_frequent_spelling_with_lexicographic_tiebreak(run):
    rows = [
        booking(hotel=name)
        for name in ("bay", "bay", "Bay ", "COVE", "Cove", "Co ve", None)
    ]
    variants_df = run("label_variants", rows)
    assert collect_sorted_tuples(variants_df) == [
        ("hotel", "Bay ", 1, "bay"),
        ("hotel", "Cove", 1, "COVE"),
    ]


def test_season_crosstab_groups_tied_months_and_leaves_unpriced_months_unclassified(
    run,
):
    rates = [("January", 10.0), ("February", 10.0), ("March", 30.0), ("April", 40.0)]
    rates += [("April", None), ("May", NAN), ("JULY", 99.0), (None, 99.0)]
    rows = [booking(arrival_date_month=month, adr=rate) for month, rate in rates]
    crosstab_df = run("season_crosstab", [*rows, booking(hotel=None)])
    assert collect_sorted_tuples(crosstab_df) == [
        ("Harbour", 2, 1, 2, 3),
        ("Unknown", 1, 0, 0, 0),
    ]


def test_dedup_rule_comparison_reports_rows_removed_per_rule(run):
    duplicate_pair = [booking(adr=10.0), booking(adr=10.0, agent=None)]
    status_variants = [
        booking(adr=20.0, reservation_status=status) for status in ("a", "b", "c")
    ]
    agency_variants = [
        booking(adr=50.0, agent=9.0),
        booking(adr=50.0),
        booking(adr=50.0, adults=1),
    ]
    rows = [*duplicate_pair, *status_variants, *agency_variants, booking(hotel=None)]
    assert collect_sorted_tuples(run("dedup_rule_comparison", rows)) == [
        ("Harbour", 8, 1, 40, 2, 160, 4, 560),
        ("Unknown", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_block_requires_two_bookings_from_same_agency_or_company(run):
    rows = [
        booking(agent=9.7),
        booking(agent=9.0, adr=50.0, is_canceled=2, assigned_room_type="B"),
    ]
    rows += [booking(agent=9.0, lead_time=31), *[booking(agent=0.5)] * 2]
    rows += [
        booking(company=4.0, agent=NAN, adr=None, arrival_date_day_of_month=32)
    ] * 2
    assert collect_sorted_tuples(run("block_bookings", rows)) == [
        (1, "Harbour", 9, 0, 2, 1, 4, 600),
        (6, "Harbour", 0, 4, 2, 0, 4, 0),
    ]


# Room type A occupancy for 1-5 July is 1, 2, 1, 0, 2. The null room type has one room on 3 July.
_STAYS = [
    stay("2024-07-01", 2, is_canceled=None),
    stay("2024-07-02", 2, arrival_date_month="JULY"),
    *[stay("2024-07-05", 1)] * 2,
    stay("2024-07-03", 1, assigned_room_type=None),
    stay("2024-07-02", 9, is_canceled=1),
    stay("2024-07-02", 0, assigned_room_type="B"),
    stay("2024-07-02", 1, arrival_date_year=24),
]


def test_days_at_peak_reports_peak_dates_and_second_highest_occupancy(run):
    assert collect_sorted_tuples(run("days_at_peak", _STAYS)) == [
        ("Harbour", "A", 2, 2, _july_date(2), _july_date(5), 1, 4),
        ("Harbour", "Unknown", 1, 1, _july_date(3), _july_date(3), None, 1),
    ]


def test_hotel_peak_occupancy_breaks_ties_by_earliest_date(run):
    assert collect_sorted_tuples(run("hotel_peak_occupancy", _STAYS)) == [
        ("Harbour", 2, _july_date(2), 2, 3)
    ]


def test_occupancy_calendar_fills_gaps_and_adds_rolling_week_and_prior_year(run):
    calendar_rows = [
        row[1:]
        for row in collect_sorted_tuples(
            run("occupancy_calendar", [*_STAYS, stay("2025-07-01", 1)])
        )
    ]
    assert len(calendar_rows) == 366
    assert [
        calendar_rows[0],
        calendar_rows[3],
        calendar_rows[6],
        calendar_rows[7],
        *calendar_rows[-3:],
    ] == _approx_rows(
        (_july_date(1), 1, 3, 1 / 3, 1 / 3, None),
        (_july_date(4), 0, 3, 0, 5 / 12, None),
        (_july_date(7), 0, 3, 0, 7 / 21, None),
        (_july_date(8), 0, 3, 0, 6 / 21, None),
        (date(2025, 6, 29), 0, 3, 0, 0, None),
        (date(2025, 6, 30), 0, 3, 0, 0, 1),
        (date(2025, 7, 1), 1, 3, 1 / 3, 1 / 21, 2),
    )


def test_top_rates_are_limited_to_five_despite_ties(run):
    rows = [
        booking(adr=rate) for rate in (70.0, 90.125, 70.0, 80.0, 80.0, 70.0, NAN, None)
    ]
    rows += [
        booking(adr=999.0, is_canceled=1),
        stay("2024-07-01", 0, hotel=None, adr=-5.0),
    ]
    assert collect_sorted_tuples(
        run("top_rates", rows), "hotel", "rate_rank", "adr"
    ) == [
        *(
            ("Harbour", rank, rate)
            for rank, rate in enumerate([90.125, 80, 80, 70, 70], 1)
        ),
        ("Unknown", 1, -5),
    ]


def test_rate_deviation_compares_all_rates_to_positive_rate_baseline(run):
    rows = [booking(adr=rate) for rate in (50.0, 150.0, 0.0, -10.0, NAN)]
    rows += [booking(adr=0.0, arrival_date_year=2023)]
    rows += [booking(hotel=None), booking(hotel="Unknown")]
    assert collect_sorted_tuples(run("rate_deviation", rows)) == [
        *(
            (row_id, 2, 100, ratio)
            for row_id, ratio in enumerate([0.5, 1.5, 0, -0.1, None], 1)
        ),
        (6, 0, None, None),
        (7, 2, 100, 1),
        (8, 2, 100, 1),
    ]


def test_room_margin_does_not_count_break_even_as_below_cost(run):
    rows = [
        stay("2024-07-01", 2, adr=264.01),
        stay("2024-01-01", 3, adr=18.0, arrival_date_day_of_month=32),
        stay("2024-01-01", 1, adr=17.99, arrival_date_month="Jan."),
        stay("2024-07-01", 0),
        stay("2024-07-01", 5, is_canceled=1),
    ]
    assert [
        row[2:] for row in collect_sorted_tuples(run("room_margin", rows))
    ] == _approx_rows(
        ("High", "Premium", 18, 2, 528.02, 36, 492.02, 0),
        ("Low", "Premium", 18, 3, 54, 54, 0, 0),
        ("Unknown", "Premium", 18, 1, 17.99, 18, -0.01, 1),
    )


def test_room_type_summary_adds_names_row_numbers_and_hotel_totals(run):
    rows = [
        booking(),
        booking(),
        booking(assigned_room_type="a"),
        booking(assigned_room_type="B"),
    ]
    rows += [
        stay("2024-07-01", 0, hotel=None),
        booking(assigned_room_type="C", is_canceled=1),
    ]
    room_names = [
        ("Harbour", "A", name) for name in (None, "annex", "Sea view", "Sea view")
    ]
    room_names += [
        ("Harbour ", "B", "Padded"),
        (None, "A", "Nowhere"),
        ("Harbour", "C", "Unsold"),
    ]
    columns = [
        "row_position",
        "hotel",
        "room_type",
        "room_name",
        "capacidad_simulada",
        "hotel_rooms",
    ]
    assert collect_sorted_tuples(
        run("room_type_summary", rows, room_names), *columns
    ) == [
        (1, "Harbour", "A", "Sea view", 2, 4),
        (2, "Harbour", "B", None, 1, 4),
        (3, "Harbour", "a", None, 1, 4),
        (4, "Unknown", "A", None, None, 0),
    ]


def test_upgrade_matrix_compares_null_room_type_as_unknown_string(run):
    assignments = [("B", 0), ("B", -1), ("A", None), (None, 1)]
    rows = [
        booking(reserved_room_type="B", assigned_room_type=room_type, is_canceled=flag)
        for room_type, flag in assignments
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(run("upgrade_matrix", [*rows, booking()]))
    ] == [
        ("A", "A", "Normal", 1, 1, 0),
        ("B", "A", "Downgrade", 1, 0.25, 0),
        ("B", "B", "Normal", 2, 0.5, 0.5),
        ("B", "Unknown", "Upgrade", 1, 0.25, 1),
    ]


def test_stay_pattern_mix_computes_share_of_non_canceled_nights(run):
    rows = [
        booking(lead_time=None),
        booking(lead_time=5, adr=NAN),
        booking(is_canceled=1),
    ]
    rows += [booking(stays_in_week_nights=1), stay("2024-07-01", -3, hotel=None)]
    assert collect_sorted_tuples(
        run("stay_pattern_mix", rows).drop("market_segment")
    ) == [
        ("Harbour", "Mixed Stay", 1, 2, 200, 0.2, 30),
        ("Harbour", "Weekday Heavy", 2, 8, 400, 0.8, 2.5),
        ("Unknown", "Weekend Heavy", 1, 0, 0, None, 30),
    ]


def test_price_elasticity_controls_for_arrival_week(run):
    # Doubling the price cuts bookings to a quarter. The other week has only one observation.
    rows = [*[booking(adr=50.0, arrival_date_year=2023)] * 4, booking()]
    rows += [*[booking(adr=300.0, arrival_date_week_number=30)] * 9, booking(adr=0.0)]
    rows += [
        booking(market_segment=None, arrival_date_year=year)
        for year in (2023, 2024, 2024, 0)
    ]
    assert collect_sorted_tuples(run("price_elasticity", rows)) == _approx_rows(
        ("Harbour", "Direct", 3, -2), ("Harbour", "Unknown", 2, None)
    )


def test_dashboard_extract_uses_null_only_for_rollup_totals(run):
    rows = [
        booking(),
        booking(is_canceled=2, country=None, market_segment=None, adr=50.0),
    ]
    rows += [stay("2024-07-01", -1, hotel=None, arrival_date_year=None)]
    stayed_metrics = (1, 0, 4, 400, 0, 1)
    canceled_metrics = (1, 1, 0, 0, 200, 1)
    zero_night_metrics = (1, 0, 0, 0, 0, 1)
    metrics_by_group = {
        (): {
            None: (3, 1, 4, 400, 200, 2),
            "Direct": (2, 0, 4, 400, 0, 1),
            "Unknown": canceled_metrics,
        },
        ("Harbour", 2024, "July"): {
            None: (2, 1, 4, 400, 200, 2),
            "Direct": stayed_metrics,
            "Unknown": canceled_metrics,
        },
        ("Unknown", 0, "July"): {
            None: zero_night_metrics,
            "Direct": zero_night_metrics,
        },
    }
    expected = [
        (depth, *keys[:depth], *[None] * (3 - depth), segment, *metrics)
        for depth in range(4)
        for keys in metrics_by_group
        if bool(keys) == bool(depth)
        for segment, metrics in metrics_by_group[keys].items()
    ]
    assert collect_sorted_tuples(run("dashboard_extract", rows)) == expected


def test_point_of_no_return_includes_ten_percent_cancellation_rate(run):
    def make_canceled_booking(cancellation_date: str, lead_time: int) -> dict:
        return booking(
            is_canceled=1,
            reservation_status_date=cancellation_date,
            lead_time=lead_time,
        )

    rows = [
        *[booking(lead_time=2)] * 8,
        booking(lead_time=-4),
        make_canceled_booking("04/07/2024", 2),
    ]
    rows += [
        make_canceled_booking("2024-07-09", 0),
        make_canceled_booking("2024-01-01", 1),
        make_canceled_booking("2024-07-01", 4),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(run("point_of_no_return", rows))
    ] == [
        (0, 10, 1, 0.1, True),
        (1, 9, 1, 1 / 9, False),
        (2, 8, 0, 0, False),
        (4, 1, 1, 1, False),
    ]


def test_deposit_policy_expected_cancellation_rate_uses_segment_mix(run):
    group_bookings = [
        booking(market_segment="Groups", is_canceled=1, deposit_type=deposit)
        for deposit in (None, "X")
    ]
    rows = [
        *group_bookings,
        booking(deposit_type="X", is_canceled=3),
        booking(deposit_type="X"),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(run("deposit_policy_effect", rows))
    ] == _approx_rows(
        ("Unknown", 1, 1, 0.25, 1, 1, 0), ("X", 3, 2, 0.75, 2 / 3, 2 / 3, 400 / 3)
    )


def test_lost_revenue_is_attributed_to_arrival_month(run):
    rows = [stay("2024-07-31", 3), stay("2024-07-01", 1, adr=200.0, is_canceled=1)]
    rows += [stay("2024-08-01", -2), stay("2024-09-01", 2, adr=-5.0, is_canceled=1)]
    rows += [booking(arrival_date_day_of_month=0)]
    assert [
        row[1:] for row in collect_sorted_tuples(run("cancellation_revenue_loss", rows))
    ] == [
        (_july_date(1), 2, 1, 500, 200, 0.4, 125, 100),
        (date(2024, 8, 1), 1, 0, 0, 0, None, None, None),
        (date(2024, 9, 1), 1, 1, -10, -10, None, -5, None),
    ]


def test_canceled_night_counts_as_loss_only_if_room_is_vacant(run):
    # The only room is occupied on 31 July and vacant the following night.
    rows = [stay("2024-07-31", 2, adr=rate, is_canceled=1) for rate in (60.0, None)]
    rows += [
        stay("2024-07-31", 1),
        stay("2024-08-01", 3, is_canceled=1, assigned_room_type="B"),
    ]
    assert collect_sorted_tuples(run("cancellation_empty_rooms", rows)) == [
        ("Harbour", _july_date(1), 2, 0, 0),
        ("Harbour", date(2024, 8, 1), 5, 1, 30),
    ]


def test_lead_time_bucket_bounds_are_inclusive(run):
    lead_times = [None, -1, 7, 8, 30, 31, 60, 61, 90, 91, 180, 181]
    rows = [
        booking(lead_time=lead_time, is_canceled=int(lead_time in (7, 91, 180, 181)))
        for lead_time in lead_times
    ]
    buckets_df = run(
        "cancellation_by_lead_time", [*rows, booking(hotel=None, is_canceled=None)]
    )
    assert collect_sorted_tuples(buckets_df.drop("market_segment")) == [
        ("Harbour", "0-7", 3, 1, 1 / 3, 0.25),
        ("Harbour", "181+", 1, 1, 1, 0.25),
        ("Harbour", "31-60", 2, 0, 0, 0),
        ("Harbour", "61-90", 2, 0, 0, 0),
        ("Harbour", "8-30", 2, 0, 0, 0),
        ("Harbour", "91-180", 2, 2, 1, 0.5),
        ("Unknown", "8-30", 1, 0, 0, None),
    ]


def test_exploratory_cleaning_imputes_minimally_and_deduplicates_aggressively(run):
    special_chars = 'a, "b"\nc'
    dirty_fields = {
        "hotel": None,
        "adr": NAN,
        "children": 1.9,
        "country": None,
        "assigned_room_type": None,
    }
    rows = [
        booking(agent=9.0, country=special_chars),
        *[booking(country=special_chars)] * 2,
    ]
    rows += [booking(is_canceled=2, stays_in_week_nights=None, **dirty_fields)]
    rows += [
        booking(
            stays_in_week_nights=1, arrival_date_month="May", adr=300.0, children=None
        )
    ]
    actual = (
        run("clean_bookings_exploratory", rows).toArrow().sort_by("row_id").to_pydict()
    )
    expected = {
        "row_id": [1, 4, 5],
        "hotel": ["Harbour", None, "Harbour"],
        "country": [special_chars, "Unknown", "PRT"],
        "adr": [100, None, 300],
        "is_canceled": [False, True, False],
        "total_guests": [2, 3, 2],
        "total_nights": [4, None, 2],
        "potential_revenue": [400, None, 600],
        "lead_stay_ratio": [7.5, 30, 15],
        "room_type_match": [True, False, True],
        "assigned_status": ["Normal", "Desconocido", "Normal"],
        "stay_duration_bias": ["Weekday Heavy", "Day Use", "Mixed"],
        "seasonality": ["Low", None, "High"],
    }
    assert {column: actual[column] for column in expected} == expected


def test_cast_flags_treats_nonzero_as_true(run):
    rows = [
        booking(is_canceled=flag, is_repeated_guest=flag) for flag in (None, 0, -1, 2)
    ]
    flags = collect_sorted_tuples(
        run("cast_flags", rows), "is_canceled", "is_repeated_guest"
    )
    assert flags == [(None, None), (False, False), (True, True), (True, True)]


def test_projection_renames_and_adds_columns_without_changing_values(run):
    (row,) = run(
        "project_columns", [booking(hotel=None, assigned_room_type="c ")]
    ).collect()
    expected = {
        "row_id": 1,
        "hotel": None,
        "room_type": "c ",
        "adr": 100,
        "currency": "EUR",
    }
    assert row.asDict() == expected


def test_near_duplicates_are_flagged_except_lowest_row_id(run):
    rows = [
        booking(row_id=9),
        booking(row_id=3, agent=7.0),
        booking(row_id=5, adr=100.01),
    ]
    assert collect_in_load_order(run("flag_later_copies", rows), "is_later_copy") == [
        False,
        False,
        True,
    ]
