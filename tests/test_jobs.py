"""End-to-end tests for the batch jobs: reports, failures, restarts and redelivered input."""

from datetime import date

import pytest

from roomtally import schema
from roomtally.errors import (
    MissingInputError,
    TooManyDuplicatesError,
    InvalidLocationError,
)
from roomtally.operators.duplicates import DuplicateGuard
from roomtally.operators.occupancy import daily_occupancy
from roomtally.plans import incremental, refresh
from roomtally.plans.etl import run_etl
from roomtally.plans.inventory import UNDATED_BOOKINGS, run_inventory
from roomtally.plans.rate_cost import run_rate_cost
from roomtally.sources.exports import restore_exports
from roomtally.sources.keyed import KeyedTable
from roomtally.sources.tables import Warehouse
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.rows import (
    booking,
    change,
    changes,
    csv_line,
    make_feed_row,
    make_feed_df,
    history,
    stay,
    table,
)
from tests.shuffles import NOTE_BYTES, measure_shuffle_bytes, make_wide_bookings_df


def test_etl_reports_metrics_for_each_stage(spark, warehouse):
    duplicate_rows = [
        booking(),
        booking(adr=None),
        booking(reservation_status_date="soon"),
    ]
    warehouse.load(
        schema.RAW_BOOKINGS, history(spark, [*duplicate_rows, booking(adults=1)])
    )
    report = run_etl(warehouse, warehouse, DuplicateGuard(on_exceed="drop"))
    assert (report.cleaning.nulls_filled, report.cleaning.unreadable_status_dates) == (
        1,
        1,
    )
    # Imputing the missing rate makes the second booking a duplicate too.
    assert (report.duplicates.rows_in, report.duplicates.surplus_rows) == (4, 2)
    assert report.load.rows_stored == 2 and report.elapsed_seconds > 0
    assert collect_sorted_tuples(warehouse.read(schema.CLEAN_BOOKINGS), "row_id") == [
        (1,),
        (4,),
    ]


def test_etl_accepts_custom_table_names_but_rejects_overwriting_source(
    spark, warehouse
):
    warehouse.load("summer", history(spark, [booking()]))
    run_etl(warehouse, warehouse, source_table="summer", target_table="summer_clean")
    assert warehouse.table_names() == ["summer", "summer_clean"]
    with pytest.raises(InvalidLocationError, match="must not replace"):
        run_etl(warehouse, warehouse, source_table="summer", target_table="summer")


def test_duplicate_guard_failure_leaves_clean_table_unchanged(spark, warehouse, caplog):
    warehouse.load(schema.RAW_BOOKINGS, history(spark, [booking()] * 3))
    warehouse.load(schema.CLEAN_BOOKINGS, spark.range(7))
    with pytest.raises(TooManyDuplicatesError):
        run_etl(warehouse, warehouse, DuplicateGuard(on_exceed="raise"))
    assert "etl: failed after" in caplog.text
    assert warehouse.read(schema.CLEAN_BOOKINGS).count() == 7


def test_missing_input_error_includes_table_name(warehouse):
    with pytest.raises(MissingInputError, match=schema.RAW_BOOKINGS):
        run_etl(warehouse, warehouse)
    for job in (run_inventory, run_rate_cost):
        with pytest.raises(MissingInputError, match=schema.CLEAN_BOOKINGS):
            job(warehouse)


def test_full_refresh_stops_on_failure_and_resumes_from_failed_step(
    spark, tmp_path, warehouse
):
    class FailingWarehouse(Warehouse):
        def _write(self, table, df, mode):
            if table == schema.INVENTORY:
                raise OSError("made-up failure")
            return super()._write(table, df, mode)

    rows = [stay("2024-07-05", 2), stay("2024-07-06", 2, adr=50.0)]
    rows.append(booking(arrival_date_day_of_month=0, adr=30.0))
    export_path = tmp_path / "export.csv"
    export_path.write_text("\n".join(map(csv_line, rows)))
    with pytest.raises(OSError, match="made-up"):
        refresh.full_refresh(
            str(export_path), FailingWarehouse(spark, warehouse.location)
        )
    assert warehouse.exists(schema.OCCUPANCY) and not warehouse.exists(
        schema.BEST_RATES
    )

    refresh.full_refresh(str(export_path), warehouse, start_at="inventory")
    row_counts = [warehouse.read(table).count() for table in refresh.REFRESHED_TABLES]
    assert row_counts == [3, 3, 4, 3, 1, 1, 1]
    assert collect_sorted_tuples(warehouse.read(schema.INVENTORY)) == [
        ("Harbour", "A", 2)
    ]
    assert collect_sorted_tuples(warehouse.read(schema.ROOM_COSTS)) == [
        ("Harbour", "A", 10.8, "Premium")
    ]
    assert collect_sorted_tuples(warehouse.read(UNDATED_BOOKINGS), "row_id") == [(3,)]


def test_refresh_keeps_first_duplicate_by_line_id_not_file_name(spark, warehouse):
    lines = [
        (
            line_id,
            name,
            csv_line(booking(reservation_status=f"line {line_id}", adults=adults)),
        )
        for line_id, name, adults in [
            (5, "a", 1),
            (10, "z", 2),
            (20, "a", 2),
            (30, "z", 2),
        ]
    ]
    archive_df = table(spark, "line_id long, file_name string, line_text string", lines)
    guard = DuplicateGuard(on_exceed="drop")
    refresh.full_refresh(
        restore_exports(archive_df), warehouse, guard, archive=archive_df
    )
    clean_rows = collect_sorted_tuples(
        warehouse.read(schema.CLEAN_BOOKINGS), "row_id", "reservation_status"
    )
    assert clean_rows == [(5, "line 5"), (10, "line 10")]


def test_append_and_refresh_updates_seasonality_idempotently(spark, warehouse):
    existing_rows = [stay("2024-01-05", 1, adr=50.0), stay("2024-07-05", 1, adr=90.0)]
    warehouse.load(schema.RAW_BOOKINGS, history(spark, existing_rows))
    new_row = make_feed_row(3, stay("2025-01-05", 1, adr=80.0))
    existing_id_row = make_feed_row(2, booking(adr=999.0))
    columns = [
        "arrival_date_month",
        "new_bookings",
        "previous_seasonality",
        "seasonality",
    ]

    months_df = refresh.append_and_refresh(
        warehouse, make_feed_df(spark, [new_row, new_row, existing_id_row])
    )
    assert collect_sorted_tuples(months_df, *columns) == [
        ("January", 1, "Low", "High"),
        ("July", 0, "High", "Low"),
    ]
    months_df = refresh.append_and_refresh(warehouse, make_feed_df(spark, [new_row]))
    assert collect_sorted_tuples(months_df, *columns) == [
        ("January", 0, "High", "High"),
        ("July", 0, "Low", "Low"),
    ]
    assert collect_sorted_tuples(warehouse.read(schema.CLEAN_BOOKINGS), "adr") == [
        (50,),
        (80,),
        (90,),
    ]


@pytest.fixture
def merge(spark, warehouse):
    """Seed two overlapping stays and return a function that merges booking and change feed rows."""
    history_df = history(spark, [stay("2025-08-01", 2), stay("2025-08-02", 2)])
    incremental.bootstrap_from_history(warehouse, history_df)
    return lambda booking_rows, change_rows: incremental.merge_deliveries(
        warehouse, make_feed_df(spark, booking_rows), changes(spark, change_rows)
    )


def _collect_statuses(warehouse) -> list[tuple]:
    current_df = warehouse.read(incremental.CURRENT_BOOKINGS)
    return collect_sorted_tuples(current_df, "row_id", "is_canceled", "change_id")


def test_merge_keeps_latest_change_regardless_of_arrival_order(merge, warehouse):
    initial_changes = [
        change(5, 1, 1, hour=2),
        change(6, 2, 1),
        change(7, 2, None),
        change(8, 3, 1),
    ]
    assert merge([], initial_changes) == incremental.MergeReport(
        0, 2, unmatched_changes=1
    )
    late_feeds = [make_feed_row(3), make_feed_row(3), make_feed_row(1)], [
        change(9, 1, 0, hour=1)
    ]
    assert merge(*late_feeds) == incremental.MergeReport(1, 1, unmatched_changes=0)
    assert _collect_statuses(warehouse) == [(1, 1, 5), (2, None, 7), (3, 1, 8)]


def test_merge_can_be_retried_after_failure_between_upserts(
    merge, warehouse, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if incremental.UNMATCHED_CHANGES in table.path:
            raise OSError("made-up failure")
        original_upsert(table, *args, **kwargs)

    feeds = [make_feed_row(3)], [change(1, 3, 1), change(2, 99, 1)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        merge(*feeds)
    assert merge(*feeds) == incremental.MergeReport(0, 0, unmatched_changes=1)
    assert _collect_statuses(warehouse) == [(1, 0, None), (2, 0, None), (3, 1, 1)]


@pytest.mark.parametrize("route", ["spark", "as_if_large"])
def test_merge_does_not_shuffle_unchanged_bookings(spark, warehouse, request, route):
    request.getfixturevalue(route)
    history_df = make_wide_bookings_df(spark, 10_000)
    incremental.bootstrap_from_history(warehouse, history_df)
    feeds = (
        make_feed_df(spark, [make_feed_row(2), make_feed_row(10_001)]),
        changes(spark, [change(1, 1, 1), change(2, 9_999, 1), change(3, 10_001, 1)]),
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.merge_deliveries(warehouse, *feeds)
    )
    assert 0 < shuffle_bytes < 1_000 * NOTE_BYTES
    updated_statuses = {1: (1, 1), 9_999: (1, 2), 10_001: (1, 3)}
    assert _collect_statuses(warehouse) == [
        (n, *updated_statuses.get(n, (0, None))) for n in range(1, 10_002)
    ]
    existing_df = warehouse.read(incremental.CURRENT_BOOKINGS).filter("row_id <= 10000")
    assert_same_rows(
        existing_df.select("row_id", "country"), history_df.select("row_id", "country")
    )


def test_occupancy_update_covers_multiple_merges_and_can_lower_peak(merge, warehouse):
    incremental.update_occupancy(warehouse)
    merge([make_feed_row(3, stay("2025-09-01", 1, assigned_room_type="B"))], [])
    merge([], [change(1, 1, 1)])
    occupancy_changes_df = incremental.update_occupancy(warehouse)
    assert collect_sorted_tuples(
        occupancy_changes_df, "stay_date", "rooms_before", "rooms_after"
    ) == [
        (date(2025, 8, 1), 1, 0),
        (date(2025, 8, 2), 2, 1),
        (date(2025, 9, 1), 0, 1),
    ]
    recomputed_df = daily_occupancy(warehouse.read(incremental.CURRENT_BOOKINGS))
    assert_same_rows(warehouse.read(incremental.CURRENT_OCCUPANCY), recomputed_df)
    inventory_df = warehouse.read(incremental.CURRENT_INVENTORY)
    assert collect_sorted_tuples(inventory_df) == [
        ("Harbour", "A", 1),
        ("Harbour", "B", 1),
    ]
    assert incremental.update_occupancy(warehouse).isEmpty()
