"""Tests for streaming jobs across restarts, with late, duplicate and out-of-order records."""

import os
import time
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.learning.inputs import with_outcome
from roomtally.plans.training import train_and_store
from roomtally.scratch import get_checkpoint_dir
from roomtally.sources.exports import stream_export_lines
from roomtally.sources.feeds import read_feed, replay
from roomtally.streaming import enrichment, intake, landing, status
from roomtally.streaming.sinks import Sink
from tests import rows
from tests.comparison import (
    assert_same_rows,
    collect_in_load_order,
    collect_sorted_tuples,
)
from tests.rows import booking, change, csv_line, make_feed_row, history, stay


class Feed:
    """A streaming file source backed by a landing directory that tests write to."""

    def __init__(self, spark, folder: Path, columns):
        folder.mkdir()
        self.folder, self.columns = folder, columns
        self.stream = read_feed(spark, str(folder), columns)

    def land(self, *new_rows: dict) -> None:
        """Write a hidden Parquet file, then rename it so queries never read a partial file."""
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            rows.make_arrow_table(new_rows, self.columns), self.folder / f".{file_name}"
        )
        (self.folder / f".{file_name}").rename(self.folder / file_name)


@pytest.fixture
def bookings(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "bookings", schema.INCOMING_BOOKINGS_SCHEMA)


@pytest.fixture
def changes(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "changes", schema.STATUS_CHANGES_SCHEMA)


@pytest.fixture
def run_and_crash(warehouse) -> Callable[..., None]:
    """Return a function that runs a job and simulates a crash before its last batch commit.

    The next run replays that micro-batch even though its rows have already been written. From
    the third run on, the replay also has to restore state checkpointed by an earlier run.
    """

    def run(job: Callable, *inputs) -> None:
        job(*inputs, Sink(warehouse)).awaitTermination()
        commits = Path(warehouse.location).glob("_progress/*/commits/[0-9]*")
        last_commit = max(commits, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    return run


def test_land_bookings_deduplicates_across_restarts(run_and_crash, bookings, warehouse):
    bookings.land(make_feed_row(1), make_feed_row(1), make_feed_row(2, delay_hours=24))
    run_and_crash(landing.land_bookings, bookings.stream)
    bookings.land(make_feed_row(1), make_feed_row(3, hour=-2000, delay_hours=2000))
    run_and_crash(landing.land_bookings, bookings.stream)
    run_and_crash(landing.land_bookings, bookings.stream)
    landed_df = warehouse.read(landing.LANDED_BOOKINGS)
    assert collect_sorted_tuples(landed_df, "row_id", "is_late") == [
        (1, False),
        (2, False),
        (3, True),
    ]


def test_land_bookings_ingests_file_with_old_mtime(run_and_crash, bookings, warehouse):
    bookings.land(make_feed_row(1))
    run_and_crash(landing.land_bookings, bookings.stream)
    bookings.land(make_feed_row(2))
    one_year_ago = time.time() - 365 * 86_400
    os.utime(bookings.folder / "1.parquet", (one_year_ago, one_year_ago))
    run_and_crash(landing.land_bookings, bookings.stream)
    assert collect_sorted_tuples(warehouse.read(landing.LANDED_BOOKINGS), "row_id") == [
        (1,),
        (2,),
    ]


def test_land_exports_loads_each_file_exactly_once(
    spark, run_and_crash, tmp_path, warehouse
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines_df = stream_export_lines(spark, str(export_dir), files_per_batch=10)
    (export_dir / "b.csv").write_text(
        f"{csv_line(booking())}\njunk\n{csv_line(booking())}\n"
    )
    run_and_crash(landing.land_exports, lines_df)
    (export_dir / "a.csv").write_text(csv_line(booking(adr=7.0)))
    (export_dir / "c.csv").write_text(rows.CSV_HEADER)
    run_and_crash(landing.land_exports, lines_df)
    assert collect_sorted_tuples(warehouse.read(landing.LOAD_LOG)) == [
        ("a.csv", 1, 0, 7),
        ("b.csv", 2, 1, 200),
        ("c.csv", 0, 0, 0),
    ]
    assert collect_in_load_order(warehouse.read(landing.LANDED_EXPORTS), "adr") == [
        100,
        100,
        7,
    ]
    assert collect_sorted_tuples(
        warehouse.read(landing.LANDED_REJECTS), "line_text"
    ) == [("junk",)]


def test_running_enrichment_query_uses_only_historical_data(spark, bookings, warehouse):
    history_df = history(
        spark, [booking(adr=80.0), booking(adr=90.0), stay("2024-01-05", 1, adr=10.0)]
    )
    query = enrichment.enrich_bookings(
        bookings.stream, history_df, Sink(warehouse, "100 milliseconds")
    )
    try:
        for row_id, rate in enumerate([500.0, None]):
            bookings.land(make_feed_row(row_id, booking(adr=rate)))
            # The first call may return after a batch that listed files just before this one landed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    enriched_df = warehouse.read(enrichment.ENRICHED_BOOKINGS)
    assert collect_sorted_tuples(enriched_df, "adr", "adr_imputed", "seasonality") == [
        (80, True, "High"),
        (500, False, "High"),
    ]


def test_enrichment_resumes_above_broadcast_threshold_and_handles_hotel_skew(
    request, spark, run_and_crash, bookings, warehouse
):
    history_df = history(spark, [booking(adr=80.0)])
    bookings.land(make_feed_row(0, booking(adr=None)))
    run_and_crash(enrichment.enrich_bookings, bookings.stream, history_df)

    request.getfixturevalue("as_if_large")
    bookings.land(*(make_feed_row(row_id, booking(adr=None)) for row_id in range(300)))
    query = enrichment.enrich_bookings(bookings.stream, history_df, Sink(warehouse))
    query.awaitTermination()
    enriched_df = warehouse.read(enrichment.ENRICHED_BOOKINGS)
    assert len(query.lastProgress.stateOperators) == 1
    assert collect_sorted_tuples(enriched_df, "row_id", "adr", "seasonality") == [
        (n, 80, "Low") for n in range(300)
    ]
    assert max(
        collect_sorted_tuples(enriched_df.groupBy(F.input_file_name()).count(), "count")
    ) < (200,)


def test_duplicate_monitor_flags_third_copy_and_ignores_redelivery(
    run_and_crash, bookings, warehouse
):
    bookings.land(make_feed_row(5), make_feed_row(6), make_feed_row(6))
    run_and_crash(intake.watch_for_copies, bookings.stream)
    assert warehouse.read(intake.SUSPECT_GROUPS).isEmpty()
    bookings.land(make_feed_row(5), make_feed_row(2, booking(agent=None), hour=900))
    run_and_crash(intake.watch_for_copies, bookings.stream)
    assert collect_sorted_tuples(
        warehouse.read(intake.SUSPECT_GROUPS), "first_row_id", "copies"
    ) == [(2, 3)]


def test_late_booking_backfills_daily_pickup(run_and_crash, bookings, warehouse):
    bookings.land(make_feed_row(1, hour=48))
    run_and_crash(intake.track_pickup, bookings.stream)
    bookings.land(make_feed_row(2, hour=0, delay_hours=500))
    run_and_crash(intake.track_pickup, bookings.stream)
    pickup = collect_sorted_tuples(
        warehouse.read(intake.DAILY_PICKUP), "pickup_date", "bookings", "bookings_7d"
    )
    dates = [date(2025, 7, day) for day in range(1, 10)]
    assert pickup == list(
        zip(dates, [1, 0, 1, 0, 0, 0, 0, 0, 0], [1, 1, 2, 2, 2, 2, 2, 1, 1])
    )


def test_out_of_order_change_does_not_overwrite_latest_status(
    run_and_crash, changes, warehouse
):
    changes.land(change(1, 7, 0, hour=5))
    run_and_crash(status.track_status, changes.stream)
    changes.land(change(2, 7, 1, hour=4), change(1, 7, 0, hour=5))
    run_and_crash(status.track_status, changes.stream)
    run_and_crash(status.track_status, changes.stream)
    status_df = warehouse.read(status.BOOKING_STATUS)
    assert collect_sorted_tuples(
        status_df, "is_canceled", "changes", "ever_canceled"
    ) == [(0, 2, True)]


def test_cancellation_matches_late_arriving_booking(
    run_and_crash, bookings, changes, warehouse
):
    bookings.land(make_feed_row(1, stay("2025-07-31", 2)))
    changes.land(change(10, 2, 1), change(11, 99, 1), change(12, 1, 0))
    run_and_crash(status.match_cancellations, bookings.stream, changes.stream)
    bookings.land(
        make_feed_row(2, stay("2025-08-01", 2)), make_feed_row(1, stay("2025-07-31", 2))
    )
    changes.land(change(13, 1, 1), change(10, 2, 1))
    run_and_crash(status.match_cancellations, bookings.stream, changes.stream)
    run_and_crash(status.match_cancellations, bookings.stream, changes.stream)
    resale_windows_df = warehouse.read(status.RESALE_WINDOWS)
    assert collect_sorted_tuples(
        resale_windows_df, "change_id", "notice_days", "resellable"
    ) == [
        (10, 31, True),
        (13, 30, False),
    ]


def test_skewed_cancellation_join_deduplicates_bookings_and_cleans_up_checkpoints(
    spark, as_if_large, run_and_crash, bookings, changes, warehouse
):
    initial_checkpoint_files = set(Path(get_checkpoint_dir(spark)).rglob("part-*"))
    bookings.land(make_feed_row(1), make_feed_row(2), make_feed_row(1))
    changes.land(*(change(change_id, 1, 1) for change_id in range(300)))
    run_and_crash(status.match_cancellations, bookings.stream, changes.stream)
    resale_windows_df = warehouse.read(status.RESALE_WINDOWS)
    assert collect_sorted_tuples(resale_windows_df, "change_id", "row_id") == [
        (change_id, 1) for change_id in range(300)
    ]
    assert max(
        collect_sorted_tuples(
            resale_windows_df.groupBy(F.input_file_name()).count(), "count"
        )
    ) < (200,)
    assert collect_sorted_tuples(warehouse.read(status.RESALE_STAYS), "row_id") == [
        (1,),
        (2,),
    ]
    assert (
        set(Path(get_checkpoint_dir(spark)).rglob("part-*")) <= initial_checkpoint_files
    )


def test_inventory_alerts_update_on_cancellation_and_reinstatement(
    spark, run_and_crash, bookings, changes, warehouse
):
    def run_and_collect_alerts() -> list[tuple]:
        one_room_history_df = history(spark, [booking()])
        run_and_crash(
            status.watch_inventory, bookings.stream, changes.stream, one_room_history_df
        )
        return collect_sorted_tuples(
            warehouse.read(status.INVENTORY_ALERTS), "stay_date", "alert"
        )

    bookings.land(
        make_feed_row(2, stay("2025-08-01", 2)),
        make_feed_row(3, stay("2025-08-02", 1)),
        make_feed_row(4, stay("2025-08-02", 1, assigned_room_type="B")),
    )
    changes.land(change(1, 5, 1))
    assert run_and_collect_alerts() == [
        (date(2025, 8, 1), "tight"),
        (date(2025, 8, 2), "oversold"),
    ]
    bookings.land(make_feed_row(5, stay("2025-09-01", 1)))
    changes.land(change(2, 2, 1))
    assert run_and_collect_alerts() == [(date(2025, 8, 2), "tight")]
    changes.land(change(3, 5, 0, hour=1))
    assert run_and_collect_alerts() == [
        (date(2025, 8, 2), "tight"),
        (date(2025, 9, 1), "tight"),
    ]


def test_running_rates_count_each_booking_once(
    spark, run_and_crash, bookings, warehouse
):
    def run_and_collect_rates() -> list[tuple]:
        run_and_crash(
            intake.track_best_rates, bookings.stream, history(spark, [booking()])
        )
        metric_columns = [
            "bar",
            "segundo_valor",
            "mean_adr",
            "total_reservas",
            "previous_bar",
        ]
        return collect_sorted_tuples(
            warehouse.read(intake.RUNNING_RATES), *metric_columns
        )

    bookings.land(
        make_feed_row(1, booking(adr=999.0)), make_feed_row(2, booking(adr=60.0))
    )
    assert run_and_collect_rates() == [(100, 60, 80, 2, 100)]
    bookings.land(
        make_feed_row(2, booking(adr=60.0)), make_feed_row(3, booking(adr=200.0))
    )
    assert run_and_collect_rates() == [(200, 100, 120, 3, 100)]


def test_replayed_feed_scores_match_batch_scores(spark, warehouse, tmp_path):
    model_path = str(tmp_path / "model")
    model = train_and_store(
        with_outcome(history(spark, rows.make_dirty_bookings(300))), model_path
    )
    feed_rows = [
        make_feed_row(row_id, row)
        for row_id, row in enumerate(rows.make_dirty_bookings(90, seed=4))
    ]
    warehouse.load(
        "feed", rows.make_feed_df(spark, feed_rows + feed_rows[:30]).repartition(3)
    )
    feed_df = replay(warehouse, "feed", schema.INCOMING_BOOKINGS_SCHEMA)
    query = enrichment.score_bookings(feed_df, model_path, Sink(warehouse))
    query.awaitTermination()
    scores_df = warehouse.read(enrichment.RISK_SCORES)
    assert len(query.recentProgress) == 3
    assert_same_rows(
        scores_df,
        model.score(rows.make_feed_df(spark, feed_rows)).select(*scores_df.columns),
    )
