"""Streaming queries, each replaying an entire stored feed in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from roomtally import files
from roomtally.learning.inputs import with_outcome
from roomtally.operators.features import build_feature_columns
from roomtally.plans.training import train_and_store
from roomtally.queries import inputs
from roomtally.queries import shared_sql as sql
from roomtally.queries.loading import PARSED_LINES_SQL
from roomtally.schema import (
    INCOMING_BOOKINGS,
    INCOMING_BOOKINGS_SCHEMA,
    ROOM_TYPE_KEYS,
    STATUS_CHANGES,
    STATUS_CHANGES_SCHEMA,
)
from roomtally.sources.exports import restore_exports, stream_export_lines
from roomtally.sources.feeds import files_per_replay_batch, replay
from roomtally.sources.tables import Warehouse
from roomtally.streaming import enrichment, intake, landing, status
from roomtally.streaming.sinks import Sink

_INCOMING = sql.fill_nulls(sql.INCOMING)
_BOOKED_DATE = "make_timestamp(epoch_us(booked_at))::DATE"


def _read_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        inputs.open_input_warehouse(spark, data_dir),
        INCOMING_BOOKINGS,
        INCOMING_BOOKINGS_SCHEMA,
    )


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        inputs.open_input_warehouse(spark, data_dir),
        STATUS_CHANGES,
        STATUS_CHANGES_SCHEMA,
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives and return the per-file load log."""
    sink = Sink(Warehouse.temporary(spark))
    export_dir = restore_exports(inputs.read_csv_lines(spark, data_dir))
    file_count = files.count(spark, files.join_path(export_dir, "*", "*.txt"))
    lines = stream_export_lines(spark, export_dir, files_per_replay_batch(file_count))
    landing.land_exports(lines, sink).awaitTermination()
    return sink.warehouse.read(landing.LOAD_LOG)


STREAM_CSV_INGEST_SQL = f"""
SELECT lines.file_name, count(parsed.line_id) FILTER (reason IS NULL) AS loaded_rows,
    count(reason) AS rejected_rows, coalesce(sum(adr) FILTER (reason IS NULL), 0) AS adr_total
FROM booking_csv_lines lines LEFT JOIN {PARSED_LINES_SQL} parsed USING (line_id) GROUP BY 1
"""


def stream_land_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the booking stream and return the deduplicated landing table."""
    sink = Sink(Warehouse.temporary(spark))
    landing.land_bookings(
        _read_booking_stream(spark, data_dir), sink
    ).awaitTermination()
    return sink.warehouse.read(landing.LANDED_BOOKINGS)


STREAM_LAND_BOOKINGS_SQL = f"""
SELECT *, {_BOOKED_DATE} AS booked_date,
    epoch_us(sent_at) - epoch_us(booked_at) > 86400000000 AS is_late
FROM {sql.INCOMING}
"""


def stream_clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming bookings using historical median rates and season labels."""
    sink = Sink(Warehouse.temporary(spark))
    history_df = inputs.raw_bookings(spark, data_dir)
    enrichment.enrich_bookings(
        _read_booking_stream(spark, data_dir), history_df, sink
    ).awaitTermination()
    enriched_df = sink.warehouse.read(enrichment.ENRICHED_BOOKINGS)
    derived_columns = [*build_feature_columns(), "seasonality"]
    return enriched_df.select("row_id", "hotel", "adr", "adr_imputed", *derived_columns)


_WITH_HISTORIC_MEDIANS = f"""(SELECT * REPLACE (coalesce(adr, median_adr) AS adr),
        adr IS NULL AS adr_imputed
    FROM {sql.nans_to_nulls(sql.INCOMING)}
    LEFT JOIN (SELECT hotel, customer_type, median(adr) AS median_adr FROM {sql.NANS_AS_NULLS}
        GROUP BY 1, 2) USING (hotel, customer_type))"""
STREAM_CLEAN_BOOKINGS_SQL = f"""
SELECT row_id, hotel, adr, adr_imputed, total_nights, total_guests, roomtype_match,
    assigned_status, potencial_revenue, adr_per_guest, lead_stay_ratio, cancellation_ratio,
    stay_duration_bias, changes_per_night, seasonality
FROM {sql.with_features(sql.truncate_to_integers(sql.fill_nulls(_WITH_HISTORIC_MEDIANS)))}
LEFT JOIN {sql.seasons(sql.FILLED_EXCEPT_RATE)} USING (hotel, arrival_date_month)
"""


def stream_system_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate groups of three or more bookings made directly by guests."""
    sink = Sink(Warehouse.temporary(spark))
    intake.watch_for_copies(
        _read_booking_stream(spark, data_dir), sink
    ).awaitTermination()
    groups_df = sink.warehouse.read(intake.SUSPECT_GROUPS)
    return groups_df.select(
        "first_row_id", "hotel", "copies", "first_booked_at", "last_booked_at"
    )


STREAM_SYSTEM_DUPLICATES_SQL = f"""
SELECT min(row_id) AS first_row_id, hotel, count(*) AS copies, min(booked_at) AS first_booked_at,
    max(booked_at) AS last_booked_at
FROM {_INCOMING} WHERE {sql.SELF_BOOKED} GROUP BY {sql.FINGERPRINT} HAVING copies >= 3
"""


def stream_daily_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and rolling seven-day pickup (bookings, room-nights, revenue) per hotel."""
    sink = Sink(Warehouse.temporary(spark))
    intake.track_pickup(_read_booking_stream(spark, data_dir), sink).awaitTermination()
    return sink.warehouse.read(intake.DAILY_PICKUP)


STREAM_DAILY_PICKUP_SQL = f"""
SELECT hotel, {_BOOKED_DATE} + later::INT AS pickup_date, count(*) FILTER (later = 0) AS bookings,
    sum(if(later = 0, {sql.BILLED_NIGHTS}, 0))::BIGINT AS room_nights,
    sum(if(later = 0, {sql.VALUE}, 0)) AS revenue, count(*) AS bookings_7d,
    sum({sql.BILLED_NIGHTS})::BIGINT AS room_nights_7d, sum({sql.VALUE}) AS revenue_7d
FROM (SELECT *, unnest(range(7)) AS later FROM {_INCOMING}) GROUP BY 1, 2
"""


def stream_booking_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's current status, handling late, duplicate and out-of-order events."""
    sink = Sink(Warehouse.temporary(spark))
    status.track_status(_changes(spark, data_dir), sink).awaitTermination()
    return sink.warehouse.read(status.BOOKING_STATUS)


STREAM_BOOKING_STATUS_SQL = f"""
SELECT row_id, change_id, changed_at, is_canceled, reservation_status, reservation_status_date,
    changes, ever_canceled
FROM {sql.LATEST_CHANGES}
JOIN (SELECT row_id, count(DISTINCT change_id) AS changes,
        bool_or(coalesce(is_canceled, 0) != 0) AS ever_canceled
    FROM status_changes GROUP BY row_id) USING (row_id)
"""


def stream_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for nights where new bookings, net of cancellations, approach or exceed capacity."""
    sink = Sink(Warehouse.temporary(spark))
    streams = _read_booking_stream(spark, data_dir), _changes(spark, data_dir)
    status.watch_inventory(
        *streams, inputs.raw_bookings(spark, data_dir), sink
    ).awaitTermination()
    return sink.warehouse.read(status.INVENTORY_ALERTS)


STREAM_INVENTORY_ALERTS_SQL = f"""
SELECT hotel, room_type, stay_date, rooms_occupied AS rooms_on_books, capacity,
    if(rooms_occupied > capacity, 'oversold', 'tight') AS alert
FROM {sql.occupancy(sql.fill_nulls(sql.with_latest_status(sql.INCOMING)))}
JOIN {sql.CAPACITIES} USING (hotel, room_type) WHERE 10 * rooms_occupied >= 9 * capacity
"""


def stream_resale_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cancellation to its booking and compute the days left to resell the room."""
    sink = Sink(Warehouse.temporary(spark))
    streams = _read_booking_stream(spark, data_dir), _changes(spark, data_dir)
    status.match_cancellations(*streams, sink).awaitTermination()
    return sink.warehouse.read(status.RESALE_WINDOWS)


STREAM_RESALE_WINDOW_SQL = f"""
SELECT change_id, row_id, hotel, assigned_room_type AS room_type, {sql.ARRIVAL} AS arrival_date,
    {sql.BILLED_NIGHTS} AS nights, {sql.VALUE} AS released_revenue,
    arrival_date - make_timestamp(epoch_us(changed_at))::DATE AS notice_days,
    coalesce(notice_days > 30, false) AS resellable
FROM (SELECT DISTINCT change_id, row_id, changed_at FROM status_changes WHERE is_canceled != 0)
JOIN {_INCOMING} USING (row_id)
"""


def stream_running_best_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each room type's best rate and its gap to the second highest."""
    sink = Sink(Warehouse.temporary(spark))
    history_df = inputs.raw_bookings(spark, data_dir)
    intake.track_best_rates(
        _read_booking_stream(spark, data_dir), history_df, sink
    ).awaitTermination()
    metric_columns = [
        "bar",
        "segundo_valor",
        "gap_pct",
        "mean_adr",
        "total_reservas",
        "previous_bar",
    ]
    return sink.warehouse.read(intake.RUNNING_RATES).select(
        *ROOM_TYPE_KEYS, *metric_columns
    )


STREAM_RUNNING_BAR_SQL = f"""
SELECT hotel, assigned_room_type AS room_type, max(adr) AS bar,
    coalesce(max(adr, 2)[2], max(adr)) AS segundo_valor,
    if(bar > 0, (bar - segundo_valor) / bar * 100, 0) AS gap_pct, avg(adr) AS mean_adr,
    count(*) AS total_reservas,
    max(adr) FILTER (row_id IN (SELECT row_id FROM raw_bookings)) AS previous_bar
FROM {sql.fill_nulls(sql.HISTORY_AND_INCOMING, skip="adr")}
WHERE is_canceled = 0 AND adr IS NOT NULL GROUP BY 1, 2
"""


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation risk model on historical bookings, then score the booking stream."""
    sink = Sink(Warehouse.temporary(spark))
    model_path = files.join_path(sink.warehouse.location, "risk_model")
    train_and_store(with_outcome(inputs.raw_bookings(spark, data_dir)), model_path)
    enrichment.score_bookings(
        _read_booking_stream(spark, data_dir), model_path, sink
    ).awaitTermination()
    return sink.warehouse.read(enrichment.RISK_SCORES).drop("flagged")
