"""Streaming jobs over status changes: booking status, resale windows and inventory alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomtally.functions.bookings import billable_nights, is_canceled, stay_value
from roomtally.functions.dates import arrival_date, to_utc_date
from roomtally.functions.missing import is_true
from roomtally.operators.cleaning import fill_by_type
from roomtally.operators.joins import Lookup, lookup_join, filter_by_keys
from roomtally.operators.occupancy import (
    STAY_COLUMNS,
    daily_occupancy,
    is_high_occupancy,
    build_occupancy_spans,
    compute_peak_capacity,
)
from roomtally.operators.updates import NIGHT_KEYS, STATUS_COLUMNS, latest_change
from roomtally.plans.incremental import sync_occupancy
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID
from roomtally.scratch import checkpointed
from roomtally.sources.keyed import partition_by_id_range, partition_by_month
from roomtally.streaming.landing import deduplicate_status_changes
from roomtally.streaming.sinks import Sink, create_empty_batch, upsert_batch

BOOKING_STATUS = "booking_status"
RESALE_WINDOWS = "resale_windows"
RESALE_STAYS = "resale_stays"
EARLY_CANCELLATIONS = "early_cancellations"
LIVE_STAYS = "live_stays"
LIVE_OCCUPANCY = "live_occupancy"
INVENTORY_ALERTS = "inventory_alerts"

# A room cancelled with more than this many days' notice can be resold.
RESALE_NOTICE_DAYS = 30


def track_status(changes: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert each booking's latest change into ``booking_status``, handling out-of-order events."""
    aggregated = (
        deduplicate_status_changes(changes)
        .groupBy(ROW_ID)
        .agg(
            latest_change().alias("latest"),
            F.count("*").alias("changes"),
            F.bool_or(is_canceled()).alias("ever_canceled"),
        )
    )
    latest_columns = [
        f"latest.{name}" for name in ("change_id", "changed_at", *STATUS_COLUMNS)
    ]
    status = aggregated.select(ROW_ID, *latest_columns, "changes", "ever_canceled")
    return sink.upsert(status, BOOKING_STATUS, [ROW_ID], partition_by_id_range(ROW_ID))


def match_cancellations(
    bookings: DataFrame, changes: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append each cancellation to ``resale_windows`` once both it and its booking have arrived.

    Each booking is stored once, in ``resale_stays``. A cancellation that arrives before its booking
    is buffered in ``early_cancellations``. Changes are distributed by ``change_id`` to avoid skew
    from bookings with many changes.
    """
    stays = fill_by_type(bookings).select(
        ROW_ID,
        "hotel",
        F.col("assigned_room_type").alias("room_type"),
        arrival_date().alias("arrival_date"),
        billable_nights().alias("nights"),
        stay_value().alias("released_revenue"),
    )
    cancellations = changes.filter(is_canceled()).select(
        "change_id", ROW_ID, "changed_at"
    )
    stays_table, pending_table = map(
        sink.warehouse.keyed, (RESALE_STAYS, EARLY_CANCELLATIONS)
    )
    stays_table.create_if_missing(
        create_empty_batch(stays), [ROW_ID], partition_by_id_range(ROW_ID)
    )
    pending_table.create_if_missing(
        create_empty_batch(cancellations),
        [ROW_ID, "change_id"],
        partition_by_id_range(ROW_ID),
    )
    notice_days = F.datediff("arrival_date", to_utc_date("changed_at")).cast("bigint")
    resale_columns = {
        "notice_days": notice_days,
        "resellable": is_true(notice_days > RESALE_NOTICE_DAYS),
    }

    def write_batch(batch: DataFrame, batch_number: int) -> None:
        events = checkpointed(batch)
        new_stays = (
            events.filter("change_id IS NULL")
            .select(stays.columns)
            .dropDuplicates([ROW_ID])
        )
        stays_table.upsert(new_stays, batch_number)
        resolved = lookup_join(
            pending_table.read(batch_number - 1, near=events),
            new_stays,
            [ROW_ID],
            "left_semi",
        )
        candidates = (
            events.dropna(subset="change_id")
            .select(cancellations.columns)
            .unionByName(resolved)
        )
        matching_stays = filter_by_keys(
            stays_table.read(near=events), candidates.select(ROW_ID).distinct()
        )
        joined = checkpointed(lookup_join(candidates, matching_stays, [ROW_ID]))
        has_booking = F.col("nights").isNotNull()
        resale_windows = (
            joined.filter(has_booking).withColumns(resale_columns).drop("changed_at")
        )
        sink.warehouse.put_batch(RESALE_WINDOWS, resale_windows, batch_number)
        pending_table.upsert(joined, batch_number, delete_when=has_booking)

    event_stream = deduplicate_status_changes(cancellations).unionByName(
        stays, allowMissingColumns=True
    )
    return sink.each_batch(event_stream, RESALE_WINDOWS, write_batch)


def watch_inventory(
    bookings: DataFrame, changes: DataFrame, history: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``inventory_alerts`` for nights that are booked near or above capacity.

    Each micro-batch updates the affected stays, then their nightly occupancy, then the alerts for
    those nights. Alerts resolved by a cancellation are deleted.
    """
    capacity = Lookup(
        compute_peak_capacity(build_occupancy_spans(history), "capacity"),
        ROOM_TYPE_KEYS,
    )
    current_stays = _get_current_stays(bookings, changes)
    stays_table, occupancy_table, alerts_table = map(
        sink.warehouse.keyed, (LIVE_STAYS, LIVE_OCCUPANCY, INVENTORY_ALERTS)
    )

    def build_alerts(occupancy: DataFrame) -> DataFrame:
        level = F.when(
            F.col("rooms_on_books") > F.col("capacity"), "oversold"
        ).otherwise("tight")
        room_counts = occupancy.withColumnRenamed("rooms_occupied", "rooms_on_books")
        return capacity.join_to(room_counts, "inner").withColumn("alert", level)

    def write_batch(batch: DataFrame, batch_number: int) -> None:
        upsert_batch(stays_table, batch, batch_number)
        sync_occupancy(occupancy_table, stays_table)
        updates = build_alerts(occupancy_table.written_since(batch_number - 1))
        alerts_table.upsert(
            updates, batch_number, delete_when=~is_high_occupancy("rooms_on_books")
        )

    empty_occupancy = create_empty_batch(
        daily_occupancy(create_empty_batch(current_stays))
    )
    stays_table.create_if_missing(
        create_empty_batch(current_stays), [ROW_ID], partition_by_id_range(ROW_ID)
    )
    occupancy_table.create_if_missing(
        empty_occupancy, NIGHT_KEYS, partition_by_month("stay_date")
    )
    alerts_table.create_if_missing(
        create_empty_batch(build_alerts(empty_occupancy)),
        NIGHT_KEYS,
        partition_by_month("stay_date"),
    )
    return sink.each_batch(current_stays, INVENTORY_ALERTS, write_batch)


def _get_current_stays(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Emit each booking's stay and current ``is_canceled`` whenever it appears in either stream.

    Both streams feed a single max aggregation. This ignores duplicates without deduplication
    state, and partially aggregates each booking's changes before the shuffle.
    """
    stay = F.struct(*STAY_COLUMNS, "is_canceled").alias("stay")
    events = bookings.select(ROW_ID, stay).unionByName(
        changes, allowMissingColumns=True
    )
    aggregated = events.groupBy(ROW_ID).agg(
        F.max("stay").alias("stay"), latest_change().alias("latest")
    )
    canceled = F.when(F.col("latest").isNull(), F.col("stay.is_canceled")).otherwise(
        F.col("latest.is_canceled")
    )
    return aggregated.filter(F.col("stay").isNotNull()).select(
        ROW_ID,
        *(f"stay.{name}" for name in STAY_COLUMNS),
        canceled.alias("is_canceled"),
    )
