"""Operators for applying incremental batches of new bookings and status changes.

A batch is small compared with the history. These operators use its keys to filter down to the
affected rows, so the history is scanned but not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.missing import coalesce_zero
from roomtally.operators.joins import filter_by_keys
from roomtally.operators.occupancy import (
    explode_span_dates,
    get_non_canceled_stays,
    build_stay_spans,
)
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID

# Columns overwritten by a status change, and the sort keys that determine the latest change.
STATUS_COLUMNS = ("is_canceled", "reservation_status", "reservation_status_date")
CHANGE_ORDER = ("changed_at", "change_id")

NIGHT_KEYS = (*ROOM_TYPE_KEYS, "stay_date")


def get_new_bookings(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate the batch by ``row_id`` and drop bookings that are already in the history."""
    existing_ids = filter_by_keys(
        history.select(ROW_ID), batch.select(ROW_ID).distinct()
    )
    return batch.dropDuplicates([ROW_ID]).join(existing_ids, ROW_ID, "left_anti")


def latest_change() -> Column:
    """Return an aggregate that yields the latest change as a struct, or null if there is none."""
    change = F.struct(*CHANGE_ORDER, *STATUS_COLUMNS)
    return F.max(F.when(F.col("change_id").isNotNull(), change))


def with_empty_change_columns(bookings: DataFrame) -> DataFrame:
    """Add the null columns that ``apply_changes`` uses to track the last applied change."""
    return bookings.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("bigint"),
        }
    )


def apply_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest status change to each booking and flag the affected rows as ``updated``.

    Changes that are not newer than the last applied change are ignored, so batches can arrive
    out of order. New values overwrite existing ones even when they are null.
    """
    latest_changes = changes.groupBy(ROW_ID).agg(latest_change().alias("_latest"))
    change = F.col("_latest")
    is_newer = F.struct(
        *(change[name].alias(name) for name in CHANGE_ORDER)
    ) > F.struct(*CHANGE_ORDER)
    should_update = change.isNotNull() & (F.col("change_id").isNull() | is_newer)
    new_values = {
        name: F.when(should_update, change[name]).otherwise(F.col(name))
        for name in (*STATUS_COLUMNS, *CHANGE_ORDER)
    }
    joined = bookings.join(latest_changes, ROW_ID, "left")
    return joined.withColumns({**new_values, "updated": should_update}).drop("_latest")


def compute_occupancy_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net occupancy ``change`` per affected night between two versions of bookings."""
    signed_stays = [
        get_non_canceled_stays(df).select(
            *ROOM_TYPE_KEYS, "arrival_day", "departure_day", F.lit(sign).alias("sign")
        )
        for df, sign in ((before, -1), (after, 1))
    ]
    return explode_span_dates(
        build_stay_spans(
            signed_stays[0].union(signed_stays[1]), ROOM_TYPE_KEYS, change=F.col("sign")
        )
    )


def diff_occupancy(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the nights that differ between two occupancy snapshots. Missing nights count as 0."""
    joined = before.withColumnRenamed("rooms_occupied", "rooms_before").join(
        after.withColumnRenamed("rooms_occupied", "rooms_after"),
        list(NIGHT_KEYS),
        "full",
    )
    counts = {name: coalesce_zero(name) for name in ("rooms_before", "rooms_after")}
    return joined.withColumns(counts).filter("rooms_before != rooms_after")
