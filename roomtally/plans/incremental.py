"""Incremental updates of the bookings, occupancy and inventory tables.

All three are keyed tables with aligned versions: occupancy and inventory at version n reflect the
bookings at version n. Each step resumes from its own table's version, so an interrupted run can
be retried without losing a change or applying it twice.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions.missing import is_true
from roomtally.operators.joins import Lookup, filter_by_keys
from roomtally.operators.occupancy import daily_occupancy, compute_peak_capacity
from roomtally.operators.updates import (
    NIGHT_KEYS,
    apply_changes,
    diff_occupancy,
    compute_occupancy_delta,
    with_empty_change_columns,
)
from roomtally.plans.reporting import job
from roomtally.schema import ROOM_TYPE_KEYS, ROW_ID
from roomtally.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    released_afterwards,
    staged,
)
from roomtally.sources.keyed import (
    DELETED_COLUMN,
    SINGLE_PARTITION,
    KeyedTable,
    partition_by_id_range,
    partition_by_month,
)
from roomtally.sources.tables import Warehouse

log = logging.getLogger(__name__)

CURRENT_BOOKINGS = "current_bookings"
CURRENT_OCCUPANCY = "current_occupancy"
CURRENT_INVENTORY = "current_inventory"
UNMATCHED_CHANGES = "unmatched_changes"


@dataclass(frozen=True)
class MergeReport:
    inserted: int
    updated: int
    unmatched_changes: int


def bootstrap_from_history(warehouse: Warehouse, history: DataFrame) -> None:
    """Create ``current_bookings`` from the history if the table does not exist."""
    table = warehouse.keyed(CURRENT_BOOKINGS)
    table.create_if_missing(
        with_empty_change_columns(history), [ROW_ID], partition_by_id_range(ROW_ID)
    )


@job("merge")
@released_afterwards()
def merge_deliveries(
    warehouse: Warehouse, delivery: DataFrame, changes: DataFrame
) -> MergeReport:
    """Insert a batch's new bookings into ``current_bookings`` and apply status changes.

    Existing bookings take precedence over incoming ones. Changes with no matching booking are
    quarantined in ``unmatched_changes`` and retried on every subsequent merge.
    """
    table = warehouse.keyed(CURRENT_BOOKINGS)
    quarantine = warehouse.keyed(UNMATCHED_CHANGES)
    quarantine.create_if_missing(
        changes.limit(0), ["change_id"], partition_by_id_range("change_id")
    )
    quarantined_changes = quarantine.read()
    pending_changes = changes.unionByName(quarantined_changes)

    affected_ids = (
        delivery.select(ROW_ID).union(pending_changes.select(ROW_ID)).distinct()
    )
    existing = checkpointed(filter_by_keys(table.read(near=affected_ids), affected_ids))
    new_bookings = delivery.dropDuplicates([ROW_ID]).join(existing, ROW_ID, "left_anti")
    flagged_existing = existing.withColumn("inserted", F.lit(False))
    flagged_new = with_empty_change_columns(new_bookings).select(
        *existing.columns, F.lit(True).alias("inserted")
    )
    # New bookings are already partitioned by row ID; unioning first would shuffle them again.
    merged = staged(
        apply_changes(flagged_existing, pending_changes).unionByName(
            apply_changes(flagged_new, pending_changes)
        )
    )
    counts = merged.agg(F.count_if("inserted"), F.count_if("updated")).first()
    occupancy_version = warehouse.keyed(CURRENT_OCCUPANCY).version
    table.upsert(merged.filter("inserted OR updated"), keep_from=occupancy_version)

    # Write the quarantine last so that a change is only removed once its effect is committed.
    known_ids = Lookup(merged.select(ROW_ID), [ROW_ID])
    unmatched = known_ids.join_to(changes, "left_anti").dropDuplicates(["change_id"])
    resolved = known_ids.join_to(quarantined_changes, "left_semi").withColumn(
        "released", F.lit(True)
    )
    quarantine.upsert(
        unmatched.unionByName(resolved, allowMissingColumns=True),
        delete_when=F.col("released"),
    )
    report = MergeReport(*counts, unmatched_changes=quarantine.read().count())
    log.info("%s", report)
    return report


@job("occupancy update")
def update_occupancy(warehouse: Warehouse) -> DataFrame:
    """Sync ``current_occupancy`` and ``current_inventory`` with ``current_bookings``.

    The first run does a full build. Returns the nights changed by this run, with their occupancy
    before and after.
    """
    occupancy = warehouse.keyed(CURRENT_OCCUPANCY)
    inventory = warehouse.keyed(CURRENT_INVENTORY)
    previous_version = occupancy.version
    with released_afterwards():
        sync_occupancy(occupancy, warehouse.keyed(CURRENT_BOOKINGS), inventory.version)
        _sync_inventory(inventory, occupancy)
    if previous_version is None:
        return diff_occupancy(occupancy.read().limit(0), occupancy.read())
    return diff_occupancy(*_read_changes_since(occupancy, previous_version))


def _read_changes_since(table: KeyedTable, version: int) -> tuple[DataFrame, DataFrame]:
    """Return the before and after images of the rows written since ``version``."""
    changed_rows = table.written_since(version)
    before = filter_by_keys(
        table.read(version, near=changed_rows), changed_rows.select(*table.keys)
    )
    return before, changed_rows.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def sync_occupancy(
    occupancy: KeyedTable, bookings: KeyedTable, keep_from: int | None = None
) -> None:
    """Update daily occupancy with the booking changes since the last sync.

    Only the month partitions that contain an affected night are read and written.
    """
    target_version = bookings.version
    if occupancy.version is None:
        initial_occupancy = daily_occupancy(bookings.read())
        occupancy.create_if_missing(
            initial_occupancy,
            NIGHT_KEYS,
            partition_by_month("stay_date"),
            target_version,
        )
    if occupancy.version == target_version:
        return
    deltas = Lookup(
        compute_occupancy_delta(*_read_changes_since(bookings, occupancy.version)),
        NIGHT_KEYS,
    )
    updated_counts = (
        deltas.join_to(occupancy.read(near=deltas.rows), "left_semi", unique=True)
        .unionByName(deltas.rows.withColumnRenamed("change", "rooms_occupied"))
        .groupBy(*NIGHT_KEYS)
        .agg(F.sum("rooms_occupied").alias("rooms_occupied"))
    )
    occupancy.upsert(
        updated_counts, target_version, F.col("rooms_occupied") == 0, keep_from
    )


def _sync_inventory(inventory: KeyedTable, occupancy: KeyedTable) -> None:
    """Update peak capacities from changed nights, rescanning only if a peak may have decreased."""
    target_version = occupancy.version
    keys = list(ROOM_TYPE_KEYS)
    peak = F.col("capacidad_simulada")
    if inventory.version is None:
        inventory.create_if_missing(
            compute_peak_capacity(occupancy.read()),
            keys,
            SINGLE_PARTITION,
            target_version,
        )
    if inventory.version == target_version:
        return
    changed_nights = diff_occupancy(*_read_changes_since(occupancy, inventory.version))
    max_counts = changed_nights.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in ("rooms_before", "rooms_after"))
    )
    needs_recompute = is_true(
        (F.col("rooms_before") == peak) & (F.col("rooms_after") < peak)
    )
    max_counts, metrics = checkpoint_with_metrics(
        max_counts.join(inventory.read(), keys, "left"), any=F.max(needs_recompute)
    )

    updated_peak = F.greatest(peak, "rooms_after").alias("capacidad_simulada")
    peaks = max_counts.filter(~needs_recompute).select(*keys, updated_peak)
    if metrics["any"]:
        recompute_keys = Lookup(max_counts.filter(needs_recompute).select(keys), keys)
        recomputed_peaks = compute_peak_capacity(
            recompute_keys.join_to(occupancy.read(), "left_semi")
        )
        peaks = peaks.unionByName(
            recompute_keys.rows.join(recomputed_peaks, keys, "left")
        )
    inventory.upsert(peaks, target_version, delete_when=peak.isNull())
