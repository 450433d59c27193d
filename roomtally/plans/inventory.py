"""Job that estimates inventory per hotel and room type from peak occupancy."""

from roomtally.operators.occupancy import (
    STAY_COLUMNS,
    daily_occupancy,
    compute_peak_capacity,
    room_nights,
    undated_bookings,
)
from roomtally.plans.reporting import job
from roomtally.schema import CLEAN_BOOKINGS, INVENTORY, OCCUPANCY, ROOM_NIGHTS, ROW_ID
from roomtally.scratch import released_afterwards
from roomtally.sources.tables import LoadReport, TableStore

UNDATED_BOOKINGS = "undated_bookings"


@job("inventory")
@released_afterwards()
def run_inventory(store: TableStore) -> list[LoadReport]:
    """Rebuild ``occupancy_raw``, ``occupancy`` and ``inventory`` from ``clean_bookings``.

    Bookings that should occupy a room but have no valid arrival date go to ``undated_bookings``.
    """
    bookings = store.read(
        CLEAN_BOOKINGS, required=[ROW_ID, "is_canceled", *STAY_COLUMNS]
    )
    load_reports = store.replace_all(
        {
            OCCUPANCY: daily_occupancy(bookings),
            ROOM_NIGHTS: room_nights(bookings).drop(ROW_ID),
            UNDATED_BOOKINGS: undated_bookings(bookings),
        }
    )
    return [
        *load_reports,
        store.load(INVENTORY, compute_peak_capacity(store.read(OCCUPANCY))),
    ]
